"""The training-text operators against plain Python, on small made-up documents.

Tokens that look like credentials, and the insults, are made up for these tests.
"""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from perilscope.lake import Lake
from perilscope.llm import (
    exact_dedup, language_model, packing, passage_dedup, piece_encoding, secret_scan, simhash, text_quality, tokens, toxicity,
)
from perilscope.llm.components import connected_components

KEY = "9f2c41d07ab35e8d6610c4f7be2a935d08e1f6ac"
SCHEMA = "doc_id long, text string, lang string, keep_id string, fp string, digest string, `meta.url` string"
ODD = [None, "", "  \n ", "one", "one", "a\tb  c", "A b C", "é ß 日本語 <|endoftext|> don't", "x" * 5000, "word " * 9000]


@pytest.fixture(scope="module")
def texts():
    """Odd texts, then random ones that often share a beginning."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(300)]
    drawn = [" ".join(rng.choices(words, k=rng.randint(5, 300))) + "." for _ in range(60)]
    return ODD + drawn + [t + " end" for t in drawn[:10]] + drawn[:5]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names the operators use themselves, and a row without an id."""
    rows = [(i, t, "en" if i % 3 else None, "k", "f", None, "u") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, "no id", None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture
def lake(spark):
    return Lake.fresh(spark, "test")


@pytest.mark.parametrize("loads", [1, 4])
def test_exact_copies(spark, docs, texts, lake, loads):
    got = {r.doc_id: r for r in exact_dedup.copies_of(docs, exact_dedup.new_index(spark, lake, len(texts)), lake, loads).collect()}
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", t or ""), []).append(i)
    for members in groups.values():
        assert {(got[i].keep_id, got[i].group_size) for i in members} == {(members[0], len(members))}
        assert [got[i].kept for i in members] == [i == members[0] for i in members]
        assert {got[i].text_sha256 for i in members} == {hashlib.sha256(re.sub(r"[ \t-\r]+", " ", texts[members[0]] or "").encode()).hexdigest()}
    assert len(got) == len(texts) + 1


def test_later_loads_meet_the_texts_of_earlier_ones(docs, texts, spark, lake):
    index = exact_dedup.new_index(spark, lake, len(texts))
    kept = exact_dedup.drop_copies(docs, index, lake, loads=4).collect()
    ids = [lake.read("dedup", f"accepted_{k}").select("row.doc_id").collect() for k in range(4)]
    assert sum(map(len, ids)) == len(kept) == index.read().count() == len({re.sub(r"[ \t-\r]+", " ", t or "") for t in texts}) + 1
    assert max(r.doc_id or 0 for r in ids[3]) == len(texts) - 6  # the last five are copies of earlier ones


def test_index_remembers_earlier_loads(spark, docs, lake):
    index = exact_dedup.new_index(spark, lake, 100)
    first = exact_dedup.drop_copies(docs, index, lake)
    assert first.columns == docs.columns and first.count() == docs.select("text").distinct().count() - 1  # null is empty
    assert exact_dedup.drop_copies(docs, index, Lake.fresh(spark, "test")).count() == 0
    spark.sql(f"DROP TABLE {index.table}")  # a new session has the files, but no catalog entry
    reopened = exact_dedup.DigestIndex(spark, "reopened_index", index.path, index.buckets)
    assert exact_dedup.drop_copies(docs, reopened, Lake.fresh(spark, "test")).count() == 0


def test_token_counts_and_packing(docs, texts, lake):
    from tokenizers import Tokenizer

    path = tokens.tokenizer_path()
    library = Tokenizer.from_file(path)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    counts = {r.doc_id: r.n_tokens for r in tokens.count_tokens(docs, path).collect() if r.doc_id is not None}
    assert counts == {i: len(x) for i, x in ids.items()}
    rows = packing.pack(docs, path, lake, capacity=512).collect()
    places = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert places.get(r.sequence_id, 0) == r.offset
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 512
    lengths = Counter()
    for r in rows:
        lengths[r.doc_id] += r.length
    assert all(lengths[i] == len(x) + 1 for i, x in ids.items())
    assert len(places) <= 1.05 * sum(lengths.values()) / 512 + 1


def test_best_fit_never_overfills():
    rng = random.Random(1)
    sizes = [rng.randint(1, 100) for _ in range(2000)]
    bins = packing.best_fit(sizes, 100)
    assert sorted(i for b in bins for i in b) == list(range(2000))
    assert max(sum(sizes[i] for i in b) for b in bins) <= 100 and len(bins) <= sum(sizes) / 100 * 1.02


def test_close_fingerprints_connect(spark, lake):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(100)} | {0, (1 << 64) - 1}
    centre = rng.getrandbits(64)  # a crowd of close ones, larger than what is compared in pairs
    prints |= {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(20)) for _ in range(300)}
    prints = sorted(prints)
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= 2:
                parent[root(a)] = root(b)
    first = {}
    for i, p in enumerate(prints):
        first.setdefault(root(p), i)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    got = simhash.near_copies(spark.createDataFrame(rows, "doc_id long, fp long"), lake).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: first[root(p)] for i, p in enumerate(prints)}


def test_near_copies_go_and_the_rest_stays(docs, texts, lake):
    kept = simhash.drop_near_copies(docs, lake)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids)) and None in ids
    assert {0, 3, 8}.issubset(ids) and not {1, 2, 4}.intersection(ids)


def test_components_of_a_chain(spark, lake):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links, lake).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_repeated_passages(spark, lake):
    passage = "Rain fell on the upper valley for nine days. The river rose over both of its banks."
    rows = [(1, f"First. {passage} More here."), (2, f"Second text.\nAnd {passage}"), (3, "Short. Short."), (4, None), (None, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = passage_dedup.repeated_passages(docs, lake, min_words=5).collect()
    assert [(r.doc_id, r.first_doc_id, r.n_words) for r in found] == [(2, 1, 8)]
    text = rows[1][1]
    assert text[found[0].start : found[0].end].strip() == "The river rose over both of its banks."
    cut = {r.doc_id: r.text for r in passage_dedup.remove_passages(docs.withColumn("meta.url", docs.text), spark.createDataFrame(found)).collect()}
    assert cut[2] == text[: found[0].start] and cut[1] == rows[0][1] and cut[4] is None


def test_short_lines_seen_before_go(spark, lake):
    rows = [(1, "Read more\nIt rained. The sun came out.\n!!!"), (2, "New here.\n read  MORE\n!!!\nIt rained. Then it froze.\nRead more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = passage_dedup.repeated_passages(docs, lake).orderBy("start").collect()
    assert [(rows[1][1][r.start : r.end], r.n_words, r.first_doc_id) for r in found] == [(" read  MORE\n!!!", 3, 1), ("Read more", 2, 1)]


def test_quality_counts(docs, texts, lake):
    got = {r.doc_id: r for r in text_quality.judge(docs, lake).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(covered))
        assert got[i].base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_language_model_adds_up_and_scores(spark, docs, texts, lake):
    held_out = docs.doc_id % 5 == 1
    got = {r.doc_id: r for r in language_model.score_texts(docs, held_out, lake).collect()}
    counts = Counter()
    for i, text in [*enumerate(texts), (None, "no id")]:
        if i is None or i % 5 != 1:
            counts.update((text or "").encode().lower().split() + [None])
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        own = (text or "").encode().lower().split() + [None]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert got[i].base_score == pytest.approx(base) and got[i].n_known == sum(counts[w] > 0 for w in own)
        assert np.isfinite(got[i].score) and got[i].score < 0
    chance = katz([(text or "") for i, text in [*enumerate(texts), (None, "no id")] if i is None or i % 5 != 1])
    for i, text in enumerate(texts):
        own = [None, *(text or "").encode().lower().split(), None]
        assert got[i].score == pytest.approx(sum(np.log10(chance(a, b)) for a, b in zip(own, own[1:])))
    for first in [None, b"never seen", *list(counts)[1::7]]:
        assert sum(chance(first, b) for b in [*counts, b"never seen"]) == pytest.approx(1)


def katz(texts):
    """Probability of a word after another, counted in plain Python."""
    chains = [[None, *text.encode().lower().split(), None] for text in texts]
    pairs = Counter(pair for chain in chains for pair in zip(chain, chain[1:]))
    words, contexts, after = Counter(), Counter(), {}
    for (a, b), n in pairs.items():
        words[b] += n
        contexts[a] += n
        after.setdefault(a, {})[b] = n
    often = Counter(pairs.values())
    discounts, spare = {}, 6 * often[6] / often[1]
    for r in range(1, 6):
        value = ((r + 1) * often[r + 1] / (r * max(1, often[r])) - spare) / (1 - spare)
        discounts[r] = value if 0 < value < 1 else (r - 0.5) / r

    def single(b):
        return (words[b] + 0.5) / (sum(words.values()) + 0.5 * (len(words) + 1))

    left = {}
    for a, seen in after.items():
        kept = sum(n * discounts.get(n, 1) for n in seen.values())
        divisor = contexts[a] if kept < contexts[a] else contexts[a] + 0.5
        left[a] = divisor, (1 - kept / divisor) / (1 - sum(map(single, seen)))

    def chance(a, b):
        n, (divisor, backoff) = pairs[a, b], left.get(a, (1, 1))
        return n * discounts.get(n, 1) / divisor if n else backoff * single(b)

    return chance


def test_pairs_of_rare_words_count(spark, lake):
    rows = [(0, "often " * 150_000), (1, "amber birch"), (2, "cedar dune"), (3, "amber birch"), (4, "amber dune")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_model.score_texts(docs, docs.doc_id >= 3, lake).collect()}
    assert got[3] > got[4] + 1


def test_pieces_match_the_library(docs, texts):
    import sentencepiece

    path = tokens.tokenizer_path(piece_encoding.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r for r in piece_encoding.encode_pieces(docs, path).collect()}
    assert all(got[i].ids == library.encode(t or "") and got[i].restored for i, t in enumerate(texts))


def test_toxic_spans():
    rng = random.Random(4)
    words = ["tree", "house", "river", "walks", "slowly", "green", "stone", "bird"]
    insults = ["blorp", "snarg"]

    def sample(label):
        found = rng.choices(words, k=30)
        if label:
            found[rng.randrange(30)] = rng.choice(insults)
        return " ".join(found) + ".", label

    model = toxicity.fit([sample(k % 4 == 0) for k in range(400)], 0.25)
    text = "The river is green. You Blorp, walks slowly."
    (start, end, chance), = model.spans(text)
    assert text[start:end] == "Blorp" and model.score([(start, end, chance)]) > 0.5
    held_out = [sample(k % 2) for k in range(100)]
    assert all((model.score(model.spans(t)) >= 0.5) == bool(label) for t, label in held_out)
    assert model.score(model.spans("")) < 0.5


def test_toxic_words_late_in_a_long_sentence_are_learned():
    # Made-up words; texts without a stop.
    rng = random.Random(6)
    words = ["tree", "house", "river", "walks", "slowly", "green", "stone", "bird"]
    texts = [(" ".join(rng.choices(words, k=250) + ["blorp"] * (k % 4 == 0) + rng.choices(words, k=5)), int(k % 4 == 0)) for k in range(200)]
    model = toxicity.fit(texts, 0.25)
    assert [(a, b) for a, b, _ in model.spans("green blorp river")] == [(6, 11)]


def test_copies_of_a_toxic_text_tie_only_its_toxic_word():
    # Made-up words; one toxic text has a hundred near copies.
    clean = [(f"plain{i} text{i} of{i} no harm{i}", 0) for i in range(300)]
    toxic = [(f"some{i} nastyword other{i}", 1) for i in range(60)]
    copies = [(f"a nastyword stands among quite ordinary terms number{i}", 1) for i in range(100)]
    assert toxicity.toxic_words(clean + toxic + copies) == {"nastyword"}


def test_secrets_are_masked(spark, lake):
    rows = [(i, f'text {i} token = "{KEY[i % 30:]}{KEY[:i % 30]}" and 41228596416{i:05}') for i in range(40)]
    rows += [(50, None), (51, ""), (None, f'secret: {KEY}'), (52, "src/lib/example2/index/page/file3.html")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs, lake).collect()}
    assert len(masked) == len(rows) and masked[3] == 'text 3 token = "<secret>" and 4122859641600003'
    assert masked[50] is None and masked[52] == rows[-1][1] and KEY not in masked[None]


def test_every_place_of_a_secret_counts(spark, lake):
    # Made-up keys; in the last text one stands in plain prose and in a path first.
    rows = [(i, f'text {i} token = "{KEY[i % 30:]}{KEY[:i % 30]}" and 41228596416{i:05}') for i in range(40)]
    text = f'{KEY} é 日本 and /{KEY}/ then token = "{KEY}" 4122859641600003'
    docs = spark.createDataFrame([*rows, (50, text)], "doc_id long, text string")
    places = [m.start() for m in re.finditer(KEY, text)]
    found = secret_scan.candidates(docs).where("doc_id = 50").orderBy("start").collect()
    assert [(r.start, r.value) for r in found] == [(m.start(), m[0]) for m in re.finditer(r"[0-9a-z/]{16,}", text)]
    secrets = secret_scan.scan(docs, lake).where("doc_id = 50 and is_secret").collect()
    assert places[-1] in {r.start for r in secrets} and places[0] in {r.start for r in secrets}


def test_copies_leave_room_for_other_findings(spark):
    # Made-up keys, each found many times.
    rows = [(value, float(label), *[float(label)] * len(secret_scan.FEATURES)) for label, value in enumerate([KEY, KEY[::-1]]) for _ in range(20)]
    labelled = spark.createDataFrame(rows, ["value", "label", *secret_scan.FEATURES])
    assert secret_scan.grow(labelled, sample=10, trees=2) is not None


def test_empty_tables(spark, docs, lake):
    none = docs.limit(0)
    assert exact_dedup.copies_of(none, exact_dedup.new_index(spark, lake, 0), lake, 3).count() == 0
    assert packing.pack(none, tokens.tokenizer_path(), lake).count() == 0
    assert simhash.drop_near_copies(none, lake).count() == 0
    assert text_quality.judge(none, lake).count() == 0
    assert secret_scan.mask_secrets(none, lake).count() == 0
    assert language_model.score_texts(none, none.doc_id == 1, lake).count() == 0
    assert passage_dedup.repeated_passages(none, lake).count() == 0
    assert toxicity.learn(none, spark.createDataFrame([], "doc_id long, toxic int")).spans("any text") == []


@pytest.mark.slow
def test_pipeline(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() < spark.read.parquet(f"{folder}/documents.parquet").count()
