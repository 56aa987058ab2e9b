"""Conversation tree, source divergence and repeated strings against plain Python, on made-up rows."""

import hashlib
import random
import re
import sys
from collections import Counter, defaultdict

import numpy as np
import pytest

from perilscope.lake import Lake
from perilscope.llm import repeated_text
from perilscope.llm.conversation_tree import conversation_tree
from perilscope.llm.hot_keys import look_up
from perilscope.llm.source_terms import source_divergence
from perilscope.llm.suffix_sort import sorted_suffixes, suffix_array

WORD = re.compile("[^ \t-\r]+")
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture
def lake(spark):
    return Lake.fresh(spark, "test")


def expected_tree(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(WORD.findall(n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if conversations[c] == node)
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                  sum(not children[n] for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_conversation_tree(spark, lake):
    """Made-up turns; some conversations are longer than two rows of columns, some have no turn."""
    rng = random.Random(2)
    texts = ["", "a", "a b", "\x0b two\twords ", "é ü ñ"]
    conversations = {}
    for conv in range(-5, 600):
        turns = [("user" if i % 2 == 0 else "assistant", rng.choice(texts[:1 + i % 5])) for i in range(rng.choice([0, 1, 3, 8, 9, 20]))]
        conversations[conv] = tuple(turns)
    rows = [(c, None if i == 0 else i, role if text else None, text or None, "x") for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    conversations = {c: tuple((role if text else "", text) for role, text in turns) for c, turns in conversations.items()}
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    got = [tuple(r) for r in conversation_tree(turns, ids, lake).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_tree(conversations)
    assert conversation_tree(turns.limit(0), ids.limit(0), Lake.fresh(spark, "test")).count() == 0


def expected_divergence(rows, min_docs, top):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    result = set()
    for lang, counted in docs.items():
        kept = [t for t, n in counted.items() if n >= min_docs]
        sources = {s: c for (of, s), c in uses.items() if of == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        of_lang = shares(sum(sources.values(), Counter()))
        of_source = {s: shares(c) for s, c in sources.items()}
        for s, p in of_source.items():
            pairs = sorted((-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in of_source.items() if o != s)
            over = sorted((of_lang[t] - p[t], t.encode()) for t in kept if sources[s][t] and p[t] > of_lang[t])[:top]
            for part, ranked in (("pair", pairs), ("term", over)):
                result |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(ranked, 1)}
    return result


def test_source_divergence(spark, lake):
    """Terms of every length around one and two words of 8 bytes, beyond ASCII, and in empty groups."""
    rng = random.Random(4)
    terms = ["".join(rng.choices("abcdeé", k=n)) for n in (1, 2, 5, 7, 8, 9, 12, 15, 16, 17, 18, 40) for _ in range(4)]
    rows = [(" ".join(rng.choices(terms, k=30)) + "-X1Ab", rng.choice(["en", None]), rng.choice("uvw")) for _ in range(200)]
    rows += [(None, "en", "silent"), ("", None, None), ("once", "fr", "a"), ("Once", "fr", "b"), ("x" * 70000, "en", "u")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int").repartition(4)
    got = [tuple(r) for r in source_divergence(docs, lake, min_docs=9, top_terms=7).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_divergence(rows, 9, 7)
    assert source_divergence(docs.limit(0), Lake.fresh(spark, "test")).count() == 0


def test_suffix_array():
    rng = random.Random(3)
    for _ in range(3000):
        text = [rng.randint(0, rng.choice([0, 1, 3, 9])) for _ in range(rng.randint(0, 20))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("length", [1, 2, 3, 5, 8])
def test_suffixes_that_start_alike(length):
    rng = random.Random(length)
    for _ in range(1000):
        text = rng.choices(range(rng.choice([1, 2, 4])), k=rng.randint(0, 30))
        order, same = sorted_suffixes(np.array(text, np.int64), length)
        starts = [text[i:i + length] for i in order]
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        assert same.tolist() == [n > 0 and len(s) == length and s == starts[n - 1] for n, s in enumerate(starts)]


def test_suffixes_are_not_sorted_one_by_one():
    """The lines of Python that run don't grow with the text, which would take seconds for each MB."""
    text, lines, before = random.Random(5).choices(range(4), k=20_000), 0, sys.gettrace()

    def count(frame, event, arg):
        nonlocal lines
        lines += event == "line"
        return count

    sys.settrace(count)
    try:
        suffix_array(text + text)
    finally:
        sys.settrace(before)
    assert 0 < lines < 5000


def expected_kept(texts, length):
    places = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = set()
        for i in range(len(text) - length + 1):
            if places[text[i:i + length]] > 1:
                gone.update(range(i, i + length))
        runs = sum(i - 1 not in gone for i in gone)
        yield len(text), len(gone), runs, bytes(b for i, b in enumerate(text) if i not in gone)


@pytest.mark.parametrize("together", [2, 1024])
def test_repeated_strings(spark, lake, monkeypatch, together):
    """Passages of just under and over 400 bytes, periodic text, copies, and cores spread over tasks."""
    monkeypatch.setattr(repeated_text, "TOGETHER", together)
    rng = random.Random(6)

    def prose(size):
        return "".join(rng.choices("abcdefg hij\né", k=size))

    passages = [prose(n) for n in (399, 400, 401, 450, 900)]
    texts = [prose(rng.randint(0, 300)) + rng.choice(passages) + prose(rng.randint(0, 300)) for _ in range(40)]
    texts += [None, "", "é" * 199, "x" * 400, "x" * 1000, "ab" * 300, "y" * 401, passages[4] * 2, prose(3000)]
    texts += [texts[0], texts[1] + "!"]
    rows = [(i, t, "s", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(None, texts[0], "s", 1)], "doc_id long, text string, core string, first int").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_text.remove_repeated_strings(docs, lake).collect()}
    assert got.pop(None)[1] == 0
    assert got == dict(enumerate(expected_kept([(t or "").encode() for t in texts], 400)))
    assert repeated_text.remove_repeated_strings(docs.limit(0), Lake.fresh(spark, "test")).count() == 0


def test_look_up_of_hot_and_rare_keys(spark):
    rows = spark.createDataFrame([(k % 5000 if k % 3 else 0, k) for k in range(20000)], "k int, n int")
    table = rows.groupBy("k").count().selectExpr("k", "count", "k * 2 as twice").where("k <> 7")
    got = look_up(rows, table, ["k"], "count").collect()
    assert len(got) == rows.where("k <> 7").count() and all(r.twice == 2 * r.k for r in got)
