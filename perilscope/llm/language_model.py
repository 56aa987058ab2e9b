"""Katz back-off language model, learned from a corpus and used to score all its texts.

Texts are scored in batches.  A batch asks once for the count of each distinct word and word
pair that it holds, so frequent ones cost no more than others in a shuffle.  Words and pairs
stand as 64-bit digests.  What all batches ask for is dealt out in ranges of the digest, as many
as the corpus needs, and added up there; no step holds the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.lake import Lake
from perilscope.sources.inputs import read_input

#: Counts up to this are discounted.
DISCOUNTED = 5
BATCH_BYTES = 24 << 20
#: Tokens of a batch that are worked on at once, but for a longer text; this bounds memory.
PART = 1 << 20
#: Ranges of digests for each batch; a range holds about a quarter as many as a batch.
RANGES = 4
#: Stands for the end of a text, and before its first word; no word has this digest but by chance.
END = xxhash.xxh64_intdigest(b"\n") - (1 << 63)
#: Makes a pair's digest from those of its words, which are spread evenly themselves.
FIRST = np.int64(0x1E3779B97F4A7C15)
BATCHES = (
    "batch long, words array<long>, learned array<long>,"
    " docs array<long>, held_out array<boolean>, lengths array<int>, tokens binary"
)
ASKED = "batch long, range int, size int, keys binary, numbers binary"
#: ``once`` counts each key in one batch only: sum, keys above 0, and keys with a sum of 1, 2 and so on.
SUMS = "batch long, range int, size int, sums binary, once array<long>"


def _lists(*columns: np.ndarray | pa.Array) -> list[pa.Array]:
    """Columns of one row, each a list."""
    return [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns]


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in few bytes: their high bytes, nearly all zero, stand together."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T
    return pa.compress(np.ascontiguousarray(planes), "zstd", asbytes=True)


def unpacked(data: bytes, count: int, kind: type = np.int64) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * count, "zstd"), np.uint8).reshape(size, count)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def read_batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as places in a list of the batch's distinct words, with counts of what is learned from.

    Each text turns into numbers as it comes, so only one is in memory beside them.
    """
    n = size = 0
    places, texts = {b"": 0}, []
    for batch in rows:
        docs, held_out = batch.column(0).to_pylist(), batch.column(2).to_pylist()
        for doc, text, held in zip(docs, batch.column(1).cast(pa.binary()), held_out):
            data = text.as_py() or b""
            tokens = np.array([places.setdefault(w, len(places)) for w in data.lower().split()] + [0], np.int32)
            texts.append((doc, held, tokens))
            size += len(data)
            if size >= BATCH_BYTES:
                yield _numbered(n, places, texts)
                n, size, places, texts = n + 1, 0, {b"": 0}, []
    if texts:
        yield _numbered(n, places, texts)


def _numbered(n: int, places: dict[bytes, int], texts: list[tuple[int, bool, np.ndarray]]) -> pa.RecordBatch:
    """The ``n``-th batch of a task as one row."""
    docs, held_out, tokens = zip(*texts)
    held_out, lengths, tokens = np.array(held_out, bool), np.array([*map(len, tokens)], np.int32), np.concatenate(tokens)
    learned = np.bincount(tokens[np.repeat(~held_out, lengths)], minlength=len(places))
    digest = xxhash.xxh64_intdigest
    words = np.fromiter((digest(w) - (1 << 63) for w in places), np.int64, len(places))
    words[0] = END
    batch = pa.array([(TaskContext.get().partitionId() << 24) + n], pa.int64())
    columns = _lists(words, learned, pa.array(docs, pa.int64()), held_out, lengths)
    return pa.RecordBatch.from_arrays([batch, *columns, pa.array([packed(tokens)], pa.binary())], [part.split()[0] for part in BATCHES.split(", ")])


def in_parts(lengths: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """The texts of a batch in turn, and their tokens, about ``PART`` tokens at a time."""
    ends = np.cumsum(lengths)
    starts = ends - lengths
    first = np.unique(starts // PART, return_index=True)[1].tolist()
    for a, b in zip(first, [*first[1:], len(lengths)]):
        yield slice(a, b), slice(starts[a], ends[b - 1])


def _column(batch, name: str) -> np.ndarray:
    return batch.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)


class Batch:
    """The texts of one row of ``BATCHES``."""

    def __init__(self, row: pa.Table):
        self.id = row["batch"][0].as_py()
        self.words, self.lengths, self.held_out = (_column(row, c) for c in ("words", "lengths", "held_out"))
        self.tokens = unpacked(row["tokens"][0].as_py(), self.lengths.sum(), np.int32)

    def parts(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Some texts at a time: place of each token's word, of the one before it, and the pair's digest."""
        for docs, inside in in_parts(self.lengths):
            own, lengths = self.tokens[inside], self.lengths[docs]
            before = np.concatenate([own[:1], own[:-1]])
            before[np.cumsum(lengths) - lengths] = 0
            yield docs, own, before, self.words[before] * FIRST + self.words[own]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Digests of the distinct pairs, sorted; the places of both words; how often each is learned from."""
        found = []
        for docs, own, before, keys in self.parts():
            keys, index, place = np.unique(keys, return_index=True, return_inverse=True)
            used = np.repeat(~self.held_out[docs], self.lengths[docs])
            found.append((keys, before[index], own[index], np.bincount(place[used], minlength=len(keys))))
        keys, first, following, learned = map(np.concatenate, zip(*found))
        del found  # as large as all of these; sorting them takes as much again
        keys, index, place = np.unique(keys, return_index=True, return_inverse=True)
        return keys, first[index], following[index], np.bincount(place, learned).astype(np.int64)


def _asked(batch: int, keys: np.ndarray, numbers: np.ndarray, ranges: int) -> pa.RecordBatch:
    """What a batch adds to each of its sorted ``keys``: a column of ``numbers``."""
    edges = np.linspace(-(2.0**63), 2.0**63, ranges + 1)[1:-1].astype(np.int64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    rows = [
        (batch, k, b - a, packed(np.diff(keys[a:b], prepend=np.int64(0))), packed(numbers[:, a:b]))
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b
    ]
    return _table(ASKED, zip(*rows))


def _table(schema: str, columns: Iterable) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    names, types = zip(*[part.split() for part in schema.split(", ")])
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], names)


def _add_up(asked: pa.Table, width: int) -> pa.Table:
    """Sums over all batches for the keys of one range, given to each batch in the order of its keys.

    A last number is 1 for one of the batches that ask for a key, and 0 for the others.
    """
    sizes = asked["size"].to_pylist()
    keys = np.concatenate([np.cumsum(unpacked(k.as_py(), n)) for k, n in zip(asked["keys"], sizes)])
    numbers = np.hstack([unpacked(v.as_py(), width * n).reshape(width, n) for v, n in zip(asked["numbers"], sizes)])
    _, index, place = np.unique(keys, return_index=True, return_inverse=True)
    sums = np.zeros((width + 1, len(keys)), np.int64)
    for k, added in enumerate(numbers):
        sums[k] = np.bincount(place, added).astype(np.int64)[place]
    sums[-1, index] = 1
    rows = []
    for batch, part, n, own in zip(asked["batch"].to_pylist(), asked["range"].to_pylist(), sizes, np.split(sums, np.cumsum(sizes)[:-1], axis=1)):
        once = own[0][own[-1] == 1]
        often = np.bincount(once[once <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)[1:]
        rows.append((batch, part, n, packed(own), [int(once.sum()), int((once > 0).sum()), *often.tolist()]))
    return pa.Table.from_batches([_table(SUMS, zip(*rows))])


def _sums(answers: pa.Table, kind: str, width: int = 1) -> np.ndarray:
    """The sums that a batch asked for, in the order of its keys."""
    rows = answers.filter(pc.equal(answers["kind"], kind)).sort_by("range")
    return np.hstack([unpacked(v.as_py(), (width + 1) * n).reshape(-1, n) for v, n in zip(rows["sums"], rows["size"].to_pylist())])


@dataclass(frozen=True)
class KatzModel:
    """What every task needs to score a text, besides the sums for its own words and pairs.

    Discounts follow Good and Turing; where their counts of counts are too few to give a value
    between 0 and 1, half a count is taken off.  What a context's discounts free goes to its
    unseen successors, in proportion to the single-word model, so all its probabilities add up to one.
    """

    total: int  # tokens learned from
    distinct: int  # distinct ones among them
    discounts: np.ndarray  # by count, up to DISCOUNTED

    @classmethod
    def of(cls, total: int, distinct: int, often: list[int]) -> KatzModel:
        """``often`` says how many pairs were seen once, twice and so on."""
        discounts = np.ones(DISCOUNTED + 1)
        spare = (DISCOUNTED + 1) * often[DISCOUNTED] / max(1, often[0])
        for r in range(1, DISCOUNTED + 1):
            turing = (r + 1) * often[r] / (r * max(1, often[r - 1]))
            value = (turing - spare) / (1 - spare) if spare != 1 else 0
            discounts[r] = value if 0 < value < 1 else (r - 0.5) / r
        return cls(total, distinct, discounts)

    def single(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words by themselves: half a count more for each, and for a new one."""
        return (counts + 0.5) / (self.total + 0.5 * (self.distinct + 1))

    def contexts(self, counts: np.ndarray, successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Divisor of the counts of pairs that begin with each word, and weight of the single-word model.

        ``successors`` are the sums of ``_successors``.  Without a discounted successor a context
        sets half a count aside.
        """
        r = np.arange(1, DISCOUNTED + 1)
        freed = (r * (1 - self.discounts[1:])) @ successors[:DISCOUNTED]
        aside = np.where(freed > 0, freed, 0.5)
        divisor = counts - freed + aside
        every = 2 * self.total + self.distinct + 1
        return divisor, aside / divisor * every / (every - successors[DISCOUNTED])

    def pairs(self, together: np.ndarray, divisor: np.ndarray, backoff: np.ndarray, single: np.ndarray) -> np.ndarray:
        """Probability of words after others, from the counts of the pairs."""
        kept = together * self.discounts[np.where(together <= DISCOUNTED, together, 0)]
        return np.where(together > 0, kept / divisor, backoff * single)


def _word_counts(batch: Batch, answers: pa.Table) -> np.ndarray:
    counts = np.empty(len(batch.words), np.int64)
    counts[np.argsort(batch.words, kind="stable")] = _sums(answers, "words")[0]
    return counts


def _successors(row: pa.Table, answers: pa.Table, ranges: int) -> pa.Table:
    """Asks for what follows each word of a batch.

    That is the number of distinct successors seen once with it, twice and so on, and twice the
    weight of all its successors in the single-word model.
    """
    batch = Batch(row)
    counts, (together, once) = _word_counts(batch, answers), _sums(answers, "pairs")
    _, first, following, _ = batch.pairs()
    own = (once == 1) & (together > 0)
    first, following, together = first[own], following[own], together[own]
    numbers = [np.bincount(first[together == r], minlength=len(counts)) for r in range(1, DISCOUNTED + 1)]
    numbers.append(np.bincount(first, 2 * counts[following] + 1, len(counts)).astype(np.int64))
    order = np.argsort(batch.words, kind="stable")
    return pa.Table.from_batches([_asked(batch.id, batch.words[order], np.stack(numbers)[:, order], ranges)])


def _score(model: KatzModel, row: pa.Table, answers: pa.Table) -> pa.Table:
    """Scores of one batch's texts, from the sums that it asked for."""
    pa.default_memory_pool().release_unused()  # of the batch before, which the worker would keep
    batch = Batch(row)
    counts, together = _word_counts(batch, answers), _sums(answers, "pairs")[0].copy()
    successors = np.empty((DISCOUNTED + 1, len(counts)), np.int64)
    successors[:, np.argsort(batch.words, kind="stable")] = _sums(answers, "successors", DISCOUNTED + 1)[:-1]
    divisor, backoff = model.contexts(counts, successors)
    single = model.single(counts)
    del successors
    pa.default_memory_pool().release_unused()  # of the unpacked sums
    pairs, first, following, _ = batch.pairs()
    chance = np.log10(model.pairs(together, divisor[first], backoff[first], single[following]))
    del together, first, following
    base, known, base_score, score = np.log10(single), [], [], []
    for docs, own, _, keys in batch.parts():
        starts = np.cumsum(batch.lengths[docs]) - batch.lengths[docs]
        found, at = np.unique(keys, return_inverse=True)
        known.append(np.add.reduceat((counts > 0)[own].astype(np.int64), starts))
        base_score.append(np.add.reduceat(base[own], starts))
        score.append(np.add.reduceat(chance[np.searchsorted(pairs, found)][at], starts))
    return pa.table({
        "doc_id": pa.chunked_array([row.column("docs").combine_chunks().flatten()]),
        "held_out": batch.held_out,
        "n_tokens": batch.lengths.astype(np.int64),
        "n_known": np.concatenate(known),
        "train_tokens": np.full(len(batch.lengths), model.total, np.int64),
        "base_score": np.concatenate(base_score),
        "score": np.concatenate(score),
    })


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark removes the shuffle files of each step as soon as its result is stored."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def score_texts(docs: DataFrame, held_out: Column, lake: Lake) -> DataFrame:
    """Log10 probability of every text by a model of those that aren't held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.  Tokens are
    words, lower-cased A to Z, and an end; a null or empty text is the end alone.  Repeated rows
    are learned from and scored each.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    batches = lake.replace(rows.mapInArrow(read_batches, BATCHES), "model", "batches")
    ranges = RANGES * max(1, batches.count())

    def words(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (pa.Table.from_batches([r.slice(i, 1)]) for r in rows for i in range(len(r))):
            digests, learned = _column(row, "words"), _column(row, "learned")
            order = np.argsort(digests, kind="stable")
            yield _asked(row["batch"][0].as_py(), digests[order], learned[None, order], ranges)

    def pairs(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (pa.Table.from_batches([r.slice(i, 1)]) for r in rows for i in range(len(r))):
            batch = Batch(row)
            keys, _, _, learned = batch.pairs()
            yield _asked(batch.id, keys, learned[None], ranges)

    def add_up(asked: DataFrame, kind: str, width: int = 1) -> DataFrame:
        return lake.replace(asked.groupBy("range").applyInArrow(lambda rows: _add_up(rows, width), SUMS), "model", kind)

    def with_answers(*kinds: str):
        answers = [lake.read("model", k).select("batch", F.lit(k).alias("kind"), "range", "size", "sums") for k in kinds]
        return texts.groupBy("batch").cogroup(reduce(DataFrame.unionAll, answers).groupBy("batch"))

    texts = batches.drop("learned")
    with _shuffles_removed(docs.sparkSession):
        of_words = add_up(batches.select("batch", "words", "learned").mapInArrow(words, ASKED), "words")
        of_pairs = add_up(texts.drop("docs").mapInArrow(pairs, ASKED), "pairs")
        total, distinct = of_words.select(*[F.coalesce(F.sum(F.col("once")[k]), F.lit(0)) for k in range(2)]).first()
        often = of_pairs.select(*[F.coalesce(F.sum(F.col("once")[k + 2]), F.lit(0)) for k in range(DISCOUNTED + 1)]).first()
        successors = with_answers("words", "pairs").applyInArrow(lambda row, answers: _successors(row, answers, ranges), ASKED)
        add_up(successors, "successors", DISCOUNTED + 1)
    model = KatzModel.of(total, distinct, list(often))
    return with_answers("words", "pairs", "successors").applyInArrow(
        lambda row, answers: _score(model, row, answers),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is.  A fifth of them, by checksum of the id, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(read_input(spark, folder, "documents"), held_out, Lake.fresh(spark, "language-model"))
