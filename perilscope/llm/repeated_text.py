"""Removal of every byte that a long repeated string covers, exact to the byte.

Documents are cut at anchors, places chosen by nothing but the bytes around them, so equal
strings have equal anchors.  Every possible start of a repeated string belongs to the first anchor
after it.  Digests of the text at the anchors then tell for most starts whether their strings
occur elsewhere.  What they leave open are the edges of repeated passages: there the texts around
one anchor are alike in part.  Those pieces are sorted together in suffix arrays, in which equal
strings are neighbours.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.lake import Lake
from perilscope.llm.hot_keys import look_up
from perilscope.llm.suffix_sort import sorted_suffixes
from perilscope.sources.inputs import read_input

#: Length of the strings that may not occur twice, in bytes.
LENGTH = 400
#: An anchor has the smallest hash of 8 bytes among this many places before and after it.
REACH = 32
#: Length of the text that stands for an anchor; it holds all bytes that make it one.
CORE = 200
#: Symbols sorted in one suffix array, and pieces of one core that are sorted together.
SYMBOLS, TOGETHER = 1 << 18, 1 << 10

ANCHORS = "doc_id long, first int, last int, at int, core long, around long, times int"
PIECES = "core long, part int, parts int, doc_id long, first int, starts int, before binary, after binary"
FOUND = "doc_id long, start int, end int, window binary"


def anchors(text: bytes) -> np.ndarray:
    """Where the cores of all anchors of ``text`` start, in order."""
    if len(text) < CORE:
        return np.zeros(0, np.int64)
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    marks = ((words * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)
    least, width = marks, 1
    while width < REACH:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    inner = marks[REACH:-REACH]
    found = (inner < least[:len(inner)]) & (inner <= least[REACH + 1:])
    starts = np.flatnonzero(found)
    return starts[starts <= len(text) - CORE]


def _signed(digest: int) -> int:
    return digest - (1 << 63)


def _string_starts(text: bytes) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Ranges of string starts with one anchor: ``first, last, at, core, around, times``.

    ``core`` is the digest of the text at the anchor, ``around`` of all strings that start in the
    range together.  Starts whose strings hold no anchor's core, as in text that repeats itself at
    short distance, have the digest of their string as both.
    """
    final, start = len(text) - LENGTH, 0
    alone: list[int] = []
    for at in [*anchors(text).tolist(), final + LENGTH]:
        first, last = max(start, at + CORE - LENGTH), min(at, final)
        alone += range(start, min(first, final + 1))
        if first <= last:
            core, around = text[at:at + CORE], text[first:last + LENGTH]
            yield first, last, at, *(_signed(xxhash.xxh3_64_intdigest(part)) for part in (core, around)), 1
        start = last + 1
        if start > final:
            break
    yield from _without_anchor(text, alone)


def _without_anchor(text: bytes, starts: list[int]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Each distinct string that begins at ``starts`` once, and ranges of starts whose strings the text repeats."""
    digests = [_signed(xxhash.xxh3_64_intdigest(text[at:at + LENGTH])) for at in starts]
    times = Counter(digests)
    for digest, at in dict(zip(reversed(digests), reversed(starts))).items():
        yield at, at, at, digest, digest, times[digest]
    for first, last in _runs(at for at, digest in zip(starts, digests) if times[digest] > 1):
        digest = _signed(xxhash.xxh3_64_intdigest(text[first:last + LENGTH], 1))
        yield first, last, first, digest, digest, 2


def _runs(places: Iterable[int]) -> list[list[int]]:
    """First and last of each run of consecutive numbers in ascending ``places``."""
    runs: list[list[int]] = []
    for at in places:
        if runs and at == runs[-1][1] + 1:
            runs[-1][1] = at
        else:
            runs.append([at, at])
    return runs


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 50_000) -> Iterator[pa.RecordBatch]:
    columns = [[] for _ in schema]
    for row in rows:
        for column, value in zip(columns, row):
            column.append(value)
        if len(columns[0]) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
            columns = [[] for _ in schema]
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def anchored_starts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All string starts of Arrow batches of ``doc_id, text``, as in ``ANCHORS``."""
    texts = ((doc, text.as_py()) for batch in batches for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)))
    rows = ((doc, *row) for doc, text in texts if len(text) >= LENGTH for row in _string_starts(text))
    return _batches(rows, _schema(ANCHORS))


def open_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes before and after the cores of Arrow batches of ``doc_id, text, edges``, as in ``PIECES``."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for doc, text, edges in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                whole = text.as_py()
                for e in edges.as_py():
                    before, after = whole[e["first"]:e["at"]], whole[e["at"] + CORE:e["last"] + LENGTH]
                    yield e["core"], e["part"], e["parts"], doc, e["first"], e["last"] - e["first"] + 1, before, after

    return _batches(rows(), _schema(PIECES), 10_000)


def _equal_strings(pieces: list[tuple]) -> Iterator[tuple]:
    """What strings of ``pieces`` occur twice among them, as in ``FOUND``.

    A core is one symbol of its own, so a string is its bytes before the core, that symbol, and its
    bytes after it: always ``LENGTH - CORE + 1`` symbols.  Where the pieces of a core are spread
    over several tasks, one of each distinct string also gives its digest, to be compared with theirs.
    """
    if not pieces:
        return
    size = LENGTH - CORE + 1
    core, _, parts, doc, first, starts, before, after = zip(*pieces)
    text = np.frombuffer(b"".join(b + b"\0" + a for b, a in zip(before, after)), np.uint8).astype(np.int64)
    lengths = np.array([len(b) + 1 + len(a) for b, a in zip(before, after)])
    begin = np.cumsum(lengths) - lengths
    text[begin + [len(b) for b in before]] = 256 + np.unique(core, return_inverse=True)[1]

    order, same = sorted_suffixes(text, size)
    strings = np.cumsum(~same)
    owner = np.repeat(np.arange(len(pieces)), lengths)[order]
    within = order - begin[owner]
    owned = within < np.array(starts)[owner]
    order, strings, owner, within = order[owned], strings[owned], owner[owned], within[owned]
    new = np.append(True, strings[1:] != strings[:-1])
    once = new & np.append(new[1:], True)
    docs, places = np.array(doc)[owner], np.array(first)[owner] + within
    for n in np.flatnonzero(new & (np.array(parts)[owner] > 1)).tolist():
        own = np.minimum(text[order[n]:order[n] + size], 256).astype(np.uint16).tobytes()
        window = xxhash.xxh3_128_digest(own + core[owner[n]].to_bytes(8, "little", signed=True))
        yield int(docs[n]), int(places[n]), int(places[n]) + LENGTH, window

    docs, places = docs[~once], places[~once]
    by_place = np.lexsort((places, docs))
    docs, places = docs[by_place], places[by_place]
    apart = np.flatnonzero((docs[1:] != docs[:-1]) | (places[1:] > places[:-1] + 1)) + 1
    runs = (np.append(0, apart), np.append(apart, len(docs)) - 1) if len(docs) else ([], [])
    for run_first, run_last in zip(*runs):
        yield int(docs[run_first]), int(places[run_first]), int(places[run_last]) + LENGTH, None


def equal_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings among pieces that come sorted by core and part, as in ``FOUND``."""
    def rows() -> Iterator[tuple]:
        waiting, symbols, group = [], 0, None
        for batch in batches:
            for piece in zip(*(column.to_pylist() for column in batch.columns)):
                if piece[:2] != group and symbols > SYMBOLS:
                    yield from _equal_strings(waiting)
                    waiting, symbols = [], 0
                group = piece[:2]
                waiting.append(piece)
                symbols += len(piece[6]) + len(piece[7]) + 1
        yield from _equal_strings(waiting)

    return _batches(rows(), _schema(FOUND))


def repeated_strings(docs: DataFrame, lake: Lake) -> DataFrame:
    """``doc_id, start, end`` of byte ranges that together cover every repeated string of ``LENGTH`` bytes.

    ``docs`` has ``doc_id`` and binary ``text``.  Ranges may overlap.
    """
    starts = lake.replace(docs.where("doc_id is not null").mapInArrow(anchored_starts, ANCHORS), "repeats", "starts")
    often = starts.groupBy("core").agg(F.sum("times").alias("times")).where("times > 1")
    shared = lake.replace(look_up(starts, often.withColumnRenamed("times", "rows"), ["core"], "rows"), "repeats", "shared")

    one = F.min(F.struct("doc_id", "first", "last", "at")).alias("one")
    kinds = lake.replace(shared.groupBy("core", "around").agg(F.sum("times").alias("times"), one), "repeats", "kinds")
    alike = kinds.where("times > 1").selectExpr("core", "around", "times rows")
    whole = look_up(shared, alike, ["core", "around"], "rows").selectExpr("doc_id", "first start", f"last + {LENGTH} end")

    # One of each kind is enough to compare with the other kinds of its core.
    several = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    several = several.selectExpr("core", "times", f"cast(ceil(times / {TOGETHER}) as int) parts")
    edges = look_up(kinds.select("core", "one.*"), several, ["core"], "times")
    edges = edges.withColumn("part", F.expr("cast(pmod(xxhash64(doc_id, first), parts) as int)"))
    by_doc = edges.groupBy("doc_id").agg(F.collect_list(F.struct("core", "part", "parts", "first", "last", "at")).alias("edges"))
    pieces = docs.join(by_doc, "doc_id").select("doc_id", "text", "edges").mapInArrow(open_pieces, PIECES)
    sorted_pieces = pieces.repartition("core", "part").sortWithinPartitions("core", "part")
    found = lake.replace(sorted_pieces.mapInArrow(equal_strings, FOUND), "repeats", "found")
    apart = found.where("window is not null")
    twice = apart.groupBy("window").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    across = look_up(apart, twice, ["window"], "times")
    return whole.unionAll(found.where("window is null").drop("window")).unionAll(across.drop("window"))


def merged(ranges: list[dict]) -> list[list[int]]:
    """Overlapping and touching ranges as one, in order."""
    runs: list[list[int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in ranges):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return runs


def without_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of Arrow batches of ``doc_id, text, ranges``, as in ``KEPT``."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for doc, text, ranges in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                whole, runs = text.as_py(), merged(ranges.as_py() or [])
                ends = [0, *(end for _, end in runs)]
                kept = b"".join(whole[a:b] for a, b in zip(ends, [*(start for start, _ in runs), len(whole)]))
                yield doc, len(whole), len(whole) - len(kept), len(runs), kept

    return _batches(rows(), _schema(KEPT), 500)


KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def remove_repeated_strings(docs: DataFrame, lake: Lake) -> DataFrame:
    """``docs`` without the bytes that any repeated string of ``LENGTH`` bytes covers.

    ``docs`` has ``doc_id`` and ``text``; null text counts as empty.  A string is repeated if it
    starts at any other place, be it in the same document, and never runs over the end of one;
    overlaps count.  All strings are judged on the input.  Returns ``doc_id, n_bytes, n_removed,
    n_spans`` (runs of removed bytes) and ``kept``, the remaining bytes, which may end within a
    character.  Rows without an id stay whole.  Rows that share an id are cut at the same places,
    so exact repeats of a row lose all text that is long enough.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    ranges = repeated_strings(texts, lake).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return texts.join(ranges, "doc_id", "left").select("doc_id", "text", "ranges").mapInArrow(without_ranges, KEPT)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of ``documents`` without strings that occur elsewhere, by size and hash."""
    kept = remove_repeated_strings(read_input(spark, folder, "documents"), Lake.fresh(spark, "repeated-text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
