"""How the vocabulary of each source departs from the others of its language.

Terms are counted inside tasks on packed numbers instead of strings: a term of up to 8 bytes
is one unsigned 64-bit word, one of up to 16 bytes two, and both are sorted by radix and
counted by runs.  Longer terms have a bucket of their own, sorted as bytes.  Spark then adds
up the packed counts of all tasks, and turns only terms that are kept back into text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perilscope.lake import Lake
from perilscope.operators.broadcast import broadcast_if_small
from perilscope.sources.inputs import read_input

#: A term is packed into ``high`` and ``low``, or stands in ``longer`` where it has more than 16 bytes.
COUNTS = "lang string, source string, high long, low long, longer binary, uses long, docs long"
#: Text counted at once, in bytes.  A longer document is counted alone, as a whole.
PART_BYTES = 8 << 20


def _is_letter() -> np.ndarray:
    """Which bytes stand in terms: A-Z, a-z and every byte of a character beyond ASCII."""
    table = np.zeros(256, bool)
    table[0x41:0x5B] = table[0x61:0x7B] = table[0x80:] = True
    return table


def _lower() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 0x20
    return table


LETTER, LOWER = _is_letter(), _lower()


def radix_order(*words: np.ndarray) -> np.ndarray:
    """Order that sorts by ``words``, the most significant first; equal ones keep their order.

    Goes over digits of 16 bits from the last to the first, and passes over digits that are
    the same in every row.
    """
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 8 * word.dtype.itemsize, 16):
            digits = (word >> word.dtype.type(shift)).astype(np.uint16)
            if len(digits) and (digits != digits[0]).any():
                order = order[np.argsort(digits[order], kind="stable")]
    return order


def _runs(order: np.ndarray, doc: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of equal ``keys`` in ``order``: a row of it, its length, and its distinct documents.

    Rows of one run must have their documents in order.
    """
    new = np.ones(len(order), bool)
    if len(order) > 1:
        new[1:] = np.logical_or.reduce([k[order[1:]] != k[order[:-1]] for k in keys])
    starts = np.flatnonzero(new)
    other_doc = new.copy()
    other_doc[1:] |= doc[order[1:]] != doc[order[:-1]]
    if not len(starts):
        return order, starts, starts
    return order[starts], np.diff(np.append(starts, len(order))), np.add.reduceat(other_doc.astype(np.int64), starts)


def _count(texts: list[bytes], groups: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Counts of ``texts`` by group and term: ``group, high, low, longer, uses, docs`` of each length bucket."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    # A space after each text keeps terms apart; 16 bytes after the last let every term be read as two words.
    data = LOWER[np.frombuffer(b" ".join(texts) + b" " * 17, np.uint8)]
    edges = np.flatnonzero(np.diff(LETTER[data], prepend=False))
    start, length = edges[::2], edges[1::2] - edges[::2]
    doc = np.searchsorted(ends, start, side="right")
    group = groups[doc]
    at = np.ndarray(len(data) - 7, ">u8", data.tobytes(), strides=(1,))

    def word(rows: np.ndarray, skip: int) -> np.ndarray:
        bits = (8 * np.clip(8 - (length[rows] - skip), 0, 7)).astype(np.uint64)
        return at[start[rows] + skip].astype(np.uint64) >> bits << bits

    for few, many in ((1, 8), (9, 16)):
        rows = np.flatnonzero((length >= few) & (length <= many))
        words = [word(rows, 0), word(rows, 8) if few > 8 else np.zeros(len(rows), np.uint64)]
        first, uses, docs = _runs(radix_order(group[rows], *words), doc[rows], group[rows], *words)
        yield group[rows][first], words[0][first], words[1][first], [None] * len(first), uses, docs
    rows = np.flatnonzero(length > 16)
    raw = data.tobytes()
    terms = np.array([raw[s:s + n] for s, n in zip(start[rows].tolist(), length[rows].tolist())], object)
    order = np.array(sorted(range(len(rows)), key=lambda i: (group[rows[i]], terms[i])), np.int64)
    first, uses, docs = _runs(order, doc[rows], group[rows], terms)
    none = np.zeros(len(first), np.uint64)
    yield group[rows][first], none, none, terms[first].tolist(), uses, docs


def term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed counts, as in ``COUNTS``, of Arrow batches of ``lang, source, text``."""
    columns = [part.split()[0] for part in COUNTS.split(", ")]
    for batch in batches:
        texts = batch.column(2).cast(pa.binary()).to_pylist()
        part_no = np.cumsum([len(t) for t in texts]) // PART_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part_no)) + 1).tolist(), len(texts)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            names: dict[tuple[str, str], int] = {}
            pairs = zip(*(batch.column(c).slice(a, b - a).to_pylist() for c in (0, 1)))
            groups = np.array([names.setdefault(pair, len(names)) for pair in pairs], np.uint32)
            langs, sources = (pa.array([name[c] for name in names], pa.string()) for c in (0, 1))
            for group, high, low, longer, uses, docs in _count(texts[a:b], groups):
                packed = [pa.array(high.view(np.int64)), pa.array(low.view(np.int64)), pa.array(longer, pa.binary())]
                named = [names.take(pa.array(group)) for names in (langs, sources)]
                yield pa.RecordBatch.from_arrays([*named, *packed, pa.array(uses), pa.array(docs)], columns)


def _text() -> Column:
    """The text of a packed term: the bytes of its words without the zeros that fill them up."""
    words = F.concat(*[F.lpad(F.hex(word), 16, "0") for word in ("high", "low")])
    return F.decode(F.coalesce("longer", F.unhex(F.regexp_replace(words, "(00)+$", ""))), "UTF-8")


def _share(uses: Column, total: Column, kept: Column) -> Column:
    """Smoothed share of a term in a billion, plus one, in whole numbers."""
    scaled = F.lit(1_000_000_000).cast("decimal(10,0)") * (uses + 5).cast("decimal(20,0)")
    return F.call_function("div", scaled, (total + 5 * kept).cast("decimal(20,0)")) + 1


def distances(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed ``abs(p - q)`` of all pairs of sources, over Arrow batches of ``lang, shares``.

    ``shares`` has one number for each source of the language.  A task gives one row for each
    language and source, and holds as many numbers as the result has for its languages.
    """
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for lang in set(langs.tolist()):
            shares = np.array(batch.column(1).filter(pa.array(langs == lang)).to_pylist(), np.int64)
            found = np.stack([np.abs(shares - shares[:, [i]]).sum(0) for i in range(shares.shape[1])])
            sums[lang] = sums.get(lang, 0) + found
    for lang, square in sums.items():
        columns = [pa.array([lang] * len(square)), pa.array(range(len(square)), pa.int32()), pa.array(square.tolist())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "i", "sums"])


def source_divergence(docs: DataFrame, lake: Lake, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Distance of each source to the others of its language, and the terms it overuses.

    ``docs`` has ``text, lang, source``; nulls count as ''.  A term is a run of letters, with
    A-Z in lower case and characters beyond ASCII as they are.  A language keeps the terms that
    at least ``min_docs`` of its rows hold; repeated rows count each.  Returns ``lang, source,
    part, item, value, rank``.  Part ``pair`` has a row for each other source, with the summed
    difference between the shares of all kept terms; part ``term`` the ``top_terms`` terms whose
    share exceeds that in the whole language most.  A source without terms has pairs, too; an
    empty table gives no rows.
    """
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = rows.mapInArrow(term_counts, COUNTS).groupBy("lang", "source", "high", "low", "longer")
    in_source = found.agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    terms = in_source.groupBy("lang", "high", "low", "longer").agg(
        F.sum("uses").alias("in_lang"), F.sum("docs").alias("docs"),
        F.collect_list(F.struct("source", "uses")).alias("by_source"),
    )
    kept = lake.replace(terms.where(F.col("docs") >= min_docs).drop("docs"), "terms", "kept")

    totals = kept.select("lang", F.explode("by_source").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.uses").alias("total"))
    groups = lake.replace(
        rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna({"total": 0}), "terms", "groups"
    )
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_kept"))
    langs = groups.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"), F.sum("total").alias("lang_total")
    )
    langs = broadcast_if_small(langs.join(sizes, "lang", "left").fillna({"n_kept": 0}), rows_of=groups)

    compared = kept.join(langs, "lang")
    uses = F.map_from_entries("by_source")
    shares = F.transform(
        "sources", lambda s: _share(F.coalesce(F.try_element_at(uses, s["source"]), F.lit(0)), s["total"], F.col("n_kept"))
    )
    # A row of equal shares adds nothing, and gives pairs to languages that keep no term.
    level = langs.select("lang", F.transform("sources", lambda s: F.lit(0).cast("long")).alias("shares"))
    sums = compared.select("lang", shares.alias("shares")).unionAll(level).mapInArrow(
        distances, "lang string, i int, sums array<long>"
    )
    sums = sums.select("lang", "i", F.posexplode("sums").alias("j", "part")).where("i <> j")
    pairs = sums.groupBy("lang", "i", "j").agg(F.sum("part").alias("value")).join(langs, "lang").select(
        "lang", F.expr("sources[i].source").alias("source"), F.lit("pair").alias("part"),
        F.expr("sources[j].source").alias("item"), "value",
    )

    over = compared.select("*", F.explode("by_source").alias("s")).select(
        "lang", "s.source", F.lit("term").alias("part"), _text().alias("item"),
        (_share(F.col("s.uses"), F.try_element_at(F.map_from_entries("sources"), F.col("s.source")), F.col("n_kept"))
         - _share(F.col("in_lang"), F.col("lang_total"), F.col("n_kept"))).alias("value"),
    ).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionAll(over.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def divergence_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of ``documents`` differ in their words, within each language."""
    return source_divergence(read_input(spark, folder, "documents"), Lake.fresh(spark, "source-terms"))
