"""Removal of lines and passages that earlier documents already hold.

Texts are cut into lines, and these into sentences, so a passage is found wherever it stands
in a line.  Both are compared by a digest of their normalised words over all documents; the
first occurrence, by document id and place, stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perilscope.lake import Lake
from perilscope.sources.inputs import read_input

SENTENCE = re.compile(r"[^\n.!?]*[^\n.!?\s][^\n.!?]*[.!?]*")
#: A line takes the places ``n`` to ``last``, one for each of its sentences.
UNITS = "digest long, doc_id long, whole boolean, n int, last int, start int, end int, words int"


def _units(text: str) -> Iterator[tuple[int, bool, int, int, int, int, int]]:
    """Every line with words, and every sentence in it, as in ``UNITS`` but for the id."""
    n = start = 0
    for line in text.split("\n"):
        end = start + len(line)
        if words := line.lower().split():
            sentences = [(m.start(), m.end(), m[0].lower().split()) for m in SENTENCE.finditer(text, start, end)]
            last = n + max(1, len(sentences)) - 1
            yield _digest(words, 1), True, n, last, start, end, len(words)
            for k, (a, b, own) in enumerate(sentences, n):
                yield _digest(own, 0), False, k, k, a, b, len(own)
            n = last + 1
        start = end + 1


def _digest(words: list[str], seed: int) -> int:
    return xxhash.xxh64_intdigest(" ".join(words).encode(), seed) - (1 << 63)


def text_units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and character offsets of every line and sentence of Arrow batches of ``doc_id, text``."""
    names = [part.split()[0] for part in UNITS.split(", ")]
    kinds = (pa.int64(), pa.int64(), pa.bool_(), *[pa.int32()] * 5)
    for batch in batches:
        for k in range(0, len(batch), 500):
            part = batch.slice(k, 500)
            columns = tuple([] for _ in names)
            for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                for digest, *rest in _units(text or ""):
                    for column, value in zip(columns, (digest, doc, *rest)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)


def repeated_passages(docs: DataFrame, lake: Lake, min_words: int = 10) -> DataFrame:
    """Passages to remove: ``doc_id, start, end, n_words, first_doc_id``.

    ``start`` and ``end`` are character offsets in the original text.  A line that stood
    before as a whole is always repeated, however short.  Neighbouring repeated lines and
    sentences form one passage; in one of fewer than ``min_words`` words the sentences of
    otherwise new lines are left, since short ones recur by chance.  ``first_doc_id`` is the
    smallest id that holds a line or sentence of the passage first.  A repeat within a document counts too.  Rows without an id are passed over,
    and rows that share an id are one document.
    """
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text").where("doc_id is not null")
    units = lake.replace(rows.mapInArrow(text_units, UNITS), "passages", "units")
    firsts = units.groupBy("digest").agg(F.min(F.struct("doc_id", "n")).alias("first"), F.count(F.lit(1)).alias("times"))
    firsts = lake.replace(firsts.where("times > 1").select("digest", "first"), "passages", "firsts")
    later = units.join(firsts, "digest").where("doc_id <> first.doc_id or n <> first.n")
    in_order = Window.partitionBy("doc_id").orderBy("n", F.desc("whole"))
    before, so_far = (in_order.rowsBetween(Window.unboundedPreceding, k) for k in (-1, 0))
    in_line = F.coalesce(F.max(F.when(F.col("whole"), F.col("last"))).over(before) >= F.col("n"), F.lit(False))
    apart = F.coalesce(F.col("n") > F.max("last").over(before) + 1, F.lit(True))
    return (
        later.withColumn("in_line", in_line)
        .where("whole or not in_line")
        .withColumn("apart", apart)
        .withColumn("run", F.sum(F.col("apart").cast("int")).over(so_far))
        .withColumn("sentences", F.sum((~F.col("whole")).cast("int")).over(so_far))
        .withColumn("in_run", F.sum("words").over(Window.partitionBy("doc_id", "run")))
        .where(F.col("whole") | (F.col("in_run") >= min_words))
        .groupBy("doc_id", "run", F.when(F.col("in_run") < min_words, F.col("sentences")).alias("part"))
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("words").alias("n_words"),
            F.min("first.doc_id").alias("first_doc_id"),
        )
        .drop("run", "part")
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the passages cut out of ``text``; other columns and rows stay as they are."""
    cuts = passages.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("__cuts"))
    kept = F.expr(
        "array_join(transform(sequence(0, size(__cuts)), i -> substring(text,"
        " if(i = 0, 0, __cuts[greatest(i - 1, 0)].end) + 1,"
        " if(i = size(__cuts), length(text), __cuts[least(i, size(__cuts) - 1)].start)"
        " - if(i = 0, 0, __cuts[greatest(i - 1, 0)].end))), '')"
    )
    joined = docs.join(cuts, "doc_id", "left")
    return joined.withColumn("text", F.when(F.col("__cuts").isNull(), F.col("text")).otherwise(kept)).select(*[F.col(f"`{c}`") for c in docs.columns])


def passages_seen_before(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of ``documents`` that an earlier document or line already holds."""
    return repeated_passages(read_input(spark, folder, "documents"), Lake.fresh(spark, "passages"))
