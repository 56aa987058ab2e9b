"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  New rows are first reduced to one
row per digest, then sort-merge anti-joined with the index, and what remains is appended
to it.  The index side of that join is read as stored, without a shuffle.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.lake import Lake, path_exists
from perilscope.llm.hot_keys import look_up
from perilscope.sources.inputs import read_input

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
#: Digests of a bucket, about 256 MB; a small index has a few buckets all the same.
BUCKET_ROWS = 2_500_000
MIN_BUCKETS = 8
#: Parts that a corpus is added to the index in.
LOADS = 3


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text with each run of white space read as one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256)


class DigestIndex:
    """Digests of every text accepted so far, with the id of the document that was kept.

    ``table`` names the index in the session catalog and ``path`` its files; an index that
    an earlier session wrote is opened by giving both again.  ``buckets`` is fixed when the
    index is first written: take about one per 256 MB that it is to hold.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int = 16):
        self.spark, self.table, self.path, self.buckets = spark, table, path, buckets

    def read(self) -> DataFrame | None:
        """The index as stored; None before anything was added.  Files of an earlier session are entered in the catalog."""
        if not self.spark.catalog.tableExists(self.table):
            if not path_exists(self.spark, self.path):
                return None
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.spark.read.parquet(self.path).schema)
            self.spark.sql(
                f"CREATE TABLE {self.table} ({columns}) USING parquet LOCATION '{self.path}' "
                f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
            )
        return self.spark.table(self.table)

    def add(self, rows: DataFrame, staging: Lake, name: str = "accepted") -> DataFrame:
        """First row of every digest that the index lacks; their digests join the index.

        ``rows`` has ``doc_id`` and ``digest``.  Of equal digests the smallest ``doc_id``
        stays, a missing id last; of repeated rows one stays.  The result has the columns
        of ``rows`` and ``group_size``, the number of rows it stands for.  It is stored
        under ``staging`` before the index grows, so reading it again gives the same rows.
        """
        order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"))
        first = (
            rows.select("digest", order.alias("rank"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
            .groupBy("digest")
            .agg(F.min_by("row", "rank").alias("row"), F.count(F.lit(1)).alias("group_size"))
        )
        known = self.read()
        if known is not None:
            first = first.join(known.select("digest").hint("merge"), "digest", "left_anti")
        accepted = staging.replace(first.select("row", "group_size"), "dedup", name)
        (
            accepted.select("row.digest", F.col("row.doc_id").alias("keep_id"))
            .repartition(self.buckets, "digest")
            .write.mode("append").format("parquet").option("path", self.path)
            .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table)
        )
        return accepted


def new_index(spark: SparkSession, lake: Lake, rows: int) -> DigestIndex:
    """An empty index among the files of ``lake``, with buckets for about ``rows`` digests."""
    name = f"digest_index_{uuid.uuid4().hex[:12]}"
    return DigestIndex(spark, name, lake.path("dedup", "index"), max(MIN_BUCKETS, rows // BUCKET_ROWS))


def in_loads(rows: DataFrame, loads: int) -> list[DataFrame]:
    """``rows`` in up to ``loads`` parts of about equal size and rising ``doc_id``; rows without an id come last."""
    shares = [k / loads for k in range(1, loads)]
    cuts = sorted({int(cut) for cut in rows.approxQuantile("doc_id", shares, 0.01)}) if shares else []
    load = sum([(F.col("doc_id") > cut).cast("int") for cut in cuts], F.lit(0))
    return [rows.where(F.coalesce(load, F.lit(len(cuts))) == k) for k in range(len(cuts) + 1)]


def drop_copies(docs: DataFrame, index: DigestIndex, staging: Lake, loads: int = 1) -> DataFrame:
    """The documents whose text the index did not hold, one for each text, all columns kept.

    A large corpus is added in several ``loads`` by rising id, so a failed load is repeated
    alone, and the smallest id of equal texts stays whatever load its copies are in.
    """
    fields = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    rows = docs.select("doc_id", text_digest(F.col("text")).alias("digest"), fields)
    added = [index.add(part, staging, f"accepted_{k}") for k, part in enumerate(in_loads(rows, loads))]
    return reduce(DataFrame.unionAll, added).select("row.document.*")


def copies_of(docs: DataFrame, index: DigestIndex, staging: Lake, loads: int = 1) -> DataFrame:
    """For each document the one that stays in its place.

    Columns: ``doc_id, keep_id, group_size, kept, text_sha256``.  Null text equals empty
    text.  A text that the index held before keeps the document that it was accepted with;
    else the smallest id of equal texts stays.  ``group_size`` counts the rows of ``docs``.
    Only ids and digests are shuffled, and the rows of a text with very many copies stay
    where they are.
    """
    digests = staging.replace(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "dedup", "digests")
    for k, part in enumerate(in_loads(digests, loads)):
        index.add(part, staging, f"accepted_{k}")
    sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    groups = sizes.join(index.read().hint("merge"), "digest").withColumn("rows", F.col("group_size"))
    groups = staging.replace(groups, "dedup", "groups")
    return look_up(digests, groups, ["digest"], "rows").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text of ``documents``, and how many share the text."""
    lake = Lake.fresh(spark, "exact-dedup")
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    return copies_of(docs, new_index(spark, lake, docs.count()), lake, LOADS)
