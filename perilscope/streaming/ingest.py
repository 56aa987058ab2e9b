"""Feed ingestion with Structured Streaming: landed files -> bronze -> silver.

Bronze reads only new payload files (one JSON document each) and appends one row per
file: the whole document as a variant, its lineage (``_ingest_file``,
``_ingest_timestamp``) and the ``year``/``month``/``day`` of its folder.  A second
stream adds the documents' fields to the feed's saved schema, by which bronze is read.
Silver reads new bronze rows as a third stream, explodes the features, flattens them and
drops rows failing the quality gate, counting the failures per expectation as observed
metrics.  Each stream has its own checkpoint, so a stopped job resumes where it left off
and never reads a file twice.  Runs use ``trigger(availableNow=True)``: process what has
arrived, then stop.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from perilscope.lake import Lake, make_dirs
from perilscope.operators.expectations import expect_all_or_drop, failed_expectations, observe_failures
from perilscope.plans.feeds import (
    ALERT_COLUMNS,
    ALERT_EXPECTATIONS,
    ALERT_POLLS,
    QUAKE_COLUMNS,
    QUAKE_EXPECTATIONS,
    QUAKE_POLLS,
    explode_features,
    flatten_alerts,
    flatten_quakes,
)
from perilscope.sources.inputs import read_input
from perilscope.sources.payloads import ALERTS, QUAKES, feed_root, land_payloads, payload_schema
from perilscope.streaming.schema_evolution import leaf_fields, read_documents, saved_schema, start_schema

FOLDER_COLUMNS = "year int, month int, day int"
BRONZE_COLUMNS = f"document variant, {FOLDER_COLUMNS}, _ingest_file string, _ingest_timestamp timestamp"
# Files are found by their names however old they are: one copied in late keeps its old date.
MAX_FILE_AGE = "36500d"
# Tasks for each core that list the files of a batch.
LISTING_TASKS = 2


@dataclass(frozen=True)
class Feed:
    kind: str
    flatten: Callable[[DataFrame, list[str]], DataFrame]
    expectations: dict[str, str]
    columns: list[str]

    @property
    def bronze(self) -> str:
        return f"{self.kind}_bronze"

    @property
    def silver(self) -> str:
        return f"{self.kind}_silver"

    @property
    def quarantine(self) -> str:
        return f"{self.kind}_quarantine"


FEEDS = {
    QUAKES: Feed(QUAKES, flatten_quakes, QUAKE_EXPECTATIONS, QUAKE_COLUMNS),
    ALERTS: Feed(ALERTS, flatten_alerts, ALERT_EXPECTATIONS, ALERT_COLUMNS),
}


def _checkpoint(lake: Lake, name: str) -> str:
    return f"{lake.root}/_checkpoints/{name}"


def _trigger(interval: str | None) -> dict:
    return {"processingTime": interval} if interval else {"availableNow": True}


@contextmanager
def _listed_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Streams that run inside list their new files in a few tasks for each core.

    Spark's default is a task for each file, and what a task reports to the driver is many times
    the entry of its one file.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), LISTING_TASKS * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _bronze_stream(spark: SparkSession, lake: Lake, feed: Feed) -> DataFrame:
    return spark.readStream.schema(BRONZE_COLUMNS).parquet(lake.path("bronze", feed.bronze))


def start_bronze(spark: SparkSession, lake: Lake, landing_root: str, feed: Feed,
                 max_files_per_trigger: int | None = None, archive_dir: str | None = None,
                 interval: str | None = None) -> StreamingQuery:
    """Start the landed-files -> bronze stream of one feed.

    A file that holds no JSON document gives a row with a NULL one.  With
    ``archive_dir`` files are moved there once a batch has committed them, so the
    source lists only the files still to read however long the feed has run.  With
    ``interval`` (such as ``"15 minutes"``) the stream keeps running and picks up new
    files at that pace; without it, it reads what has landed and stops.
    """
    feed_dir = feed_root(landing_root, feed.kind)
    make_dirs(spark, feed_dir)  # a new deployment may start before its first payload lands
    reader = spark.readStream.schema(f"value string, {FOLDER_COLUMNS}").option("wholetext", True)
    reader = reader.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    stream = reader.format("text").load(feed_dir).select(
        F.try_parse_json("value").alias("document"), "year", "month", "day",
        F.col("_metadata.file_path").alias("_ingest_file"), F.current_timestamp().alias("_ingest_timestamp"),
    )
    lake.create_namespace("bronze")
    writer = stream.writeStream.format("parquet").option("checkpointLocation", _checkpoint(lake, feed.bronze))
    return writer.trigger(**_trigger(interval)).start(lake.path("bronze", feed.bronze))


def start_feed_schema(spark: SparkSession, lake: Lake, feed: Feed, interval: str | None = None,
                      seed: T.StructType | None = None) -> StreamingQuery:
    """Start the stream that grows one feed's saved schema by what bronze stores (see ``start_bronze`` for ``interval``)."""
    checkpoint = _checkpoint(lake, f"{feed.kind}_schema")
    stored = _bronze_stream(spark, lake, feed)
    return start_schema(stored, lake, feed.kind, checkpoint, seed or payload_schema(feed.kind), _trigger(interval))


def bronze_table(bronze: DataFrame, payload: T.StructType) -> DataFrame:
    """Bronze rows with the fields of ``payload`` as columns in place of the stored document."""
    typed = bronze.withColumn("document", read_documents("document", payload))
    fields = [F.col("document").getField(name).alias(name) for name in payload.fieldNames()]
    return typed.select(*fields, *[c for c in bronze.columns if c != "document"])


def silver_frame(bronze: DataFrame, feed: Feed, metric_name: str | None = None) -> DataFrame:
    """Gated silver rows of bronze rows (batch or stream), with ``_ingest_timestamp``."""
    exploded = explode_features(bronze_table(bronze, payload_schema(feed.kind)), ["_ingest_timestamp"])
    flat = feed.flatten(exploded, ["_ingest_timestamp"])
    if metric_name:
        flat = observe_failures(flat, metric_name, feed.expectations)
    return expect_all_or_drop(flat, feed.expectations).select(*feed.columns, "_ingest_timestamp")


def quarantine_frame(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Sightings that the silver gate drops, with all their columns, their place and the failed expectations."""
    origin = ["_ingest_file", "_ingest_timestamp"]
    features = explode_features(bronze_table(bronze, payload_schema(feed.kind)), origin)
    flat = feed.flatten(features, [*origin, "pos"])
    return flat.withColumn("failed_checks", failed_expectations(feed.expectations)).where(F.size("failed_checks") > 0)


def start_quarantine(spark: SparkSession, lake: Lake, feed: Feed, interval: str | None = None) -> StreamingQuery:
    """Start the stream that keeps what the silver gate of one feed drops (see ``start_bronze`` for ``interval``)."""
    bronze = _bronze_stream(spark, lake, feed)
    lake.create_namespace("quarantine")
    writer = quarantine_frame(bronze, feed).writeStream.format("parquet")
    writer = writer.option("checkpointLocation", _checkpoint(lake, feed.quarantine))
    return writer.trigger(**_trigger(interval)).start(lake.path("quarantine", feed.quarantine))


def start_silver(spark: SparkSession, lake: Lake, feed: Feed, interval: str | None = None) -> StreamingQuery:
    """Start the bronze -> silver stream of one feed (see ``start_bronze`` for ``interval``)."""
    bronze = _bronze_stream(spark, lake, feed)
    lake.create_namespace("silver")
    writer = (
        silver_frame(bronze, feed, metric_name=f"{feed.kind}_gate").writeStream.format("parquet")
        .option("checkpointLocation", _checkpoint(lake, feed.silver))
    )
    return writer.trigger(**_trigger(interval)).start(lake.path("silver", feed.silver))


def gate_failures(query: StreamingQuery, metric_name: str) -> dict[str, int]:
    """Failures per expectation summed over the micro-batches of a finished run."""
    totals: dict[str, int] = {}
    for progress in query.recentProgress:
        metrics = progress.observedMetrics.get(metric_name)
        if metrics is None:
            continue
        for name, value in metrics.asDict().items():
            totals[name] = totals.get(name, 0) + int(value or 0)
    return totals


def run_bronze(spark: SparkSession, lake: Lake, landing_root: str, kinds: tuple[str, ...] = (QUAKES, ALERTS),
               max_files_per_trigger: int | None = None, archive_root: str | None = None,
               seeds: dict[str, T.StructType] | None = None) -> None:
    """Store what has landed of the given feeds in bronze, and add its fields to their saved schemas."""
    with _listed_in_few_tasks(spark):
        bronzes = [
            start_bronze(spark, lake, landing_root, FEEDS[k], max_files_per_trigger,
                         f"{archive_root.rstrip('/')}/{k}" if archive_root else None)
            for k in kinds
        ]
        for query in bronzes:
            query.awaitTermination()
        for query in [start_feed_schema(spark, lake, FEEDS[k], seed=(seeds or {}).get(k)) for k in kinds]:
            query.awaitTermination()


def run_ingest(spark: SparkSession, lake: Lake, landing_root: str, kinds: tuple[str, ...] = (QUAKES, ALERTS),
               max_files_per_trigger: int | None = None, archive_root: str | None = None,
               quarantine: bool = False) -> dict[str, dict[str, int]]:
    """One ingestion run of the given feeds: bronze streams, then silver streams.

    The feeds are independent branches: their streams run at the same time.  With
    ``quarantine``, sightings that the silver gate drops are kept in a table with the
    reasons.  Returns the gate failures of this run per feed.
    """
    run_bronze(spark, lake, landing_root, kinds, max_files_per_trigger, archive_root)
    failures = {}
    with _listed_in_few_tasks(spark):
        silvers = {k: start_silver(spark, lake, FEEDS[k]) for k in kinds}
        rejected = [start_quarantine(spark, lake, FEEDS[k]) for k in kinds] if quarantine else []
        for query in rejected:
            query.awaitTermination()
        for kind, query in silvers.items():
            query.awaitTermination()
            failures[kind] = gate_failures(query, f"{kind}_gate")
    return failures


def start_continuous_ingest(spark: SparkSession, lake: Lake, landing_root: str, interval: str = "15 minutes",
                            kinds: tuple[str, ...] = (QUAKES, ALERTS)) -> list[StreamingQuery]:
    """Start all streams of each feed as long-running ones; returns the running queries.

    The bronze stream must exist before others read it, so each feed's bronze query
    first handles what has landed; afterwards all trigger every ``interval``.
    They use the same checkpoints as ``run_ingest``, so the two modes can alternate.
    Fields that appear while the streams run are in bronze at once, and in its columns
    from the next trigger on.
    """
    queries = []
    for kind in kinds:
        bronze = start_bronze(spark, lake, landing_root, FEEDS[kind], interval=interval)
        bronze.processAllAvailable()
        others = [start(spark, lake, FEEDS[kind], interval=interval) for start in (start_feed_schema, start_silver)]
        queries += [bronze, *others]
    return queries


def land(spark: SparkSession, lake: Lake, landing_root: str, payloads: DataFrame, kind: str) -> DataFrame:
    """Land payload rows as files and record them in the landing log; returns the log rows."""
    return lake.append(land_payloads(payloads, landing_root, kind), "landing_log", kind)


def read_feed_table(spark: SparkSession, lake: Lake, kind: str, layer: str) -> DataFrame:
    """A feed's bronze, silver or quarantine table (empty when nothing was ingested).

    Bronze has a column for every field that any of its documents is known to have.
    """
    feed, path = FEEDS[kind], lake.path(layer, f"{kind}_{layer}")
    if layer == "bronze":
        return bronze_table(spark.read.schema(BRONZE_COLUMNS).parquet(path), saved_schema(spark, lake, kind))
    frame = {"silver": silver_frame, "quarantine": quarantine_frame}[layer]
    return spark.read.schema(frame(spark.createDataFrame([], BRONZE_COLUMNS), feed).schema).parquet(path)


def table_sizes(lake: Lake, kinds: tuple[str, ...] = (QUAKES, ALERTS)) -> DataFrame:
    parts = []
    for kind in kinds:
        feed = FEEDS[kind]
        for layer, table in (("bronze", feed.bronze), ("silver", feed.silver)):
            rows = read_feed_table(lake.spark, lake, kind, layer)
            parts.append(rows.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(table).alias("table_name"), "row_count"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ingestion_run(spark: SparkSession, lake: Lake, quake_payloads: DataFrame | None,
                  alert_payloads: DataFrame | None) -> DataFrame:
    """The 15-minute ingestion job: land new payloads, then ingest both feeds.

    Returns (table_name, row_count) of the four feed tables after the run.
    """
    landing_root = f"{lake.root}/landing"
    if quake_payloads is not None:
        land(spark, lake, landing_root, quake_payloads, QUAKES)
    if alert_payloads is not None:
        land(spark, lake, landing_root, alert_payloads, ALERTS)
    run_ingest(spark, lake, landing_root)
    return table_sizes(lake)


def feature_fields(bronze: DataFrame, fields: dict[str, str], *columns: str) -> DataFrame:
    """One row per feature with ``landing_path``, ``pos`` and ``columns`` of bronze, and ``fields`` by name.

    ``fields`` gives the place of each within the feature.  One that no document has yet is NULL.
    """
    path = F.regexp_extract("_ingest_file", "([^/]+/raw/.*)$", 1).alias("landing_path")
    present = [F.col(c) if c in bronze.columns else F.lit(None).cast("string").alias(c) for c in columns]
    features = explode_features(bronze.select(path, "features", *present), ["landing_path", *columns])
    known = {path for path, _ in leaf_fields(features.schema["feature"].dataType)}
    found = [F.col(f"feature.{place}") if place in known else F.lit(None) for place in fields.values()]
    return features.select("landing_path", "pos", *[c.alias(name) for c, name in zip(found, fields)], *columns)


# Jobs over an input folder.


def payload_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land every fetched payload of both feeds as one JSON file each."""
    lake = Lake.fresh(spark, "payload_landing")
    landing_root = f"{lake.root}/landing"
    logs = [land(spark, lake, landing_root, read_input(spark, folder, table), kind)
            for kind, table in ((QUAKES, QUAKE_POLLS), (ALERTS, ALERT_POLLS))]
    return logs[0].unionByName(logs[1]).select("kind", "year", "month", "day", "fetched_at", "feature_count")


def payload_stream_read(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze of the quake feed read from landed files: one row per file with lineage."""
    lake = Lake.fresh(spark, "payload_stream_read")
    landing_root = f"{lake.root}/landing"
    land(spark, lake, landing_root, read_input(spark, folder, QUAKE_POLLS), QUAKES)
    with _listed_in_few_tasks(spark):
        start_bronze(spark, lake, landing_root, FEEDS[QUAKES]).awaitTermination()
    bronze = read_feed_table(spark, lake, QUAKES, "bronze")
    return bronze.select(
        F.regexp_extract("_ingest_file", r"(earthquakes/raw/.*)$", 1).alias("landing_path"),
        "year", "month", "day",
        F.col("metadata.generated").alias("generated"),
        F.array_size("features").alias("feature_count"),
    )


def _ingest_one(spark: SparkSession, folder: str, kind: str, table: str) -> DataFrame:
    lake = Lake.fresh(spark, f"{kind}_ingest")
    landing_root = f"{lake.root}/landing"
    land(spark, lake, landing_root, read_input(spark, folder, table), kind)
    run_ingest(spark, lake, landing_root, kinds=(kind,))
    return read_feed_table(spark, lake, kind, "silver")


def earthquake_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Quake silver built by the landing and both streams over every payload."""
    return _ingest_one(spark, folder, QUAKES, QUAKE_POLLS)


def alert_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Alert silver built by the landing and both streams over every payload."""
    return _ingest_one(spark, folder, ALERTS, ALERT_POLLS)


def ingestion_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """One ingestion run over every payload of both feeds; the four table sizes."""
    lake = Lake.fresh(spark, "ingestion_cycle")
    return ingestion_run(spark, lake, read_input(spark, folder, QUAKE_POLLS), read_input(spark, folder, ALERT_POLLS))


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings of both feeds that fail a silver gate, with the names of the failed expectations."""
    lake = Lake.fresh(spark, "feed_quarantine")
    landing_root = f"{lake.root}/landing"
    for kind, table in ((QUAKES, QUAKE_POLLS), (ALERTS, ALERT_POLLS)):
        land(spark, lake, landing_root, read_input(spark, folder, table), kind)
    run_ingest(spark, lake, landing_root, quarantine=True)
    parts = [
        read_feed_table(spark, lake, kind, "quarantine").select(
            F.lit(kind).alias("kind"), F.regexp_extract("_ingest_file", f"({kind}/raw/.*)$", 1).alias("landing_path"),
            "pos", "id", "failed_checks",
        )
        for kind in FEEDS
    ]
    return parts[0].unionByName(parts[1])
