"""A board of every region: alerts in force and quakes of the last 24 hours.

Both feeds are read as streams of payload rows, and the board is stored anew after each run.
Kept between runs are the newest alert payload and, for each batch, the latest sighting of its
quakes.  What counts is when a payload was fetched, so late ones and repeated batches change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.lake import Lake, path_exists
from perilscope.operators.latest import latest_per_key
from perilscope.plans.feeds import gated_alerts, gated_quakes
from perilscope.plans.rollup import SEVERE_LEVELS, alerts_by_region, quakes_by_region

BOARD = ("gold", "region_situation")
NEWEST_ALERTS = ("silver", "newest_alert_payload")
QUAKES_SEEN = ("silver", "quakes_by_batch")
FETCHES = ("silver", "last_quake_fetch")
PAYLOAD = ["fetched_at", "landing_path", "features"]
SEEN = "id string, fetched_at timestamp, landing_path string, pos int, mag double, place string, event_time timestamp"
HOURS = 24


def keep_newest_alerts(lake: Lake, payloads: DataFrame) -> None:
    """Store the newest of ``payloads`` and the stored one; payloads without a list of features don't count."""
    stored, new = lake.read_current(*NEWEST_ALERTS), payloads.where("features IS NOT NULL").select(*PAYLOAD)
    every = new if stored is None else new.unionByName(stored)
    newest = every.groupBy().agg(F.max_by(F.struct(*PAYLOAD), F.struct("fetched_at", "landing_path")).alias("newest"))
    lake.commit_version(newest.where("newest IS NOT NULL").select("newest.*"), *NEWEST_ALERTS)


def keep_quakes(lake: Lake, payloads: DataFrame, batch: int) -> None:
    """Store the latest sighting of each quake in a batch, and the time of its last fetch; a repeated batch replaces itself."""
    seen = gated_quakes(payloads).select(*[part.split()[0] for part in SEEN.split(", ")])
    latest = latest_per_key(seen, ["id"], ["fetched_at", "landing_path", "pos"])
    latest.write.mode("overwrite").parquet(f"{lake.path(*QUAKES_SEEN)}/batch={batch}")
    payloads.agg(F.max("fetched_at").alias("fetched_at")).write.mode("overwrite").parquet(f"{lake.path(*FETCHES)}/batch={batch}")


def alerts_in_force(lake: Lake, dimension: DataFrame) -> DataFrame:
    """Alerts of the newest payload per region, each id at its last place in it."""
    alerts = gated_alerts(lake.read_current(*NEWEST_ALERTS)).select("id", "pos", "state_abbr", "severity")
    return alerts_by_region(latest_per_key(alerts, ["id"], ["pos"]), dimension).groupBy("state_abbr").agg(
        F.count(F.lit(1)).alias("active_alerts"), F.count_if(F.col("severity").isin(SEVERE_LEVELS)).alias("severe_alerts")
    )


def recent_quakes(lake: Lake, dimension: DataFrame) -> DataFrame:
    """Quakes per region in the last ``HOURS`` before the last fetch, each at its latest sighting."""
    read = lake.spark.read
    now = read.schema("fetched_at timestamp").parquet(lake.path(*FETCHES)).agg(F.max("fetched_at")).first()[0]
    now = F.lit(now).cast("timestamp")
    seen = read.schema(SEEN).parquet(lake.path(*QUAKES_SEEN))
    recent = F.col("event_time").between(now - F.expr(f"INTERVAL {HOURS} HOURS"), now)
    # A later sighting may have moved a quake out of these hours.  It was fetched after the first
    # one within them, so the files of earlier fetches are skipped.
    first = seen.where(recent).agg(F.min("fetched_at")).first()[0]
    ids = seen.where(recent).select("id").distinct()
    since = seen.where(F.col("fetched_at") >= F.lit(first).cast("timestamp")).join(ids, "id", "left_semi")
    latest = latest_per_key(since, ["id"], ["fetched_at", "landing_path", "pos"]).where(recent)
    return quakes_by_region(latest, dimension).groupBy("state_abbr").agg(
        F.count(F.lit(1)).alias("quakes_24h"), F.max("mag").alias("max_magnitude_24h")
    )


def update_situation(lake: Lake, quakes: DataFrame, alerts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Take in what the two streams of payload rows hold since the last run, and store the board anew.

    The streams have ``fetched_at, landing_path, features``.  Returns the stored board, with a
    row for every region of ``dimension``.
    """
    steps = {"quakes": (quakes, lambda rows, batch: keep_quakes(lake, rows, batch)),
             "alerts": (alerts, lambda rows, batch: keep_newest_alerts(lake, rows))}
    running = [
        stream.writeStream.foreachBatch(step).option("checkpointLocation", f"{lake.root}/_checkpoints/situation_{name}")
        .trigger(availableNow=True).start()
        for name, (stream, step) in steps.items()
    ]
    for query in running:
        query.awaitTermination()
    board = dimension.select("state_abbr")
    if lake.read_current(*NEWEST_ALERTS) is not None:
        board = board.join(alerts_in_force(lake, dimension), "state_abbr", "left")
    if path_exists(lake.spark, lake.path(*FETCHES)):
        board = board.join(recent_quakes(lake, dimension), "state_abbr", "left")
    counts = [
        F.coalesce(F.col(c) if c in board.columns else F.lit(None), F.lit(0)).cast("bigint").alias(c)
        for c in ("active_alerts", "severe_alerts", "quakes_24h")
    ]
    greatest = F.col("max_magnitude_24h") if "max_magnitude_24h" in board.columns else F.lit(None).cast("double").alias("max_magnitude_24h")
    return lake.commit_version(board.select("state_abbr", *counts, greatest), *BOARD)
