"""Earthquake and weather-alert feed payloads, flattened and gated.

A payload row holds one fetched feature collection.  Each feature becomes one
sighting row; a quake or alert repeats in every poll that sees it.  The quality gate
keeps a sighting only when every named expectation is TRUE.

These are the batch forms of the operators; ``perilscope.streaming.ingest`` runs the
same flatten and gate incrementally over landed payload files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perilscope.functions import epoch_millis_to_ts, first_zone_state, iso_to_ts, state_from_place
from perilscope.functions.times import utc_date
from perilscope.operators.expectations import expect_all_or_drop, expectation_failures
from perilscope.operators.latest import latest_per_key
from perilscope.sources.inputs import read_input
from perilscope.sources.payloads import feature_count

QUAKE_POLLS = "quake_polls"
ALERT_POLLS = "alert_polls"

# Silver gate of quake sightings: expectation name -> SQL predicate.
QUAKE_EXPECTATIONS = {
    "valid_event_id": "id IS NOT NULL",
    "valid_magnitude": "mag IS NOT NULL AND mag BETWEEN -2 AND 10",
    "valid_event_time": "event_time IS NOT NULL",
    "valid_coordinates": "longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90",
}
# Silver gate of alert sightings: expectation name -> SQL predicate.
ALERT_EXPECTATIONS = {
    "valid_alert_id": "id IS NOT NULL",
    "valid_event": "event IS NOT NULL",
    "valid_severity": "severity IS NOT NULL",
    "valid_effective": "effective IS NOT NULL",
}

QUAKE_COLUMNS = [
    "id", "mag", "place", "event_type", "status", "tsunami_flag", "event_time", "longitude", "latitude", "depth_km",
]
ALERT_COLUMNS = [
    "id", "event", "severity", "certainty", "urgency", "headline", "area_desc", "state_abbr", "effective",
    "expires", "sender_name",
]


def explode_features(payloads: DataFrame, keep: list[str]) -> DataFrame:
    """One row per feature with its 1-based ``pos``; empty or NULL lists give no rows."""
    exploded = payloads.select(*keep, F.posexplode("features").alias("pos", "feature"))
    return exploded.withColumn("pos", (F.col("pos") + 1).cast("int"))


def flatten_quakes(features: DataFrame, keep: list[str]) -> DataFrame:
    """Typed quake columns of exploded ``feature`` structs; coordinates are lon, lat, depth."""
    p = F.col("feature.properties")
    coords = F.col("feature.geometry.coordinates")
    return features.select(
        *keep,
        F.col("feature.id").alias("id"),
        p["mag"].alias("mag"),
        p["place"].alias("place"),
        p["type"].alias("event_type"),
        p["status"].alias("status"),
        (p["tsunami"] != 0).alias("tsunami_flag"),
        epoch_millis_to_ts(p["time"]).alias("event_time"),
        F.get(coords, 0).alias("longitude"),
        F.get(coords, 1).alias("latitude"),
        F.get(coords, 2).alias("depth_km"),
    )


def flatten_alerts(features: DataFrame, keep: list[str]) -> DataFrame:
    """Typed alert columns; the region comes from the first zone code only."""
    p = F.col("feature.properties")
    return features.select(
        *keep,
        p["id"].alias("id"),
        p["event"].alias("event"),
        p["severity"].alias("severity"),
        p["certainty"].alias("certainty"),
        p["urgency"].alias("urgency"),
        p["headline"].alias("headline"),
        p["areaDesc"].alias("area_desc"),
        first_zone_state(p["geocode"]["UGC"]).alias("state_abbr"),
        iso_to_ts(p["effective"]).alias("effective"),
        iso_to_ts(p["expires"]).alias("expires"),
        p["senderName"].alias("sender_name"),
    )


def quake_sightings(polls: DataFrame, keep: tuple[str, ...] = ("landing_path", "fetched_at")) -> DataFrame:
    """Every quake feature sighting, ungated, with the given payload columns."""
    keep = list(keep)
    return flatten_quakes(explode_features(polls, keep), keep + ["pos"])


def alert_sightings(polls: DataFrame, keep: tuple[str, ...] = ("landing_path", "fetched_at")) -> DataFrame:
    """Every alert feature sighting, ungated, with the given payload columns."""
    keep = list(keep)
    return flatten_alerts(explode_features(polls, keep), keep + ["pos"])


def gated_quakes(polls: DataFrame) -> DataFrame:
    """Quake sightings passing the silver gate, with landing_path and fetched_at."""
    return expect_all_or_drop(quake_sightings(polls), QUAKE_EXPECTATIONS)


def gated_alerts(polls: DataFrame) -> DataFrame:
    """Alert sightings passing the silver gate, with landing_path and fetched_at."""
    return expect_all_or_drop(alert_sightings(polls), ALERT_EXPECTATIONS)


# Jobs over an input folder.


def quake_features_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per quake feature: its payload, 1-based position and id."""
    polls = read_input(spark, folder, QUAKE_POLLS)
    return explode_features(polls, ["landing_path"]).select("landing_path", "pos", F.col("feature.id").alias("id"))


def quake_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Every quake sighting as typed columns, before the gate."""
    return quake_sightings(read_input(spark, folder, QUAKE_POLLS), keep=("landing_path",))


def alert_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert sighting as typed columns, before the gate."""
    return alert_sightings(read_input(spark, folder, ALERT_POLLS), keep=("landing_path",))


def quake_expectation_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Quake sightings failing each gate expectation, and failing any."""
    return expectation_failures(quake_sightings(read_input(spark, folder, QUAKE_POLLS)), QUAKE_EXPECTATIONS)


def alert_expectation_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Alert sightings failing each gate expectation, and failing any."""
    return expectation_failures(alert_sightings(read_input(spark, folder, ALERT_POLLS)), ALERT_EXPECTATIONS)


def quake_sighting_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per gated quake id: sightings, first and last fetch, and distinct magnitudes seen."""
    gated = gated_quakes(read_input(spark, folder, QUAKE_POLLS))
    return gated.groupBy("id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_distinct("mag").alias("mag_values"),
    )


def quake_latest_sighting(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of each quake: its latest gated sighting, and the sighting count."""
    gated = gated_quakes(read_input(spark, folder, QUAKE_POLLS))
    rows = gated.select("id", "fetched_at", "mag", "place", "status", "event_time")
    latest = latest_per_key(rows, ["id"], ["fetched_at"], count_as="sightings")
    return latest.select("id", "mag", "place", "status", "event_time", "fetched_at", "sightings")


def alert_latest_sighting(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of each alert: its latest gated sighting, and the sighting count."""
    gated = gated_alerts(read_input(spark, folder, ALERT_POLLS))
    rows = gated.select("id", "fetched_at", "headline", "severity", "state_abbr", "effective", "expires")
    latest = latest_per_key(rows, ["id"], ["fetched_at"], count_as="sightings")
    return latest.select("id", "headline", "severity", "state_abbr", "effective", "expires", "fetched_at", "sightings")


def payload_feature_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Features per landed payload of both feeds (0 for an empty or missing list)."""
    parts = []
    for kind, table in (("earthquakes", QUAKE_POLLS), ("alerts", ALERT_POLLS)):
        polls = read_input(spark, folder, table)
        parts.append(polls.select(
            F.lit(kind).alias("kind"), "landing_path", "fetched_at",
            feature_count(F.col("features")).cast("int").alias("feature_count"),
        ))
    return parts[0].unionByName(parts[1])


def quake_place_state(spark: SparkSession, folder: str) -> DataFrame:
    """Region code ending each distinct quake place text ('' when none)."""
    places = quake_sightings(read_input(spark, folder, QUAKE_POLLS), keep=()).select("place").distinct()
    return places.select("place", state_from_place("place").alias("state_code"))


def quake_revision_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per gated quake: magnitude and status at its first and latest sighting, and whether they changed.

    Measures how often automatic solutions are revised after they are first
    published.  Ties between sightings of one fetch go to the smaller values for the
    first sighting and the larger values for the latest.  One aggregation with
    map-side partial results, so a quake seen in many polls is reduced before the shuffle.
    """
    gated = gated_quakes(read_input(spark, folder, QUAKE_POLLS))
    seen = F.struct("fetched_at", "mag", "status")
    per_quake = gated.groupBy("id").agg(
        F.count(F.lit(1)).alias("sightings"), F.min(seen).alias("first"), F.max(seen).alias("last")
    )
    return per_quake.select(
        "id",
        "sightings",
        F.col("first.mag").alias("first_mag"),
        F.col("last.mag").alias("last_mag"),
        F.col("first.status").alias("first_status"),
        F.col("last.status").alias("last_status"),
        (~F.col("first.mag").eqNullSafe(F.col("last.mag"))).alias("mag_changed"),
        (~F.col("first.status").eqNullSafe(F.col("last.status"))).alias("status_changed"),
    )


def uncovered_times(fetches: DataFrame, minutes: int = 60) -> DataFrame:
    """Times that no fetch covers, when each covers the ``minutes`` before its ``fetched_at``.

    Neighbours are found within each UTC day, and across days between one row a day, so no task
    sorts all fetches.  Returns lost_from, lost_until and lost_minutes.
    """
    times = fetches.select("fetched_at").where("fetched_at IS NOT NULL").distinct()
    times = times.withColumn("day", utc_date("fetched_at"))
    earlier = F.lag("fetched_at").over(Window.partitionBy("day").orderBy("fetched_at"))
    within = times.select(earlier.alias("lost_from"), F.col("fetched_at").alias("next"))
    days = times.groupBy("day").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    between = days.select(F.lag("last").over(Window.orderBy("day")).alias("lost_from"), F.col("first").alias("next"))
    lost = within.unionByName(between).withColumn("lost_until", F.col("next") - F.expr(f"INTERVAL {minutes} MINUTES"))
    length = F.unix_micros("lost_until") - F.unix_micros("lost_from")
    return lost.where(F.col("lost_until") > F.col("lost_from")).select(
        "lost_from", "lost_until", (length / 60_000_000).alias("lost_minutes")
    )


def quake_feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Times for which quakes are missing because two fetches of the one-hour feed lay further apart."""
    return uncovered_times(read_input(spark, folder, QUAKE_POLLS))
