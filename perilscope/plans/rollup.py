"""Daily hazard activity per region: the gold rollup and the reports on it.

Quake and alert sightings and cleaned storm events are tied to a region of the
dimension, bucketed by UTC day and combined into one row per (region, day) with any
activity.  The three sources are projected to one shape and aggregated together in a
single shuffle, instead of three aggregations joined onto a key spine; the result is
the same because the gates guarantee non-NULL keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perilscope.functions import state_from_place, utc_date
from perilscope.lake import Lake
from perilscope.operators.broadcast import broadcast_if_small
from perilscope.operators.latest import latest_per_key
from perilscope.operators.topk import top_k_by_sum
from perilscope.operators.checks import apply_checks, valid_rows
from perilscope.plans.feeds import ALERT_POLLS, QUAKE_POLLS, gated_alerts, gated_quakes
from perilscope.plans.storms import AS_OF, STORM_RULES, newest_valid_rows, silver_rows
from perilscope.sources.dimension import DIMENSION_TABLE, conform_state_dimension, load_state_dimension
from perilscope.sources.inputs import read_input

GOLD = ("gold", "agg_hazard_activity_by_state_daily")
KEY = ["state_abbr", "activity_date"]
# Alert severities counted as severe (compared exactly, case included).
SEVERE_LEVELS = ["Extreme", "Severe"]
ZERO_FILLED = {
    "earthquake_count": 0,
    "alert_count": 0,
    "severe_alert_count": 0,
    "storm_event_count": 0,
    "storm_damage_total_usd": 0.0,
    "storm_deaths_direct": 0,
    "storm_severity_score_sum": 0.0,
}
GOLD_COLUMNS = [
    "state_abbr", "activity_date", "earthquake_count", "avg_magnitude", "max_magnitude", "alert_count",
    "severe_alert_count", "storm_event_count", "storm_damage_total_usd", "storm_deaths_direct",
    "storm_severity_score_sum", "state_name", "_refreshed_at",
]


def _region_codes(dimension: DataFrame) -> DataFrame:
    # A semi join never multiplies rows, so repeated codes need no distinct (and no shuffle).
    return broadcast_if_small(dimension.select("state_abbr"), rows_of=dimension)


def quakes_by_region(quakes: DataFrame, dimension: DataFrame) -> DataFrame:
    """Gated quakes whose place ends in a known region code, with that code."""
    coded = quakes.withColumn("state_abbr", state_from_place("place")).filter(F.col("state_abbr") != "")
    return coded.join(_region_codes(dimension), "state_abbr", "left_semi")


def alerts_by_region(alerts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Gated alerts whose first-zone region is a known region."""
    return alerts.filter(F.col("state_abbr").isNotNull()).join(_region_codes(dimension), "state_abbr", "left_semi")


def storms_by_region(storms: DataFrame, dimension: DataFrame) -> DataFrame:
    """Cleaned storms whose name equals a region name upper-cased; marine zones drop out."""
    names = broadcast_if_small(
        dimension.select(F.upper("state_name").alias("__region_name"), F.col("state_abbr").alias("__abbr")),
        rows_of=dimension,
    )
    joined = storms.join(names, storms["state_name"] == names["__region_name"], "inner")
    return joined.drop("__region_name").withColumnRenamed("__abbr", "state_abbr")


def mean_magnitude(mag: str = "mag") -> Column:
    """Mean magnitude rounded half-up to 2 places, computed exactly.

    Gated magnitudes lie in [-2, 10], so they fit ``decimal(8,6)`` and the mean of the
    decimals does not depend on the order in which tasks add them up.
    """
    return F.round(F.avg(F.col(mag).try_cast("decimal(8,6)")), 2).cast("double")


def quakes_daily_rows(quakes: DataFrame) -> DataFrame:
    return quakes.groupBy("state_abbr", utc_date("event_time").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("earthquake_count"),
        mean_magnitude().alias("avg_magnitude"),
        F.max("mag").alias("max_magnitude"),
    )


def alerts_daily_rows(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("state_abbr", utc_date("effective").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.count_if(F.col("severity").isin(*SEVERE_LEVELS)).alias("severe_alert_count"),
    )


def storms_daily_rows(storms: DataFrame) -> DataFrame:
    return storms.groupBy("state_abbr", utc_date("begin_time").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("storm_event_count"),
        F.sum("damage_total_usd").alias("storm_damage_total_usd"),
        F.sum("deaths_direct").cast("bigint").alias("storm_deaths_direct"),
        F.sum("severity_score").alias("storm_severity_score_sum"),
    )


def _activity(df: DataFrame, source: int, day: str, mag=None, severity=None, damage=None, deaths=None, score=None):
    def value(name, kind):
        return (F.col(name) if name else F.lit(None)).cast(kind)

    return df.select(
        "state_abbr",
        utc_date(day).alias("activity_date"),
        F.lit(source).cast("tinyint").alias("source"),
        value(mag, "double").alias("mag"),
        value(severity, "string").alias("severity"),
        value(damage, "double").alias("damage"),
        value(deaths, "bigint").alias("deaths"),
        value(score, "double").alias("score"),
    )


def hazard_rollup(
    quakes: DataFrame, alerts: DataFrame, storms: DataFrame, dimension: DataFrame, refreshed_at: Column | None = None
) -> DataFrame:
    """Gold rows from region-tagged quakes, alerts and storms (see ``*_by_region``).

    One row per (state_abbr, activity_date) with any activity.  Counts and sums are 0
    where a source has no rows (or only NULLs); magnitudes stay NULL without quakes.
    """
    q, a, s = 1, 2, 3
    activity = (
        _activity(quakes, q, "event_time", mag="mag")
        .unionByName(_activity(alerts, a, "effective", severity="severity"))
        .unionByName(_activity(storms, s, "begin_time", damage="damage_total_usd", deaths="deaths_direct",
                               score="severity_score"))
    )
    src = F.col("source")
    daily = activity.groupBy(*KEY).agg(
        F.count_if(src == q).alias("earthquake_count"),
        mean_magnitude().alias("avg_magnitude"),
        F.max("mag").alias("max_magnitude"),
        F.count_if(src == a).alias("alert_count"),
        F.count_if((src == a) & F.col("severity").isin(*SEVERE_LEVELS)).alias("severe_alert_count"),
        F.count_if(src == s).alias("storm_event_count"),
        F.sum("damage").alias("storm_damage_total_usd"),
        F.sum("deaths").alias("storm_deaths_direct"),
        F.sum("score").alias("storm_severity_score_sum"),
    )
    daily = daily.fillna(ZERO_FILLED)
    names = broadcast_if_small(dimension.select("state_abbr", "state_name"), rows_of=dimension)
    named = daily.join(names, "state_abbr", "left")
    stamp = refreshed_at if refreshed_at is not None else F.current_timestamp()
    return named.withColumn("_refreshed_at", stamp).select(*GOLD_COLUMNS)


def top_states(gold: DataFrame, count_column: str, k: int = 10) -> DataFrame:
    """The k regions with the largest summed count over all days, ties by code."""
    return top_k_by_sum(gold, ["state_abbr", "state_name"], count_column, k, ["state_abbr"])


# Inputs of the rollup read from an input folder, in batch form.


def dimension_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The region dimension of the input folder's seed, in memory."""
    return conform_state_dimension(read_input(spark, folder, "state_codes"))


# Extract columns the rollup reads from a storm event.
ROLLUP_STORM_COLUMNS = [
    "EVENT_ID", "STATE", "BEGIN_DATE_TIME", "END_DATE_TIME", "DEATHS_DIRECT", "INJURIES_DIRECT", "DAMAGE_PROPERTY",
    "DAMAGE_CROPS",
]


def storm_silver_rows(spark: SparkSession, folder: str, now: str = AS_OF) -> DataFrame:
    """Silver storm rows the rollup needs, from one load of every extract row.

    Only the columns the rollup reads go through the shuffle that picks each event's
    newest row, so long narratives are never moved.  Rows of one file that share an
    EVENT_ID are exact copies, so the pick is the same as over all columns.
    """
    raw = read_input(spark, folder, "storm_details")
    valid = valid_rows(apply_checks(raw, STORM_RULES))
    return silver_rows(newest_valid_rows(valid, ROLLUP_STORM_COLUMNS), now)


def region_inputs(spark: SparkSession, folder: str, dimension: DataFrame, latest_only: bool = False):
    """(quakes, alerts, storms) tagged with known regions, ready for ``hazard_rollup``."""
    quakes = gated_quakes(read_input(spark, folder, QUAKE_POLLS))
    alerts = gated_alerts(read_input(spark, folder, ALERT_POLLS))
    if latest_only:
        quakes = latest_per_key(quakes.select("id", "fetched_at", "place", "mag", "event_time"), ["id"], ["fetched_at"])
        alerts = latest_per_key(
            alerts.select("id", "fetched_at", "state_abbr", "severity", "effective"), ["id"], ["fetched_at"]
        )
    return (
        quakes_by_region(quakes, dimension),
        alerts_by_region(alerts, dimension),
        storms_by_region(storm_silver_rows(spark, folder), dimension),
    )


# Jobs over an input folder.


def state_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the region seed into the silver and gold dimension tables."""
    lake = Lake.fresh(spark, "state_dimension_load")
    return load_state_dimension(lake, read_input(spark, folder, "state_codes"))


def quake_state_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Gated quake sightings whose place names a known region."""
    quakes = gated_quakes(read_input(spark, folder, QUAKE_POLLS))
    return quakes_by_region(quakes, dimension_rows(spark, folder)).select("id", "state_abbr", "event_time", "mag")


def alert_state_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Gated alert sightings whose first-zone region is known."""
    alerts = gated_alerts(read_input(spark, folder, ALERT_POLLS))
    return alerts_by_region(alerts, dimension_rows(spark, folder)).select("id", "state_abbr", "effective", "severity")


def storm_state_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned storms with the code of the region whose upper-cased name they carry."""
    storms = storms_by_region(storm_silver_rows(spark, folder), dimension_rows(spark, folder))
    return storms.select("event_id", "state_abbr", "begin_time")


def quakes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Quake sightings, mean and largest magnitude per region and UTC day."""
    quakes = gated_quakes(read_input(spark, folder, QUAKE_POLLS))
    return quakes_daily_rows(quakes_by_region(quakes, dimension_rows(spark, folder)))


def alerts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Alert sightings and severe ones per region and UTC day of effective time."""
    alerts = gated_alerts(read_input(spark, folder, ALERT_POLLS))
    return alerts_daily_rows(alerts_by_region(alerts, dimension_rows(spark, folder)))


def storms_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Storm events, damage, direct deaths and severity per region and UTC day of begin."""
    storms = storms_by_region(storm_silver_rows(spark, folder), dimension_rows(spark, folder))
    return storms_daily_rows(storms)


def key_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Every (region, day) with quake, alert or storm activity."""
    quakes, alerts, storms = region_inputs(spark, folder, dimension_rows(spark, folder))
    keys = (
        quakes.select("state_abbr", utc_date("event_time").alias("activity_date"))
        .unionByName(alerts.select("state_abbr", utc_date("effective").alias("activity_date")))
        .unionByName(storms.select("state_abbr", utc_date("begin_time").alias("activity_date")))
    )
    return keys.distinct()


def _stored_rollup(spark: SparkSession, folder: str, name: str, latest_only: bool) -> DataFrame:
    lake = Lake.fresh(spark, name)
    dimension = dimension_rows(spark, folder)
    gold = hazard_rollup(*region_inputs(spark, folder, dimension, latest_only), dimension)
    return lake.replace(gold, *GOLD)


def hazard_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The gold table: daily activity per region from all three sources, stored and read back."""
    return _stored_rollup(spark, folder, "hazard_daily_rollup", latest_only=False)


def deduped_hazard_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The gold table counting each quake and alert once, at its latest sighting."""
    return _stored_rollup(spark, folder, "deduped_hazard_rollup", latest_only=True)


def gold_etl_run(spark: SparkSession, folder: str) -> DataFrame:
    """The daily gold job: replace the dimension in silver and gold, then refresh gold."""
    lake = Lake.fresh(spark, "gold_etl")
    load_state_dimension(lake, read_input(spark, folder, "state_codes"))
    dimension = lake.read("gold", DIMENSION_TABLE)
    gold = hazard_rollup(*region_inputs(spark, folder, dimension), dimension)
    return lake.replace(gold, *GOLD)


def top_storm_states(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k regions with the most storm events in the gold rollup."""
    return top_states(hazard_daily_rollup(spark, folder), "storm_event_count", k)


def top_quake_states(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k regions with the most quake sightings in the gold rollup."""
    return top_states(hazard_daily_rollup(spark, folder), "earthquake_count", k)


def approx_distinct_quakes_daily(spark: SparkSession, folder: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct quakes (not sightings) per region and UTC day.

    A HyperLogLog sketch per group is merged across tasks, so memory per group stays
    fixed however many sightings a hot region has.
    """
    quakes = quakes_by_region(gated_quakes(read_input(spark, folder, QUAKE_POLLS)), dimension_rows(spark, folder))
    return quakes.groupBy("state_abbr", utc_date("event_time").alias("activity_date")).agg(
        F.approx_count_distinct("id", rsd).alias("distinct_quakes")
    )


def alert_severity_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct alerts per known region and severity, each at its latest sighting.

    Severity is taken as given (case included); the latest sighting decides the region.
    """
    alerts = gated_alerts(read_input(spark, folder, ALERT_POLLS))
    latest = latest_per_key(alerts.select("id", "fetched_at", "state_abbr", "severity", "effective"), ["id"], ["fetched_at"])
    regional = alerts_by_region(latest, dimension_rows(spark, folder))
    return regional.groupBy("state_abbr", "severity").agg(F.count(F.lit(1)).alias("alert_count"))


MICROS_PER_HOUR = 3_600_000_000


# Salts of the first merge pass: one hot region-day is merged by this many tasks.
MERGE_SALTS = 32


def merge_intervals(pieces: DataFrame, group: list[str]) -> DataFrame:
    """Union of [start, end) intervals per group, as disjoint islands (group..., start, end).

    Overlapping or touching intervals are merged with a running maximum of the end
    times over the group's intervals in start order.
    """
    ordered = Window.partitionBy(*group).orderBy("start", "end")
    reach = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("start") > reach), 1).otherwise(0)
    islands = pieces.withColumn("__island", F.sum(opens).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy(*group, "__island").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "__island"
    )


def active_hours_by_day(intervals: DataFrame, group: str = "state_abbr", salts: int = MERGE_SALTS) -> DataFrame:
    """Hours per (group, UTC day) covered by at least one [effective, expires) interval.

    Each interval is cut into its UTC days.  Overlaps are merged in two passes:
    first within (group, day, salt), then the resulting islands per (group, day).
    Merging is associative, so the result is exact.  A hot day's intervals are
    spread over ``salts`` tasks, and heavily overlapping ones (a storm's warnings)
    collapse to a few islands before the second pass.  Returns group, activity_date,
    alert_count (intervals touching the day) and active_hours.
    """
    last_instant = F.col("expires") - F.expr("INTERVAL 1 MICROSECOND")
    days = intervals.select(
        group, "effective", "expires",
        F.explode(F.sequence(utc_date("effective"), utc_date(last_instant))).alias("activity_date"),
    )
    day_start = F.timestamp_seconds(F.unix_date("activity_date").cast("long") * 86_400)
    pieces = days.select(
        group, "activity_date",
        F.greatest("effective", day_start).alias("start"),
        F.least("expires", day_start + F.expr("INTERVAL 1 DAY")).alias("end"),
        F.pmod(F.xxhash64("effective", "expires"), F.lit(salts)).alias("__salt"),
    )
    counts = pieces.groupBy(group, "activity_date").agg(F.count(F.lit(1)).alias("alert_count"))
    first = merge_intervals(pieces, [group, "activity_date", "__salt"])
    islands = merge_intervals(first.drop("__salt"), [group, "activity_date"])
    covered = F.unix_micros(F.col("end")) - F.unix_micros(F.col("start"))
    hours = islands.groupBy(group, "activity_date").agg((F.sum(covered) / MICROS_PER_HOUR).alias("active_hours"))
    return counts.join(hours, [group, "activity_date"]).select(group, "activity_date", "alert_count", "active_hours")


def alert_active_hours_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Hours each known region spends under at least one active alert, per UTC day.

    Each alert counts once, with the effective and expires times of its latest
    sighting; alerts without a valid expiry after their start are left out.
    """
    alerts = gated_alerts(read_input(spark, folder, ALERT_POLLS))
    latest = latest_per_key(
        alerts.select("id", "fetched_at", "state_abbr", "severity", "effective", "expires"), ["id"], ["fetched_at"]
    )
    regional = alerts_by_region(latest, dimension_rows(spark, folder))
    timed = regional.filter(F.col("expires").isNotNull() & (F.col("expires") > F.col("effective")))
    return active_hours_by_day(timed)


STORM_TOTALS = ["storm_event_count", "storm_damage_total_usd", "storm_deaths_direct", "storm_severity_score_sum"]


def with_earlier_storms(alerts: DataFrame, storms: DataFrame) -> DataFrame:
    """Alerts with the totals of all storms of their region that began before they took effect.

    Storms are summed per region and begin time first.  Running totals are then taken within
    each region's day and over its days, so no task goes through a whole region's storms.
    """
    def totals(columns: list[str]) -> list[Column]:
        return [F.coalesce(F.sum(c), F.lit(0)).alias(t) for t, c in zip(STORM_TOTALS, columns)]

    storms = storms.withColumn("one", F.lit(1).cast("long"))
    begun = storms.groupBy("state_abbr", F.col("begin_time").alias("at")).agg(
        *totals(["one", "damage_total_usd", "deaths_direct", "severity_score"])
    )
    asked = alerts.select("state_abbr", F.col("effective").alias("at")).distinct()
    times = begun.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), True)
    times = times.withColumn("day", utc_date("at"))

    def before(window, prefix: str = "") -> list[Column]:
        return [F.coalesce(F.sum(t).over(window), F.lit(0)).alias(prefix + t) for t in STORM_TOTALS]

    region_day = Window.partitionBy("state_abbr", "day").orderBy(F.unix_micros("at"))
    same_day = times.select("state_abbr", "day", "at", "asked", *before(region_day.rangeBetween(Window.unboundedPreceding, -1)))
    days = times.groupBy("state_abbr", "day").agg(*totals(STORM_TOTALS))
    by_day = Window.partitionBy("state_abbr").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = days.select("state_abbr", "day", *before(by_day, "past_"))
    found = same_day.where("asked").join(earlier_days, ["state_abbr", "day"]).select(
        "state_abbr", F.col("at").alias("effective"), *[(F.col(t) + F.col(f"past_{t}")).alias(t) for t in STORM_TOTALS]
    )
    return alerts.join(found, ["state_abbr", "effective"])


def alert_storm_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each alert, at its latest sighting, with what earlier storms did in the same region."""
    dimension = dimension_rows(spark, folder)
    alerts = gated_alerts(read_input(spark, folder, ALERT_POLLS))
    columns = ["id", "fetched_at", "state_abbr", "severity", "effective", "event"]
    latest = alerts_by_region(latest_per_key(alerts.select(*columns), ["id"], ["fetched_at"]), dimension)
    history = with_earlier_storms(latest, storms_by_region(storm_silver_rows(spark, folder), dimension))
    return history.select("id", "event", "severity", "state_abbr", "effective", *STORM_TOTALS)
