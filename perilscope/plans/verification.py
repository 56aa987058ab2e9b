"""Weather alerts checked against the storms that followed.

An alert came true if a storm of its region and hazard began while it was in force, and such
a storm was warned of.  The lead time runs from the earliest alert in force when it began.
Alerts and storms are never paired: each looks up the one nearest in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.operators.checks import apply_checks, valid_rows
from perilscope.operators.latest import latest_per_key
from perilscope.operators.running import running_best
from perilscope.plans.feeds import ALERT_POLLS, gated_alerts
from perilscope.plans.rollup import ROLLUP_STORM_COLUMNS, alerts_by_region, dimension_rows, storms_by_region
from perilscope.plans.storms import AS_OF, STORM_RULES, newest_valid_rows, silver_rows
from perilscope.sources.inputs import read_input

PLACE = ["state_abbr", "hazard"]
# Storm types that severe-thunderstorm alerts warn of.
THUNDERSTORM_TYPES = ["Hail", "Thunderstorm Wind"]


def alert_hazard(event: str = "event") -> Column:
    """What an alert warns of: its event without the last word ("Flash Flood Warning": "Flash Flood")."""
    return F.regexp_replace(event, r" [^ ]*\z", "")


def storm_hazard(event_type: str = "event_type") -> Column:
    """The hazard that a storm's type counts as."""
    return F.when(F.col(event_type).isin(THUNDERSTORM_TYPES), "Severe Thunderstorm").otherwise(F.col(event_type))


def first_in_force(alerts: DataFrame) -> DataFrame:
    """Times that alerts cover as pieces that don't overlap, each with the earliest alert in force.

    ``alerts`` has ``state_abbr, hazard, effective, expires``; the pieces have ``begins``,
    ``ends`` and the alert's ``effective``.  An alert is the earliest from when all that took
    effect before it have expired.
    """
    longest = alerts.groupBy(*PLACE, "effective").agg(F.max("expires").alias("ends"))
    earlier = running_best(longest, PLACE, "effective", "ends", own=False)
    return earlier.withColumn("begins", F.greatest("effective", "best")).where("begins < ends").drop("best")


def verify_alerts(alerts: DataFrame, storms: DataFrame) -> DataFrame:
    """Per hazard: alerts, those that came true, storms, those warned of and their mean lead time.

    ``alerts`` has ``state_abbr, hazard, effective, expires``, ``storms`` has ``state_abbr,
    hazard, begin_time``.  Rows of equal times are counted first, so what a busy day adds to
    the sorting is bounded by its instants.
    """
    alerts = alerts.groupBy(*PLACE, "effective", "expires").agg(F.count(F.lit(1)).alias("alerts"))
    storms = storms.groupBy(*PLACE, "begin_time").agg(F.count(F.lit(1)).alias("storms"))

    begun = storms.select(*PLACE, F.col("begin_time").alias("at"), F.col("begin_time").alias("storm"))
    asked = alerts.withColumn("at", F.col("effective")).unionByName(begun, allowMissingColumns=True)
    followed = running_best(asked, PLACE, "at", "storm", later=True).where("alerts IS NOT NULL")
    of_alerts = followed.select("hazard", "alerts", F.when(F.col("best") < F.col("expires"), F.col("alerts")).alias("verified"))

    pieces = first_in_force(alerts).select(*PLACE, F.col("begins").alias("at"), F.struct("begins", "ends", "effective").alias("piece"))
    asked = storms.withColumn("at", F.col("begin_time")).unionByName(pieces, allowMissingColumns=True)
    covered = running_best(asked, PLACE, "at", "piece").where("storms IS NOT NULL")
    warned = F.col("best.ends") > F.col("begin_time")
    lead = F.unix_micros("begin_time") - F.unix_micros("best.effective")
    of_storms = covered.select(
        "hazard", "storms", F.when(warned, F.col("storms")).alias("warned"),
        F.when(warned, lead.cast("decimal(20,0)") * F.col("storms")).alias("lead"),
    )

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast("bigint")

    return of_alerts.unionByName(of_storms, allowMissingColumns=True).groupBy("hazard").agg(
        total("alerts").alias("alert_count"),
        total("verified").alias("verified_alerts"),
        total("storms").alias("storm_count"),
        total("warned").alias("warned_storms"),
        (F.sum("lead").cast("double") / F.sum("warned") / 60_000_000).alias("mean_lead_minutes"),
    )


def alert_verification(spark: SparkSession, folder: str) -> DataFrame:
    """How many alerts came true and how many storms were warned of, per hazard, while alerts were fetched."""
    dimension, polls = dimension_rows(spark, folder), read_input(spark, folder, ALERT_POLLS)
    columns = ["id", "fetched_at", "landing_path", "pos", "state_abbr", "event", "effective", "expires"]
    latest = latest_per_key(gated_alerts(polls).select(*columns), ["id"], ["fetched_at", "landing_path", "pos"])
    alerts = alerts_by_region(latest, dimension).where("expires > effective").withColumn("hazard", alert_hazard())

    valid = valid_rows(apply_checks(read_input(spark, folder, "storm_details"), STORM_RULES))
    silver = silver_rows(newest_valid_rows(valid, [*ROLLUP_STORM_COLUMNS, "EVENT_TYPE"]), AS_OF)
    storms = storms_by_region(silver, dimension).withColumn("hazard", storm_hazard())
    first, last = polls.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    return verify_alerts(alerts, storms.where(F.col("begin_time").between(F.lit(first), F.lit(last))))
