"""Join each row to the rows of a validity-interval table that hold at its instant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perilscope.operators.broadcast import DEFAULT_MAX_BROADCAST_ROWS, has_at_most

# Length of the time buckets that a large interval table is joined by.
BUCKET_DAYS = 30


def interval_join(
    facts: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    at: str,
    start: str,
    end: str,
    values: dict[str, str],
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Attach ``values`` of every interval row with equal ``on`` keys and ``start <= at < end``.

    A NULL ``start`` or ``end`` is open.  Intervals are half-open, so an instant exactly at
    a change takes the new row.  An interval table of up to ``max_broadcast_rows`` rows is
    sent to every task, so a key with many facts never moves.  A larger one is joined on the
    keys and a time bucket: each interval stands once in every bucket that it reaches, within
    the time of the facts, so one key's facts spread over as many tasks as it has buckets.
    """
    right = intervals.select(
        *[F.col(k).alias(f"__k_{k}") for k in on],
        F.col(start).alias("__start"),
        F.col(end).alias("__end"),
        *[F.col(src).alias(dst) for dst, src in values.items()],
    )
    if has_at_most(intervals, max_broadcast_rows):
        right = F.broadcast(right)
    elif not facts.isStreaming:
        facts, right = _in_buckets(facts, right, at)
    cond = [facts[k] == right[f"__k_{k}"] for k in on]
    cond += [facts[b] == right["__bucket"] for b in ("__at_bucket",) if b in facts.columns]
    begun = F.when(right["__start"] <= facts[at], right["__start"])  # NULL before the start; an open start is NULL itself
    cond += [right["__start"].eqNullSafe(begun), right["__end"].isNull() | (facts[at] < right["__end"])]
    joined = facts.join(right, cond, how)
    return joined.drop(*[f"__k_{k}" for k in on], "__start", "__end", "__bucket", "__at_bucket")


def _in_buckets(facts: DataFrame, intervals: DataFrame, at: str) -> tuple[DataFrame, DataFrame]:
    """Facts with the bucket of their instant, and intervals once for each bucket they reach."""
    def bucket(time: str):
        return F.floor(F.unix_micros(F.col(time).cast("timestamp")) / (BUCKET_DAYS * 86_400_000_000))

    facts = facts.withColumn("__at_bucket", bucket(at))
    first, last = (F.lit(b).cast("bigint") for b in facts.agg(F.min("__at_bucket"), F.max("__at_bucket")).first())
    reached = intervals.withColumns({
        "__from": F.greatest(bucket("__start"), first), "__to": F.least(bucket("__end"), last),
    }).where("__from <= __to")
    return facts, reached.withColumn("__bucket", F.explode(F.sequence("__from", "__to"))).drop("__from", "__to")


def latest_start_wins(intervals: DataFrame, on: Sequence[str], start: str, end: str, value: str) -> DataFrame:
    """``on, start, end, value`` as intervals that don't overlap: the one that started last holds.

    Joined to these, a fact matches once at most.  Of intervals with one start the greatest
    value holds.
    """
    rows = intervals.select(*on, F.col(start).alias("start"), F.col(end).alias("end"), F.col(value).alias("value"))
    cuts = rows.select(*on, F.explode(F.array("start", "end")).alias("at")).where("at IS NOT NULL").distinct()
    pieces = cuts.withColumn("until", F.lead("at").over(Window.partitionBy(*on).orderBy("at")))
    held = interval_join(pieces, rows, on, "at", "start", "end", {"since": "start", "value": "value"}, how="inner")
    return held.groupBy(*on, F.col("at").alias("start"), F.col("until").alias("end")).agg(
        F.max(F.struct("since", "value"))["value"].alias("value")
    )
