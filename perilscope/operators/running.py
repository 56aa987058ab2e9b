"""The greatest or least value up to each row's time, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perilscope.functions.times import utc_date


def running_best(rows: DataFrame, keys: Sequence[str], at: str, value: str, later: bool = False, own: bool = True) -> DataFrame:
    """``rows`` with ``best``: the greatest ``value`` of rows with equal ``keys`` up to the time ``at``.

    With ``later`` it is the least value from ``at`` on.  Rows of the same instant count
    unless ``own`` is false.  NULL values are passed over; rows with a NULL key or time are
    left out.  A group is sorted day by day, and its days by one row each.
    """
    pick, either = (F.min, F.least) if later else (F.max, F.greatest)
    step = 0 if own else 1
    near = (step, Window.unboundedFollowing) if later else (Window.unboundedPreceding, -step)
    far = (1, Window.unboundedFollowing) if later else (Window.unboundedPreceding, -1)
    dated = rows.withColumn("__day", utc_date(at))
    within = Window.partitionBy(*keys, "__day").orderBy(F.unix_micros(at)).rangeBetween(*near)
    days = dated.groupBy(*keys, "__day").agg(pick(value).alias("__best"))
    across = Window.partitionBy(*keys).orderBy("__day").rowsBetween(*far)
    beyond = days.select(*keys, "__day", pick("__best").over(across).alias("__beyond"))
    joined = dated.withColumn("__within", pick(value).over(within)).join(beyond, [*keys, "__day"])
    return joined.select(*rows.columns, either("__within", "__beyond").alias("best"))
