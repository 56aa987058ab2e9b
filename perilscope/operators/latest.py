"""Keep one row per key: the one with the greatest ordering value.

Implemented as an aggregation (``max`` of a struct that leads with the ordering
columns) rather than a window, so every map task first reduces its own rows of a key
to one.  A key that holds a large share of all rows then costs no more in the
shuffle than any other key, and no task has to sort a whole hot group.
Ties on the ordering columns go to the greatest remaining content, deterministically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by`` tuple.

    With ``count_as`` the result also holds the number of rows seen for the key.
    """
    payload = [c for c in df.columns if c not in keys and c not in order_by]
    best = F.max(F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in payload])).alias("__best")
    aggs = [best]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"__best.{c}").alias(c) for c in df.columns if c not in keys]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)
