"""Top-k groups by a summed value, with a deterministic tie-break."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k_by_sum(df: DataFrame, group: Sequence[str], value: str, k: int, tie_break: Sequence[str]) -> DataFrame:
    """The ``k`` groups with the largest ``sum(value)``, ties by ``tie_break`` ascending.

    Plans as a partial aggregation followed by a take-ordered, so only k rows per task
    reach the final step.
    """
    totals = df.groupBy(*group).agg(F.sum(value).alias(value))
    return totals.orderBy(F.desc(value), *[F.asc(c) for c in tie_break]).limit(k)
