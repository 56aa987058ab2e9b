"""Named measures evaluated over any subset of declared dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def measure_query(df: DataFrame, dimensions: Sequence[str], measures: Mapping[str, "str | Column"]) -> DataFrame:
    """One row per distinct combination of ``dimensions`` (NULL is its own group).

    Each measure is an aggregate SQL expression or Column, output under its name.
    With no dimensions the result is one row over all input.
    """
    aggs = [(F.expr(m) if isinstance(m, str) else m).alias(name) for name, m in measures.items()]
    if not dimensions:
        return df.agg(*aggs)
    return df.groupBy(*dimensions).agg(*aggs)
