"""Named row expectations that drop failing rows, and counts of what they drop.

An expectation is a SQL predicate or a Column.  A row passes only when the predicate
is TRUE; FALSE and NULL both fail, so a missing coordinate fails a range check.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Expectations = Mapping[str, "str | Column"]


def _passes(predicate: "str | Column") -> Column:
    column = F.expr(predicate) if isinstance(predicate, str) else predicate
    return F.coalesce(column, F.lit(False))


def expect_all_or_drop(df: DataFrame, expectations: Expectations) -> DataFrame:
    """Keep rows that pass every expectation; works on batch and streaming frames."""
    keep = F.lit(True)
    for predicate in expectations.values():
        keep = keep & _passes(predicate)
    return df.filter(keep)


def failure_flags(expectations: Expectations) -> dict[str, Column]:
    """One 0/1 column per expectation: 1 when the row fails it."""
    return {name: F.when(_passes(p), F.lit(0)).otherwise(F.lit(1)) for name, p in expectations.items()}


def failed_expectations(expectations: Expectations) -> Column:
    """Names of the expectations that a row fails, in ascending order."""
    names = [F.when(~_passes(p), F.lit(name)) for name, p in sorted(expectations.items())]
    return F.array_compact(F.array(*names))


def observe_failures(df: DataFrame, metric_name: str, expectations: Expectations) -> DataFrame:
    """Attach per-expectation failure counts as observed metrics of the query.

    On a stream the counts of each micro-batch show up in the query progress under
    ``metric_name``; the rows themselves pass through unchanged.
    """
    flags = failure_flags(expectations)
    any_failed = F.greatest(*flags.values()) if len(flags) > 1 else next(iter(flags.values()))
    metrics = [F.sum(flag).alias(name) for name, flag in flags.items()]
    metrics.append(F.sum(any_failed).alias("all"))
    metrics.append(F.count(F.lit(1)).alias("rows"))
    return df.observe(metric_name, *metrics)


def expectation_failures(df: DataFrame, expectations: Expectations) -> DataFrame:
    """Rows failing each expectation, plus ``all``: rows failing at least one.

    Returns (expectation string, failed_rows bigint) with every expectation present.
    One aggregation pass computes all counts.
    """
    flags = failure_flags(expectations)
    names = list(flags)
    any_failed = F.greatest(*flags.values()) if len(flags) > 1 else flags[names[0]]
    sums = [F.coalesce(F.sum(flags[n]), F.lit(0)).cast("bigint").alias(f"c{i}") for i, n in enumerate(names)]
    sums.append(F.coalesce(F.sum(any_failed), F.lit(0)).cast("bigint").alias(f"c{len(names)}"))
    totals = df.agg(*sums)
    pairs = ", ".join(f"'{n}', c{i}" for i, n in enumerate(names + ["all"]))
    return totals.selectExpr(f"stack({len(names) + 1}, {pairs}) AS (expectation, failed_rows)")
