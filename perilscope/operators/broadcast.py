"""Broadcast hints that are given only behind a checked size bound."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is shipped whole to every task.
DEFAULT_MAX_BROADCAST_ROWS = 200_000

_checked: "weakref.WeakKeyDictionary[DataFrame, dict[int, bool]]" = weakref.WeakKeyDictionary()


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so checking a large table is cheap,
    and the answer is remembered for this DataFrame object.
    """
    verdicts = _checked.setdefault(df, {})
    if max_rows not in verdicts:
        verdicts[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return verdicts[max_rows]


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                       rows_of: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    ``rows_of`` names a frame whose row count bounds ``df``'s (``df`` is a projection
    of it), so projections of one lookup table share a single check.  Beyond the
    bound the join falls back to a shuffle join, where adaptive execution can still
    split skewed keys.
    """
    if df.isStreaming:
        return df
    return F.broadcast(df) if has_at_most(rows_of if rows_of is not None else df, max_rows) else df
