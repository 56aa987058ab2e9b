"""Joins of many rows to a table with one row per key, where a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one in this many rows is hot, so there are fewer hot keys than this.
HOT_SHARE = 1000


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], weight: str) -> DataFrame:
    """``rows`` with the other columns of the row of ``table`` that has their ``keys``.

    ``weight`` is a column of ``table`` with the number of rows that each key may meet; it is
    left out of the result.  Hot keys, at most ``HOT_SHARE`` by their weights, are sent to
    every task, so their rows stay where they are; all others are shuffled.
    """
    total = table.agg(F.sum(weight)).first()[0] or 0
    values = F.struct(*[c for c in table.columns if c not in keys and c != weight]).alias("found")
    hot = F.col(weight) * HOT_SHARE > total
    few, many = (table.where(part).select(*keys, values) for part in (hot, ~hot))
    marked = rows.join(F.broadcast(few), keys, "left")
    rest = marked.where("found is null").drop("found").join(many, keys)
    return marked.where("found is not null").unionByName(rest).select(*rows.columns, "found.*")
