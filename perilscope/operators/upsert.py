"""Keyed upsert of a source frame into a target table, without a transactional store.

Matched keys take the source row, new keys are inserted and target keys missing from
the source stay; nothing is deleted.  The merged frame must be written to a new
location (see ``Lake.commit_version``), never over the files of the target it reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is absent from ``source``, plus every source row.

    ``source`` must hold one row per key (see ``latest_per_key``).  The anti join
    shuffles only the key columns of the source.
    """
    if target is None:
        return source
    untouched = target.join(source.select(*keys), list(keys), "left_anti")
    return untouched.unionByName(source, allowMissingColumns=True)


def content_hash(columns: Sequence[str]):
    """SHA-256 of a row's values under their names; NULLs hash alike, text is exact."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def upsert_changes(target: DataFrame, source: DataFrame, keys: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Counts of what an upsert does, in one row.

    keys_updated (matched, ``compare`` content differs), keys_unchanged (matched, same
    content), keys_inserted (source only), keys_kept (target only), rows_after.
    One full outer join on the keys carries only keys and content hashes.
    """
    t = target.select(*keys, content_hash(compare).alias("__t"))
    s = source.select(*keys, content_hash(compare).alias("__s"))
    joined = t.join(s, list(keys), "full")
    matched = F.col("__t").isNotNull() & F.col("__s").isNotNull()
    return joined.agg(
        F.count_if(matched & (F.col("__t") != F.col("__s"))).alias("keys_updated"),
        F.count_if(matched & (F.col("__t") == F.col("__s"))).alias("keys_unchanged"),
        F.count_if(F.col("__t").isNull()).alias("keys_inserted"),
        F.count_if(F.col("__s").isNull()).alias("keys_kept"),
        F.count(F.lit(1)).alias("rows_after"),
    )


def append_new_rows(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Rows of ``incoming`` that have no equal row (all columns, NULL-safe) in ``existing``.

    Repeats inside ``incoming`` are all kept.  The join key is a content hash, and the
    residual compares every column, so a hash collision cannot drop a row.  Stored
    copies are collapsed on their hash first (map-side), so a large group of equal
    stored rows does not pile onto one join partition.
    """
    if existing is None:
        return incoming
    cols = incoming.columns
    left = incoming.withColumn("__h", content_hash(cols))
    right = existing.select(*cols).withColumn("__h", content_hash(cols)).dropDuplicates(["__h"])
    r = right.select(F.struct(*cols).alias("__row"), F.col("__h").alias("__rh"))
    # One NULL-safe comparison of whole rows keeps the plan small however wide the rows are.
    cond = (left["__h"] == r["__rh"]) & F.struct(*[left[c] for c in cols]).eqNullSafe(r["__row"])
    return left.join(r, cond, "left_anti").drop("__h")
