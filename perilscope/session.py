"""Session settings the jobs are designed for, applied only where the caller set nothing."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and shuffles from runtime sizes, splits skewed
# join partitions and sizes the tasks of rebalanced writes; days are cut in UTC.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended(spark: SparkSession) -> dict[str, str]:
    """Set each recommended option the session does not set explicitly; returns what was set."""
    applied = {}
    explicit = dict(spark.sparkContext.getConf().getAll())
    for key, value in RECOMMENDED.items():
        if key not in explicit:
            spark.conf.set(key, value)
            applied[key] = value
    return applied
