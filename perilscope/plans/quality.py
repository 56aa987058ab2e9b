"""Data-quality reports on the storm bronze and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.lake import Lake
from perilscope.operators.checks import apply_checks, flags
from perilscope.plans.storms import STORM_RULES, load_storm_extracts
from perilscope.sources.inputs import read_input


def table_counts_row(bronze: DataFrame, quarantine: DataFrame) -> DataFrame:
    """bronze_count and quarantine_count side by side in one row."""
    b = bronze.agg(F.count(F.lit(1)).alias("bronze_count"))
    q = quarantine.agg(F.count(F.lit(1)).alias("quarantine_count"))
    return b.crossJoin(q)


def quarantine_rate_row(bronze: DataFrame, quarantine: DataFrame) -> DataFrame:
    """quarantine_count, and its percent of bronze plus quarantine rows (NULL when both are empty)."""
    counts = table_counts_row(bronze, quarantine)
    total = F.col("bronze_count") + F.col("quarantine_count")
    rate = F.when(total == 0, F.lit(None)).otherwise(F.col("quarantine_count") / total * 100)
    return counts.select("quarantine_count", rate.cast("double").alias("quarantine_rate_pct"))


def flag_counts(quarantine: DataFrame) -> DataFrame:
    """Flags per check name and criticality; a row failing three checks gives three flags."""
    return flags(quarantine).groupBy("check_name", "criticality").agg(F.count(F.lit(1)).alias("flag_count"))


def _loaded(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, DataFrame]:
    return load_storm_extracts(Lake.fresh(spark, name), read_input(spark, folder, "storm_details"))


# Jobs over an input folder: one load of every extract row, then the report.


def quarantine_table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze and quarantine sizes after one load of every extract row."""
    return table_counts_row(*_loaded(spark, folder, "quarantine_table_counts"))


def quarantine_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined share of bronze plus quarantine rows after one load."""
    return quarantine_rate_row(*_loaded(spark, folder, "quarantine_rate"))


def flags_by_check(spark: SparkSession, folder: str) -> DataFrame:
    """Quality flags per check and criticality after one load."""
    return flag_counts(_loaded(spark, folder, "flags_by_check")[1])


def quarantine_rate_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract file: rows, rows with an error, flagged rows and the flagged share in percent.

    Points at extract files that need a look before their rows are trusted.
    """
    checked = apply_checks(read_input(spark, folder, "storm_details"), STORM_RULES)
    errors, warnings = F.size("_errors"), F.size("_warnings")
    per_file = checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(errors > 0).alias("error_rows"),
        F.count_if((errors + warnings) > 0).alias("flagged_rows"),
    )
    return per_file.withColumn("flagged_pct", F.col("flagged_rows") / F.col("row_count") * 100)
