"""Input tables stored as one Parquet file or folder per table under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
