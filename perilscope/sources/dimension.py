"""The region dimension: a seed list of region codes, abbreviations and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.lake import Lake

DIMENSION_TABLE = "dim_state"


def read_state_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The seed as published: a header CSV read entirely as text."""
    schema = "state_fips string, state_abbr string, state_name string"
    return spark.read.csv(path, header=True, schema=schema, enforceSchema=False)


def conform_state_dimension(seed: DataFrame) -> DataFrame:
    """state_fips as an integer ('01' is 1, non-integers NULL); names copied exactly."""
    return seed.select(
        F.col("state_fips").try_cast("int").alias("state_fips"),
        F.col("state_abbr").cast("string").alias("state_abbr"),
        F.col("state_name").cast("string").alias("state_name"),
    )


def load_state_dimension(lake: Lake, seed: DataFrame, layers: tuple[str, ...] = ("silver", "gold")) -> DataFrame:
    """Replace the dimension (rows and schema) in each layer, creating namespaces if missing.

    Returns the stored dimension of the first layer.
    """
    dimension = conform_state_dimension(seed)
    stored = None
    for layer in layers:
        table = lake.replace(dimension, layer, DIMENSION_TABLE)
        stored = stored if stored is not None else table
    return stored
