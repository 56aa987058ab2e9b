"""Compute cost of the hazard workload from billing usage records.

Usage records are attributed to job and pipeline names, narrowed to this workload's
jobs and pipelines by name pattern, priced by the USD list price whose validity
interval holds the usage start, and summarised by named measures over declared
dimensions.  Costs are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perilscope.operators.broadcast import broadcast_if_small
from perilscope.operators.intervals import interval_join, latest_start_wins
from perilscope.operators.measures import measure_query
from perilscope.sources.inputs import read_input

# Names of this workload's jobs and pipelines (unanchored, case-sensitive patterns).
JOB_NAME_PATTERN = "hazard_ingestion_job|storm_events_etl|gold_etl"
PIPELINE_NAME_PATTERN = "dlt_earthquakes_pipeline|dlt_alerts_pipeline|dlt_gold_pipeline"
PRICE_CURRENCY = "USD"
BUDGET_CAP_USD = 400

# The declared billing measures and dimensions.
COST_DIMENSIONS = ["resource_name", "usage_date", "sku_name"]


def cost_measures(cap: float = BUDGET_CAP_USD) -> dict[str, str]:
    return {
        "total_cost_usd": "sum(cost_usd)",
        "pct_of_cap": f"CAST(sum(cost_usd) AS DOUBLE) / {cap} * 100",
        "record_count": "count(1)",
    }


PRICED_COLUMNS = [
    "usage_date", "usage_start_time", "sku_name", "usage_quantity", "resource_name", "unit_price_usd", "cost_usd",
]


def attribute_usage_rows(usage: DataFrame, jobs: DataFrame, pipelines: DataFrame) -> DataFrame:
    """Usage with job_name, pipeline_name and resource_name (job name, else pipeline name).

    Both joins are left joins on the nested ids, so every matching version of a job or
    pipeline gives a row.  The lookup tables are broadcast after a size check, which
    also keeps a job with a large share of usage from skewing a shuffle.
    """
    j = broadcast_if_small(jobs.select(F.col("job_id").alias("__job_id"), F.col("name").alias("job_name")),
                           rows_of=jobs)
    p = broadcast_if_small(
        pipelines.select(F.col("pipeline_id").alias("__pipeline_id"), F.col("name").alias("pipeline_name")),
        rows_of=pipelines,
    )
    joined = usage.join(j, usage["usage_metadata.job_id"] == j["__job_id"], "left")
    joined = joined.join(p, joined["usage_metadata.pipeline_id"] == p["__pipeline_id"], "left")
    return joined.drop("__job_id", "__pipeline_id").withColumn(
        "resource_name", F.coalesce("job_name", "pipeline_name")
    )


def workload_filter(attributed: DataFrame, job_pattern: str = JOB_NAME_PATTERN,
                    pipeline_pattern: str = PIPELINE_NAME_PATTERN) -> DataFrame:
    """Rows whose job name or pipeline name matches its pattern; NULL names never match."""
    matches = F.coalesce(F.col("job_name").rlike(job_pattern), F.lit(False)) | F.coalesce(
        F.col("pipeline_name").rlike(pipeline_pattern), F.lit(False)
    )
    return attributed.filter(matches)


def price_usage(usage: DataFrame, prices: DataFrame, currency: str = PRICE_CURRENCY) -> DataFrame:
    """Add unit_price_usd and cost_usd = usage_quantity * unit price (exact decimal).

    Every price of the SKU in ``currency`` whose [start, end) holds the usage start
    gives a row; without one both stay NULL.
    """
    local = prices.filter(F.col("currency_code") == currency)
    priced = interval_join(
        usage, local, on=["sku_name"], at="usage_start_time", start="price_start_time", end="price_end_time",
        values={"unit_price_usd": "pricing.default"},
    )
    return priced.withColumn("cost_usd", F.col("usage_quantity") * F.col("unit_price_usd"))


def priced_usage_rows(usage: DataFrame, jobs: DataFrame, pipelines: DataFrame, prices: DataFrame) -> DataFrame:
    """Workload usage, attributed and priced."""
    workload = workload_filter(attribute_usage_rows(usage, jobs, pipelines))
    return price_usage(workload, prices).select(*PRICED_COLUMNS)


def names_over_time(versions: DataFrame, key: str) -> DataFrame:
    """``key, name, since, until``: when each name of a job or pipeline was valid.

    A name holds from its ``change_time`` to the next one; the first one also before that.
    """
    changes = versions.where(F.col(key).isNotNull()).groupBy(key, "change_time").agg(F.max("name").alias("name"))
    in_order = Window.partitionBy(key).orderBy("change_time")
    return changes.select(
        key, "name",
        F.when(F.row_number().over(in_order) > 1, F.col("change_time")).alias("since"),
        F.lead("change_time").over(in_order).alias("until"),
    )


def budget_days(usage: DataFrame, jobs: DataFrame, pipelines: DataFrame, prices: DataFrame, cap: float = BUDGET_CAP_USD) -> DataFrame:
    """Cost of this workload per day, in all up to that day, and as a share of ``cap`` in percent.

    Every usage record counts once, under the names that were valid when it started; one
    without a price costs nothing, and corrections are negative.
    """
    named = usage.select(
        "usage_date", "usage_start_time", "sku_name", "usage_quantity", "usage_metadata.job_id", "usage_metadata.pipeline_id"
    )
    for kind, versions in (("job", jobs), ("pipeline", pipelines)):
        names = names_over_time(versions, f"{kind}_id")
        named = interval_join(named, names, [f"{kind}_id"], "usage_start_time", "since", "until", {f"{kind}_name": "name"})
    local = prices.where(F.col("currency_code") == PRICE_CURRENCY)
    single = latest_start_wins(local, ["sku_name"], "price_start_time", "price_end_time", "pricing.default")
    priced = interval_join(workload_filter(named), single, ["sku_name"], "usage_start_time", "start", "end", {"price": "value"})
    cost = F.coalesce(F.col("usage_quantity") * F.col("price"), F.lit(0))
    days = priced.groupBy("usage_date").agg(F.sum(cost).cast("decimal(38,12)").alias("cost_usd"))
    # One row a day, so this window stays small however much usage there is.
    so_far = F.sum("cost_usd").over(Window.orderBy("usage_date")).cast("decimal(38,12)")
    return days.withColumn("running_cost_usd", so_far).withColumn("pct_of_cap", F.col("running_cost_usd").cast("double") / cap * 100)


def _billing(spark: SparkSession, folder: str):
    return tuple(read_input(spark, folder, t) for t in ("billing_usage", "billing_jobs", "billing_pipelines",
                                                        "list_prices"))


# Jobs over an input folder.


def attribute_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Job, pipeline and resource name behind every usage record."""
    usage, jobs, pipelines, _ = _billing(spark, folder)
    return attribute_usage_rows(usage, jobs, pipelines).select("record_id", "job_name", "pipeline_name",
                                                               "resource_name")


def usage_resource_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed usage of this workload's jobs and pipelines."""
    usage, jobs, pipelines, _ = _billing(spark, folder)
    return workload_filter(attribute_usage_rows(usage, jobs, pipelines)).select("record_id", "resource_name")


def price_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every usage record priced by the USD list price valid at its start."""
    usage, _, _, prices = _billing(spark, folder)
    return price_usage(usage, prices).select(
        "record_id", "sku_name", "usage_start_time", "usage_quantity", "unit_price_usd", "cost_usd"
    )


def priced_usage(spark: SparkSession, folder: str) -> DataFrame:
    """This workload's usage, attributed and priced."""
    return priced_usage_rows(*_billing(spark, folder))


def total_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Total priced cost of this workload (unpriced usage ignored)."""
    return measure_query(priced_usage(spark, folder), [], {"total_cost_usd": cost_measures()["total_cost_usd"]})


def pct_of_cap(spark: SparkSession, folder: str, cap: float = BUDGET_CAP_USD) -> DataFrame:
    """Total priced cost as a percentage of the budget cap."""
    return measure_query(priced_usage(spark, folder), [], {"pct_of_cap": cost_measures(cap)["pct_of_cap"]})


def usage_record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Usage records of this workload, priced or not."""
    return measure_query(priced_usage(spark, folder), [], {"record_count": cost_measures()["record_count"]})


def _cost_by(spark: SparkSession, folder: str, dimension: str) -> DataFrame:
    return measure_query(priced_usage(spark, folder), [dimension], {"total_cost_usd": "sum(cost_usd)"})


def cost_by_resource(spark: SparkSession, folder: str) -> DataFrame:
    """Priced cost per job or pipeline name."""
    return _cost_by(spark, folder, "resource_name")


def cost_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Priced cost per usage day."""
    return _cost_by(spark, folder, "usage_date")


def cost_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Priced cost per SKU."""
    return _cost_by(spark, folder, "sku_name")


def cost_measures_by_all_dims(spark: SparkSession, folder: str) -> DataFrame:
    """All declared measures over all declared dimensions at once."""
    return measure_query(priced_usage(spark, folder), COST_DIMENSIONS, cost_measures())


def unpriced_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Workload usage without a USD price, per SKU."""
    unpriced = priced_usage(spark, folder).filter(F.col("cost_usd").isNull())
    return unpriced.groupBy("sku_name").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.sum("usage_quantity").alias("usage_quantity_sum"),
        F.min("usage_start_time").alias("first_start"),
        F.max("usage_start_time").alias("last_start"),
    )


def budget_burn(spark: SparkSession, folder: str) -> DataFrame:
    """How this workload uses up its budget day by day, each usage record charged once."""
    return budget_days(*_billing(spark, folder))
