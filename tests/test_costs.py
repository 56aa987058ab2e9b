"""Billing attribution and pricing on made-up usage rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from perilscope.plans.costs import attribute_usage_rows, budget_days, cost_measures, priced_usage_rows, workload_filter
from perilscope.operators.measures import measure_query

CHANGE = dt.datetime(2024, 9, 1)


def _tables(spark):
    usage = spark.createDataFrame(
        [
            ("r1", dt.date(2024, 8, 31), dt.datetime(2024, 8, 31, 23), "JOBS", Decimal("2.000000"), ("j1", None)),
            ("r2", dt.date(2024, 9, 1), CHANGE, "JOBS", Decimal("1.500000"), ("j1", None)),
            ("r3", dt.date(2024, 9, 1), CHANGE, "SERVING", Decimal("1.000000"), (None, "p1")),
            ("r4", dt.date(2024, 9, 2), CHANGE, "JOBS", Decimal("1.000000"), ("j9", None)),
            ("r5", dt.date(2024, 9, 2), CHANGE, "JOBS", Decimal("1.000000"), None),
            ("r6", dt.date(2024, 9, 2), CHANGE, "JOBS", Decimal("-1.000000"), ("j2", "p1")),
        ],
        "record_id string, usage_date date, usage_start_time timestamp, sku_name string, "
        "usage_quantity decimal(18,6), usage_metadata struct<job_id: string, pipeline_id: string>",
    )
    jobs = spark.createDataFrame(
        [("j1", "gold_etl_prod"), ("j1", "gold_etl_prod_v2"), ("j2", "Storm_Events_ETL_adhoc"), ("j9", "other")],
        "job_id string, name string",
    )
    pipelines = spark.createDataFrame([("p1", "dlt_alerts_pipeline_dev")], "pipeline_id string, name string")
    prices = spark.createDataFrame(
        [
            ("JOBS", "USD", dt.datetime(2024, 1, 1), CHANGE, (Decimal("0.100000"),)),
            ("JOBS", "USD", CHANGE, None, (Decimal("0.200000"),)),
            ("JOBS", "EUR", dt.datetime(2024, 1, 1), None, (Decimal("9.000000"),)),
            ("SERVING", "EUR", dt.datetime(2024, 1, 1), None, (Decimal("9.000000"),)),
        ],
        "sku_name string, currency_code string, price_start_time timestamp, price_end_time timestamp, "
        "pricing struct<default: decimal(18,6)>",
    )
    return usage, jobs, pipelines, prices


def test_attribution_multiplies_versions_and_prefers_job_names(spark):
    usage, jobs, pipelines, _ = _tables(spark)
    rows = sorted((r.record_id, r.resource_name) for r in attribute_usage_rows(usage, jobs, pipelines).collect())
    assert rows == [
        ("r1", "gold_etl_prod"), ("r1", "gold_etl_prod_v2"), ("r2", "gold_etl_prod"), ("r2", "gold_etl_prod_v2"),
        ("r3", "dlt_alerts_pipeline_dev"), ("r4", "other"), ("r5", None), ("r6", "Storm_Events_ETL_adhoc"),
    ]
    kept = sorted(r.record_id for r in workload_filter(attribute_usage_rows(usage, jobs, pipelines)).collect())
    # r6's job name does not match (case), but its pipeline name does.
    assert kept == ["r1", "r1", "r2", "r2", "r3", "r6"]


def test_pricing_edges(spark):
    priced = {(r.resource_name, r.usage_start_time, r.sku_name, r.usage_quantity): (r.unit_price_usd, r.cost_usd)
              for r in priced_usage_rows(*_tables(spark)).collect()}
    assert priced[("gold_etl_prod", dt.datetime(2024, 8, 31, 23), "JOBS", Decimal("2.000000"))] == (
        Decimal("0.100000"), Decimal("0.200000000000"))
    # Exactly at the change: the new price.
    assert priced[("gold_etl_prod", CHANGE, "JOBS", Decimal("1.500000"))] == (Decimal("0.200000"), Decimal("0.300000000000"))
    # No USD price: NULL price and cost.
    assert priced[("dlt_alerts_pipeline_dev", CHANGE, "SERVING", Decimal("1.000000"))] == (None, None)


def test_measures_add_up(spark):
    priced = priced_usage_rows(*_tables(spark))
    total = measure_query(priced, [], cost_measures()).first()
    by_all = measure_query(priced, ["resource_name", "usage_date", "sku_name"], cost_measures()).collect()
    assert total.record_count == 6 == sum(r.record_count for r in by_all)
    assert total.total_cost_usd == sum(r.total_cost_usd for r in by_all if r.total_cost_usd is not None)
    assert abs(total.pct_of_cap - float(total.total_cost_usd) / 400 * 100) < 1e-12


def test_a_renamed_job_is_charged_once(spark):
    usage, _, pipelines, prices = _tables(spark)
    jobs = spark.createDataFrame(
        [("j1", "gold_etl_prod", dt.datetime(2024, 8, 31, 23, 30)), ("j1", "other", CHANGE), ("j2", "other", CHANGE)],
        "job_id string, name string, change_time timestamp",
    )
    pipelines = pipelines.selectExpr("*", "timestamp'2025-01-01' change_time")
    days = budget_days(usage, jobs, pipelines, prices, cap=10).orderBy("usage_date").collect()
    # r1 ran before the first known name; r2 under a name that doesn't count; r3 has no price; r6 is a correction.
    assert [(r.usage_date.day, r.cost_usd, r.running_cost_usd) for r in days] == [
        (31, Decimal("0.2"), Decimal("0.2")), (1, 0, Decimal("0.2")), (2, Decimal("-0.2"), 0),
    ]
    assert [round(r.pct_of_cap, 9) for r in days] == [2, 2, 0]
