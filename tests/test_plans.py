"""Plan shape and whole-table properties of the jobs over the input tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from perilscope.plans import feeds, rollup


def _executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def _gold(spark, folder):
    dim = rollup.dimension_rows(spark, folder)
    return rollup.hazard_rollup(*rollup.region_inputs(spark, folder, dim), dim)


def test_rollup_plan_stays_on_the_jvm_and_scans_each_source_once(spark, folder):
    plan = _executed(_gold(spark, folder))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
    scans = re.findall(r"FileScan parquet \[[^\]]*\][^\n]*Location: InMemoryFileIndex\(1 paths\)\[([^\]]+)\]", plan)
    tables = [s.rsplit("/", 1)[-1] for s in scans]
    for table in ("storm_details.parquet", "quake_polls.parquet", "alert_polls.parquet"):
        assert tables.count(table) == 1, tables
    storm_scan = next(line for line in plan.splitlines() if "storm_details.parquet" in line)
    assert "EPISODE_NARRATIVE" not in storm_scan
    # One shuffle for the three-source aggregate, one for the storm dedupe.
    assert plan.count("Exchange hashpartitioning") == 2


def test_gold_counts_sum_to_region_rows(spark, folder):
    gold = _gold(spark, folder)
    totals = gold.agg(F.sum("earthquake_count"), F.sum("alert_count"), F.sum("storm_event_count")).first()
    assert totals[0] == rollup.quake_state_filter(spark, folder).count()
    assert totals[1] == rollup.alert_state_filter(spark, folder).count()
    assert totals[2] == rollup.storm_state_resolve(spark, folder).count()


def test_approx_distinct_within_tolerance(spark, folder):
    approx = {(r.state_abbr, r.activity_date): r.distinct_quakes
              for r in rollup.approx_distinct_quakes_daily(spark, folder).collect()}
    quakes = rollup.quakes_by_region(
        feeds.gated_quakes(spark.read.parquet(f"{folder}/quake_polls.parquet")), rollup.dimension_rows(spark, folder)
    )
    exact = {(r.state_abbr, r.d): r.n for r in quakes.groupBy(
        "state_abbr", rollup.utc_date("event_time").alias("d")).agg(F.count_distinct("id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.15 * n


def test_deduped_rollup_counts_each_quake_once(spark, folder):
    deduped = rollup.deduped_hazard_rollup(spark, folder).agg(F.sum("earthquake_count")).first()[0]
    distinct = rollup.quake_state_filter(spark, folder).select("id").distinct().count()
    sightings = rollup.quake_state_filter(spark, folder).count()
    assert deduped <= distinct <= sightings


def test_pricing_joins_are_broadcast_hash_joins_with_a_range_residual(spark, folder):
    from perilscope.plans import costs

    plan = _executed(costs.priced_usage(spark, folder))
    assert plan.count("BroadcastHashJoin") == 3
    for banned in ("SortMergeJoin", "CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert banned not in plan
    assert re.search(r"BroadcastHashJoin \[sku_name#\d+\], \[__k_sku_name#\d+\], LeftOuter, BuildRight, \(\(__start", plan)


def test_latest_rows_are_reduced_before_the_shuffle(spark, folder):
    for df in (feeds.quake_latest_sighting(spark, folder), feeds.alert_latest_sighting(spark, folder)):
        plan = _executed(df)
        exchange = plan.index("Exchange hashpartitioning")
        assert "partial_max(struct(" in plan[exchange:], plan
        assert "Window" not in plan
