"""Table storage behaviour and the job runner."""

from __future__ import annotations

import os

from perilscope.__main__ import jobs, main
from perilscope.lake import Lake


def test_versions_skip_unfinished_writes(spark):
    lake = Lake.fresh(spark, "test_versions")
    lake.commit_version(spark.range(3), "bronze", "t")
    # A folder left by a write that never finished.
    os.makedirs(lake.path("bronze", "t").replace("file:", "") + "/v000002", exist_ok=True)
    assert lake.versions("bronze", "t") == [1]
    assert lake.read_current("bronze", "t").count() == 3
    lake.commit_version(spark.range(5), "bronze", "t")
    assert lake.versions("bronze", "t") == [1, 3]
    assert lake.read_current("bronze", "t").count() == 5


def test_replace_swaps_rows_and_schema(spark):
    lake = Lake.fresh(spark, "test_replace")
    lake.replace(spark.range(3), "silver", "t")
    out = lake.replace(spark.range(2).selectExpr("id", "'x' AS tag"), "silver", "t")
    assert out.columns == ["id", "tag"] and out.count() == 2


def test_job_runner_lists_and_runs(spark, data_root, tmp_path, capsys):
    assert {"hazard_daily_rollup", "priced_usage", "storm_checks", "earthquake_ingest"} <= set(jobs())
    assert main(["--list"]) == 0
    assert "top_storm_states:" in capsys.readouterr().out
    out = str(tmp_path / "top")
    assert main(["top_storm_states", f"{data_root}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_partitioned_replace_keeps_every_row(spark):
    lake = Lake.fresh(spark, "test_partitioned")
    rows = [(i, 2020 + (0 if i % 3 else i % 5)) for i in range(500)]
    out = lake.replace(spark.createDataFrame(rows, "id int, year int"), "silver", "t", partition_by=["year"])
    assert out.count() == 500
    assert sorted(r.year for r in out.select("year").distinct().collect()) == sorted({y for _, y in rows})


def test_recommended_settings_do_not_override_explicit_ones(spark):
    from perilscope.session import apply_recommended

    applied = apply_recommended(spark)
    assert "spark.sql.session.timeZone" not in applied
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
