"""Storm bronze, quarantine and silver tables on made-up extract rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from perilscope.lake import Lake
from perilscope.plans.storms import BRONZE, QUARANTINE, SILVER, build_storm_silver, load_storm_extracts
from tests import builders as b

OLD = "StormEvents_details-ftp_v1.0_d2021_c20220415.csv.gz"
NEW = "StormEvents_details-ftp_v1.0_d2021_c20230917.csv.gz"


def _raw(spark):
    return b.storm_rows(spark, [
        b.storm(1, "ALPHA", "01-MAY-21 10:00:00", OLD, damage="1.00K"),
        b.storm(1, "ALPHA", "01-MAY-21 10:00:00", NEW, damage="9.00K"),  # corrected later
        b.storm(2, "ALPHA", "02-MAY-21 10:00:00", OLD),  # absent from the newer file
        b.storm(3, "BETA", "03-MAY-21 10:00:00", NEW, magnitude=501.0),  # warn only
        b.storm(3, "BETA", "03-MAY-21 10:00:00", NEW, magnitude=501.0),  # exact repeat
        b.storm(None, "BETA", "03-MAY-21 10:00:00", NEW),  # error
        b.storm(4, "", "04-MAY-21 10:00:00", NEW, fips=100),  # two errors
        b.storm(5, "BETA", "30-APR-96 10:00:00", NEW),  # year 2096: dropped by silver
        b.storm(6, "BETA", "05-MAY-22 10:00:00", NEW, end="04-MAY-22 10:00:00"),  # ends before it begins
        b.storm(7, "BETA", "05-MAY-22 10:00:00", NEW, end="05-MAY-22 10:00:00"),  # equal end is kept
    ])


def test_load_upserts_newest_and_appends_flags(spark):
    lake = Lake.fresh(spark, "test_storm_load")
    bronze, quarantine = load_storm_extracts(lake, _raw(spark))
    rows = {r.EVENT_ID: r for r in bronze.collect()}
    assert sorted(rows) == [1, 2, 3, 5, 6, 7]
    assert rows[1].DAMAGE_PROPERTY == "9.00K" and rows[1].source_file == NEW
    assert rows[2].source_file == OLD
    assert quarantine.count() == 4
    bronze_again, quarantine_again = load_storm_extracts(lake, _raw(spark))
    assert sorted(map(tuple, bronze_again.collect())) == sorted(map(tuple, bronze.collect()))
    # A plain reload appends the same flagged rows again.
    assert quarantine_again.count() == 8
    assert len(lake.versions(*BRONZE)) == 2


def test_idempotent_quarantine_append(spark):
    lake = Lake.fresh(spark, "test_storm_idempotent")
    for _ in range(3):
        _, quarantine = load_storm_extracts(lake, _raw(spark), idempotent_quarantine=True)
    assert quarantine.count() == 4
    assert lake.read(*QUARANTINE).filter(F.col("EVENT_ID") == 3).count() == 2


def test_silver_replaces_partitions_and_filters_times(spark):
    lake = Lake.fresh(spark, "test_storm_silver")
    load_storm_extracts(lake, _raw(spark))
    silver = build_storm_silver(lake, "2025-01-01T00:00:00Z")
    assert sorted(r.event_id for r in silver.collect()) == [1, 2, 3, 7]
    row = silver.filter("event_id = 1").first()
    assert (row.damage_property_usd, row.damage_total_usd, row.event_year, row.event_month) == (9000.0, 9000.0, 2021, 5)
    assert row.begin_time == dt.datetime(2021, 5, 1, 10)
    parts = sorted(n for n in os.listdir(lake.path(*SILVER).replace("file:", "")) if n.startswith("event_year="))
    assert parts == ["event_year=2021", "event_year=2022"]
    load_storm_extracts(lake, _raw(spark).filter("EVENT_ID <> 7"))
    rebuilt = build_storm_silver(lake, "2021-06-01T00:00:00Z")
    assert sorted(r.event_id for r in rebuilt.collect()) == [1, 2, 3]
    parts = sorted(n for n in os.listdir(lake.path(*SILVER).replace("file:", "")) if n.startswith("event_year="))
    assert parts == ["event_year=2021"]


def test_checks_run_on_a_stream(spark):
    lake = Lake.fresh(spark, "test_storm_stream_checks")
    source = lake.path("landing", "storm_rows")
    _raw(spark).write.parquet(source)
    from perilscope.operators.checks import split_by_checks
    from perilscope.plans.storms import STORM_RULES

    stream = spark.readStream.schema(_raw(spark).schema).parquet(source)
    _, flagged = split_by_checks(stream, STORM_RULES)
    query = (flagged.writeStream.format("parquet").option("checkpointLocation", f"{lake.root}/_checkpoints/flags")
             .trigger(availableNow=True).start(lake.path("quarantine", "streamed")))
    query.awaitTermination()
    assert lake.read("quarantine", "streamed").count() == 4


def test_silver_stamp_can_be_injected(spark):
    from perilscope.plans.storms import newest_valid_rows, silver_rows
    from perilscope.operators.checks import apply_checks, valid_rows
    from perilscope.plans.storms import STORM_RULES

    stamp = F.lit("2025-01-02T03:04:05Z").cast("timestamp")
    rows = silver_rows(newest_valid_rows(valid_rows(apply_checks(_raw(spark), STORM_RULES))), "2025-01-01T00:00:00Z",
                       stamp=stamp)
    assert {r._ingestion_timestamp for r in rows.collect()} == {dt.datetime(2025, 1, 2, 3, 4, 5)}


def test_an_older_file_loaded_later_does_not_win(spark):
    def load(lake, *files):
        raw = _raw(spark)
        for created, state in files:
            name = f"StormEvents_details-ftp_v1.0_d2020_c{created}.csv.gz"
            rows = raw.limit(1).withColumns({"EVENT_ID": F.lit(990), "STATE": F.lit(state), "source_file": F.lit(name)})
            bronze, _ = load_storm_extracts(lake, rows)
        return bronze.where("EVENT_ID = 990").first().STATE

    old, new = ("20210101", "OLD"), ("20220101", "NEW")
    assert load(Lake.fresh(spark, "order"), old, new) == load(Lake.fresh(spark, "order"), new, old) == "NEW"
