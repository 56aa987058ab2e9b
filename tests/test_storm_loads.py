"""Bronze in parts: a load leaves the others alone, and files are loaded once."""

from __future__ import annotations

import datetime as dt
import gzip

from perilscope.lake import Lake
from perilscope.plans.storms import BRONZE, QUARANTINE, load_new_extracts, merge_into_bronze
from perilscope.sources.storm_extracts import EXTRACT_COLUMNS
from tests import builders as b

OLD, NEW = (f"StormEvents_details-ftp_v1.0_d2024_c{created}.csv.gz" for created in ("20240701", "20240801"))


def _files(lake):
    return set(lake.read_parts(*BRONZE).inputFiles())


def test_a_small_load_leaves_other_parts_alone(spark):
    lake = Lake.fresh(spark, "test_parts")
    merge_into_bronze(lake, b.storm_rows(spark, [b.storm(i, "ALPHA", "03-JUN-24 05:00:00", OLD) for i in range(200)]))
    before, earlier = _files(lake), lake.read_parts(*BRONZE)
    merge_into_bronze(lake, b.storm_rows(spark, [b.storm(7, "BETA", "03-JUN-24 05:00:00", NEW)]))
    assert len(before) > 8 and len(before & _files(lake)) == len(before) - 1
    states = {r.EVENT_ID: r.STATE for r in lake.read_parts(*BRONZE).collect()}
    assert len(states) == 200 and [i for i, state in states.items() if state == "BETA"] == [7]
    assert earlier.where("STATE = 'BETA'").count() == 0  # a reader keeps the version it began with


def test_parts_are_written_without_a_shuffle(spark):
    lake = Lake.fresh(spark, "test_parts_shuffle")
    spark.sparkContext.setJobGroup("parts", "parts")
    lake.commit_parts(spark.range(1000).selectExpr("id", "id % 4 as part"), "bronze", "numbers", "part")
    spark.sparkContext.setJobGroup("", "")
    tracker = spark.sparkContext.statusTracker()
    assert sum(len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup("parts")) == 1
    assert lake.read_parts("bronze", "numbers", [1, 2]).count() == 500


def _write(folder, name, *events):
    """Made-up events: id, state and damage."""
    lines = [",".join(EXTRACT_COLUMNS)]
    for event, state, damage in events:
        lines.append(f"{event},{state},1,3,Hail,03-JUN-24 05:00:00,,1.0,0,0,0,0,{damage},0.00K,text")
    (folder / name).write_bytes(gzip.compress("\n".join(lines).encode()))


def test_a_backlog_of_loads_is_merged_once(spark, tmp_path):
    names = [f"StormEvents_details-ftp_v1.0_d{year}_c{created}.csv.gz" for year, created in
             ((2024, "20240601"), (2024, "20240701"), (2023, "20240701"), (2024, "20240801"))]
    lake = Lake.fresh(spark, "test_backlog")
    _write(tmp_path, names[1], (1, "ALPHA", "1K"), (2, "ALPHA", "2K"), (3, "ALPHA", "3K"))
    load_new_extracts(lake, str(tmp_path))
    _write(tmp_path, names[0], (1, "ALPHA", "9K"), (5, "ALPHA", "1K"))  # older than what is stored
    _write(tmp_path, names[2], (2, "ALPHA", "1K"), (3, "ALPHA", "4K"), (3, "ALPHA", "2K"), (6, "", "1K"))  # of the same date
    _write(tmp_path, names[3], (1, "ALPHA", "1K"), (2, "ALPHA", "5K"), (5, "ALPHA", "2K"), (7, "ALPHA", "1K"))
    log = load_new_extracts(lake, str(tmp_path)).orderBy("created", "row_count").drop("files")
    assert [tuple(r) for r in log.collect()] == [
        (dt.date(2024, 6, 1), 1, 2, 0, 1, 0, 1, 4), (dt.date(2024, 7, 1), 1, 3, 0, 3, 0, 0, 3),
        (dt.date(2024, 7, 1), 1, 4, 1, 0, 1, 1, 4), (dt.date(2024, 8, 1), 1, 4, 0, 1, 2, 1, 5),
    ]
    assert len(lake.versions(*BRONZE)) == 2
    damages = {r.EVENT_ID: r.DAMAGE_PROPERTY for r in lake.read_parts(*BRONZE).collect()}
    assert damages == {1: "1K", 2: "5K", 3: "4K", 5: "2K", 7: "1K"}


def test_new_extract_files_are_loaded_once(spark, tmp_path):
    lake = Lake.fresh(spark, "test_new_files")

    def write(name, *events):
        _write(tmp_path, name, *events)

    write(OLD, (1, "ALPHA", "1K"), (2, "ALPHA", "1K"), (3, "", "1K"))
    assert load_new_extracts(lake, str(tmp_path)).count() == 1
    write(NEW, (1, "ALPHA", "2K"), (2, "ALPHA", "1K"), (4, "ALPHA", "1K"), (4, "ALPHA", "1K"))
    log = load_new_extracts(lake, str(tmp_path)).orderBy("created").drop("files")
    assert [tuple(r) for r in log.collect()] == [
        (dt.date(2024, 7, 1), 1, 3, 1, 2, 0, 0, 2), (dt.date(2024, 8, 1), 1, 4, 0, 1, 1, 1, 3),
    ]
    versions = lake.versions(*BRONZE)
    assert load_new_extracts(lake, str(tmp_path)).count() == 2 and lake.versions(*BRONZE) == versions
    assert lake.read(*QUARANTINE).count() == 1
