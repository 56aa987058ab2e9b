"""Versions of republished events, earlier storms of an alert's region and gaps between fetches, worked out by hand."""

from __future__ import annotations

import datetime as dt

from perilscope.plans.feeds import uncovered_times
from perilscope.plans.rollup import STORM_TOTALS, with_earlier_storms
from perilscope.plans.storms import version_history
from tests import builders as b


def _at(day, hour=0, minute=0):
    return dt.datetime(2024, 5, day, hour, minute)


def test_a_version_lasts_until_its_content_changes(spark):
    def row(created, damage):
        return b.storm(1, "ALPHA", "01-MAY-21 10:00:00", f"StormEvents_details-ftp_v1.0_d2021_c{created}.csv.gz", damage=damage)

    rows = b.storm_rows(spark, [row("20220101", "1K"), row("20220201", "1K"), row("20220301", "2K"), row("20220401", "1K"),
                                row("20220401", "1K")])
    found = version_history(rows, ["DAMAGE_PROPERTY"]).orderBy("version_no").collect()
    day = dt.date
    assert [tuple(r)[1:5] for r in found] == [
        (1, day(2022, 1, 1), day(2022, 3, 1), "1K"), (2, day(2022, 3, 1), day(2022, 4, 1), "2K"), (3, day(2022, 4, 1), None, "1K"),
    ]


def test_only_storms_before_the_alert_count(spark):
    storms = spark.createDataFrame(
        [("AA", _at(1), 5.0, 1, 2.0), ("AA", _at(3, 9), None, None, 1.0), ("AA", _at(3, 10), 7.0, 1, 1.0), ("BB", _at(1), 9.0, 9, 9.0)],
        "state_abbr string, begin_time timestamp, damage_total_usd double, deaths_direct int, severity_score double",
    )
    alerts = spark.createDataFrame(
        [("one", "AA", _at(3, 10)), ("two", "AA", _at(3, 10)), ("early", "AA", _at(1)), ("none", "CC", _at(3))],
        "id string, state_abbr string, effective timestamp",
    )
    found = {r.id: tuple(r[c] for c in STORM_TOTALS) for r in with_earlier_storms(alerts, storms).collect()}
    assert found == {"one": (2, 5.0, 1, 3.0), "two": (2, 5.0, 1, 3.0), "early": (0, 0.0, 0, 0.0), "none": (0, 0.0, 0, 0.0)}


def test_gaps_within_and_across_days(spark):
    times = [_at(1, 10), _at(1, 11), _at(1, 12, 30), _at(1, 12, 30), _at(3, 0), None]
    fetches = spark.createDataFrame([(t,) for t in times], "fetched_at timestamp")
    assert sorted(map(tuple, uncovered_times(fetches).collect())) == [
        (_at(1, 11), _at(1, 11, 30), 30.0), (_at(1, 12, 30), _at(2, 23), 34.5 * 60),
    ]
