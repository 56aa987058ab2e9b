"""The daily rollup on made-up sightings and storms, and its refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from perilscope.plans.feeds import gated_quakes
from perilscope.plans.rollup import (
    hazard_rollup,
    quakes_by_region,
)
from perilscope.plans.storms import newest_valid_rows, silver_rows
from perilscope.plans.storms import STORM_RULES

D1 = dt.datetime(2024, 6, 1, 10)
D2 = dt.datetime(2024, 6, 2, 23, 59)


def _by_key(df):
    return {(r.state_abbr, r.activity_date): r.asDict() for r in df.collect()}


def test_active_hours_merge_overlaps_per_day(spark):
    from perilscope.plans.rollup import active_hours_by_day

    h = lambda day, hour, minute=0: dt.datetime(2024, 6, day, hour, minute)
    intervals = [
        ("AA", h(1, 8), h(1, 10)),
        ("AA", h(1, 9), h(1, 11)),  # overlaps the first
        ("AA", h(1, 9, 30), h(1, 9, 45)),  # nested
        ("AA", h(1, 11), h(1, 12)),  # touches the merged end
        ("AA", h(1, 22), h(3, 2)),  # spans two midnights
        ("BB", h(2, 0), h(2, 0, 30)),
    ]
    df = spark.createDataFrame(intervals, "state_abbr string, effective timestamp, expires timestamp")
    got = {(r.state_abbr, r.activity_date): (r.alert_count, r.active_hours) for r in active_hours_by_day(df).collect()}

    def brute(region, day):
        start, end = dt.datetime(2024, 6, day), dt.datetime(2024, 6, day) + dt.timedelta(days=1)
        minutes = set()
        for r, s, e in intervals:
            if r == region:
                t = max(s, start)
                while t < min(e, end):
                    minutes.add(t)
                    t += dt.timedelta(minutes=1)
        return len(minutes) / 60

    assert got == {
        ("AA", dt.date(2024, 6, 1)): (5, brute("AA", 1)),
        ("AA", dt.date(2024, 6, 2)): (1, brute("AA", 2)),
        ("AA", dt.date(2024, 6, 3)): (1, brute("AA", 3)),
        ("BB", dt.date(2024, 6, 2)): (1, brute("BB", 2)),
    }
    assert got[("AA", dt.date(2024, 6, 1))][1] == 6.0
