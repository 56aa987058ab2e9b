"""Alerts checked against storms, joins by time and nearest regions, against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from perilscope.lake import Lake
from perilscope.operators.intervals import interval_join, latest_start_wins
from perilscope.plans.nearest_region import nearest_regions
from perilscope.plans.verification import alert_hazard, verify_alerts

START = dt.datetime(2024, 5, 1)


def hours(n):
    return START + dt.timedelta(hours=n)


def test_alerts_match_storms_by_region_hazard_and_time(spark):
    rng = random.Random(3)
    places = [(r, h) for r in ("AA", "BB") for h in ("Flood", "Hail")]
    alerts = [(*rng.choice(places), hours(a), hours(a + rng.randint(1, 60))) for a in (rng.randrange(300) for _ in range(60))]
    storms = [(*rng.choice(places), hours(rng.randrange(340))) for _ in range(80)]
    alerts, storms = alerts + alerts[:5], storms + storms[:5] + [("AA", "Snow", hours(1))]
    got = {r.hazard: tuple(r)[1:] for r in verify_alerts(
        spark.createDataFrame(alerts, "state_abbr string, hazard string, effective timestamp, expires timestamp"),
        spark.createDataFrame(storms, "state_abbr string, hazard string, begin_time timestamp"),
    ).collect()}
    assert set(got) == {"Flood", "Hail", "Snow"} and got["Snow"] == (0, 0, 1, 0, None)
    for hazard in ("Flood", "Hail"):
        own, begun = ([r for r in rows if r[1] == hazard] for rows in (alerts, storms))
        leads = []
        for region, _, begin in begun:
            in_force = [a[2] for a in own if a[0] == region and a[2] <= begin < a[3]]
            leads += [(begin - min(in_force)).total_seconds() / 60] if in_force else []
        verified = sum(any(s[0] == a[0] and a[2] <= s[2] < a[3] for s in begun) for a in own)
        assert got[hazard][:4] == (len(own), verified, len(begun), len(leads))
        assert got[hazard][4] == pytest.approx(sum(leads) / len(leads))


def test_hazard_of_an_alert(spark):
    events = spark.createDataFrame([("Flash Flood Warning",), ("Flood",), ("Hard Freeze ",)], "event string")
    assert [r[0] for r in events.select(alert_hazard()).collect()] == ["Flash Flood", "Flood", "Hard Freeze"]


def test_large_interval_tables_join_by_time_buckets(spark):
    facts = spark.createDataFrame([("a", START + dt.timedelta(days=n)) for n in range(0, 400, 7)] + [("a", None), ("c", START)], "k string, at timestamp")
    first, second = hours(24 * 50), hours(24 * 203)
    rows = [("a", None, first, 1), ("a", first, second, 2), ("a", second, None, 3), ("a", second, first, 4), ("b", None, None, 5)]
    intervals = spark.createDataFrame(rows, "k string, since timestamp, until timestamp, v int")
    arguments = (["k"], "at", "since", "until", {"v": "v"})
    small, large = (interval_join(facts, intervals, *arguments, max_broadcast_rows=n) for n in (100, 0))
    assert large.columns == small.columns == ["k", "at", "v"]
    assert sorted(map(str, large.collect())) == sorted(map(str, small.collect())) and large.count() == facts.count()
    assert large.where("v IS NOT NULL").groupBy().agg(F.count_distinct("v")).first()[0] == 3


def test_of_overlapping_intervals_the_latest_start_holds(spark):
    rows = [("a", hours(0), None, 1), ("a", hours(5), hours(9), 2), ("a", hours(6), hours(7), 3)]
    intervals = spark.createDataFrame(rows, "k string, since timestamp, until timestamp, v int")
    got = latest_start_wins(intervals, ["k"], "since", "until", "v").orderBy("start").collect()
    assert [(r.start, r.end, r.value) for r in got] == [
        (hours(0), hours(5), 1), (hours(5), hours(6), 2), (hours(6), hours(7), 3), (hours(7), hours(9), 2), (hours(9), None, 1),
    ]


def test_nearest_region_everywhere_on_the_sphere(spark):
    rng = random.Random(8)

    def points(n):
        spread = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(n)]
        crowd = [(round(10 + rng.uniform(0, 0.02), 4), round(50 + rng.uniform(0, 0.02), 4)) for _ in range(n)]
        return spread + crowd + [(rng.choice([-180.0, 179.99, 180.0]), rng.uniform(-60, 60)) for _ in range(5)] + [(0.0, 90.0), (33.0, -90.0)]

    def km(a, b):
        (x, y), (u, v) = (map(math.radians, p) for p in (a, b))
        half = math.sin((y - v) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((x - u) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1, half)))

    asked = [(str(k), *p) for k, p in enumerate(points(60) * 2)]
    placed = [(*p, rng.choice(["AA", "BB", "CC"])) for p in points(25)]
    placed += [(*p[:2], "AB") for p in placed[:20]]
    quakes = spark.createDataFrame(asked, "id string, longitude double, latitude double")
    known = spark.createDataFrame(placed, "longitude double, latitude double, state_abbr string")
    got = {r.id: r for r in nearest_regions(quakes, known, Lake.fresh(spark, "test")).collect()}
    assert len(got) == len(asked)
    for id_, *p in asked:
        distances = [(km(p, q[:2]), q[2]) for q in placed]
        least = min(distances)[0]
        assert got[id_].distance_km == pytest.approx(least, abs=0.0011)
        assert got[id_].state_abbr in {region for d, region in distances if d <= least + 0.0011}
    none = nearest_regions(quakes, known.limit(0), Lake.fresh(spark, "test"))
    assert none.where("state_abbr IS NULL AND distance_km IS NULL").count() == len(asked)
