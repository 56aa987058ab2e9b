"""Column functions on hand-built rows, under both ANSI settings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from perilscope.functions import (
    damage_total,
    damage_usd,
    first_zone_state,
    iso_to_ts,
    severity_score,
    state_from_place,
    state_from_zone,
    storm_time,
    utc_date,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


DAMAGE_CASES = [
    ("10.00K", 10000.0),
    ("1.5M", 1500000.0),
    ("2B", 2000000000.0),
    ("0.00K", 0.0),
    (None, 0.0),
    ("", 0.0),
    ("2.5k", 2500.0),
    (".5M", 500000.0),
    ("750", 750.0),
    ("5T", 5.0),
    ("1,500K", 1000.0),
    ("K", None),
    ("-5K", None),
    (" 5K", None),
    ("10.00K ", 10.0),
    ("3.25b", 3250000000.0),
    ("10.00K\n", 10.0),
]


def test_damage_usd(session):
    df = session.createDataFrame([(i, t) for i, (t, _) in enumerate(DAMAGE_CASES)], "id long, t string")
    got = {r.id: r.usd for r in df.select("id", damage_usd("t").alias("usd")).collect()}
    assert [got[i] for i in range(len(DAMAGE_CASES))] == [e for _, e in DAMAGE_CASES]


def test_damage_total_is_null_when_a_part_is(session):
    df = session.createDataFrame([(None, 1e6), (2.0, 3.0)], "p double, c double")
    assert [r.t for r in df.select(damage_total("p", "c").alias("t")).collect()] == [None, 5.0]


def test_severity_score(session):
    rows = [(1, 4, 7, 500000.0), (2, None, 6, 0.0), (3, 3, None, None), (4, None, None, None), (5, 2, 3, 2500000.0)]
    df = session.createDataFrame(rows, "id long, deaths long, injuries long, damage double")
    got = {r.id: r.s for r in df.select("id", severity_score("deaths", "injuries", "damage").alias("s")).collect()}
    assert got == {1: 470.5, 2: 60.0, 3: 300.0, 4: 0.0, 5: 232.5}


def test_state_from_zone(session):
    df = session.createDataFrame([(1, "QXC117"), (2, "mnz940"), (3, None), (4, "Z")], "id long, ugc string")
    got = {r.id: r.s for r in df.select("id", state_from_zone("ugc").alias("s")).collect()}
    assert got == {1: "QX", 2: "MN", 3: None, 4: "Z"}


def test_first_zone_state(session):
    df = session.createDataFrame(
        [(1, ["abZ001", "CDZ002"]), (2, []), (3, None), (4, ["XYC005"])], "id long, ugc array<string>"
    )
    got = {r.id: r.s for r in df.select("id", first_zone_state("ugc").alias("s")).collect()}
    assert got == {1: "AB", 2: None, 3: None, 4: "XY"}


PLACES = [
    ("3 km N of Lower Mill, Upper Mill,  qx", "QX"),
    ("Town, AB\n", ""),
    ("AB", ""),
    ("12 km SSW of Town, ab", "AB"),
    ("Town,AB", "AB"),
    ("Town, AB ", ""),
    ("Town, Alaska", ""),
    ("South Sandwich Islands region", ""),
    ("Ridge region", ""),
    (None, None),
]


def test_state_from_place(session):
    df = session.createDataFrame(PLACES, "place string, expected string")
    for row in df.select("expected", state_from_place("place").alias("got")).collect():
        assert row.got == row.expected


def test_storm_time_parses_upper_case_months_as_utc(session):
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [("30-APR-24 20:33:00",), ("31-FEB-21 10:00:00",), ("30-apr-96 20:33:00",), (None,), ("bad",)]
        df = session.createDataFrame(rows, "t string")
        micros = [r.u for r in df.select(F.unix_micros(storm_time("t")).alias("u")).collect()]
    finally:
        session.conf.set("spark.sql.session.timeZone", "UTC")
    expected_2024 = int(dt.datetime(2024, 4, 30, 20, 33, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    expected_2096 = int(dt.datetime(2096, 4, 30, 20, 33, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert micros == [expected_2024, None, expected_2096, None, None]


def test_iso_to_ts_honours_offsets(session):
    rows = [("2024-06-01T10:00:00+02:00",), ("2024-06-01T08:00:00Z",), ("2024-13-01T00:00:00Z",), (None,), ("12:30",), ("2024",), ("2024-06-01",)]
    df = session.createDataFrame(rows, "t string")
    got = [r.u for r in df.select(F.unix_micros(iso_to_ts("t")).alias("u")).collect()]
    instant = int(dt.datetime(2024, 6, 1, 8, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got == [instant, instant, None, None, None, None, instant - 8 * 3_600_000_000]


def test_utc_date_ignores_session_zone(session):
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = session.createDataFrame([(1717199999000,), (1717200000000,), (-1,)], "ms long")
        got = [r.d for r in df.select(utc_date(F.timestamp_millis("ms")).alias("d")).collect()]
    finally:
        session.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2024, 5, 31), dt.date(2024, 6, 1), dt.date(1969, 12, 31)]


def test_storm_time_century_pivot(session):
    df = session.createDataFrame([("30-APR-96 20:33:00",), ("01-JAN-24 00:00:00",), ("29-FEB-96 01:00:00",)], "t string")
    got = [r.s for r in df.select(storm_time("t", century_pivot=50).cast("string").alias("s")).collect()]
    assert got == ["1996-04-30 20:33:00", "2024-01-01 00:00:00", "1996-02-29 01:00:00"]
