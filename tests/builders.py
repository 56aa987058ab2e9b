"""Small made-up feed, storm and billing rows for tests."""

from __future__ import annotations

import datetime as dt
from perilscope.sources.storm_extracts import EXTRACT_DDL

UTC = dt.timezone.utc


def ms(ts: dt.datetime) -> int:
    return int(ts.replace(tzinfo=UTC).timestamp() * 1000)


def quake(qid, mag, place, when, coords=(10.0, 20.0, 5.0), status="automatic", tsunami=0):
    return (qid, (mag, place, "earthquake", status, tsunami, ms(when) if when else None, None, None),
            (list(coords) if coords is not None else None,))


def alert(aid, severity, zones, effective, event="Flood Warning", headline="made-up headline"):
    return ((aid, event, severity, "Likely", "Expected", headline, "Somewhere", (zones,), effective, None,
             "Weather Office", None),)


def storm(event_id, state, begin, source_file, deaths=0, injuries=0, damage="1.00K", crops="0.00K", fips=1,
          cz=3, event_type="Hail", magnitude=1.0, end=None, narrative="made-up narrative"):
    return (event_id, state, fips, cz, event_type, begin, end, magnitude, deaths, 0, injuries, 0, damage, crops,
            narrative, source_file)


def storm_rows(spark, rows):
    return spark.createDataFrame(rows, f"{EXTRACT_DDL}, source_file string")


def dimension(spark, rows=None):
    rows = rows or [("01", "AA", "Alpha"), ("02", "BB", "Beta Isles"), ("72", "PR", "Puerto Rico")]
    return spark.createDataFrame(rows, "state_fips string, state_abbr string, state_name string")
