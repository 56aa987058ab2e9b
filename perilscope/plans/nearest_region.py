"""The region of quakes whose place names none: that of the nearest quake that has one.

The sphere is cut into cells by longitude and latitude, and these into sixteen smaller ones, and
so on.  At every level a cell keeps only those cells that may hold the nearest quake of one of
its own, so in the end only neighbours are compared.  Nothing is cut off by distance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perilscope.lake import Lake
from perilscope.operators.latest import latest_per_key
from perilscope.plans.feeds import QUAKE_POLLS, gated_quakes
from perilscope.plans.rollup import dimension_rows, quakes_by_region
from perilscope.sources.inputs import read_input

EARTH_KM = 6371.0
# Cells are 22.5 degrees wide at first, and a quarter of that at each further level: 600 m at the last.
LEVELS = 7
FINEST_DEGREES = 22.5 / 4 ** (LEVELS - 1)
# Distances are compared as rounded to this.
DECIMALS = 3


def great_circle_km(longitude: Column, latitude: Column, other_longitude: Column, other_latitude: Column) -> Column:
    """Length of the shortest way over the sphere."""
    across, along = (F.sin(F.radians(a - b) / 2) for a, b in ((longitude, other_longitude), (latitude, other_latitude)))
    half = along * along + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * across * across
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def with_cells(points: DataFrame) -> DataFrame:
    """Adds the finest cell, ``x, y``, of each ``longitude, latitude``."""
    return points.withColumns({
        "x": F.floor((F.col("longitude") + 180) / FINEST_DEGREES), "y": F.floor((F.col("latitude") + 90) / FINEST_DEGREES),
    })


def _cells(points: DataFrame, level: int, side: str) -> DataFrame:
    """Occupied cells of a level and the one of the level before that each is in; all are in one at first."""
    shift = 2 * (LEVELS - 1 - level)
    parent = [F.shiftright(c, shift + 2) if level else F.lit(0).cast("bigint") for c in ("x", "y")]
    own = [F.shiftright(c, shift) for c in ("x", "y")]
    names = [f"{side}_in_x", f"{side}_in_y", f"{side}_x", f"{side}_y"]
    return points.select(*[c.alias(name) for c, name in zip([*parent, *own], names)]).distinct()


def near_cells(asked: DataFrame, placed: DataFrame) -> DataFrame:
    """Pairs of finest cells, ``a_x, a_y, b_x, b_y``, where ``b`` may hold the placed point nearest to one in ``a``."""
    pairs = None
    for level in range(LEVELS):
        a, b = _cells(asked, level, "a"), _cells(placed, level, "b")
        if pairs is None:
            pairs = a.join(b, (F.col("a_in_x") == F.col("b_in_x")) & (F.col("a_in_y") == F.col("b_in_y")))
        else:
            for side, cells in (("a", a), ("b", b)):
                within = [f"{side}_in_x", f"{side}_in_y"]
                pairs = pairs.withColumnsRenamed({f"{side}_x": within[0], f"{side}_y": within[1]}).join(cells, within)
        degrees = FINEST_DEGREES * 4 ** (LEVELS - 1 - level)
        centres = [(F.col(c) + 0.5) * degrees - (180 if c.endswith("x") else 90) for c in ("a_x", "a_y", "b_x", "b_y")]
        # A point is at most this far from the centre of its cell, so the distance of two is that
        # of their centres, give or take twice as much.
        reach = EARTH_KM * math.radians(degrees / math.sqrt(2))
        nearest = F.min("km").over(Window.partitionBy("a_x", "a_y"))
        pairs = pairs.withColumn("km", great_circle_km(*centres)).withColumn("nearest", nearest)
        pairs = pairs.where(F.col("km") <= F.col("nearest") + 4 * reach + 10.0**-DECIMALS).select("a_x", "a_y", "b_x", "b_y")
    return pairs


def nearest_regions(quakes: DataFrame, placed: DataFrame, lake: Lake) -> DataFrame:
    """``quakes`` with ``state_abbr`` and ``distance_km`` of the nearest row of ``placed``.

    Both have ``longitude`` and ``latitude``.  Of equally near regions the smallest code
    counts.  Without any placed row both columns are NULL.  Points at one place are looked up once.
    """
    place = ["longitude", "latitude"]
    asked = lake.replace(with_cells(quakes.select(*place).distinct()), "nearest", "asked")
    known = lake.replace(with_cells(placed.groupBy(*place).agg(F.min("state_abbr").alias("state_abbr"))), "nearest", "placed")
    a = asked.withColumnsRenamed({"x": "a_x", "y": "a_y"})
    b = known.withColumnsRenamed({"x": "b_x", "y": "b_y", "longitude": "b_longitude", "latitude": "b_latitude"})
    met = lake.replace(near_cells(asked, known), "nearest", "cells").join(a, ["a_x", "a_y"]).join(b, ["b_x", "b_y"])
    km = F.round(great_circle_km(*map(F.col, ("longitude", "latitude", "b_longitude", "b_latitude"))), DECIMALS)
    found = met.groupBy(*place).agg(F.min(F.struct(km.alias("distance_km"), "state_abbr")).alias("found"))
    return quakes.join(found, place, "left").select(*quakes.columns, "found.state_abbr", "found.distance_km")


def quake_nearest_region(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest region, and how far it is, of each quake whose place names no known one."""
    lake = Lake.fresh(spark, "quake_nearest_region")
    columns = ["id", "fetched_at", "landing_path", "pos", "place", "longitude", "latitude"]
    gated = gated_quakes(read_input(spark, folder, QUAKE_POLLS)).select(*columns)
    latest = lake.replace(latest_per_key(gated, ["id"], ["fetched_at", "landing_path", "pos"]), "nearest", "quakes")
    placed = quakes_by_region(latest, dimension_rows(spark, folder))
    others = latest.join(placed.select("id"), "id", "left_anti").select("id", "place", "longitude", "latitude")
    return nearest_regions(others, placed, lake)
