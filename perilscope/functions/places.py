"""Region codes read from quake place text and alert zone codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from perilscope.functions._col import as_col


def state_from_place(place: Column | str) -> Column:
    """Region code of a place such as ``12 km SW of Town, XY``, upper-cased.

    It is what follows the last comma, if that is two letters and nothing else but white
    space before them.  Any other place gives '', and NULL gives NULL.
    """
    place = as_col(place)
    ending = F.regexp_replace(F.substring_index(place, ",", -1), r"\A\s+", "")
    is_code = place.contains(",") & (F.length(ending) == 2) & ending.rlike("[A-Za-z]{2}")
    return F.when(is_code, F.upper(ending)).when(place.isNotNull(), "")


def state_from_zone(zone: Column | str) -> Column:
    """Region of a zone code such as ``DCZ001``: its first two characters, upper-cased."""
    return F.upper(F.substring(as_col(zone), 1, 2))


def first_zone_state(zones: Column | str) -> Column:
    """Region of the first zone of a zone list; NULL for a NULL or empty list."""
    return state_from_zone(F.try_element_at(as_col(zones), F.lit(1)))
