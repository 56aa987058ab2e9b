"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from perilscope.functions.damage import damage_total, damage_usd, severity_score
from perilscope.functions.places import first_zone_state, state_from_place, state_from_zone
from perilscope.functions.times import epoch_millis_to_ts, iso_to_ts, storm_time, utc_date

__all__ = [
    "damage_total",
    "damage_usd",
    "epoch_millis_to_ts",
    "first_zone_state",
    "iso_to_ts",
    "severity_score",
    "state_from_place",
    "state_from_zone",
    "storm_time",
    "utc_date",
]
