"""Instants from feed and extract text, and UTC calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from perilscope.functions._col import as_col

# Storm extract time text, e.g. "30-APR-24 20:33:00"; two-digit years fall in 2000-2099.
STORM_TIME_FORMAT = "dd-MMM-yy HH:mm:ss"
MICROS_PER_DAY = 86_400_000_000


def storm_time(text: Column | str, century_pivot: int | None = None) -> Column:
    """Instant of a storm time text read as UTC; NULL when it is not a valid time.

    The UTC offset is appended to the text so the result does not depend on the
    session time zone.  Month names match in any case; ``31-FEB-..`` is NULL.
    Two-digit years are 20yy by default (``96`` is 2096).  With ``century_pivot``
    years at or above the pivot are 19yy instead (pivot 50: ``96`` is 1996).
    """
    text = as_col(text)
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(STORM_TIME_FORMAT + " Z"))
    if century_pivot is None:
        return parsed
    earlier = F.concat(F.substring(text, 1, 7), F.lit("19"), F.substring(text, 8, 100), F.lit(" +0000"))
    in_full = F.try_to_timestamp(earlier, F.lit(STORM_TIME_FORMAT.replace("yy", "yyyy") + " Z"))
    return F.when(F.substring(text, 8, 2).try_cast("int") >= century_pivot, in_full).otherwise(parsed)


def epoch_millis_to_ts(millis: Column | str) -> Column:
    """Exact instant of epoch milliseconds."""
    return F.timestamp_millis(as_col(millis))


def iso_to_ts(text: Column | str) -> Column:
    """Instant of ISO-8601 text, honouring its offset; a date alone is its midnight, a time alone or other text is NULL."""
    text = as_col(text)
    return F.when(text.rlike(r"\A\s*\d{4}-\d{1,2}-\d{1,2}([T ]\d|\s*\z)"), text.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(as_col(ts))
    whole_days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(whole_days.cast("int"))


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: Column | str) -> Column:
    return F.month(utc_date(ts))
