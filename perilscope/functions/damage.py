"""Dollar damage of storm extract text and the composite severity score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from perilscope.functions._col import as_col

# An amount such as "10.00K" or "1.5M": dollars by the letter that ends it.
DOLLARS = {"K": 1e3, "M": 1e6, "B": 1e9}
AMOUNT = r"\A(\d+\.\d+|\d+|\.\d+)"


def damage_usd(text: Column | str) -> Column:
    """Dollars of a damage text.

    The amount that opens the text counts in the unit that its very last character names, in
    either case, or in dollars.  No text, or an empty one, is no damage; a text that opens
    with anything but an amount (``K``, ``-5K``, a space) is unknown, NULL.
    """
    text = as_col(text)
    units = F.create_map(*[F.lit(x) for pair in DOLLARS.items() for x in pair])
    unit = F.coalesce(F.try_element_at(units, F.upper(F.right(text, F.lit(1)))), F.lit(1.0))
    amount = F.regexp_substr(text, F.lit(AMOUNT)).try_cast("double") * unit
    return F.when(F.coalesce(text, F.lit("")) == "", 0.0).otherwise(amount)


def damage_total(property_usd: Column | str, crops_usd: Column | str) -> Column:
    """Property plus crop damage; NULL when either part is NULL."""
    return as_col(property_usd) + as_col(crops_usd)


# Weights of the composite score: per direct death, per direct injury, per million dollars.
DEATH_WEIGHT = 100
INJURY_WEIGHT = 10
DOLLARS_PER_POINT = 1_000_000.0


def severity_score(deaths: Column | str, injuries: Column | str, damage: Column | str) -> Column:
    """``100*deaths + 10*injuries + damage/1e6`` with NULL inputs taken as 0."""
    return (
        F.coalesce(as_col(deaths).cast("long"), F.lit(0)) * DEATH_WEIGHT
        + F.coalesce(as_col(injuries).cast("long"), F.lit(0)) * INJURY_WEIGHT
        + F.coalesce(as_col(damage).cast("double"), F.lit(0.0)) / DOLLARS_PER_POINT
    )
