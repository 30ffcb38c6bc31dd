"""Number-to-text formats of the published tables and digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def na_text(value: Column) -> Column:
    """The value as a string, with null written 'NA'."""
    return F.coalesce(value.cast("string"), F.lit("NA"))


def grouped_integer(value: Column) -> Column:
    """Rounded half to even to an integer, thousands separated by an ASCII space.

    '1 234 567', '-12'; null stays null.
    """
    whole = F.bround(value, 0).cast("long")
    return F.regexp_replace(F.format_number(whole, 0), ",", " ")


def money_text(value: Column) -> Column:
    """Whole dollars with grouped digits and a trailing '$', as '1 234 567$'; null is 'NA'."""
    return F.coalesce(F.concat(grouped_integer(value), F.lit("$")), F.lit("NA"))


def percent_text(ratio: Column) -> Column:
    """A 0-1 ratio as a percentage with one decimal, as '45.0%'; null is 'NA'."""
    pct = F.bround(ratio.cast("double") * 100, 1)
    # format_string prints a null argument as text, so test for null first.
    return F.when(pct.isNotNull(), F.concat(F.format_string("%.1f", pct), F.lit("%"))).otherwise(F.lit("NA"))
