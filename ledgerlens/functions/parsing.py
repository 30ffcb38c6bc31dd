"""Parsing of the register's raw strings.

Every parser returns null for a value it cannot read; none of them raises,
so one bad line never fails a job running with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.config import MONEY, RAW_NAME_PATTERN


def parse_year(raw: Column) -> Column:
    """A fiscal year made of ASCII digits only, as an int; anything else is null."""
    return F.when(raw.rlike(r"^[0-9]+\z"), raw.try_cast("int"))


def is_four_digit_year(raw: Column) -> Column:
    """True when the raw year is exactly four ASCII digits (false for null)."""
    return F.coalesce(raw.rlike(r"^[0-9]{4}\z"), F.lit(False))


def parse_amount(raw: Column) -> Column:
    """A decimal-comma amount as decimal(18,2).

    It must be an optional minus sign, digits, and optionally a comma or point
    with one or two digits.  So '50,5' is 50.50 and '1 234,56', 'n/d' or null
    are null.
    """
    return F.when(raw.rlike(r"^-?[0-9]+([,.][0-9]{1,2})?\z"), F.translate(raw, ",", ".").try_cast(MONEY))


def raw_file_date(file_name: Column) -> Column:
    """The snapshot date of a raw register file name, null for any other name.

    The name must be exactly a real calendar date followed by the raw suffix.
    """
    day = F.try_to_timestamp(F.substring(file_name, 1, 10), F.lit("yyyy-MM-dd")).cast("date")
    return F.when(file_name.rlike(RAW_NAME_PATTERN), day)
