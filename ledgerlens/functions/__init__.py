"""Column expressions built from Spark's own functions; no Python UDFs."""

from ledgerlens.functions.columns import (
    donor_equal,
    join_null_safe,
    party_code,
    strict_sum,
    utc_date,
    utc_year,
)
from ledgerlens.functions.parsing import parse_amount, parse_year, raw_file_date, is_four_digit_year
from ledgerlens.functions.text import grouped_integer, money_text, na_text, percent_text

__all__ = [
    "donor_equal",
    "join_null_safe",
    "party_code",
    "strict_sum",
    "utc_date",
    "utc_year",
    "parse_amount",
    "parse_year",
    "raw_file_date",
    "is_four_digit_year",
    "grouped_integer",
    "money_text",
    "na_text",
    "percent_text",
]
