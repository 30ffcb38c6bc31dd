"""Null-aware helpers for keys, sums and time zones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_SCOPE, MONEY, Scope


def strict_sum(value: Column, cast: str | None = MONEY) -> Column:
    """Sum that is null as soon as one input is null, as in the register's reports.

    Spark's sum skips nulls; a report total with a missing amount must be
    missing too.  Empty input gives null, as sum does.
    """
    total = F.when(F.count_if(value.isNull()) == 0, F.sum(value))
    return total.cast(cast) if cast else total


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on columns of the same name with null equal to null.

    The right side's keys are renamed first, so the join also works when both
    sides derive from the same table.  Spark plans `<=>` keys as an equi-join,
    so this stays a hash or sort-merge join.
    """
    keys = list(keys)
    renamed = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    if how in ("right", "right_outer"):
        for k in keys:
            joined = joined.withColumn(k, F.col(f"__r_{k}"))
    elif how in ("full", "full_outer", "outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(left[k], F.col(f"__r_{k}")))
    return joined.drop(*[f"__r_{k}" for k in keys])


def donor_equal(a: str, b: str, columns) -> Column:
    """Null-safe equality of several columns between two aliased frames."""
    return reduce(lambda x, y: x & y, [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in columns])


def party_code(party: Column, scope: Scope = DEFAULT_SCOPE) -> Column:
    """Short code of a canonical party name; null for any other value."""
    pairs = [item for name, code in scope.parties for item in (F.lit(name), F.lit(code))]
    return F.try_element_at(F.create_map(*pairs), party)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def utc_year(ts: Column) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    return F.year(F.to_utc_timestamp(ts, F.current_timezone()))
