"""What changes from one snapshot to the next.

Each comparison brings all rows of a line key together, whatever their
snapshot, in one shuffle.  There they are counted by snapshot, and each count
is set beside the one of the previous snapshot by a second aggregation, so
nothing is joined and keys with null parts group together as they should.  The
previous-date mapping has one row per snapshot date and is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import AMOUNT, MONEY, NAME, PARTY, POSTAL, RAW_COLUMNS, SNAPSHOT, YEAR
from ledgerlens.functions.columns import join_null_safe
from ledgerlens.functions.joins import per_snapshot, together

PREVIOUS = "previous_date"


def previous_dates(rows: DataFrame) -> DataFrame:
    """(snapshot_date, previous_date) for every snapshot; the first has a null previous."""
    dates = rows.select(SNAPSHOT).distinct()
    return dates.withColumn(PREVIOUS, F.lag(SNAPSHOT).over(Window.orderBy(SNAPSHOT)))


def _paired_counts(counts: DataFrame, keys, value_cols, mapping: DataFrame) -> DataFrame:
    """Current and previous values per (snapshot, previous_date, key), for keys present in either.

    Current values land in `cur_*`, previous ones in `prev_*`.  Snapshots are
    those of `mapping`; the first one pairs with nothing.
    """
    days = mapping.withColumn("__next", F.lead(SNAPSHOT).over(Window.orderBy(SNAPSHOT)))
    # Each count stands in the pair with the snapshot before and in that with the next.
    sides = counts.join(per_snapshot(days), SNAPSHOT).withColumn(
        "__later", F.explode(F.when(F.col("__next").isNull(), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True))))
    )
    later = F.col("__later")
    stacked = sides.select(
        F.when(later, F.col("__next")).otherwise(F.col(SNAPSHOT)).alias(SNAPSHOT),
        F.when(later, F.col(SNAPSHOT)).otherwise(F.col(PREVIOUS)).alias(PREVIOUS),
        *keys,
        *[F.when(~later, F.col(v)).alias(f"cur_{v}") for v in value_cols],
        *[F.when(later, F.col(v)).alias(f"prev_{v}") for v in value_cols],
    )
    return stacked.groupBy(SNAPSHOT, PREVIOUS, *keys).agg(
        *[F.max(f"{side}_{v}").alias(f"{side}_{v}") for side in ("cur", "prev") for v in value_cols]
    )


def line_counts(contributions: DataFrame) -> DataFrame:
    """Lines per snapshot and exact raw line (null equal to null)."""
    return together(contributions, *RAW_COLUMNS).groupBy(SNAPSHOT, *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("lignes"))


def snapshot_diff(contributions: DataFrame) -> DataFrame:
    """Lines added or removed between each snapshot and the previous one, per exact line."""
    counts = line_counts(contributions)
    paired = _paired_counts(counts, RAW_COLUMNS, ["lignes"], previous_dates(contributions))
    n_prev = F.coalesce(F.col("prev_lignes"), F.lit(0)).cast("long")
    n_cur = F.coalesce(F.col("cur_lignes"), F.lit(0)).cast("long")
    out = paired.filter(F.col(PREVIOUS).isNotNull()).select(
        SNAPSHOT, PREVIOUS, *RAW_COLUMNS, n_prev.alias("n_prev"), n_cur.alias("n_cur")
    )
    change = F.when(F.col("n_prev") == 0, "added").when(F.col("n_cur") == 0, "removed").otherwise("count")
    return out.filter(F.col("n_prev") != F.col("n_cur")).withColumn("change", change)


REVISION_KEY = (NAME, POSTAL, YEAR, PARTY)


def amount_revisions(clean: DataFrame) -> DataFrame:
    """Lines (donor, year, party) with one row in both snapshots whose amount went down."""
    dated = clean.filter(F.col(YEAR).isNotNull()).select(SNAPSHOT, *REVISION_KEY, AMOUNT)
    per_key = (
        together(dated, *REVISION_KEY)
        .groupBy(SNAPSHOT, *REVISION_KEY)
        .agg(F.count(F.lit(1)).alias("rows"), F.max(AMOUNT).alias("amount"))
    )
    paired = _paired_counts(per_key, REVISION_KEY, ["rows", "amount"], previous_dates(clean))
    down = (
        (F.col("prev_rows") == 1)
        & (F.col("cur_rows") == 1)
        & F.col("prev_amount").isNotNull()
        & F.col("cur_amount").isNotNull()
        & (F.col("cur_amount") < F.col("prev_amount"))
    )
    return paired.filter(F.col(PREVIOUS).isNotNull() & down).select(
        SNAPSHOT,
        PREVIOUS,
        *REVISION_KEY,
        F.col("prev_amount").cast(MONEY).alias("montant_prev"),
        F.col("cur_amount").cast(MONEY).alias("montant_cur"),
        (F.col("prev_amount") - F.col("cur_amount")).cast(MONEY).alias("baisse"),
    )


VERSION_COLUMNS = (*RAW_COLUMNS, "lignes", "valid_from", "valid_to")


def register_versions(contributions: DataFrame) -> DataFrame:
    """Versioned register lines, built from all snapshots at once.

    A version of a line starts where its count becomes positive or changes and
    ends at the next snapshot where the count changes (valid_to null while
    current).  Change events of one line are at most one per snapshot, so the
    window that pairs each event with the next is bounded by the calendar.
    """
    counts = line_counts(contributions)
    paired = _paired_counts(counts, RAW_COLUMNS, ["lignes"], previous_dates(contributions))
    cur = F.coalesce(F.col("cur_lignes"), F.lit(0))
    prev = F.coalesce(F.col("prev_lignes"), F.lit(0))
    events = paired.filter(cur != prev).select(*RAW_COLUMNS, SNAPSHOT, cur.cast("long").alias("lignes"))
    line = Window.partitionBy(*RAW_COLUMNS).orderBy(SNAPSHOT)
    spans = events.withColumn("valid_to", F.lead(SNAPSHOT).over(line))
    return spans.filter(F.col("lignes") > 0).select(
        *RAW_COLUMNS, "lignes", F.col(SNAPSHOT).alias("valid_from"), "valid_to"
    )


def merge_snapshot(versions: DataFrame, snapshot_rows: DataFrame, snapshot_date: dt.date, merged: set[dt.date]) -> DataFrame:
    """Merge one snapshot (rows of read_contributions for that date) into a versions table.

    `merged` has the dates merged before.  Open versions whose count differs
    are closed at the snapshot, and a new version opens for every line whose
    count became positive or changed.  A snapshot that comes late is set
    between its neighbours; one merged already changes nothing.
    """
    if snapshot_date in merged:
        return versions
    day = F.lit(snapshot_date).cast("date")
    new = (
        snapshot_rows.filter(F.col(SNAPSHOT) == day)
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).cast("long").alias("__new"))
    )
    after = [d for d in merged if d > snapshot_date]
    if after:
        return _merge_between(versions, new, day, F.lit(min(after)))
    closed = versions.filter(F.col("valid_to").isNotNull())
    open_ = versions.filter(F.col("valid_to").isNull())
    both = join_null_safe(open_, new, RAW_COLUMNS, "full")
    unchanged = F.col("lignes").eqNullSafe(F.col("__new"))
    kept = both.filter(F.col("lignes").isNotNull()).select(
        *RAW_COLUMNS, "lignes", "valid_from", F.when(~unchanged, day).cast("date").alias("valid_to")
    )
    opened = both.filter(F.col("__new").isNotNull() & ~unchanged).select(
        *RAW_COLUMNS, F.col("__new").alias("lignes"), day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to")
    )
    return closed.select(*VERSION_COLUMNS).unionByName(kept).unionByName(opened)


def _merge_between(versions: DataFrame, new: DataFrame, day: Column, following: Column) -> DataFrame:
    """Set a late snapshot's counts between those of its neighbours; `following` is the next merged date.

    Each line becomes a list of dates with the count that holds from there on.
    Where two counts fall on one date, a version's own one goes before the zero
    that ends another.
    """

    def point(date: Column, lines: Column, rank: int) -> Column:
        return F.struct(date.alias("valid_from"), lines.cast("long").alias("lignes"), F.lit(rank).alias("rank"))

    then = (F.col("valid_from") <= following) & (F.col("valid_to").isNull() | (F.col("valid_to") > following))
    known = [
        point(F.col("valid_from"), F.col("lignes"), 1),
        F.when(F.col("valid_to").isNotNull(), point(F.col("valid_to"), F.lit(0), 0)),
        F.when(then, point(following, F.col("lignes"), 1)),
        point(day, F.lit(0), 0),
        point(following, F.lit(0), 0),
    ]
    added = [point(day, F.col("__new"), 1), point(following, F.lit(0), 0)]
    points = versions.select(*RAW_COLUMNS, F.explode(F.array_compact(F.array(*known))).alias("p")).unionByName(
        new.select(*RAW_COLUMNS, F.explode(F.array(*added)).alias("p"))
    )
    counts = points.groupBy(*RAW_COLUMNS, "p.valid_from").agg(F.max_by("p.lignes", "p.rank").alias("lignes"))
    # A line has at most one point for each snapshot.
    line = Window.partitionBy(*RAW_COLUMNS).orderBy("valid_from")
    changed = counts.withColumn("before", F.lag("lignes", 1, 0).over(line)).filter("lignes != before")
    spans = changed.withColumn("valid_to", F.lead("valid_from").over(line))
    return spans.filter("lignes > 0").select(*VERSION_COLUMNS)
