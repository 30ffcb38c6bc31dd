"""Join-side sizing.

Two kinds of small side occur in these jobs:

* tables with one row per snapshot date (latest fiscal year, previous date,
  report baselines).  Their size is bounded by the calendar, not by the data
  volume, so they are broadcast unconditionally (`per_snapshot`);
* lookup files read from storage, such as the postal-code table.  Their size
  is checked at run time and they are broadcast only under a row limit, with
  Spark's shuffle join as the way beyond it (`broadcast_if_small`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import NAME, POSTAL, SNAPSHOT

# Row limit under which a looked-up table is shipped to every executor.
BROADCAST_ROW_LIMIT = 2_000_000

# About so many rows go to one task where they are brought together by key.
ROWS_PER_TASK = 500_000


def per_snapshot(df: DataFrame) -> DataFrame:
    """Broadcast a table keyed by snapshot date (at most one row per date and small fan-out)."""
    return F.broadcast(df)


def together(rows: DataFrame, *keys: str) -> DataFrame:
    """Bring rows of equal keys together, so that steps by these keys need no further shuffle.

    Where most keys have few rows, counting them before the shuffle would only
    fill memory.  The rows are counted first, because a task's memory follows
    their number: neither files nor shuffled data, which compress well, tell it.
    """
    tasks = -(-rows.count() // ROWS_PER_TASK)
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys)


def by_donor(rows: DataFrame) -> DataFrame:
    """Bring each donor's rows of a snapshot together; a placeholder donor is still spread over all snapshots."""
    return together(rows, SNAPSHOT, NAME, POSTAL)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast `df` when it has at most `max_rows` rows; else leave the join to the planner.

    The check reads at most `max_rows + 1` rows, so it stays cheap on a big table.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
