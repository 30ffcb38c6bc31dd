"""Sketch-based estimates for dashboards over the whole history.

Both use Spark's mergeable sketches (HyperLogLog++ and Greenwald-Khanna), so
they aggregate map-side and their error does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import AMOUNT, MONEY, NAME, PARTY, POSTAL, SNAPSHOT

# Relative standard deviation of the distinct-count sketch: a 2% bound is four
# standard deviations away.
DISTINCT_RSD = 0.005

# Rank accuracy of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_donors(rows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct donors per snapshot and party among year-Y rows.

    The donor is hashed as a struct, so a null postal code is a value of its own.
    """
    return rows.groupBy(SNAPSHOT, PARTY).agg(
        F.approx_count_distinct(F.struct(NAME, POSTAL), rsd).cast("double").alias("donateurs_estimes")
    )


def contribution_quantiles(rows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of year-Y amounts per snapshot and party."""
    known = rows.filter(F.col(AMOUNT).isNotNull())
    return known.groupBy(SNAPSHOT, PARTY).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(AMOUNT, 0.5, accuracy).cast(MONEY).alias("mediane"),
        F.percentile_approx(AMOUNT, 0.9, accuracy).cast(MONEY).alias("p90"),
    )
