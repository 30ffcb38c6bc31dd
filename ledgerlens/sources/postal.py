"""The postal-code to riding lookup file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import POSTAL, RIDING_CODE, RIDING_NAME
from ledgerlens.sources.files import read_named_columns

POSTAL_FILE_COLUMNS = ("co_postl", "co_circ", "nm_circ", "co_mun", "nm_mun")


def postal_lookup(ridings: DataFrame) -> DataFrame:
    """One riding per postal code: the code's line with the smallest ordinal.

    A grouped `min_by` keeps the first line in file order without a window,
    so a code with many lines is reduced map-side.
    """
    first = ridings.groupBy("co_postl").agg(
        F.min_by(F.struct("co_circ", "nm_circ"), F.col("ordinal")).alias("__first")
    )
    return first.select(
        F.col("co_postl").alias(POSTAL),
        F.col("__first.co_circ").alias(RIDING_CODE),
        F.col("__first.nm_circ").alias(RIDING_NAME),
    )


def read_postal_file(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read the raw lookup file (';'-delimited, header) with its line order as `ordinal`.

    Columns are found by the names in the header; the municipality may be
    missing.  Empty text and 'NA' are null.
    """
    files = [row["path"] for row in spark.read.format("binaryFile").load(path).select("path").collect()]
    optional = ("co_mun", "nm_mun")
    found = read_named_columns(spark, files, list(POSTAL_FILE_COLUMNS), optional, encoding=encoding)
    if found.missing:
        raise ValueError(f"columns missing from the postal lookup: {found.missing}")
    return found.rows.select(F.struct("source_path", "line_order").alias("ordinal"), *POSTAL_FILE_COLUMNS)


# DuckDB statement of the first-line-per-code lookup over the view postal_ridings.
POSTAL_LOOKUP_SQL = """
SELECT co_postl AS code_postal, co_circ, nm_circ FROM (
  SELECT *, row_number() OVER (PARTITION BY co_postl ORDER BY ordinal) AS k FROM postal_ridings
) WHERE k = 1
"""
