"""The multi-party study on the latest snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import MIN_AMOUNT, MIN_PARTIES, SNAPSHOT
from ledgerlens.functions.joins import per_snapshot
from ledgerlens.operators.clean import clean_contributions
from ledgerlens.operators.overlap import (
    combination_counts,
    distinct_donors,
    multi_party_wide,
    party_combinations,
    rows_per_year,
)
from ledgerlens.plans.storage import write_table


def multi_party_study(
    spark: SparkSession,
    contributions: DataFrame,
    ridings: DataFrame,
    out_dir: str,
    min_amount=MIN_AMOUNT,
    min_parties=MIN_PARTIES,
) -> DataFrame:
    """Clean the latest snapshot, write the study tables and return its combination counts.

    `contributions` are rows of read_contributions over any number of dates;
    only the greatest date is studied.  The clean rows are written once and
    every table is computed from that copy.
    """
    last = per_snapshot(contributions.agg(F.max(SNAPSHOT).alias(SNAPSHOT)))
    latest = contributions.join(last, SNAPSHOT, "left_semi")
    write_table(clean_contributions(latest, ridings), f"{out_dir}/clean")
    clean = spark.read.parquet(f"{out_dir}/clean")
    write_table(rows_per_year(clean), f"{out_dir}/rows_per_year")
    donors = distinct_donors(clean)
    write_table(donors, f"{out_dir}/distinct_donors")
    write_table(
        spark.read.parquet(f"{out_dir}/distinct_donors").groupBy(SNAPSHOT).agg(F.count(F.lit(1)).alias("donateurs")),
        f"{out_dir}/distinct_donor_count",
    )
    wide = multi_party_wide(clean, min_amount, min_parties)
    write_table(wide, f"{out_dir}/multi_party_wide")
    stored_wide = spark.read.parquet(f"{out_dir}/multi_party_wide")
    write_table(stored_wide.select(SNAPSHOT, "nom_prenom", "code_postal", "annee_financiere", "n"), f"{out_dir}/multi_party_years")
    write_table(party_combinations(clean, min_amount, min_parties), f"{out_dir}/party_combinations")
    combos = spark.read.parquet(f"{out_dir}/party_combinations")
    return combination_counts(combos)
