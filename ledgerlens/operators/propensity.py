"""Likelihood that a donor of the latest fiscal year switches party next year.

Learned from the switches already visible in the history of one snapshot:
every pair of consecutive fiscal years (y, y+1) in which a donor gave to
exactly one party both years is a training example, labelled by whether the
party changed.  Examples are grouped into cells of (party, amount band,
years of giving); a cell's rate is shrunk toward its party's rate, and the
party's toward the overall rate, so small cells do not give extreme scores.
The cell table has at most parties x bands x tenure buckets rows and is
broadcast when scoring.

Transitions into year Y, still in progress, are left out of training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import AMOUNT, NAME, PARTY, POSTAL, SNAPSHOT, YEAR
from ledgerlens.functions.joins import by_donor
from ledgerlens.operators.cohorts import Y, amount_band, with_latest_year

# Pseudo-counts of the shrinkage toward the party rate and the overall rate.
CELL_PRIOR = 20.0
PARTY_PRIOR = 50.0


def tenure_bucket(years_given):
    """'1', '2', '3' or '4+' years of giving up to and including this one."""
    return F.when(years_given >= 4, F.lit("4+")).otherwise(years_given.cast("string"))


def donor_years(clean: DataFrame) -> DataFrame:
    """Per snapshot, donor and year: rows, main party, amount given and years given so far, with Y.

    The main party got the largest sum; of equal ones it is the last by name.
    """
    per_party = by_donor(with_latest_year(clean)).groupBy(SNAPSHOT, Y, NAME, POSTAL, YEAR, PARTY).agg(
        F.count(F.lit(1)).alias("__party_rows"), F.sum(AMOUNT).alias("__party_amount")
    )
    per_year = per_party.groupBy(SNAPSHOT, Y, NAME, POSTAL, YEAR).agg(
        F.sum("__party_rows").alias("__rows"),
        F.max_by(PARTY, F.struct(F.coalesce("__party_amount", F.lit(0)), PARTY)).alias(PARTY),
        F.sum("__party_amount").alias("__amount"),
    )
    donor = Window.partitionBy(SNAPSHOT, NAME, POSTAL).orderBy(YEAR)
    return per_year.withColumns(
        {
            "__tenure": F.row_number().over(donor),
            "__next_year": F.lead(YEAR).over(donor),
            "__next_party": F.lead(PARTY).over(donor),
            "__next_rows": F.lead("__rows").over(donor),
        }
    ).withColumns({"tranche": amount_band(F.col("__amount")), "anciennete": tenure_bucket(F.col("__tenure"))})


def training_examples(years: DataFrame, last_target_offset: int = 1) -> DataFrame:
    """Single-party transitions (y, y+1) with y+1 at most Y - last_target_offset."""
    return years.filter(
        (F.col("__rows") == 1)
        & (F.col("__next_rows") == 1)
        & (F.col("__next_year") == F.col(YEAR) + 1)
        & (F.col("__next_year") <= F.col(Y) - last_target_offset)
    ).withColumn("__switched", (F.col("__next_party") != F.col(PARTY)).cast("double"))


def switch_rates(examples: DataFrame) -> DataFrame:
    """Smoothed switching rate per snapshot, party, amount band and tenure.

    The examples are read once: the party's and the overall rate are sums of the cells.
    """
    cells = examples.groupBy(SNAPSHOT, PARTY, "tranche", "anciennete").agg(
        F.count(F.lit(1)).alias("exemples"), F.sum("__switched").alias("__cs")
    )
    whole, party = Window.partitionBy(SNAPSHOT), Window.partitionBy(SNAPSHOT, PARTY)
    base = F.sum("__cs").over(whole) / F.sum("exemples").over(whole)
    party_rate = (F.sum("__cs").over(party) + PARTY_PRIOR * F.col("__base")) / (F.sum("exemples").over(party) + PARTY_PRIOR)
    return cells.withColumn("__base", base).withColumn("__party_rate", party_rate).withColumn(
        "__rate", (F.col("__cs") + CELL_PRIOR * F.col("__party_rate")) / (F.col("exemples") + CELL_PRIOR)
    ).filter(F.col(PARTY).isNotNull())


def switcher_propensity(clean: DataFrame, last_target_offset: int = 1, score_offset: int = 0) -> DataFrame:
    """Score every donor of year Y - score_offset of each snapshot.

    Columns: snapshot_date, nom_prenom, code_postal, annee_financiere,
    entite_politique (main party that year), tranche, anciennete, score (0-1),
    exemples (training examples behind the score's cell).
    """
    years = donor_years(clean)
    cell = F.concat_ws("|", PARTY, "tranche", "anciennete")
    # One row for each snapshot, with the rates of its few cells.
    rates = switch_rates(training_examples(years, last_target_offset)).groupBy(SNAPSHOT).agg(
        F.map_from_entries(F.collect_list(F.struct(cell, F.struct("__rate", "exemples")))).alias("__cells"),
        F.map_from_entries(F.collect_set(F.struct(PARTY, "__party_rate"))).alias("__parties"),
        F.max("__base").alias("__base"),
    )
    current = years.filter(F.col(YEAR) == F.col(Y) - score_offset)
    scored = current.join(F.broadcast(rates), SNAPSHOT, "left").withColumn("__cell", F.try_element_at("__cells", cell))
    score = F.coalesce("__cell.__rate", F.try_element_at("__parties", PARTY), "__base")
    return scored.select(
        SNAPSHOT, NAME, POSTAL, YEAR, PARTY, "tranche", "anciennete",
        score.alias("score"), F.coalesce(F.col("__cell.exemples"), F.lit(0)).cast("long").alias("exemples"),
    )
