"""Data-quality reports on the raw register and the cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import (
    AMOUNT,
    DEFAULT_SCOPE,
    KIND,
    PARTY,
    POSTAL,
    RAW_COLUMNS,
    RESULT_KINDS,
    RIDING_CODE,
    SNAPSHOT,
    YEAR,
    Scope,
)
from ledgerlens.functions.columns import utc_date
from ledgerlens.functions.joins import broadcast_if_small, together
from ledgerlens.functions.parsing import parse_amount, parse_year
from ledgerlens.operators.clean import canonical_party, in_scope
from ledgerlens.sources.catalog import result_files, snapshot_catalog
from ledgerlens.sources.postal import postal_lookup
from ledgerlens.sources.register import validate_snapshots

POSTAL_PATTERN = r"^[A-Z][0-9][A-Z][0-9][A-Z][0-9]\z"


def unmatched_postal_codes(clean: DataFrame, ridings: DataFrame) -> DataFrame:
    """Clean rows without a riding, per snapshot and code, and whether a simple fix matches.

    The fix removes spaces and upper-cases letters.
    """
    misses = clean.filter(F.col(RIDING_CODE).isNull()).groupBy(SNAPSHOT, POSTAL).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    known = broadcast_if_small(ridings.select(F.col("co_postl").alias("__fixed")).distinct().withColumn("__hit", F.lit(True)))
    fixed = misses.withColumn("__fixed", F.upper(F.regexp_replace(F.col(POSTAL), r"\s", "")))
    return fixed.join(known, "__fixed", "left").select(
        SNAPSHOT, POSTAL, "n_rows", F.coalesce(F.col("__hit"), F.lit(False)).alias("fixable")
    )


def quarantine_rows(register: DataFrame) -> DataFrame:
    """Raw rows set aside with a reason: rejected versions, bad years, amounts or codes.

    Rows of replaced versions are not returned.  Versions are one row per
    saved file, a size bounded by the calendar, and are broadcast.
    """
    verdicts = F.broadcast(validate_snapshots(register).select("source_file", "landed_at", "raison"))
    rows = register.join(verdicts, ["source_file", "landed_at"])
    year_ok = F.coalesce(F.col(YEAR).rlike(r"^[0-9]+\z"), F.lit(False))
    amount_ok = parse_amount(F.col(AMOUNT)).isNotNull()
    code_ok = F.col(POSTAL).isNull() | F.col(POSTAL).rlike(POSTAL_PATTERN)
    row_reason = (
        F.when(~year_ok, F.lit("annee_invalide"))
        .when(~amount_ok, F.lit("montant_invalide"))
        .when(~code_ok, F.lit("code_postal_invalide"))
    )
    reason = F.when(F.col("raison").isin("page_erreur", "nom_invalide"), F.col("raison")).when(
        F.col("raison").isNull(), row_reason
    )
    return (
        rows.withColumn("__reason", reason)
        .filter(F.col("__reason").isNotNull())
        .select("source_file", "landed_at", *RAW_COLUMNS, F.col("__reason").alias("raison"))
    )


def party_alias_audit(contributions: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Every raw recipient spelling per snapshot, with its count and how cleaning treats it."""
    counts = contributions.groupBy(SNAPSHOT, PARTY).agg(F.count(F.lit(1)).alias("lignes"))
    canon = canonical_party(F.col(PARTY), scope)
    return counts.select(
        SNAPSHOT,
        PARTY,
        "lignes",
        canon.alias("canonique"),
        F.coalesce(canon != F.col(PARTY), F.lit(False)).alias("alias"),
        F.coalesce(canon.isin(scope.names), F.lit(False)).alias("dans_perimetre"),
    )


def duplicate_rows_report(contributions: DataFrame) -> DataFrame:
    """Raw lines occurring more than once in a snapshot, with their number of copies."""
    lines = together(contributions, SNAPSHOT, *RAW_COLUMNS)
    counts = lines.groupBy(SNAPSHOT, *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") > 1)


def snapshot_row_counts(contributions: DataFrame, ridings: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per snapshot: raw rows, unreadable years and amounts, rows out of and in scope, rows without riding."""
    lookup = broadcast_if_small(postal_lookup(ridings).select(POSTAL, F.lit(True).alias("__matched")))
    flagged = contributions.withColumn("__in", in_scope(canonical_party(F.col(PARTY), scope), F.col(KIND), scope))
    joined = flagged.join(lookup, POSTAL, "left")
    counts = joined.groupBy(SNAPSHOT).agg(
        F.count(F.lit(1)).alias("lignes_brutes"),
        F.count_if(parse_year(F.col(YEAR)).isNull()).alias("annee_invalide"),
        F.count_if(F.col(AMOUNT).isNotNull() & parse_amount(F.col(AMOUNT)).isNull()).alias("montant_invalide"),
        F.count_if("__in").alias("dans_perimetre"),
        F.count_if(F.col("__in") & F.col("__matched").isNull()).alias("sans_circ"),
    )
    return counts.select(
        SNAPSHOT,
        "lignes_brutes",
        "annee_invalide",
        "montant_invalide",
        (F.col("lignes_brutes") - F.col("dans_perimetre")).alias("hors_perimetre"),
        "dans_perimetre",
        "sans_circ",
    )


def landing_audit(listing: DataFrame, register: DataFrame, folder: str = "data/") -> DataFrame:
    """Per raw file: saved versions, landing delay, error page and the state of its results."""
    raw = snapshot_catalog(listing).select("file_name", SNAPSHOT)
    verdicts = validate_snapshots(register)
    per_file = verdicts.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("landed_at").alias("premier_depot"),
        F.max("landed_at").alias("dernier_depot"),
        F.max_by(F.col("raison") == "page_erreur", F.col("landed_at")).alias("__error"),
    )
    results = result_files(listing, folder).filter(F.col("kind").isin(*RESULT_KINDS))
    joined = raw.join(per_file, raw["file_name"] == per_file["source_file"], "left")
    with_results = joined.join(results.select(SNAPSHOT, "kind", "modified_at"), SNAPSHOT, "left")
    audit = with_results.groupBy(SNAPSHOT, "versions", "premier_depot", "dernier_depot", "__error").agg(
        F.count_distinct("kind").alias("resultats"),
        F.max(F.col("modified_at") < F.col("dernier_depot")).alias("__stale"),
    )
    return audit.select(
        SNAPSHOT,
        F.coalesce(F.col("versions"), F.lit(0)).cast("long").alias("versions"),
        "premier_depot",
        "dernier_depot",
        F.datediff(utc_date(F.col("dernier_depot")), F.col(SNAPSHOT)).alias("retard_jours"),
        F.coalesce(F.col("__error"), F.lit(False)).alias("page_erreur"),
        F.col("resultats").cast("int"),
        F.coalesce(F.col("__stale"), F.lit(False)).alias("perime"),
    )


# DuckDB statements of the raw-line reports, over the accepted rows.
def _contributions_sql():
    from ledgerlens.sources.register import READ_CONTRIBUTIONS_SQL

    return READ_CONTRIBUTIONS_SQL


DUPLICATE_ROWS_REPORT_SQL = "WITH contrib AS (" + _contributions_sql() + """)
SELECT snapshot_date, nom_prenom, code_postal, annee_financiere, entite_politique, type_dentite_politique,
  montant_total, count(*) AS copies
FROM contrib GROUP BY ALL HAVING count(*) > 1
"""
