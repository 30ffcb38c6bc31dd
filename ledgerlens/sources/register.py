"""The raw register: saved file versions, their validation, and the accepted rows.

A register row carries the name of the file it came from and the time that
version of the file was saved.  A file can be saved several times; only its
latest version counts, and a version in which no line has a four-digit fiscal
year is a saved error page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.config import RAW_COLUMNS, SNAPSHOT, YEAR
from ledgerlens.functions.parsing import is_four_digit_year, raw_file_date
from ledgerlens.sources.files import read_named_columns

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

REGISTER_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType(), False), T.StructField("landed_at", T.TimestampType(), False)]
    + list(RAW_SCHEMA.fields)
)


def version_summary(register: DataFrame, measures: dict | None = None) -> DataFrame:
    """One row per saved version (source_file, landed_at): its lines and lines with a four-digit year.

    `measures` maps names to further aggregate columns computed in the same
    pass, so a caller needing a per-version figure does not scan the rows again.
    """
    extra = [agg.alias(name) for name, agg in (measures or {}).items()]
    return register.groupBy("source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("lignes"),
        F.count_if(is_four_digit_year(F.col(YEAR))).alias("lignes_annee_ok"),
        *extra,
    )


def judge_versions(versions: DataFrame) -> DataFrame:
    """Add snapshot_date, raison and statut to a version summary.

    The latest landing of each file is a window over the summary, which has
    one row per saved version: bounded by the number of files, not their size.
    """
    latest = F.max("landed_at").over(Window.partitionBy("source_file"))
    day = raw_file_date(F.col("source_file"))
    raison = (
        F.when(day.isNull(), F.lit("nom_invalide"))
        .when(F.col("lignes_annee_ok") == 0, F.lit("page_erreur"))
        .when(F.col("landed_at") < latest, F.lit("remplacee"))
    )
    return versions.withColumns({SNAPSHOT: day, "raison": raison}).withColumn(
        "statut", F.when(F.col("raison").isNull(), "accepte").otherwise("rejete")
    )


def validate_snapshots(register: DataFrame) -> DataFrame:
    """One row per saved version (source_file, landed_at) with its verdict.

    raison is the first that applies of 'nom_invalide', 'page_erreur' and
    'remplacee'; statut is 'accepte' when there is none.
    """
    return judge_versions(version_summary(register)).select(
        "source_file", "landed_at", SNAPSHOT, "lignes", "lignes_annee_ok", "raison", "statut"
    )


def accepted_versions(register: DataFrame, measures: dict | None = None) -> DataFrame:
    """(source_file, landed_at, snapshot_date, *measures) of the versions whose rows are used."""
    return (
        judge_versions(version_summary(register, measures))
        .filter(F.col("statut") == "accepte")
        .select("source_file", "landed_at", SNAPSHOT, *(measures or {}))
    )


def read_contributions(register: DataFrame, measures: dict | None = None, versions: DataFrame | None = None) -> DataFrame:
    """Rows of every accepted version with the snapshot date, values untouched.

    The accepted versions hold one row per raw file name, that is at most one
    per calendar date, so they are broadcast to the scan of the rows.  Any
    per-version `measures` (see `version_summary`) ride along as columns.  A
    caller that knows the accepted versions already gives them as `versions`
    (source_file, landed_at, snapshot_date), and they aren't looked for again.
    """
    accepted = F.broadcast(accepted_versions(register, measures) if versions is None else versions)
    return register.join(accepted, ["source_file", "landed_at"]).select(SNAPSHOT, *RAW_COLUMNS, *(measures or {}))


def _files(spark: SparkSession, path: str | list[str]) -> list[str]:
    """The files under a folder or glob, or the given list."""
    if isinstance(path, list):
        return path
    return [row["path"] for row in spark.read.format("binaryFile").load(path).select("path").collect()]


def read_register_files(spark: SparkSession, path: str | list[str], encoding: str = "UTF-8") -> DataFrame:
    """Read landed register files (';'-delimited, header line) as register rows.

    Columns are found by the names in each file's header.  Values are strings;
    nothing is trimmed, and empty text and 'NA' are null.  source_file is the
    file name and landed_at the file's modification time.  Files that lack a
    column give no rows; see `incomplete_register_files`.  The public register
    is encoded in windows-1252.
    """
    found = read_named_columns(spark, _files(spark, path), list(RAW_COLUMNS), encoding=encoding)
    return found.rows.select("source_file", "landed_at", *RAW_COLUMNS)


def incomplete_register_files(spark: SparkSession, path: str | list[str], encoding: str = "UTF-8") -> DataFrame:
    """(path, raison, colonnes) of the register files that lack columns: 'colonne_absente' and their names."""
    found = read_named_columns(spark, _files(spark, path), list(RAW_COLUMNS), encoding=encoding)
    lacking = [(file, "colonne_absente", columns) for file, columns in found.missing.items()]
    return spark.createDataFrame(lacking, "path string, raison string, colonnes array<string>")


# DuckDB statements of the version checks and the accepted rows, used as an
# independent check over the view register_rows.
VALIDATE_SNAPSHOTS_SQL = r"""
WITH versions AS (
  SELECT source_file, landed_at, count(*) AS lignes,
         count(*) FILTER (WHERE regexp_full_match(annee_financiere, '[0-9]{4}')) AS lignes_annee_ok
  FROM register_rows GROUP BY source_file, landed_at
),
named AS (
  SELECT *, CASE WHEN regexp_full_match(source_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}contributions-pro-fr\.csv')
    THEN CAST(try_strptime(substr(source_file, 1, 10), '%Y-%m-%d') AS DATE) END AS snapshot_date,
    max(landed_at) OVER (PARTITION BY source_file) AS latest
  FROM versions
),
judged AS (
  SELECT source_file, landed_at, snapshot_date, lignes, lignes_annee_ok,
    CASE WHEN snapshot_date IS NULL THEN 'nom_invalide' WHEN lignes_annee_ok = 0 THEN 'page_erreur'
         WHEN landed_at < latest THEN 'remplacee' END AS raison
  FROM named
)
SELECT *, CASE WHEN raison IS NULL THEN 'accepte' ELSE 'rejete' END AS statut FROM judged
"""

READ_CONTRIBUTIONS_SQL = r"""
WITH verdicts AS (""" + VALIDATE_SNAPSHOTS_SQL + r""")
SELECT v.snapshot_date, r.nom_prenom, r.code_postal, r.annee_financiere, r.entite_politique,
       r.type_dentite_politique, r.montant_total
FROM register_rows r JOIN verdicts v ON r.source_file = v.source_file AND r.landed_at = v.landed_at
WHERE v.statut = 'accepte'
"""
