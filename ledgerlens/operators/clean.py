"""Cleaning: typed measures, canonical party names, scope and riding.

All four steps are narrow transformations except the riding lookup, a
broadcast join against a table of fixed size.  Applied in turn to the rows of
`read_contributions` they give the clean rows every other job starts from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import (
    AMOUNT,
    DEFAULT_SCOPE,
    KIND,
    NAME,
    PARTY,
    POSTAL,
    RIDING_CODE,
    RIDING_NAME,
    SNAPSHOT,
    YEAR,
    Scope,
)
from ledgerlens.functions.joins import broadcast_if_small
from ledgerlens.functions.parsing import parse_amount, parse_year
from ledgerlens.sources.postal import postal_lookup
from ledgerlens.sources.register import read_contributions

CLEAN_COLUMNS = (SNAPSHOT, NAME, POSTAL, YEAR, PARTY, KIND, AMOUNT, RIDING_CODE, RIDING_NAME)


def parse_measures(rows: DataFrame) -> DataFrame:
    """Year to int and decimal-comma amount to decimal(18,2); unreadable values become null."""
    return rows.withColumns({YEAR: parse_year(F.col(YEAR)), AMOUNT: parse_amount(F.col(AMOUNT))})


def canonical_party(party, scope: Scope = DEFAULT_SCOPE):
    """Expression rewriting the known older spellings; every other value passes through."""
    pairs = [item for alias, name in scope.aliases.items() for item in (F.lit(alias), F.lit(name))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), party), party)


def canonical_parties(rows: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Rewrite older party spellings by exact whole-string match; rows are not merged."""
    return rows.withColumn(PARTY, canonical_party(F.col(PARTY), scope))


def in_scope(party, kind, scope: Scope = DEFAULT_SCOPE):
    """True when the row goes to one of the parties with the party kind; null values are out."""
    return F.coalesce(party.isin(scope.names) & (kind == F.lit(scope.party_kind)), F.lit(False))


def filter_scope(rows: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Keep rows given to one of the parties in scope with recipient kind 'Parti'."""
    return rows.filter(in_scope(F.col(PARTY), F.col(KIND), scope))


def enrich_riding(rows: DataFrame, lookup: DataFrame, keep: tuple = ()) -> DataFrame:
    """Attach co_circ and nm_circ by exact postal code; unmatched rows keep a null riding.

    `lookup` has one row per code, so the row count is unchanged.  Columns
    named in `keep` are carried after the clean columns.
    """
    return rows.join(broadcast_if_small(lookup), POSTAL, "left").select(*CLEAN_COLUMNS, *keep)


def clean_contributions(contributions: DataFrame, ridings: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Clean rows of all snapshots: parsed, canonical, scoped and enriched.

    `contributions` are rows of `read_contributions`; `ridings` is the postal
    lookup file (with its ordinal).
    """
    scoped = filter_scope(canonical_parties(parse_measures(contributions), scope), scope)
    keep = tuple(c for c in contributions.columns if c == LATEST_YEAR)
    return enrich_riding(scoped, postal_lookup(ridings), keep)


# Name of the column carrying each snapshot's latest fiscal year (Y) when it
# is known before cleaning.
LATEST_YEAR = "__Y"


def latest_year_of_version(scope: Scope = DEFAULT_SCOPE):
    """Aggregate: the greatest readable fiscal year among a version's in-scope rows.

    Computed in the same pass as the version checks, it is the Y of the
    snapshot that version becomes, found without cleaning the rows twice.
    """
    kept = in_scope(canonical_party(F.col(PARTY), scope), F.col(KIND), scope)
    return F.max(F.when(kept, parse_year(F.col(YEAR))))


def clean_with_latest_year(register: DataFrame, ridings: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Clean rows of every accepted version, each carrying its snapshot's Y in column __Y."""
    contributions = read_contributions(register, {LATEST_YEAR: latest_year_of_version(scope)})
    return clean_contributions(contributions, ridings, scope)


# DuckDB statement of the clean rows over the raw tables (views register_rows
# and postal_ridings), written as plain joins for use as an independent check.
# Other checks extend it with further common table expressions.
CLEAN_ROWS_SQL = r"""
WITH versions AS (
  SELECT source_file, landed_at, count(*) AS lignes,
         count(*) FILTER (WHERE regexp_full_match(annee_financiere, '[0-9]{4}')) AS lignes_annee_ok
  FROM register_rows GROUP BY source_file, landed_at
),
latest AS (SELECT source_file, max(landed_at) AS landed_at FROM register_rows GROUP BY source_file),
accepted AS (
  SELECT v.source_file, v.landed_at, CAST(substr(v.source_file, 1, 10) AS DATE) AS snapshot_date
  FROM versions v JOIN latest l ON v.source_file = l.source_file AND v.landed_at = l.landed_at
  WHERE regexp_full_match(v.source_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}contributions-pro-fr\.csv')
    AND try_strptime(substr(v.source_file, 1, 10), '%Y-%m-%d') IS NOT NULL
    AND v.lignes_annee_ok > 0
),
contrib AS (
  SELECT a.snapshot_date, r.nom_prenom, r.code_postal, r.annee_financiere, r.entite_politique,
         r.type_dentite_politique, r.montant_total
  FROM register_rows r JOIN accepted a ON r.source_file = a.source_file AND r.landed_at = a.landed_at
),
parsed AS (
  SELECT snapshot_date, nom_prenom, code_postal,
    CASE WHEN regexp_full_match(annee_financiere, '[0-9]+') THEN TRY_CAST(annee_financiere AS INTEGER) END
      AS annee_financiere,
    CASE entite_politique
      WHEN 'Coalition avenir Québec - L''équipe Hélène Brassard-Nolet' THEN 'Coalition avenir Québec'
      WHEN 'Parti conservateur du Québec - Équipe Gaston Parenteau' THEN 'Parti conservateur du Québec'
      WHEN 'Parti libéral du Québec/Quebec Liberal Party' THEN 'Parti libéral du Québec'
      WHEN 'Québec solidaire  (avant fusion)' THEN 'Québec solidaire'
      ELSE entite_politique END AS entite_politique,
    type_dentite_politique,
    CASE WHEN regexp_full_match(regexp_replace(montant_total, ',', '.'), '-?[0-9]+(\.[0-9]{1,2})?')
      THEN TRY_CAST(regexp_replace(montant_total, ',', '.') AS DECIMAL(18,2)) END AS montant_total
  FROM contrib
),
scoped AS (
  SELECT * FROM parsed
  WHERE entite_politique IN ('Coalition avenir Québec', 'Parti conservateur du Québec',
                             'Parti libéral du Québec', 'Parti québécois', 'Québec solidaire')
    AND type_dentite_politique = 'Parti'
),
lookup AS (
  SELECT co_postl AS code_postal, arg_min(co_circ, ordinal) AS co_circ, arg_min(nm_circ, ordinal) AS nm_circ
  FROM postal_ridings GROUP BY co_postl
),
clean AS (
  SELECT s.snapshot_date, s.nom_prenom, s.code_postal, s.annee_financiere, s.entite_politique,
         s.type_dentite_politique, s.montant_total, l.co_circ, l.nm_circ
  FROM scoped s LEFT JOIN lookup l ON s.code_postal = l.code_postal
),
ymax AS (SELECT snapshot_date, max(annee_financiere) AS y FROM clean GROUP BY snapshot_date)
"""

CLEAN_CONTRIBUTIONS_SQL = CLEAN_ROWS_SQL + "SELECT * FROM clean"
