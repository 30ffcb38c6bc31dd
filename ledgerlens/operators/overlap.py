"""Giving to several parties in one fiscal year.

Everything here starts from one aggregation per (snapshot, donor, year) that
keeps, for each of the five parties, whether a row reached the threshold, the
row count, the amount and the null-amount count.  Multi-party years, the wide
table, the sorted code lists and the pair counts are all read off that profile,
so no step joins rows back or collects a donor's rows into one list: the code
list is rebuilt from the five counts.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import AMOUNT, DEFAULT_SCOPE, MIN_AMOUNT, MIN_PARTIES, MONEY, NAME, PARTY, POSTAL, SNAPSHOT, YEAR, Scope
from ledgerlens.functions.joins import by_donor
from ledgerlens.operators.clean import CLEAN_ROWS_SQL as _CLEAN_ROWS_SQL

KEY = (SNAPSHOT, NAME, POSTAL, YEAR)


def rows_per_year(clean: DataFrame) -> DataFrame:
    """Clean rows per snapshot and fiscal year; a null year is its own group."""
    return clean.groupBy(SNAPSHOT, YEAR).agg(F.count(F.lit(1)).alias("n"))


def distinct_donors(clean: DataFrame) -> DataFrame:
    """Distinct donors of each snapshot over all years (null postal code is a value)."""
    return clean.select(SNAPSHOT, NAME, POSTAL).distinct()


def donor_year_profile(clean: DataFrame, scope: Scope = DEFAULT_SCOPE, min_amount=MIN_AMOUNT) -> DataFrame:
    """Per snapshot, donor and non-null year: per-party flags, counts and sums, and n.

    For party code c: `q_c` is 1 when some row reached `min_amount`, `k_c` the
    row count, `s_c` the strict sum (null when an amount is null, 0 when no row).
    `n` is the number of parties with q_c = 1.
    """
    rows = by_donor(clean.filter(F.col(YEAR).isNotNull()))
    aggs = []
    for name, code in scope.parties:
        mine = F.col(PARTY) == F.lit(name)
        aggs += [
            F.max(F.when(mine & (F.col(AMOUNT) >= min_amount), 1).otherwise(0)).alias(f"q_{code}"),
            F.count_if(mine).alias(f"k_{code}"),
            F.sum(F.when(mine, F.col(AMOUNT))).alias(f"__s_{code}"),
            F.count_if(mine & F.col(AMOUNT).isNull()).alias(f"__z_{code}"),
        ]
    profile = rows.groupBy(*KEY).agg(*aggs)
    sums = {
        f"s_{code}": F.when(F.col(f"__z_{code}") == 0, F.coalesce(F.col(f"__s_{code}"), F.lit(0))).cast(MONEY)
        for code in scope.codes
    }
    n = sum((F.col(f"q_{code}") for code in scope.codes), F.lit(0)).cast("long")
    return profile.withColumns({**sums, "n": n}).drop(
        *[f"__s_{c}" for c in scope.codes], *[f"__z_{c}" for c in scope.codes]
    )


def multi_party_years(clean: DataFrame, min_amount=MIN_AMOUNT, min_parties=MIN_PARTIES, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Donor-years with rows of at least `min_amount` to `min_parties` or more parties."""
    profile = donor_year_profile(clean, scope, min_amount)
    return profile.filter(F.col("n") >= min_parties).select(*KEY, "n")


def multi_party_donors(years: DataFrame) -> DataFrame:
    """Distinct donors with a multi-party year, with how many such years."""
    return years.groupBy(SNAPSHOT, NAME, POSTAL).agg(F.count(F.lit(1)).alias("annees"))


def multi_party_wide(clean: DataFrame, min_amount=MIN_AMOUNT, min_parties=MIN_PARTIES, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per multi-party donor-year: the amount to each party, rows under the threshold included."""
    profile = donor_year_profile(clean, scope, min_amount)
    return profile.filter(F.col("n") >= min_parties).select(
        *KEY, "n", *[F.col(f"s_{c}").alias(c) for c in scope.codes]
    )


def combination_text(scope: Scope = DEFAULT_SCOPE) -> F.Column:
    """Sorted party codes of all rows of a profile, joined by '-', rebuilt from the counts."""
    parts = [F.repeat(F.lit(f"{code}-"), F.col(f"k_{code}").cast("int")) for code in sorted(scope.codes)]
    return F.rtrim(F.concat(*parts), F.lit("-"))


def party_combinations(clean: DataFrame, min_amount=MIN_AMOUNT, min_parties=MIN_PARTIES, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per multi-party donor-year: the codes of all its rows, sorted, repeats kept."""
    profile = donor_year_profile(clean, scope, min_amount)
    return profile.filter(F.col("n") >= min_parties).select(*KEY, combination_text(scope).alias("combinaison"))


def combination_counts(combos: DataFrame, limit: int = 100) -> DataFrame:
    """Donor-years per combination; the first `limit` per snapshot in report order.

    Report order is year descending, count descending, combination.  The rank
    filter lets Spark keep a per-partition top-k before the shuffle.
    """
    counts = combos.groupBy(SNAPSHOT, YEAR, "combinaison").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy(SNAPSHOT).orderBy(F.col(YEAR).desc(), F.col("n").desc(), F.col("combinaison").asc())
    ranked = counts.withColumn("rang", F.row_number().over(order))
    return ranked.filter(F.col("rang") <= limit).select(SNAPSHOT, YEAR, "combinaison", "n", "rang")


def party_pair_overlap(clean: DataFrame, min_amount=MIN_AMOUNT, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per snapshot, year and pair of party codes: donors giving at least the threshold to both.

    The ten pairs are summed as columns of one aggregation and then unpivoted,
    so no donor's parties are paired row by row.
    """
    profile = donor_year_profile(clean, scope, min_amount)
    pairs = list(combinations(sorted(scope.codes), 2))
    sums = profile.groupBy(SNAPSHOT, YEAR).agg(
        *[F.sum(F.col(f"q_{a}") * F.col(f"q_{b}")).alias(f"{a}|{b}") for a, b in pairs]
    )
    stacked = sums.select(
        SNAPSHOT,
        YEAR,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("code_a"), F.lit(b).alias("code_b"), F.col(f"`{a}|{b}`").alias("donateurs"))
                    for a, b in pairs
                ]
            )
        ).alias("__p"),
    )
    return (
        stacked.select(SNAPSHOT, YEAR, "__p.code_a", "__p.code_b", F.col("__p.donateurs").cast("long").alias("donateurs"))
        .filter(F.col("donateurs") > 0)
    )


# DuckDB statements of the multi-party tables as in the original study: filter
# the rows at the threshold, count distinct parties, then join back.
_MULTI_SQL = _CLEAN_ROWS_SQL + """,
years AS (
  SELECT snapshot_date, nom_prenom, code_postal, annee_financiere, count(DISTINCT entite_politique) AS n
  FROM clean WHERE montant_total >= 50 AND annee_financiere IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT entite_politique) >= 2
),
coded AS (
  SELECT c.*, CASE c.entite_politique WHEN 'Coalition avenir Québec' THEN 'CAQ'
    WHEN 'Parti conservateur du Québec' THEN 'PCQ' WHEN 'Parti libéral du Québec' THEN 'PLQ'
    WHEN 'Parti québécois' THEN 'PQ' WHEN 'Québec solidaire' THEN 'QS' END AS code
  FROM clean c
),
members AS (
  SELECT y.n, c.* FROM years y JOIN coded c ON c.snapshot_date = y.snapshot_date
    AND c.nom_prenom IS NOT DISTINCT FROM y.nom_prenom AND c.code_postal IS NOT DISTINCT FROM y.code_postal
    AND c.annee_financiere = y.annee_financiere
)
"""

ROWS_PER_YEAR_SQL = _CLEAN_ROWS_SQL + "SELECT snapshot_date, annee_financiere, count(*) AS n FROM clean GROUP BY ALL"
DISTINCT_DONORS_SQL = _CLEAN_ROWS_SQL + "SELECT DISTINCT snapshot_date, nom_prenom, code_postal FROM clean"
MULTI_PARTY_YEARS_SQL = _MULTI_SQL + "SELECT * FROM years"
MULTI_PARTY_DONORS_SQL = _MULTI_SQL + """
SELECT snapshot_date, nom_prenom, code_postal, count(*) AS annees FROM years GROUP BY ALL
"""
MULTI_PARTY_WIDE_SQL = _MULTI_SQL + """
SELECT snapshot_date, nom_prenom, code_postal, annee_financiere, n,
""" + ",\n".join(
    f"  CAST(CASE WHEN count(*) FILTER (WHERE code = '{c}' AND montant_total IS NULL) > 0 THEN NULL "
    f"ELSE coalesce(sum(montant_total) FILTER (WHERE code = '{c}'), 0) END AS DECIMAL(18,2)) AS {c}"
    for c in ("CAQ", "PCQ", "PLQ", "PQ", "QS")
) + """
FROM members GROUP BY snapshot_date, nom_prenom, code_postal, annee_financiere, n
"""
PARTY_COMBINATIONS_SQL = _MULTI_SQL + """
SELECT snapshot_date, nom_prenom, code_postal, annee_financiere,
  string_agg(code, '-' ORDER BY code) AS combinaison
FROM members GROUP BY snapshot_date, nom_prenom, code_postal, annee_financiere
"""
COMBINATION_COUNTS_SQL = _MULTI_SQL + """,
combos AS (
  SELECT snapshot_date, annee_financiere, string_agg(code, '-' ORDER BY code) AS combinaison
  FROM members GROUP BY snapshot_date, nom_prenom, code_postal, annee_financiere
),
counted AS (SELECT snapshot_date, annee_financiere, combinaison, count(*) AS n FROM combos GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY annee_financiere DESC, n DESC, combinaison) AS rang
  FROM counted
)
SELECT snapshot_date, annee_financiere, combinaison, n, CAST(rang AS INTEGER) AS rang FROM ranked WHERE rang <= 100
"""
PARTY_PAIR_OVERLAP_SQL = _CLEAN_ROWS_SQL + """,
gave AS (
  SELECT DISTINCT snapshot_date, nom_prenom, code_postal, annee_financiere,
    CASE entite_politique WHEN 'Coalition avenir Québec' THEN 'CAQ'
    WHEN 'Parti conservateur du Québec' THEN 'PCQ' WHEN 'Parti libéral du Québec' THEN 'PLQ'
    WHEN 'Parti québécois' THEN 'PQ' WHEN 'Québec solidaire' THEN 'QS' END AS code
  FROM clean WHERE montant_total >= 50 AND annee_financiere IS NOT NULL
)
SELECT a.snapshot_date, a.annee_financiere, a.code AS code_a, b.code AS code_b, count(*) AS donateurs
FROM gave a JOIN gave b ON a.snapshot_date = b.snapshot_date AND a.annee_financiere = b.annee_financiere
  AND a.nom_prenom IS NOT DISTINCT FROM b.nom_prenom AND a.code_postal IS NOT DISTINCT FROM b.code_postal
  AND a.code < b.code
GROUP BY ALL
"""
