"""New and returning donors, and the year-to-date totals built on them.

Y of a snapshot is its greatest non-null fiscal year.  A year-Y row is
returning when the same donor gave to the same party in an earlier year of the
same snapshot.

Scale notes.  The per-snapshot Y is a one-row-per-date table and is broadcast.
Totals are computed in two aggregation stages: first per (snapshot, donor,
party), where the returning flag is decided, then per (snapshot, party[,
riding]).  Both stages aggregate map-side, so the placeholder donor that holds a
large share of all rows never lands whole in one task, and no row-level join is
needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import AMOUNT, MONEY, NAME, PARTY, POSTAL, RIDING_CODE, RIDING_NAME, SNAPSHOT, YEAR
from ledgerlens.functions.columns import join_null_safe, strict_sum
from ledgerlens.functions.joins import by_donor, per_snapshot
from ledgerlens.operators.clean import CLEAN_COLUMNS, CLEAN_ROWS_SQL, LATEST_YEAR

Y = LATEST_YEAR

TOTAL_MEASURES = (
    "montant_cumulatif",
    "donateurs",
    "anciens_donateurs",
    "nouveaux_donateurs",
    "cumulatif_anciens",
    "cumulatif_nouveaux",
    "pct_nouveaux_donateurs",
    "pct_cumulatif_nouveaux",
)
PARTY_TOTALS_COLUMNS = (PARTY, YEAR) + TOTAL_MEASURES + ("date_cumulatif",)
RIDING_TOTALS_COLUMNS = (PARTY, YEAR, RIDING_CODE, RIDING_NAME) + TOTAL_MEASURES + ("date_cumulatif",)


def latest_years(clean: DataFrame) -> DataFrame:
    """(snapshot_date, __Y): the greatest non-null fiscal year of each snapshot."""
    return clean.filter(F.col(YEAR).isNotNull()).groupBy(SNAPSHOT).agg(F.max(YEAR).alias(Y))


def with_latest_year(clean: DataFrame) -> DataFrame:
    """Clean rows with a non-null year, each carrying its snapshot's Y in column __Y.

    Rows that already carry __Y (see `clean_with_latest_year`) are used as
    they are; otherwise Y is aggregated per snapshot and broadcast back.
    """
    dated = clean.filter(F.col(YEAR).isNotNull())
    if Y in clean.columns:
        return dated
    return dated.join(per_snapshot(latest_years(clean)), SNAPSHOT)


def prior_donors(clean: DataFrame) -> DataFrame:
    """Distinct (donor, party) pairs of each snapshot seen in a year before Y."""
    earlier = with_latest_year(clean).filter(F.col(YEAR) < F.col(Y))
    return (
        earlier.select(SNAPSHOT, NAME, POSTAL, PARTY)
        .distinct()
        .withColumn("ancien_donateur", F.lit(1))
    )


def latest_year_rows(clean: DataFrame) -> DataFrame:
    """The clean rows of each snapshot's latest fiscal year."""
    return with_latest_year(clean).filter(F.col(YEAR) == F.col(Y))


def donor_party_firsts(clean: DataFrame) -> DataFrame:
    """Per snapshot, donor and party: the first fiscal year given, with Y."""
    return (
        with_latest_year(clean)
        .groupBy(SNAPSHOT, NAME, POSTAL, PARTY, Y)
        .agg(F.min(YEAR).alias("__first"))
    )


def flag_returning(clean: DataFrame) -> DataFrame:
    """Year-Y rows with ancien_donateur: 1 when the donor gave to that party before Y."""
    dated = with_latest_year(clean)
    firsts = dated.groupBy(SNAPSHOT, NAME, POSTAL, PARTY).agg(F.min(YEAR).alias("__first"))
    current = dated.filter(F.col(YEAR) == F.col(Y))
    joined = join_null_safe(current, firsts, [SNAPSHOT, NAME, POSTAL, PARTY])
    return joined.select(
        *CLEAN_COLUMNS, (F.col("__first") < F.col(YEAR)).cast("int").alias("ancien_donateur")
    )


def donor_parties(clean: DataFrame, *keys: str) -> DataFrame:
    """One row per snapshot, donor, party and `keys`, which must be functions of the donor.

    Carries the row count, amount and null-amount count of year Y, the row
    count of year Y-1 and the returning flag.
    """
    dated = with_latest_year(clean)
    is_y = F.col(YEAR) == F.col(Y)
    summary = dated.groupBy(SNAPSHOT, Y, NAME, POSTAL, PARTY, *keys).agg(
        F.min(YEAR).alias("__first"),
        F.count_if(is_y).alias("__rows"),
        F.sum(F.when(is_y, F.col(AMOUNT))).alias("__amount"),
        F.count_if(is_y & F.col(AMOUNT).isNull()).alias("__nulls"),
        F.count_if(F.col(YEAR) == F.col(Y) - 1).alias("__rows_before"),
    )
    return summary.withColumn("__returning", F.col("__first") < F.col(Y))


def donor_party_summary(clean: DataFrame) -> DataFrame:
    """First aggregation stage of the totals: one row per snapshot, donor, party and riding.

    The riding is a function of the postal code, part of the donor, so it adds
    no rows.  Donors without a year-Y row for the party are dropped.
    """
    return donor_parties(clean, RIDING_CODE, RIDING_NAME).filter(F.col("__rows") > 0)


def _totals(summary: DataFrame, keys, counts: tuple = ()) -> DataFrame:
    """Second stage: the totals by `keys`; the columns `counts` of `summary` are summed as well."""
    ret = F.col("__returning")
    grouped = summary.groupBy(SNAPSHOT, Y, PARTY, *keys).agg(
        F.sum("__rows").alias("donateurs"),
        F.sum(F.when(ret, F.col("__rows")).otherwise(0)).alias("anciens_donateurs"),
        F.sum(F.when(~ret, F.col("__rows")).otherwise(0)).alias("nouveaux_donateurs"),
        F.sum("__nulls").alias("__nulls"),
        F.sum("__amount").alias("__amount"),
        F.sum(F.when(ret, F.col("__amount"))).alias("__amount_ret"),
        F.sum(F.when(~ret, F.col("__amount"))).alias("__amount_new"),
        *[F.sum(c).cast("long").alias(c) for c in counts],
    )
    complete = F.col("__nulls") == 0
    zero = F.lit(0).cast(MONEY)
    montant = F.when(complete, F.col("__amount")).cast(MONEY)
    nouveaux = F.when(complete, F.coalesce(F.col("__amount_new"), zero)).cast(MONEY)
    return grouped.select(
        PARTY,
        F.col(Y).alias(YEAR),
        *keys,
        montant.alias("montant_cumulatif"),
        F.col("donateurs").cast("long"),
        F.col("anciens_donateurs").cast("long"),
        F.col("nouveaux_donateurs").cast("long"),
        F.when(complete, F.coalesce(F.col("__amount_ret"), zero)).cast(MONEY).alias("cumulatif_anciens"),
        nouveaux.alias("cumulatif_nouveaux"),
        (F.col("nouveaux_donateurs") / F.col("donateurs")).alias("pct_nouveaux_donateurs"),
        F.when(montant != 0, nouveaux.cast("double") / montant.cast("double")).alias("pct_cumulatif_nouveaux"),
        F.col(SNAPSHOT).alias("date_cumulatif"),
        *counts,
    )


def party_totals(clean: DataFrame) -> DataFrame:
    """Per snapshot and party: year-Y amount and row counts, split new / returning.

    `donateurs` counts rows, repeats included.  One null amount makes the three
    sums of its group null.
    """
    return _totals(donor_party_summary(clean), [])


def riding_totals(clean: DataFrame) -> DataFrame:
    """The party totals split by riding; the null riding is its own group."""
    return _totals(donor_party_summary(clean), [RIDING_CODE, RIDING_NAME])


def party_totals_of_ridings(riding: DataFrame) -> DataFrame:
    """The party totals as sums of stored riding totals, without another pass over the donors."""
    amount, new = F.col("montant_cumulatif"), F.col("cumulatif_nouveaux")
    counts = [F.sum(c).cast("long").alias(c) for c in ("donateurs", "anciens_donateurs", "nouveaux_donateurs")]
    sums = [strict_sum(F.col(c)).alias(c) for c in ("montant_cumulatif", "cumulatif_anciens", "cumulatif_nouveaux")]
    return (
        riding.groupBy(PARTY, YEAR, "date_cumulatif")
        .agg(*counts, *sums)
        .withColumns(
            {
                "pct_nouveaux_donateurs": F.col("nouveaux_donateurs") / F.col("donateurs"),
                "pct_cumulatif_nouveaux": F.when(amount != 0, new.cast("double") / amount.cast("double")),
            }
        )
        .select(*PARTY_TOTALS_COLUMNS)
    )


def lapsed_donors(clean: DataFrame) -> DataFrame:
    """Per snapshot and party: donors of year Y-1 with no row yet in year Y."""
    dated = with_latest_year(clean)
    prev = F.col(YEAR) == F.col(Y) - 1
    per_donor = dated.groupBy(SNAPSHOT, Y, NAME, POSTAL, PARTY).agg(
        (F.count_if(prev) > 0).alias("__base"),
        (F.count_if(F.col(YEAR) == F.col(Y)) > 0).alias("__active"),
        F.sum(F.when(prev, F.col(AMOUNT))).alias("__amount"),
        F.count_if(prev & F.col(AMOUNT).isNull()).alias("__nulls"),
    )
    lost = F.col("__base") & ~F.col("__active")
    per_party = per_donor.groupBy(SNAPSHOT, Y, PARTY).agg(
        F.count_if("__base").alias("donateurs_base"),
        F.count_if(lost).alias("donateurs_perdus"),
        F.sum(F.when(lost, F.col("__nulls")).otherwise(0)).alias("__nulls"),
        F.sum(F.when(lost, F.col("__amount"))).alias("__amount"),
    )
    return per_party.filter(F.col("donateurs_base") > 0).select(
        SNAPSHOT,
        PARTY,
        F.col(Y).alias(YEAR),
        F.col("donateurs_base").cast("long"),
        F.col("donateurs_perdus").cast("long"),
        F.when(F.col("__nulls") == 0, F.coalesce(F.col("__amount"), F.lit(0))).cast(MONEY).alias("montant_perdu"),
    )


def donor_first_year_cohorts(clean: DataFrame) -> DataFrame:
    """Donors per snapshot, party and first year given to it, with those active in Y."""
    dated = with_latest_year(clean)
    per_donor = dated.groupBy(SNAPSHOT, Y, NAME, POSTAL, PARTY).agg(
        F.min(YEAR).alias("premiere_annee"),
        (F.count_if(F.col(YEAR) == F.col(Y)) > 0).alias("__active"),
    )
    return per_donor.groupBy(SNAPSHOT, PARTY, "premiere_annee").agg(
        F.count(F.lit(1)).alias("donateurs"),
        F.count_if("__active").alias("actifs_y"),
    )


def distinct_donors_per_party(clean: DataFrame) -> DataFrame:
    """Rows and distinct donors per snapshot, party and fiscal year.

    Distinct donors are counted in two stages (group by donor, then count), so
    a null postal code is a value and the placeholder donor counts once.
    """
    per_donor = (
        clean.filter(F.col(YEAR).isNotNull())
        .groupBy(SNAPSHOT, PARTY, YEAR, NAME, POSTAL)
        .agg(F.count(F.lit(1)).alias("__rows"))
    )
    return per_donor.groupBy(SNAPSHOT, PARTY, YEAR).agg(
        F.sum("__rows").cast("long").alias("lignes"),
        F.count(F.lit(1)).alias("donateurs_distincts"),
    )


# Amount bands of the distribution report, upper bound inclusive.
AMOUNT_BANDS = (("0-20", 0, 20), ("20-50", 20, 50), ("50-100", 50, 100), ("100-200", 100, 200))


def amount_band(amount) -> F.Column:
    """Band label of an amount: 'nul', '<0', '0-20', '20-50', '50-100', '100-200' or '>200'."""
    expr = F.when(amount.isNull(), F.lit("nul")).when(amount < 0, F.lit("<0")).when(amount <= 20, F.lit("0-20"))
    for label, low, high in AMOUNT_BANDS[1:]:
        expr = expr.when((amount > low) & (amount <= high), F.lit(label))
    return expr.otherwise(F.lit(">200"))


def amount_bands(clean: DataFrame) -> DataFrame:
    """Distribution of year-Y amounts per snapshot, party and band, with the rows of returning donors.

    Each donor's rows are counted by band while the first year is found, so no
    row has to be joined with its donor.
    """
    labels = ["nul", "<0", *[label for label, _, _ in AMOUNT_BANDS], ">200"]
    rows = with_latest_year(clean).withColumn(
        "tranche", F.when(F.col(YEAR) == F.col(Y), amount_band(F.col(AMOUNT)))
    )
    inside = {label: F.col("tranche") == label for label in labels}
    donors = by_donor(rows).groupBy(SNAPSHOT, Y, NAME, POSTAL, PARTY).agg(
        F.min(YEAR).alias("__first"),
        *[F.count_if(test).alias(f"n{i}") for i, test in enumerate(inside.values())],
        *[F.sum(F.when(test, F.col(AMOUNT))).alias(f"m{i}") for i, test in enumerate(inside.values())],
    )
    bands = [F.struct(F.lit(b).alias("tranche"), F.col(f"n{i}").alias("n"), F.col(f"m{i}").alias("m")) for i, b in enumerate(labels)]
    again = F.col("__first") < F.col(Y)
    return (
        donors.select(SNAPSHOT, PARTY, again.alias("again"), F.explode(F.array(*bands)).alias("band"))
        .select(SNAPSHOT, PARTY, "again", "band.*")
        .filter("n > 0")
        .groupBy(SNAPSHOT, PARTY, "tranche")
        .agg(
            F.sum("n").cast("long").alias("lignes"),
            F.sum("m").cast(MONEY).alias("montant"),
            F.sum(F.when(F.col("again"), F.col("n")).otherwise(0)).cast("long").alias("anciens"),
        )
    )


def riding_party_share(riding: DataFrame) -> DataFrame:
    """Each party's share and rank of the year-Y amount within its riding.

    Works on riding totals, whose size is bounded by dates x parties x ridings.
    """
    from pyspark.sql import Window

    known = riding.filter(F.col(RIDING_CODE).isNotNull())
    area = Window.partitionBy("date_cumulatif", RIDING_CODE)
    ranked = Window.partitionBy("date_cumulatif", RIDING_CODE).orderBy(F.col("montant_cumulatif").desc_nulls_last())
    m = F.col("montant_cumulatif")
    total = F.sum(m).over(area)
    complete = F.count_if(m.isNull()).over(area) == 0
    share = F.when(complete & (total != 0), m.cast("double") / total.cast("double"))
    return known.select(
        "date_cumulatif",
        RIDING_CODE,
        RIDING_NAME,
        PARTY,
        "montant_cumulatif",
        share.alias("part_circ"),
        F.when(m.isNotNull(), F.rank().over(ranked)).cast("int").alias("rang"),
    )


def riding_reconciliation(party: DataFrame, riding: DataFrame) -> DataFrame:
    """Per snapshot and party: do the riding rows add up to the party totals?"""
    sums = riding.groupBy("date_cumulatif", PARTY).agg(
        F.sum("donateurs").cast("long").alias("donateurs_circ"),
        strict_sum(F.col("montant_cumulatif")).alias("montant_circ"),
    )
    joined = party.join(sums, ["date_cumulatif", PARTY], "left")
    gap = F.col("donateurs") - F.coalesce(F.col("donateurs_circ"), F.lit(0))
    return joined.select(
        "date_cumulatif",
        PARTY,
        F.col("donateurs").alias("donateurs_parti"),
        "donateurs_circ",
        F.col("montant_cumulatif").alias("montant_parti"),
        "montant_circ",
        gap.cast("long").alias("ecart_donateurs"),
        ((gap == 0) & F.col("montant_cumulatif").eqNullSafe(F.col("montant_circ"))).alias("ok"),
    )


# DuckDB statements of the returning flag and the totals, written as the
# original join chain (distinct earlier pairs, then a null-safe left join).
_FLAGGED_SQL = r""",
anciens AS (
  SELECT DISTINCT c.snapshot_date, c.nom_prenom, c.code_postal, c.entite_politique
  FROM clean c JOIN ymax y ON c.snapshot_date = y.snapshot_date
  WHERE c.annee_financiere < y.y
),
flagged AS (
  SELECT c.*, CASE WHEN a.snapshot_date IS NULL THEN 0 ELSE 1 END AS ancien_donateur
  FROM clean c JOIN ymax y ON c.snapshot_date = y.snapshot_date AND c.annee_financiere = y.y
  LEFT JOIN anciens a ON c.snapshot_date = a.snapshot_date
    AND c.nom_prenom IS NOT DISTINCT FROM a.nom_prenom
    AND c.code_postal IS NOT DISTINCT FROM a.code_postal
    AND c.entite_politique = a.entite_politique
)
"""


def _totals_sql(extra: str) -> str:
    keys = "entite_politique, annee_financiere" + extra
    return CLEAN_ROWS_SQL + _FLAGGED_SQL + f"""
SELECT {keys},
  CAST(CASE WHEN count(*) = count(montant_total) THEN sum(montant_total) END AS DECIMAL(18,2)) AS montant_cumulatif,
  count(*) AS donateurs,
  CAST(sum(ancien_donateur) AS BIGINT) AS anciens_donateurs,
  CAST(sum(1 - ancien_donateur) AS BIGINT) AS nouveaux_donateurs,
  CAST(CASE WHEN count(*) = count(montant_total)
    THEN coalesce(sum(montant_total) FILTER (WHERE ancien_donateur = 1), 0) END AS DECIMAL(18,2)) AS cumulatif_anciens,
  CAST(CASE WHEN count(*) = count(montant_total)
    THEN coalesce(sum(montant_total) FILTER (WHERE ancien_donateur = 0), 0) END AS DECIMAL(18,2)) AS cumulatif_nouveaux,
  sum(1 - ancien_donateur) / count(*) AS pct_nouveaux_donateurs,
  CASE WHEN count(*) = count(montant_total) AND sum(montant_total) <> 0
    THEN CAST(coalesce(sum(montant_total) FILTER (WHERE ancien_donateur = 0), 0) AS DOUBLE)
         / CAST(sum(montant_total) AS DOUBLE) END AS pct_cumulatif_nouveaux,
  snapshot_date AS date_cumulatif
FROM flagged
GROUP BY {keys}, snapshot_date
"""


PRIOR_DONORS_SQL = CLEAN_ROWS_SQL + _FLAGGED_SQL + """
SELECT snapshot_date, nom_prenom, code_postal, entite_politique, 1 AS ancien_donateur FROM anciens
"""
FLAG_RETURNING_SQL = CLEAN_ROWS_SQL + _FLAGGED_SQL + "SELECT * FROM flagged"
PARTY_TOTALS_SQL = _totals_sql("")
RIDING_TOTALS_SQL = _totals_sql(", co_circ, nm_circ")

DISTINCT_DONORS_PER_PARTY_SQL = CLEAN_ROWS_SQL + """
SELECT snapshot_date, entite_politique, annee_financiere, count(*) AS lignes,
  count(DISTINCT (nom_prenom, code_postal)) AS donateurs_distincts
FROM clean WHERE annee_financiere IS NOT NULL
GROUP BY snapshot_date, entite_politique, annee_financiere
"""

LAPSED_DONORS_SQL = CLEAN_ROWS_SQL + """,
base AS (
  SELECT DISTINCT c.snapshot_date, c.nom_prenom, c.code_postal, c.entite_politique, y.y
  FROM clean c JOIN ymax y ON c.snapshot_date = y.snapshot_date WHERE c.annee_financiere = y.y - 1
),
cur AS (
  SELECT DISTINCT c.snapshot_date, c.nom_prenom, c.code_postal, c.entite_politique
  FROM clean c JOIN ymax y ON c.snapshot_date = y.snapshot_date WHERE c.annee_financiere = y.y
),
lost AS (
  SELECT b.* FROM base b WHERE NOT EXISTS (
    SELECT 1 FROM cur k WHERE k.snapshot_date = b.snapshot_date AND k.entite_politique = b.entite_politique
      AND k.nom_prenom IS NOT DISTINCT FROM b.nom_prenom AND k.code_postal IS NOT DISTINCT FROM b.code_postal)
),
lost_amounts AS (
  SELECT l.snapshot_date, l.entite_politique,
    CASE WHEN count(*) = count(c.montant_total) THEN sum(c.montant_total) END AS m
  FROM lost l JOIN clean c ON c.snapshot_date = l.snapshot_date AND c.entite_politique = l.entite_politique
    AND c.nom_prenom IS NOT DISTINCT FROM l.nom_prenom AND c.code_postal IS NOT DISTINCT FROM l.code_postal
    AND c.annee_financiere = l.y - 1
  GROUP BY l.snapshot_date, l.entite_politique
)
SELECT b.snapshot_date, b.entite_politique, max(b.y) AS annee_financiere,
  count(*) AS donateurs_base,
  (SELECT count(*) FROM lost l WHERE l.snapshot_date = b.snapshot_date AND l.entite_politique = b.entite_politique)
    AS donateurs_perdus,
  CAST(CASE WHEN max(a.snapshot_date) IS NULL THEN 0 ELSE max(a.m) END AS DECIMAL(18,2)) AS montant_perdu
FROM base b LEFT JOIN lost_amounts a ON a.snapshot_date = b.snapshot_date AND a.entite_politique = b.entite_politique
GROUP BY b.snapshot_date, b.entite_politique
"""

AMOUNT_BANDS_SQL = CLEAN_ROWS_SQL + _FLAGGED_SQL + """
SELECT snapshot_date, entite_politique,
  CASE WHEN montant_total IS NULL THEN 'nul' WHEN montant_total < 0 THEN '<0'
       WHEN montant_total <= 20 THEN '0-20' WHEN montant_total <= 50 THEN '20-50'
       WHEN montant_total <= 100 THEN '50-100' WHEN montant_total <= 200 THEN '100-200' ELSE '>200' END AS tranche,
  count(*) AS lignes, CAST(sum(montant_total) AS DECIMAL(18,2)) AS montant, CAST(sum(ancien_donateur) AS BIGINT) AS anciens
FROM flagged GROUP BY ALL
"""


def retention_by_year(clean: DataFrame) -> DataFrame:
    """Donors of each snapshot, party and year, and how many of them gave to the party again the year after."""
    rows = by_donor(with_latest_year(clean))
    sides = F.array(
        F.struct(F.col(YEAR).alias("base"), F.lit(False).alias("again")),
        F.struct((F.col(YEAR) - 1).alias("base"), F.lit(True).alias("again")),
    )
    donors = (
        rows.select(SNAPSHOT, Y, PARTY, NAME, POSTAL, F.explode(sides).alias("side"))
        .groupBy(SNAPSHOT, Y, PARTY, "side.base", NAME, POSTAL)
        .agg(F.bool_or(~F.col("side.again")).alias("gave"), F.bool_or("side.again").alias("again"))
    )
    return donors.filter("gave").groupBy(SNAPSHOT, Y, PARTY, "base").agg(
        F.count(F.lit(1)).alias("donateurs_base"), F.count_if("again").alias("donateurs_fideles")
    )


def donor_retention_rate(retention: DataFrame) -> DataFrame:
    """Share of last year's donors who gave again this year, beside that share on the same day a year earlier.

    `retention` is the result of `retention_by_year`.  The earlier share is null
    where no snapshot has that very day, as for 29 February.
    """
    rate = F.col("donateurs_fideles") / F.col("donateurs_base")
    day = F.add_months(SNAPSHOT, 12)
    earlier = retention.filter(F.dayofmonth(day) == F.dayofmonth(SNAPSHOT)).select(
        day.alias(SNAPSHOT), PARTY, F.try_add("base", F.lit(1)).alias("base"), rate.alias("taux_an_passe")
    )
    current = retention.filter(F.col("base") == F.col(Y) - 1)
    return current.join(earlier, [SNAPSHOT, PARTY, "base"], "left").select(
        SNAPSHOT, PARTY, F.col(Y).alias(YEAR), "donateurs_base", "donateurs_fideles",
        rate.alias("taux_retention"), "taux_an_passe",
    )
