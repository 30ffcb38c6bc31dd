"""Donors who switch party between the two latest fiscal years, and their flows.

A switcher has exactly one clean row in year Y-1 and exactly one in year Y, to
different parties.  The whole test is one aggregation per (snapshot, donor):
conditional counts and the party of each year.  It replaces a chain of
self-joins, aggregates map-side, and treats a null postal code as a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import (
    DEFAULT_SCOPE,
    NAME,
    PARTY,
    POSTAL,
    RIDING_CODE,
    RIDING_NAME,
    SNAPSHOT,
    YEAR,
    Scope,
)
from ledgerlens.functions.columns import party_code
from ledgerlens.operators.clean import CLEAN_COLUMNS
from ledgerlens.operators.clean import CLEAN_ROWS_SQL as _CLEAN_ROWS_SQL
from ledgerlens.operators.cohorts import Y, with_latest_year

ORIGIN = "parti_origine"


def _two_latest_years(clean: DataFrame) -> DataFrame:
    dated = with_latest_year(clean)
    return dated.filter((F.col(YEAR) == F.col(Y)) | (F.col(YEAR) == F.col(Y) - 1))


def single_party_donors(clean: DataFrame) -> DataFrame:
    """Clean rows of years Y-1 and Y whose donor has exactly one clean row that year.

    The row is carried through the count, so it needs no join.
    """
    key = (SNAPSHOT, NAME, POSTAL, YEAR)
    rest = [F.first(c).alias(c) for c in CLEAN_COLUMNS if c not in key]
    donors = _two_latest_years(clean).groupBy(*key).agg(F.count(F.lit(1)).alias("__n"), *rest)
    return donors.filter(F.col("__n") == 1).select(*CLEAN_COLUMNS)


def switchers_with_riding(clean: DataFrame) -> DataFrame:
    """Switchers with the riding of their single year-Y row."""
    rows = _two_latest_years(clean)
    cur = F.col(YEAR) == F.col(Y)
    prev = ~cur
    per_donor = rows.groupBy(SNAPSHOT, Y, NAME, POSTAL).agg(
        F.count_if(prev).alias("__n_prev"),
        F.count_if(cur).alias("__n_cur"),
        F.max(F.when(prev, F.col(PARTY))).alias(ORIGIN),
        F.max(F.when(cur, F.col(PARTY))).alias(PARTY),
        F.max(F.when(cur, F.col(RIDING_CODE))).alias(RIDING_CODE),
        F.max(F.when(cur, F.col(RIDING_NAME))).alias(RIDING_NAME),
    )
    moved = (F.col("__n_prev") == 1) & (F.col("__n_cur") == 1) & (F.col(PARTY) != F.col(ORIGIN))
    return per_donor.filter(moved).select(
        SNAPSHOT, NAME, POSTAL, PARTY, F.col(Y).alias(YEAR), ORIGIN, RIDING_CODE, RIDING_NAME
    )


def switchers(clean: DataFrame) -> DataFrame:
    """One row per switcher: destination party (year Y) and origin party (year Y-1)."""
    return switchers_with_riding(clean).select(SNAPSHOT, NAME, POSTAL, PARTY, YEAR, ORIGIN)


def with_origin(donors: DataFrame) -> DataFrame:
    """Rows of `donor_parties`, that of a switcher's new party with the party the switcher comes from.

    It finds the same donors as `switchers`, beside their totals.
    """
    donor = Window.partitionBy(SNAPSHOT, NAME, POSTAL)
    one_each = (F.sum("__rows").over(donor) == 1) & (F.sum("__rows_before").over(donor) == 1)
    origin = F.max(F.when(F.col("__rows_before") > 0, F.col(PARTY))).over(donor)
    moved = one_each & (F.col("__rows") == 1) & (F.col("__rows_before") == 0)
    return donors.withColumn(ORIGIN, F.when(moved, origin))


def switch_flows(moves: DataFrame, n: Column | None = None) -> DataFrame:
    """Switchers per snapshot, destination and origin; no zero rows, no diagonal.

    `moves` has one row per switcher, or sums of them with their number `n`.
    """
    n = F.count(F.lit(1)) if n is None else F.sum(n)
    return moves.groupBy(SNAPSHOT, PARTY, ORIGIN).agg(n.alias("n")).select(
        PARTY, ORIGIN, "n", F.col(SNAPSHOT).alias("date")
    )


def switch_flow_trend(clean: DataFrame) -> DataFrame:
    """Flows of every ordered pair of parties in every snapshot, with the change since the snapshot before.

    A pair without switchers counts 0, so a chart line has no gaps.
    """
    flows = switch_flows(switchers(clean)).withColumnRenamed("date", SNAPSHOT)
    names = [name for name, _ in DEFAULT_SCOPE.parties]
    pairs = [(a, b) for a in names for b in names if a != b]
    pair = F.array(*[F.struct(F.lit(a).alias(ORIGIN), F.lit(b).alias(PARTY)) for a, b in pairs])
    days = with_latest_year(clean).filter(F.col(Y).isNotNull()).select(SNAPSHOT, F.col(Y).alias(YEAR)).distinct()
    grid = days.select("*", F.explode(pair).alias("pair")).select(SNAPSHOT, YEAR, "pair.*")
    n = F.coalesce("n", F.lit(0).cast("long"))
    before = F.lag("n").over(Window.partitionBy(ORIGIN, PARTY).orderBy(SNAPSHOT))
    return (
        grid.join(flows, [SNAPSHOT, ORIGIN, PARTY], "left")
        .withColumn("n", n)
        .select(F.col(SNAPSHOT).alias("date"), YEAR, ORIGIN, PARTY, "n", (F.col("n") - before).alias("diff_precedent"))
    )


def switch_summary(flows: DataFrame) -> DataFrame:
    """Switchers arriving and leaving per snapshot and party; a missing side is 0.

    Each edge is exploded into an inflow row for its destination and an outflow
    row for its origin, then summed: one aggregation instead of a full join.
    """
    sides = flows.select(
        "date",
        F.explode(
            F.array(
                F.struct(F.col(PARTY).alias("p"), F.col("n").alias("i"), F.lit(0).cast("long").alias("o")),
                F.struct(F.col(ORIGIN).alias("p"), F.lit(0).cast("long").alias("i"), F.col("n").alias("o")),
            )
        ).alias("e"),
    )
    return (
        sides.groupBy("date", F.col("e.p").alias(PARTY))
        .agg(F.sum("e.i").cast("long").alias("transfuges_entrants"), F.sum("e.o").cast("long").alias("transfuges_sortants"))
        .select(PARTY, "transfuges_entrants", "transfuges_sortants", "date")
    )


def net_migration(summary: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per report date: code, arrivals, departures and net per party, then a 'Total' row."""
    parties = summary.select(
        F.col("date").alias("report_date"),
        party_code(F.col(PARTY), scope).alias("code"),
        F.col("transfuges_entrants").alias("arrivees"),
        F.col("transfuges_sortants").alias("departs"),
    ).withColumn("solde", F.col("arrivees") - F.col("departs"))
    total = parties.groupBy("report_date").agg(
        F.lit("Total").alias("code"),
        F.sum("arrivees").cast("long").alias("arrivees"),
        F.sum("departs").cast("long").alias("departs"),
        F.sum("solde").cast("long").alias("solde"),
    )
    both = parties.withColumn("__total", F.lit(1 == 0)).unionByName(total.withColumn("__total", F.lit(True)))
    order = Window.partitionBy("report_date").orderBy("__total", F.col("solde").desc(), "code")
    return both.select(
        "report_date", "code", "arrivees", "departs", "solde", F.row_number().over(order).alias("rang")
    )


def flow_matrix(flows: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Origin-destination matrix per report date: one column per origin code, zero-filled.

    The origin columns are a fixed list, so every column exists even when a
    party is never an origin; a 'Total départs' row sums each column.
    """
    coded = flows.select(
        F.col("date").alias("report_date"),
        party_code(F.col(PARTY), scope).alias("code"),
        party_code(F.col(ORIGIN), scope).alias("__origin"),
        "n",
    )
    cells = [
        F.coalesce(F.sum(F.when(F.col("__origin") == c, F.col("n"))), F.lit(0)).cast("long").alias(c)
        for c in scope.codes
    ]
    rows = coded.groupBy("report_date", "code").agg(*cells)
    rows = rows.withColumn("total_arrivees", sum((F.col(c) for c in scope.codes), F.lit(0)).cast("long"))
    numeric = scope.codes + ["total_arrivees"]
    total = rows.groupBy("report_date").agg(
        F.lit("Total départs").alias("code"), *[F.sum(c).cast("long").alias(c) for c in numeric]
    )
    both = rows.withColumn("__total", F.lit(1 == 0)).unionByName(total.withColumn("__total", F.lit(True)))
    order = Window.partitionBy("report_date").orderBy("__total", "code")
    return both.select("report_date", "code", *numeric, F.row_number().over(order).alias("rang"))


def flow_balance_check(flows: DataFrame, summary: DataFrame) -> DataFrame:
    """Per snapshot with flows: flows, inflows and outflows agree and the diagonal is empty."""
    f = flows.groupBy("date").agg(
        F.sum("n").cast("long").alias("total_flux"),
        F.coalesce(F.sum(F.when(F.col(PARTY) == F.col(ORIGIN), F.col("n"))), F.lit(0)).cast("long").alias("diagonale"),
    )
    s = summary.groupBy("date").agg(
        F.sum("transfuges_entrants").cast("long").alias("total_entrants"),
        F.sum("transfuges_sortants").cast("long").alias("total_sortants"),
    )
    j = f.join(s, "date", "left")
    ok = (
        (F.col("total_flux") == F.col("total_entrants"))
        & (F.col("total_flux") == F.col("total_sortants"))
        & (F.col("diagonale") == 0)
    )
    return j.select(
        F.col("date").alias(SNAPSHOT), "total_flux", "total_entrants", "total_sortants", "diagonale",
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )


def riding_switch_balance(moves: DataFrame) -> DataFrame:
    """Per snapshot, riding and party: switchers of the riding arriving and leaving.

    `moves` are rows of switchers_with_riding; each switcher is placed in the
    riding of its year-Y row, a null riding being a group.
    """
    sides = moves.select(
        SNAPSHOT,
        RIDING_CODE,
        RIDING_NAME,
        F.explode(
            F.array(
                F.struct(F.col(PARTY).alias("p"), F.lit(1).alias("i"), F.lit(0).alias("o")),
                F.struct(F.col(ORIGIN).alias("p"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            )
        ).alias("e"),
    )
    agg = sides.groupBy(SNAPSHOT, RIDING_CODE, RIDING_NAME, F.col("e.p").alias(PARTY)).agg(
        F.sum("e.i").cast("long").alias("arrivees"), F.sum("e.o").cast("long").alias("departs")
    )
    return agg.withColumn("solde", F.col("arrivees") - F.col("departs"))


def switch_paths(clean: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Runs of two or more consecutive years in which a donor gave to exactly one party.

    Per donor the run is found with the gaps-and-islands rule (year minus its
    rank is constant along a run).  A donor has at most one row per fiscal
    year here, so the window and the per-run list are bounded by the number of
    fiscal years, not by the data volume.
    """
    years = (
        clean.filter(F.col(YEAR).isNotNull())
        .groupBy(SNAPSHOT, NAME, POSTAL, YEAR)
        .agg(F.count(F.lit(1)).alias("__n"), F.max(PARTY).alias(PARTY))
        .filter(F.col("__n") == 1)
        .withColumn("__code", party_code(F.col(PARTY), scope))
    )
    donor = Window.partitionBy(SNAPSHOT, NAME, POSTAL).orderBy(YEAR)
    runs = years.withColumn("__run", F.col(YEAR) - F.row_number().over(donor))
    per_run = runs.groupBy(SNAPSHOT, NAME, POSTAL, "__run").agg(
        F.min(YEAR).alias("debut"),
        F.max(YEAR).alias("fin"),
        F.array_sort(F.collect_list(F.struct(F.col(YEAR).alias("y"), F.col("__code").alias("c")))).alias("__path"),
    )
    codes = F.transform(F.col("__path"), lambda e: e["c"])
    steps = F.size(
        F.filter(
            F.sequence(F.lit(2), F.greatest(F.size(codes), F.lit(2))),
            lambda i: (i <= F.size(codes)) & (F.element_at(codes, i) != F.element_at(codes, i - 1)),
        )
    )
    paths = per_run.filter(F.col("fin") > F.col("debut")).select(
        SNAPSHOT, "debut", "fin", F.array_join(codes, ">").alias("chemin"), steps.cast("int").alias("changements")
    )
    return paths.groupBy(SNAPSHOT, "debut", "fin", "chemin", "changements").agg(
        F.count(F.lit(1)).alias("donateurs")
    ).select(SNAPSHOT, "debut", "fin", "chemin", "donateurs", "changements")


def summary_history(summary: DataFrame) -> DataFrame:
    """All switch summaries stacked, with the report position (date descending, party).

    The position is a global row number over a table bounded by dates x parties.
    """
    order = Window.orderBy(F.col("date").desc(), F.col(PARTY).asc())
    return summary.select(
        PARTY, "transfuges_entrants", "transfuges_sortants", "date", F.row_number().over(order).alias("rang")
    )


# DuckDB statements of the switch tables, written as the original chain of
# self-joins on the donor key (null-safe), as an independent check of the
# one-aggregation form above.
_SWITCH_SQL = _CLEAN_ROWS_SQL + r""",
two AS (
  SELECT c.*, y.y FROM clean c JOIN ymax y ON c.snapshot_date = y.snapshot_date
  WHERE c.annee_financiere IN (y.y - 1, y.y)
),
counts AS (
  SELECT snapshot_date, nom_prenom, code_postal, annee_financiere, count(*) AS n FROM two GROUP BY ALL
),
single AS (
  SELECT t.* FROM two t JOIN counts k ON t.snapshot_date = k.snapshot_date
    AND t.nom_prenom IS NOT DISTINCT FROM k.nom_prenom AND t.code_postal IS NOT DISTINCT FROM k.code_postal
    AND t.annee_financiere = k.annee_financiere
  WHERE k.n = 1
),
moves AS (
  SELECT c.snapshot_date, c.nom_prenom, c.code_postal, c.entite_politique, c.annee_financiere,
         p.entite_politique AS parti_origine
  FROM single c JOIN single p ON c.snapshot_date = p.snapshot_date
    AND c.nom_prenom IS NOT DISTINCT FROM p.nom_prenom AND c.code_postal IS NOT DISTINCT FROM p.code_postal
  WHERE c.annee_financiere = c.y AND p.annee_financiere = c.y - 1 AND c.entite_politique <> p.entite_politique
),
flows AS (
  SELECT entite_politique, parti_origine, count(*) AS n, snapshot_date AS date FROM moves GROUP BY ALL
),
ins AS (SELECT date, entite_politique, sum(n) AS e FROM flows GROUP BY ALL),
outs AS (SELECT date, parti_origine AS entite_politique, sum(n) AS s FROM flows GROUP BY ALL),
summary AS (
  SELECT coalesce(i.entite_politique, o.entite_politique) AS entite_politique,
    CAST(coalesce(i.e, 0) AS BIGINT) AS transfuges_entrants, CAST(coalesce(o.s, 0) AS BIGINT) AS transfuges_sortants,
    coalesce(i.date, o.date) AS date
  FROM ins i FULL JOIN outs o ON i.date = o.date AND i.entite_politique = o.entite_politique
)
"""

SINGLE_PARTY_DONORS_SQL = _SWITCH_SQL + """
SELECT snapshot_date, nom_prenom, code_postal, annee_financiere, entite_politique, type_dentite_politique,
       montant_total, co_circ, nm_circ FROM single
"""
SWITCHERS_SQL = _SWITCH_SQL + "SELECT * FROM moves"
SWITCH_FLOWS_SQL = _SWITCH_SQL + "SELECT * FROM flows"
SWITCH_SUMMARY_SQL = _SWITCH_SQL + "SELECT * FROM summary"
