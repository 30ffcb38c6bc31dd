"""Tables and texts of the daily report.

The report works on totals and summaries (a few rows per date), so windows and
ordered lists here are bounded by dates x parties.  Texts are assembled with
Spark string functions; the five-or-fewer party lines of a date are ordered by
sorting an array of structs inside the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DIGEST_LIMIT, PARTY, RETENTION_CUTOFF_YEAR, YEAR
from ledgerlens.functions.columns import utc_year
from ledgerlens.functions.text import grouped_integer, money_text, na_text, percent_text

DATE = "date_cumulatif"


def asof_date(left: DataFrame, left_col: str, right: DataFrame, right_col: str, out_col: str) -> DataFrame:
    """For each distinct date of `left`, the greatest date of `right` at most equal to it.

    Both lists hold one row per date; a global window over their union finds
    the as-of date without a range join.
    """
    a = left.select(F.col(left_col).alias("__d")).distinct().withColumn("__side", F.lit(1))
    b = right.select(F.col(right_col).alias("__d")).distinct().withColumn("__side", F.lit(0))
    both = a.unionByName(b).withColumn("__b", F.when(F.col("__side") == 0, F.col("__d")))
    running = Window.orderBy("__d", "__side").rowsBetween(Window.unboundedPreceding, 0)
    return (
        both.withColumn(out_col, F.last("__b", ignorenulls=True).over(running))
        .filter(F.col("__side") == 1)
        .select(F.col("__d").alias(left_col), out_col)
    )


SCOREBOARD_COLUMNS = (
    "report_date",
    PARTY,
    "montant_cumulatif",
    "diff_hier",
    "diff_semaine",
    "donateurs",
    "nouveaux_donateurs",
    "anciens_donateurs",
    "pct_nouveaux_donateurs",
    "cumulatif_nouveaux",
    "cumulatif_anciens",
    "arrivees",
    "departs",
    "solde",
    "rang",
)


def scoreboard(history: DataFrame, summary: DataFrame, report_dates: DataFrame | None = None) -> DataFrame:
    """Per report date: party totals with daily and weekly changes and switcher balances.

    Balances come from the latest switch summary at most the report date.
    `report_dates` (one column `report_date`) limits the dates; default all.
    """
    rows = history.withColumnRenamed(DATE, "report_date")
    if report_dates is not None:
        rows = rows.join(F.broadcast(report_dates.select("report_date").distinct()), "report_date", "left_semi")
    pick = asof_date(rows, "report_date", summary, "date", "__sdate")
    rows = rows.join(F.broadcast(pick), "report_date", "left")
    bal = summary.select(
        F.col("date").alias("__sdate"),
        PARTY,
        F.col("transfuges_entrants").alias("arrivees"),
        F.col("transfuges_sortants").alias("departs"),
    )
    joined = rows.join(bal, ["__sdate", PARTY], "left").withColumn("solde", F.col("arrivees") - F.col("departs"))
    order = Window.partitionBy("report_date").orderBy(F.col("montant_cumulatif").desc_nulls_last(), F.col(PARTY))
    return joined.withColumn("rang", F.row_number().over(order)).select(*SCOREBOARD_COLUMNS)


MONEY_COLUMNS = ("montant_cumulatif", "diff_hier", "diff_semaine", "cumulatif_nouveaux", "cumulatif_anciens")
COUNT_COLUMNS = ("donateurs", "nouveaux_donateurs", "anciens_donateurs")
PLAIN_COLUMNS = ("arrivees", "departs", "solde")


def scoreboard_display(board: DataFrame) -> DataFrame:
    """The scoreboard with values as display text: '1 234 567$', '1 234', '45.0%', 'NA'."""
    exprs = {c: money_text(F.col(c)) for c in MONEY_COLUMNS}
    exprs.update({c: F.coalesce(grouped_integer(F.col(c)), F.lit("NA")) for c in COUNT_COLUMNS})
    exprs["pct_nouveaux_donateurs"] = percent_text(F.col("pct_nouveaux_donateurs"))
    exprs.update({c: na_text(F.col(c)) for c in PLAIN_COLUMNS})
    return board.withColumns(exprs).select(*SCOREBOARD_COLUMNS)


def _ordered_lines(rows: DataFrame, group: str, line, amount: str, party: str) -> DataFrame:
    """(group, lines): the group's lines ordered by amount descending, nulls last, then party."""
    keyed = rows.select(
        group,
        F.struct(
            F.col(amount).isNull().alias("k0"),
            (-F.col(amount)).alias("k1"),
            F.col(party).alias("k2"),
            line.alias("line"),
        ).alias("__e"),
    )
    return keyed.groupBy(group).agg(F.array_sort(F.collect_list("__e")).alias("__lines")).select(
        group, F.transform(F.col("__lines"), lambda e: e["line"]).alias("__lines")
    )


def _cut(text) -> F.Column:
    return F.substring(text, 1, DIGEST_LIMIT)


def digest_amounts(deltas: DataFrame) -> DataFrame:
    """One text per report date: header with the day gaps, then each party's total and changes."""
    line = F.concat(
        F.col(PARTY), F.lit("  "), na_text(F.col("montant_cumulatif")), F.lit("$ ("),
        na_text(F.col("diff_hier")), F.lit(" / "), na_text(F.col("diff_lastweek")), F.lit(")"),
    )
    lines = _ordered_lines(deltas, "report_date", line, "montant_cumulatif", PARTY)
    heads = deltas.groupBy("report_date").agg(F.max("jours_hier").alias("jh"), F.max("jours_lastweek").alias("jw"))
    head = F.concat(
        F.lit("Cumulatif "), F.date_format("report_date", "yyyy-MM-dd"), F.lit(" (différence "),
        na_text(F.col("jh")), F.lit(" jour/"), na_text(F.col("jw")), F.lit("jours)"),
    )
    text = F.concat(head, F.lit("\n\n"), F.array_join("__lines", "\n"))
    return heads.join(lines, "report_date").select("report_date", _cut(text).alias("texte"))


def digest_donors(deltas: DataFrame) -> DataFrame:
    """One text per report date: donors, first-time donors and their share, per party."""
    pct = F.bround(F.col("pct_nouveaux_donateurs") * 100, 0).cast("long")
    line = F.concat(
        F.col(PARTY), F.lit("  "), na_text(F.col("donateurs")), F.lit(" ("),
        na_text(F.col("nouveaux_donateurs")), F.lit(" / "), na_text(pct), F.lit(" %)"),
    )
    lines = _ordered_lines(deltas, "report_date", line, "montant_cumulatif", PARTY)
    head = F.concat(
        F.lit("Nombre de donateurs au "), F.date_format("report_date", "yyyy-MM-dd"),
        F.lit(" (première fois à ce parti/% première fois)"),
    )
    text = F.concat(head, F.lit("\n\n"), F.array_join("__lines", "\n"))
    return lines.select("report_date", _cut(text).alias("texte"))


def digest_switchers(net: DataFrame, totals: DataFrame, report_dates: DataFrame) -> DataFrame:
    """One text per report date: arrivals, departures and net per party code.

    The figures are those of the latest net-migration date S at most the report
    date; the fiscal years in the caption are Y-1 and Y of S.
    """
    pick = asof_date(report_dates, "report_date", net, "report_date", "__s").filter(F.col("__s").isNotNull())
    years = totals.groupBy(F.col(DATE).alias("__s")).agg(F.max(YEAR).alias("__y"))
    line = F.format_string(
        "%-3s %3s-%3s=%3s", F.col("code"), na_text(F.col("arrivees")), na_text(F.col("departs")), na_text(F.col("solde"))
    )
    party_rows = net.filter(F.col("code") != "Total").select(
        F.col("report_date").alias("__s"), F.struct(F.col("rang"), line.alias("line")).alias("__e")
    )
    lines = party_rows.groupBy("__s").agg(F.array_sort(F.collect_list("__e")).alias("__lines")).select(
        "__s", F.array_join(F.transform("__lines", lambda e: e["line"]), "\n").alias("__body")
    )
    joined = pick.join(lines, "__s", "left").join(years, "__s", "left")
    y = F.col("__y").cast("string")
    y0 = (F.col("__y") - 1).cast("string")
    text = F.concat(
        F.lit("Nombre de transfuges "), y0, F.lit("-"), y, F.lit(" au "), F.date_format("report_date", "yyyy-MM-dd"),
        F.lit("\nParti Entrants Sortants Solde\n"), F.coalesce(F.col("__body"), F.lit("")),
        F.lit("\n(un transfuge donne à un parti par année en "), y0, F.lit(" et "), y,
        F.lit(" et a changé entre "), y0, F.lit(" et "), y, F.lit(")\n#polqc #assnat"),
    )
    return joined.select("report_date", _cut(text).alias("texte"))


def retention_candidates(posts: DataFrame, cutoff_year: int = RETENTION_CUTOFF_YEAR) -> DataFrame:
    """Distinct ids of posts created (in UTC) before the cutoff year; nothing is deleted."""
    return posts.filter(utc_year(F.col("created_at")) < cutoff_year).select("id_str").distinct()


# DuckDB statement of the retention selection over the view timeline_posts.
RETENTION_CANDIDATES_SQL = """
SELECT DISTINCT id_str FROM timeline_posts
WHERE year(timezone('UTC', created_at)) < 2023
"""
