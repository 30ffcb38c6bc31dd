"""The daily report: texts for posting, and the tables behind the images.

Report dates are dates of the party totals; by default only the latest is
reported, but any set of dates can be produced by one job, each with the same
row it would get alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.history import asof_baselines, asof_deltas, party_history, trend_series
from ledgerlens.operators.reports import digest_amounts, digest_donors, digest_switchers, scoreboard, scoreboard_display
from ledgerlens.operators.switching import flow_matrix, net_migration
from ledgerlens.plans.storage import write_table

DATE = "date_cumulatif"


def latest_report_date(totals: DataFrame) -> DataFrame:
    """The single latest date of the totals, as a report_date table."""
    return totals.agg(F.max(DATE).alias("report_date"))


def all_report_dates(totals: DataFrame) -> DataFrame:
    """Every date of the totals, as a report_date table."""
    return totals.select(F.col(DATE).alias("report_date")).distinct()


def daily_texts(totals: DataFrame, summary: DataFrame, report_dates: DataFrame) -> DataFrame:
    """(report_date, texte_montants, texte_donateurs, texte_transfuges) for the given dates."""
    dates = F.broadcast(report_dates.select("report_date").distinct())
    deltas = asof_deltas(totals, asof_baselines(totals)).join(dates, "report_date", "left_semi")
    amounts = digest_amounts(deltas).withColumnRenamed("texte", "texte_montants")
    donors = digest_donors(deltas).withColumnRenamed("texte", "texte_donateurs")
    moves = digest_switchers(net_migration(summary), totals, dates).withColumnRenamed("texte", "texte_transfuges")
    return (
        dates.join(amounts, "report_date", "left")
        .join(donors, "report_date", "left")
        .join(moves, "report_date", "left")
        .select("report_date", "texte_montants", "texte_donateurs", "texte_transfuges")
    )


def daily_report(
    spark: SparkSession,
    totals: DataFrame,
    summary: DataFrame,
    flows: DataFrame,
    out_dir: str,
    report_dates: DataFrame | None = None,
) -> DataFrame:
    """Write the report tables for the report dates and return the three texts per date.

    Tables written under `out_dir`: scoreboard, scoreboard_display,
    net_migration, flow_matrix and trend_series.
    """
    dates = report_dates if report_dates is not None else latest_report_date(totals)
    dates = F.broadcast(dates.select("report_date").distinct())
    board = scoreboard(party_history(totals), summary, dates)
    write_table(board, f"{out_dir}/scoreboard")
    stored_board = spark.read.parquet(f"{out_dir}/scoreboard")
    write_table(scoreboard_display(stored_board), f"{out_dir}/scoreboard_display")
    write_table(net_migration(summary).join(dates, "report_date", "left_semi"), f"{out_dir}/net_migration")
    write_table(flow_matrix(flows).join(dates, "report_date", "left_semi"), f"{out_dir}/flow_matrix")
    write_table(trend_series(totals), f"{out_dir}/trend_series")
    write_table(daily_texts(totals, summary, dates), f"{out_dir}/texts")
    return spark.read.parquet(f"{out_dir}/texts")
