"""Daily history of totals: guarded lags, as-of baselines and period changes.

These operators work on totals tables, whose size is bounded by snapshot
dates x parties (x ridings), never on register rows.  Three kinds of change
are kept apart on purpose: a lag that counts rows and checks the day gap
(party_history), an as-of lookup of baseline dates (asof_deltas), and a plain
comparison of two chosen dates (snapshot_movers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import LAG_DAY, LAG_WEEK, MONEY, PARTY, RIDING_CODE, RIDING_NAME, YEAR
from ledgerlens.functions.columns import join_null_safe
from ledgerlens.functions.joins import per_snapshot

DATE = "date_cumulatif"
AMOUNT = "montant_cumulatif"


def _guarded_lags(totals: DataFrame, window) -> DataFrame:
    def diff(k):
        back = F.lag(DATE, k).over(window)
        return F.when(back == F.date_sub(F.col(DATE), k), F.col(AMOUNT) - F.lag(AMOUNT, k).over(window)).cast(MONEY)

    return totals.withColumns({"diff_hier": diff(LAG_DAY), "diff_semaine": diff(LAG_WEEK)})


def party_history(totals: DataFrame) -> DataFrame:
    """Party totals of all dates with diff_hier and diff_semaine.

    Each difference looks back 1 or 7 rows of the party, across fiscal years,
    and is kept only when that row is exactly 1 or 7 days earlier.
    """
    window = Window.partitionBy(PARTY).orderBy(DATE)
    return _guarded_lags(totals, window)


def sort_history(history: DataFrame) -> DataFrame:
    """The written order of a history: date descending, then party, then riding."""
    keys = [F.col(DATE).desc(), F.col(PARTY).asc()]
    if RIDING_NAME in history.columns:
        keys += [F.col(RIDING_NAME).asc_nulls_last(), F.col(RIDING_CODE).asc_nulls_last()]
    return history.orderBy(*keys)


def riding_history(riding: DataFrame) -> DataFrame:
    """Riding totals with the same guarded lags, per party and riding name.

    Rows of one name are ordered by date then code (nulls last), so two codes
    sharing a name are compared with each other and the day check nulls it.
    """
    window = Window.partitionBy(PARTY, RIDING_NAME).orderBy(DATE, F.col(RIDING_CODE).asc_nulls_last())
    return _guarded_lags(riding, window)


def latest_snapshot(totals: DataFrame, date_col: str = DATE) -> DataFrame:
    """Rows at the greatest date of the whole table."""
    last = totals.agg(F.max(date_col).alias(date_col))
    return totals.join(F.broadcast(last), date_col, "left_semi")


def _dates(totals: DataFrame) -> DataFrame:
    """Distinct dates with their day number (one row per date)."""
    return totals.select(DATE).distinct().withColumn("__day", F.datediff(F.col(DATE), F.lit("1970-01-01")))


def asof_baselines(totals: DataFrame) -> DataFrame:
    """For each report date: the previous snapshot date and the week-ago baseline.

    date_lastweek is the greatest date at least 7 days earlier, or the first
    date of the history when there is none.  Global windows here run over the
    list of dates, one row per date.
    """
    dates = _dates(totals)
    ordered = Window.orderBy("__day")
    week_back = Window.orderBy("__day").rangeBetween(Window.unboundedPreceding, -LAG_WEEK)
    whole = Window.partitionBy(F.lit(1))
    base = dates.select(
        F.col(DATE).alias("report_date"),
        F.lag(DATE, 1).over(ordered).alias("date_hier"),
        F.coalesce(F.max(DATE).over(week_back), F.min(DATE).over(whole)).alias("date_lastweek"),
    )
    return base.select(
        "report_date",
        "date_hier",
        F.datediff("report_date", "date_hier").alias("jours_hier"),
        "date_lastweek",
        F.datediff("report_date", "date_lastweek").alias("jours_lastweek"),
    )


def _whole(value):
    return F.bround(value, 0).cast("long")


def asof_deltas(totals: DataFrame, baselines: DataFrame) -> DataFrame:
    """Each report date's party totals with changes since both baselines, in whole dollars.

    Differences are taken on the exact amounts, then rounded half to even.
    """
    current = totals.join(per_snapshot(baselines), totals[DATE] == baselines["report_date"])
    then = totals.select(PARTY, F.col(DATE).alias("__then"), F.col(AMOUNT).alias("__m"))
    hier = then.withColumnsRenamed({"__then": "date_hier", "__m": "__m_hier"})
    week = then.withColumnsRenamed({"__then": "date_lastweek", "__m": "__m_week"})
    joined = current.join(hier, [PARTY, "date_hier"], "left").join(week, [PARTY, "date_lastweek"], "left")
    return joined.select(
        "report_date",
        PARTY,
        _whole(F.col(AMOUNT)).alias(AMOUNT),
        _whole(F.col(AMOUNT) - F.col("__m_hier")).alias("diff_hier"),
        _whole(F.col(AMOUNT) - F.col("__m_week")).alias("diff_lastweek"),
        "donateurs",
        "nouveaux_donateurs",
        "pct_nouveaux_donateurs",
        "date_hier",
        "jours_hier",
        "date_lastweek",
        "jours_lastweek",
    )


def snapshot_movers(riding: DataFrame, d0=None, d1=None) -> DataFrame:
    """Change of each party-riding amount from d0 to d1, largest first.

    By default d0 and d1 are the two greatest dates.  No day-gap check.
    """
    if d0 is None or d1 is None:
        dates = riding.select(DATE).distinct()
        top = dates.withColumn("__r", F.row_number().over(Window.orderBy(F.col(DATE).desc())))
        pair = top.groupBy().agg(
            F.max(F.when(F.col("__r") == 2, F.col(DATE))).alias("d0"),
            F.max(F.when(F.col("__r") == 1, F.col(DATE))).alias("d1"),
        )
    else:
        pair = riding.sparkSession.createDataFrame([(d0, d1)], "d0 date, d1 date")
    pair = F.broadcast(pair)
    keys = [PARTY, RIDING_CODE, RIDING_NAME]
    late = riding.join(pair, riding[DATE] == pair["d1"]).select("d0", "d1", *keys, AMOUNT)
    early = riding.join(pair, riding[DATE] == pair["d0"]).select(*keys, F.col(AMOUNT).alias("__before"))
    joined = join_null_safe(late, early, keys, "left")
    order = Window.orderBy(
        F.col("variation").desc_nulls_last(), PARTY, F.col(RIDING_NAME).asc_nulls_last(), F.col(RIDING_CODE).asc_nulls_last()
    )
    with_change = joined.withColumn("variation", (F.col(AMOUNT) - F.col("__before")).cast(MONEY))
    return with_change.select(
        "d0", "d1", *keys, AMOUNT, "variation", F.row_number().over(order).alias("rang")
    )


def weekly_party_totals(totals: DataFrame) -> DataFrame:
    """Party totals at each calendar week's last snapshot, with the change from the prior week.

    The prior week is the previous week having any snapshot; a party absent
    there gets null.
    """
    week = F.date_trunc("week", F.col(DATE)).cast("date")
    lasts = totals.select(DATE).distinct().groupBy(week.alias("semaine")).agg(F.max(DATE).alias(DATE))
    lasts = lasts.withColumn("__prev_week", F.lag("semaine").over(Window.orderBy("semaine")))
    rows = totals.join(F.broadcast(lasts), DATE)
    before = rows.select(
        PARTY, F.col("semaine").alias("__prev_week"), F.col(AMOUNT).alias("__before")
    )
    joined = rows.join(before, [PARTY, "__prev_week"], "left")
    return joined.select(
        "semaine",
        DATE,
        PARTY,
        YEAR,
        AMOUNT,
        "donateurs",
        (F.col(AMOUNT) - F.col("__before")).cast(MONEY).alias("variation"),
    )


def trend_series(totals: DataFrame) -> DataFrame:
    """(date, party, metric, value) for amount and donor count, with each metric's maximum."""
    long = totals.select(
        DATE,
        PARTY,
        F.explode(
            F.array(
                F.struct(F.lit(AMOUNT).alias("metric"), F.col(AMOUNT).cast("double").alias("value")),
                F.struct(F.lit("donateurs").alias("metric"), F.col("donateurs").cast("double").alias("value")),
            )
        ).alias("__m"),
    ).select(DATE, PARTY, "__m.metric", "__m.value")
    peaks = long.groupBy("metric").agg(F.max("value").alias("max_value"))
    return long.join(F.broadcast(peaks), "metric").select(DATE, PARTY, "metric", "value", "max_value")


def history_upsert(stored: DataFrame | None, new_totals: DataFrame) -> DataFrame:
    """Merge party totals of newly processed dates into a stored party history.

    Dates present in `new_totals` replace their stored rows; the day and week
    differences are then recomputed, so a late date also corrects the rows it
    precedes.  The result equals party_history over the union of dates.
    """
    base_columns = [c for c in new_totals.columns if c not in ("diff_hier", "diff_semaine")]
    fresh = new_totals.select(*base_columns)
    if stored is None:
        merged = fresh
    else:
        kept = stored.join(F.broadcast(fresh.select(DATE).distinct()), DATE, "left_anti").select(*base_columns)
        merged = kept.unionByName(fresh)
    return party_history(merged)


# DuckDB statements of the history and the baselines, as self-joins on the
# party totals; the totals statement comes from the cohorts module.
def _history_sql():
    from ledgerlens.operators.cohorts import PARTY_TOTALS_SQL

    return PARTY_TOTALS_SQL


PARTY_HISTORY_SQL = "WITH totals AS (" + _history_sql() + """),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY entite_politique ORDER BY date_cumulatif) AS k FROM totals
)
SELECT o.entite_politique, o.annee_financiere, o.montant_cumulatif, o.donateurs, o.anciens_donateurs,
  o.nouveaux_donateurs, o.cumulatif_anciens, o.cumulatif_nouveaux, o.pct_nouveaux_donateurs,
  o.pct_cumulatif_nouveaux, o.date_cumulatif,
  CAST(CASE WHEN d.date_cumulatif = o.date_cumulatif - INTERVAL 1 DAY THEN o.montant_cumulatif - d.montant_cumulatif END
       AS DECIMAL(18,2)) AS diff_hier,
  CAST(CASE WHEN w.date_cumulatif = o.date_cumulatif - INTERVAL 7 DAY THEN o.montant_cumulatif - w.montant_cumulatif END
       AS DECIMAL(18,2)) AS diff_semaine
FROM ordered o
LEFT JOIN ordered d ON d.entite_politique = o.entite_politique AND d.k = o.k - 1
LEFT JOIN ordered w ON w.entite_politique = o.entite_politique AND w.k = o.k - 7
"""

ASOF_BASELINES_SQL = "WITH totals AS (" + _history_sql() + """),
dates AS (SELECT DISTINCT date_cumulatif AS d FROM totals),
base AS (
  SELECT l.d AS report_date,
    (SELECT max(e.d) FROM dates e WHERE e.d < l.d) AS date_hier,
    coalesce((SELECT max(e.d) FROM dates e WHERE e.d <= l.d - INTERVAL 7 DAY), (SELECT min(d) FROM dates))
      AS date_lastweek
  FROM dates l
)
SELECT report_date, date_hier, CAST(report_date - date_hier AS INTEGER) AS jours_hier,
  date_lastweek, CAST(report_date - date_lastweek AS INTEGER) AS jours_lastweek
FROM base
"""
