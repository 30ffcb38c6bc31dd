"""Year-end forecast of each party's fiscal-year total from the daily history.

For each party and fiscal year, the daily totals of that year are fitted with
a least-squares line (amount against day) using Spark's regression
aggregates; the forecast extends the line from the last observed day to the
last day of the fiscal year (31 December).  The input is the party totals
table, a few rows per date, so the fit is one small aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import MONEY, PARTY, YEAR

DATE = "date_cumulatif"
AMOUNT = "montant_cumulatif"


def year_end_projection(totals: DataFrame) -> DataFrame:
    """Per party and fiscal year: last total, daily trend and the projected year-end total.

    Columns: entite_politique, annee_financiere, points (days used),
    premiere_date, derniere_date, montant_actuel, pente_jour, jours_restants,
    projection_fin_annee.  With a single day the trend is null and the
    projection equals the last total.
    """
    known = totals.filter(F.col(AMOUNT).isNotNull()).withColumn(
        "__day", F.datediff(F.col(DATE), F.lit("1970-01-01")).cast("double")
    )
    fit = known.groupBy(PARTY, YEAR).agg(
        F.count(F.lit(1)).alias("points"),
        F.min(DATE).alias("premiere_date"),
        F.max(DATE).alias("derniere_date"),
        F.max_by(AMOUNT, DATE).alias("montant_actuel"),
        F.regr_slope(F.col(AMOUNT).cast("double"), F.col("__day")).alias("pente_jour"),
    )
    # A misread year beyond the calendar has no end to wait for.
    year_end = F.when(F.col(YEAR).between(1, 9999), F.make_date(F.least(YEAR, F.lit(9999)), F.lit(12), F.lit(31)))
    remaining = F.greatest(F.coalesce(F.datediff(year_end, F.col("derniere_date")), F.lit(0)), F.lit(0))
    projected = F.col("montant_actuel").cast("double") + F.coalesce(F.col("pente_jour"), F.lit(0.0)) * remaining
    return fit.select(
        PARTY,
        YEAR,
        F.col("points").cast("long"),
        "premiere_date",
        "derniere_date",
        "montant_actuel",
        "pente_jour",
        remaining.alias("jours_restants"),
        F.bround(projected, 2).cast(MONEY).alias("projection_fin_annee"),
    )
