"""Rules where Spark's defaults differ from what the register's results need.

Bad numbers become null instead of failing, rounding is half to even, day
and week changes are kept only over exact gaps, texts print missing values as
NA and whole numbers without exponents, and the flow matrix has a fixed set of
zero-filled columns.  Every input is built here.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.parsing import parse_amount, parse_year
from ledgerlens.functions.text import grouped_integer, money_text, na_text, percent_text
from ledgerlens.operators.cohorts import party_totals
from ledgerlens.operators.history import party_history
from ledgerlens.operators.switching import flow_matrix

CAQ, PCQ, PLQ, PQ, QS = (
    "Coalition avenir Québec",
    "Parti conservateur du Québec",
    "Parti libéral du Québec",
    "Parti québécois",
    "Québec solidaire",
)


def test_unreadable_numbers_become_null_with_ansi_on(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    raw = [
        ("2024", "50,5"),
        ("２０２４", "1 234,56"),
        ("n/d", "-10,00"),
        ("", "12.345"),
        (None, "abc"),
        ("99999999999", None),
    ]
    got = (
        spark.createDataFrame(raw, "y string, a string")
        .select(parse_year(F.col("y")).alias("y"), parse_amount(F.col("a")).alias("a"))
        .collect()
    )
    assert [r["y"] for r in got] == [2024, None, None, None, None, None]
    assert [r["a"] for r in got] == [Decimal("50.50"), None, Decimal("-10.00"), None, None, None]


def test_zero_amount_gives_null_share_not_nan(spark):
    clean = spark.createDataFrame(
        [(dt.date(2025, 1, 1), "D1", "H1A1A1", 2024, PQ, "Parti", Decimal("0.00"), None, None)],
        "snapshot_date date, nom_prenom string, code_postal string, annee_financiere int, entite_politique string, "
        "type_dentite_politique string, montant_total decimal(18,2), co_circ string, nm_circ string",
    )
    row = party_totals(clean).first()
    assert row["montant_cumulatif"] == Decimal("0.00")
    assert row["pct_cumulatif_nouveaux"] is None
    assert row["pct_nouveaux_donateurs"] == 1.0


def test_rounding_is_half_to_even_and_texts_have_no_exponent(spark):
    values = spark.createDataFrame(
        [(Decimal("2.50"),), (Decimal("3.50"),), (Decimal("-2.50"),), (Decimal("1234567.50"),), (Decimal("10000000"),), (None,)],
        "v decimal(18,2)",
    )
    got = values.select(grouped_integer(F.col("v")).alias("g"), money_text(F.col("v")).alias("m")).collect()
    assert [r["g"] for r in got] == ["2", "4", "-2", "1 234 568", "10 000 000", None]
    assert [r["m"] for r in got][-2:] == ["10 000 000$", "NA"]
    shares = spark.createDataFrame([(0.45,), (0.04449,), (None,)], "r double")
    assert [r[0] for r in shares.select(percent_text(F.col("r"))).collect()] == ["45.0%", "4.4%", "NA"]
    assert spark.range(1).select(na_text(F.lit(None).cast("long"))).first()[0] == "NA"


def test_changes_only_over_exact_gaps_and_across_fiscal_years(spark):
    start = dt.date(2024, 12, 26)
    days = [0, 1, 3, 4, 5, 6, 7, 8, 9, 10, 12]
    rows = [
        (PQ, 2024 if start + dt.timedelta(d) <= dt.date(2024, 12, 31) else 2025, Decimal(100 + 10 * d), start + dt.timedelta(d))
        for d in days
    ]
    totals = spark.createDataFrame(
        rows, "entite_politique string, annee_financiere int, montant_cumulatif decimal(18,2), date_cumulatif date"
    )
    got = {r["date_cumulatif"]: r for r in party_history(totals).collect()}

    def day(d):
        return start + dt.timedelta(d)

    assert got[day(0)]["diff_hier"] is None
    assert got[day(1)]["diff_hier"] == Decimal("10.00")
    assert got[day(3)]["diff_hier"] is None
    # The fiscal year changes on 1 January; the change is still taken.
    assert got[day(6)]["annee_financiere"] == 2025 and got[day(6)]["diff_hier"] == Decimal("10.00")
    # Seven rows back is exactly seven days back only where no day is missing in between.
    assert got[day(12)]["diff_hier"] is None
    assert got[day(10)]["diff_semaine"] == Decimal("70.00")
    assert all(got[day(d)]["diff_semaine"] is None for d in days if d != 10)


def test_flow_matrix_has_every_origin_column_zero_filled(spark):
    flows = spark.createDataFrame(
        [(PQ, QS, 2, dt.date(2025, 1, 1)), (PQ, QS, 3, dt.date(2025, 1, 1)), (QS, CAQ, 1, dt.date(2025, 1, 1))],
        "entite_politique string, parti_origine string, n long, date date",
    )
    got = {r["code"]: r for r in flow_matrix(flows).collect()}
    assert set(got) == {"PQ", "QS", "Total départs"}
    for code in ("CAQ", "PCQ", "PLQ", "PQ", "QS"):
        assert all(r[code] is not None for r in got.values())
    assert got["PQ"]["QS"] == 5 and got["PQ"]["PLQ"] == 0 and got["PQ"]["total_arrivees"] == 5
    total = got["Total départs"]
    assert (total["QS"], total["CAQ"], total["PLQ"], total["total_arrivees"]) == (5, 1, 0, 6)
    assert total["rang"] == 3
