"""Retention of donors on hand-worked rows, and over the stored registers."""

from __future__ import annotations

from datetime import date

from ledgerlens import jobs
from ledgerlens.operators.cohorts import donor_retention_rate, retention_by_year

NOW, BEFORE = date(2025, 12, 1), date(2024, 12, 1)


def test_rates_of_both_years(spark):
    rows = [
        (NOW, "A", None, 2024, "P"), (NOW, "A", None, 2025, "P"), (NOW, "A", None, 2025, "P"),
        (NOW, "B", "H1", 2024, "P"), (NOW, "B", "H1", 2025, "Q"), (NOW, "C", "H1", 2025, "P"),
        (BEFORE, "A", None, 2023, "P"), (BEFORE, "B", "H1", 2023, "P"), (BEFORE, "B", "H1", 2024, "P"),
        (BEFORE, "C", "H1", 2023, "P"), (BEFORE, "D", "H1", 2023, "P"),
    ]
    columns = "snapshot_date date, nom_prenom string, code_postal string, annee_financiere int, entite_politique string"
    found = donor_retention_rate(retention_by_year(spark.createDataFrame(rows, columns))).collect()
    assert sorted(tuple(r) for r in found) == [
        (BEFORE, "P", 2024, 4, 1, 0.25, None),
        (NOW, "P", 2025, 2, 1, 0.5, 0.25),
    ]


def test_registers_of_two_years_meet(spark, small):
    found = jobs.donor_retention_rate(spark, small).collect()
    assert len({(r.snapshot_date, r.entite_politique) for r in found}) == len(found) > 0
    assert any(r.taux_an_passe is not None for r in found)
