"""Reports on lines and donors, on register lines made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import changes, cohorts, quality, switching
from ledgerlens.operators.clean import clean_with_latest_year
from ledgerlens.operators.projection import year_end_projection
from ledgerlens.sources.register import REGISTER_SCHEMA

CAQ, PQ = "Coalition avenir Québec", "Parti québécois"
ALIAS = "Québec solidaire  (avant fusion)"
FIRST, SECOND = "2025-03-01contributions-pro-fr.csv", "2025-03-02contributions-pro-fr.csv"
ONE, TWO = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
LINES = [
    ("A", "H1A1A1", "2023", PQ, "Parti", "100"),
    ("A", "H1A1A1", "2024", PQ, "Parti", "100"),
    ("A", "H1A1A1", "2025", CAQ, "Parti", "50"),
    ("B", "h1a 1a1", "2024", ALIAS, "Parti", "20"),
    ("B", "h1a 1a1", "2025", ALIAS, "Parti", "20,5"),
    ("C", None, "2025", PQ, "Parti", "300"),
    ("C", None, "2025", PQ, "Parti", "300"),
    ("D", "H9Z9Z9", "n/d", PQ, "Parti", "1 000"),
    ("E", "H1A1A1", "2025", "Autre", "Parti", None),
]


@pytest.fixture(scope="module")
def register(spark):
    def at(hour, n=1):
        return dt.datetime(2025, 3, n, hour, tzinfo=dt.UTC)

    lines = [(FIRST, at(5), *line) for line in LINES]
    lines += [(SECOND, at(4, 2), "<html>", None, None, None, None, None), ("copie.csv", at(5), *LINES[0])]
    lower = [*LINES[:2], ("A", "H1A1A1", "2025", CAQ, "Parti", "40"), *LINES[3:]]
    lines += [(SECOND, at(6, 4), *line) for line in lower]
    return spark.createDataFrame(lines, REGISTER_SCHEMA)


@pytest.fixture(scope="module")
def ridings(spark):
    return spark.createDataFrame([(1, "H1A1A1", "101", "Nord")], "ordinal long, co_postl string, co_circ string, nm_circ string")


@pytest.fixture(scope="module")
def clean(register, ridings):
    return clean_with_latest_year(register, ridings)


@pytest.fixture(scope="module")
def contributions(register):
    return jobs.register.read_contributions(register)


def test_bands_count_rows_of_returning_donors(clean):
    found = cohorts.amount_bands(clean).filter("snapshot_date = '2025-03-01'").collect()
    assert {tuple(r)[1:] for r in found} == {
        (CAQ, "20-50", 1, Decimal("50.00"), 0), ("Québec solidaire", "20-50", 1, Decimal("20.50"), 1), (PQ, ">200", 2, Decimal("600.00"), 0)
    }


def test_first_year_cohorts(clean):
    found = cohorts.donor_first_year_cohorts(clean).filter("snapshot_date = '2025-03-01'").collect()
    assert {tuple(r)[1:] for r in found} == {(PQ, 2023, 1, 0), (PQ, 2025, 1, 1), (CAQ, 2025, 1, 1), ("Québec solidaire", 2024, 1, 1)}


def test_single_rows_keep_their_columns(clean):
    found = switching.single_party_donors(clean).filter("snapshot_date = '2025-03-01'").collect()
    assert {(r.nom_prenom, r.annee_financiere, r.montant_total, r.co_circ) for r in found} == {
        ("A", 2024, Decimal("100.00"), "101"), ("A", 2025, Decimal("50.00"), "101"),
        ("B", 2024, Decimal("20.00"), None), ("B", 2025, Decimal("20.50"), None),
    }


def test_switch_paths(clean):
    found = switching.switch_paths(clean).filter("snapshot_date = '2025-03-01'").collect()
    assert {tuple(r)[1:] for r in found} == {(2023, 2025, "PQ>PQ>CAQ", 1, 1), (2024, 2025, "QS>QS", 1, 0)}


def test_riding_party_share(spark):
    rows = [(TWO, "101", "Nord", p, None if m is None else Decimal(m)) for p, m in [("x", 30), ("y", 10), ("z", 10)]]
    rows += [(TWO, "102", "Sud", "x", Decimal(5)), (TWO, "102", "Sud", "y", None), (TWO, None, None, "x", Decimal(1))]
    kind = "date_cumulatif date, co_circ string, nm_circ string, entite_politique string, montant_cumulatif decimal(18,2)"
    found = cohorts.riding_party_share(spark.createDataFrame(rows, kind)).collect()
    assert {(r.co_circ, r.entite_politique, r.part_circ, r.rang) for r in found} == {
        ("101", "x", 0.6, 1), ("101", "y", 0.2, 2), ("101", "z", 0.2, 2), ("102", "x", None, 1), ("102", "y", None, None)
    }


def test_amounts_revised_down(clean):
    (found,) = changes.amount_revisions(clean).collect()
    assert tuple(found) == (TWO, ONE, "A", "H1A1A1", 2025, CAQ, Decimal("50.00"), Decimal("40.00"), Decimal("10.00"))


def test_unmatched_codes(clean, ridings):
    found = quality.unmatched_postal_codes(clean, ridings).filter("snapshot_date = '2025-03-01'").collect()
    assert {tuple(r)[1:] for r in found} == {("h1a 1a1", 2, True), (None, 2, False), ("H9Z9Z9", 1, False)}


def test_row_counts_and_spellings(contributions, ridings):
    (found,) = quality.snapshot_row_counts(contributions, ridings).filter("snapshot_date = '2025-03-01'").collect()
    assert tuple(found) == (ONE, 9, 1, 1, 1, 8, 5)
    names = quality.party_alias_audit(contributions).filter("snapshot_date = '2025-03-01'").collect()
    assert {tuple(r)[1:] for r in names} == {
        (PQ, 5, PQ, False, True), (CAQ, 1, CAQ, False, True), (ALIAS, 2, "Québec solidaire", True, True), ("Autre", 1, "Autre", False, False)
    }


def test_quarantine(register):
    found = quality.quarantine_rows(register).collect()
    assert sorted((r.source_file, r.nom_prenom, r.raison) for r in found) == sorted(
        [("copie.csv", "A", "nom_invalide"), (SECOND, "<html>", "page_erreur")]
        + [(f, n, r) for f in (FIRST, SECOND) for n, r in [("B", "code_postal_invalide")] * 2 + [("D", "annee_invalide"), ("E", "montant_invalide")]]
    )


def test_landing_audit(spark, register):
    files = [(f"data/{FIRST}", 1), (f"data/{SECOND}", 2), ("data/2025-03-05contributions-pro-fr.csv", 5)]
    files += [("data/2025-03-02_cumulatif.csv", 3), ("data/2025-03-02_transfuges_od.csv", 9), ("data/2025-03-01_cumulatif.csv", 2)]
    listing = spark.createDataFrame([(p, dt.datetime(2025, 3, n, tzinfo=dt.UTC)) for p, n in files], "path string, modified_at timestamp")
    found = quality.landing_audit(listing, register).collect()
    assert {(r.snapshot_date.day, r.versions, r.retard_jours, r.page_erreur, r.resultats, r.perime) for r in found} == {
        (1, 1, 0, False, 1, False), (2, 2, 2, False, 2, True), (5, 0, None, False, 0, False)
    }


def test_latest_dates_are_chosen_before_cleaning(spark, medium):
    from ledgerlens.operators import history

    totals = jobs.stored_party_totals(spark, medium)
    for found, expected in [
        (jobs.latest_snapshot(spark, medium), history.latest_snapshot(totals)),
        (jobs.asof_baselines(spark, medium), history.asof_baselines(totals)),
        (jobs.snapshot_movers(spark, medium), history.snapshot_movers(jobs.riding_totals(spark, medium))),
    ]:
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.select(*found.columns).collect()))
    assert jobs.latest_clean_rows(spark, medium, 2).select("snapshot_date").distinct().count() == 2


def test_misread_years_change_no_other_row(spark, register, ridings):
    far = register.limit(1).select(*[F.lit("2147483647").alias(c) if c == "annee_financiere" else c for c in register.columns])
    third = F.lit("2025-03-03contributions-pro-fr.csv").alias("source_file")
    rows = register.unionByName(far.select(third, *register.columns[1:]))
    for job in (lambda x: cohorts.donor_retention_rate(cohorts.retention_by_year(x)), lambda x: year_end_projection(cohorts.party_totals(x))):
        before = set(map(str, job(clean_with_latest_year(register, ridings)).collect()))
        assert before <= set(map(str, job(clean_with_latest_year(rows, ridings)).collect()))
