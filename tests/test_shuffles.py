"""Jobs over all register lines move each line between tasks no more often than they need to."""

import contextlib
import datetime as dt
import io
from decimal import Decimal

import pytest
from ledgerlens.functions import joins
from ledgerlens.operators import changes, cohorts, identity, overlap, propensity, quality

RAW = (
    "snapshot_date date, nom_prenom string, code_postal string, annee_financiere string, entite_politique string, "
    "type_dentite_politique string, montant_total string"
)
CLEAN = (
    "snapshot_date date, nom_prenom string, code_postal string, annee_financiere int, entite_politique string, "
    "type_dentite_politique string, montant_total decimal(18,2), co_circ string, nm_circ string, __Y int"
)


def plan_of(df):
    """The lines of the plan, last step first."""
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        df.explain()
    return plan.getvalue().splitlines()


def line_shuffles(df):
    """The steps of the plan that move rows by their donor."""
    return [line for line in plan_of(df) if "Exchange hashpartitioning" in line and "nom_prenom" in line]


@pytest.mark.parametrize(
    "operator, schema, most",
    [
        (propensity.switcher_propensity, CLEAN, 2),
        (changes.snapshot_diff, RAW, 1),
        (changes.register_versions, RAW, 1),
        (changes.amount_revisions, CLEAN, 1),
    ],
)
def test_lines_are_shuffled_once_for_each_use(spark, operator, schema, most):
    assert 1 <= len(line_shuffles(operator(spark.createDataFrame([], schema)))) <= most


def test_retention_shuffles_each_line_before_it_is_doubled(spark):
    plan = plan_of(cohorts.retention_by_year(spark.createDataFrame([], CLEAN)))
    moved = [i for i, line in enumerate(plan) if "Exchange hashpartitioning" in line and "nom_prenom" in line]
    assert len(moved) == 1 and moved[0] > next(i for i, line in enumerate(plan) if "Generate" in line)


class Stopped(Exception):
    pass


@pytest.mark.parametrize(
    "operator, schema",
    [
        (overlap.multi_party_wide, CLEAN),
        (cohorts.amount_bands, CLEAN),
        (quality.duplicate_rows_report, RAW),
        (changes.snapshot_diff, RAW),
    ],
)
def test_tasks_have_a_bounded_number_of_rows(spark, monkeypatch, operator, schema):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 3)
    day = dt.date(2025, 1, 1)
    raw = [(day, f"n{i}", "H1A1A1", "2025", "Parti québécois", "Parti", "50,00") for i in range(100)]
    clean = [(*r[:3], 2025, *r[4:6], Decimal(50), None, None, 2025) for r in raw]
    rows = spark.createDataFrame(raw if schema == RAW else clean, schema)
    moved = line_shuffles(operator(rows))
    assert len(moved) == 1 and ", 34)" in moved[0]


def test_identity_totals_read_the_rows_once_for_sums_and_once_for_clusters(spark):
    plan = plan_of(identity.identity_adjusted_totals(spark.createDataFrame([], CLEAN)))
    moved = [line for line in plan if "Exchange hashpartitioning(snapshot_date" in line and "nom_prenom" in line]
    assert len(moved) == 1
