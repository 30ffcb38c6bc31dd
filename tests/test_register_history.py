"""Snapshots merged in any order give the same table of line versions as all at once; the lines are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.operators.changes import register_versions
from ledgerlens.plans import register_history
from ledgerlens.plans.register_history import RegisterHistory

# Copies of each line in the snapshots of five days.
COPIES = {"always": "11111", "gone": "11000", "back": "10101", "late": "00010", "more": "12231", "once": "00100", None: "01110"}


@pytest.fixture(scope="module")
def contributions(spark):
    rows = [
        (dt.date(2025, 1, 1 + i), name, None, "2025", "P", "Parti", "5")
        for name, copies in COPIES.items()
        for i, n in enumerate(copies)
        for _ in range(int(n))
    ]
    kind = "nom_prenom string, code_postal string, annee_financiere string, entite_politique string, type_dentite_politique string"
    return spark.createDataFrame(rows, f"snapshot_date date, {kind}, montant_total string").repartition(3)


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("order", [[4, 0, 2, 1, 3], [1, 3, 5], [5, 4, 3]])
def test_any_order_gives_the_same_table(spark, contributions, tmp_path, order):
    wanted = contributions.filter(contributions.snapshot_date.isin([dt.date(2025, 1, 1 + i % 5) for i in order]))
    for i in order:
        # Opened anew each time, as by one run after another.
        RegisterHistory(spark, str(tmp_path)).merge(contributions.filter(contributions.snapshot_date == dt.date(2025, 1, 1 + i % 5)))
    history = RegisterHistory(spark, str(tmp_path))
    assert rows(history.read()) == rows(register_versions(wanted))
    before = history.number
    history.merge(wanted)
    assert history.number == before == len(order)


def test_stopped_merge_changes_nothing(spark, contributions, tmp_path, monkeypatch):
    first = contributions.filter("snapshot_date < '2025-01-03'")
    RegisterHistory(spark, str(tmp_path)).merge(first)
    monkeypatch.setattr(register_history, "write_text", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        RegisterHistory(spark, str(tmp_path)).merge(contributions)
    monkeypatch.undo()
    history = RegisterHistory(spark, str(tmp_path))
    assert rows(history.read()) == rows(register_versions(first))
    history.merge(contributions)
    assert rows(history.read()) == rows(register_versions(contributions))
