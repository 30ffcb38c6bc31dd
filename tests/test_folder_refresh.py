"""Refreshing a results folder from raw register files; all donors and totals are made up for the test."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
from decimal import Decimal

import pytest

from ledgerlens.config import RAW_COLUMNS
from ledgerlens.operators.cohorts import party_totals, party_totals_of_ridings, riding_totals
from ledgerlens.sources.files import write_text
from ledgerlens.sources.register import read_register_files

PQ, QS = "Parti québécois", "Québec solidaire"
NAMES = ["Nom, prénom", "Code postal", "Année financière", "Entité politique", "Type d'entité politique", "Montant total"]
ROWS = [
    ["Œuvre, D01", "H1A1A1", "2024", PQ, "Parti", "100,00"],
    ["Œuvre, D01", "H1A1A1", "2025", PQ, "Parti", "50"],
    [" D02", "NA", "2024", QS, "Parti", "20"],
    [" D02", "", "2025", PQ, "Parti", "30,5"],
]


def write_raw(folder, day, order, rows, names=NAMES):
    os.makedirs(folder, exist_ok=True)
    lines = [";".join(row[i] for i in order) for row in [names, *rows]]
    with open(f"{folder}/{day}contributions-pro-fr.csv", "w", encoding="cp1252") as out:
        out.write("\r\n".join(lines) + "\r\n")


@pytest.fixture
def folders(tmp_path):
    raw, out = str(tmp_path / "raw"), tmp_path / "out"
    write_raw(raw, "2025-02-01", range(6), ROWS)
    write_raw(raw, "2025-02-02", [5, 2, 0, 4, 3, 1], ROWS)
    write_raw(raw, "2025-02-03", [0, 1, 2, 3, 4], ROWS)
    write_raw(raw, "2025-02-04", range(6), [["<html>", "", "", "", "", ""]])
    (tmp_path / "raw" / "2025-02-05contributions-pro-fr (1).csv").write_text("copy")
    (tmp_path / "ridings.txt").write_text("nm_circ;co_postl;co_circ\nNord;H1A1A1;101\nSud;H1A1A1;102\n")
    out.mkdir()
    # Totals of earlier runs, whose raw files are gone; one lacks columns, and writes numbers its own way.
    (out / "2025-01-25_cumulatif.csv").write_text(
        f"date_cumulatif,entite_politique,annee_financiere,montant_cumulatif,donateurs\n2025-01-25,{PQ},2025,1e+01,1\n"
    )
    (out / "2025-01-31_cumulatif.csv").write_text(
        f"entite_politique,montant_cumulatif,annee_financiere,donateurs,autre\n{PQ},70.25,2025,2,x\n{QS},NA,2025,1,y\n"
    )
    return raw, str(out), str(tmp_path / "ridings.txt")


def test_columns_are_found_by_name(spark, folders):
    raw, _, _ = folders
    found = {}
    for r in read_register_files(spark, raw, "windows-1252").collect():
        found.setdefault(r.source_file[:10], []).append([*r[2:]])
    wanted = [[None if v in ("", "NA") else v for v in row] for row in ROWS]
    assert found["2025-02-01"] == found["2025-02-02"] == wanted
    assert "2025-02-03" not in found


def test_party_totals_are_sums_of_riding_totals(spark, small):
    from ledgerlens import jobs

    clean = jobs.clean_rows(spark, small)
    direct = party_totals(clean)
    summed = party_totals_of_ridings(riding_totals(clean))
    assert sorted(map(str, direct.collect())) == sorted(map(str, summed.select(*direct.columns).collect()))


def test_columns_are_picked_in_compiled_code(spark, scratch):
    path = f"{scratch}/2025-01-01contributions-pro-fr.csv"
    write_text(spark, path, ";".join(RAW_COLUMNS) + "\n" + ";".join("x" * len(RAW_COLUMNS)) + "\n")
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        read_register_files(spark, [path]).explain()
    assert "FileScan csv" in plan.getvalue() and "lambda" not in plan.getvalue()
