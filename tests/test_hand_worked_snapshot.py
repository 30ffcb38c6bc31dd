"""A small snapshot worked out by hand, read from Windows-1252 files.

The donors D01 to D09, their postal codes and the ridings are made up for the
test.  D01 is returning with a decimal comma; D02 switches through two older
spellings; D03 switches with no postal code; D04 is both returning and a
switcher; D05 gives to three parties, one row under the threshold; D06 has two
rows for one party; D07 and D08 are out of scope; D09's amount is unreadable.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.clean import clean_contributions
from ledgerlens.operators.cohorts import party_totals, riding_totals
from ledgerlens.operators.overlap import multi_party_wide, multi_party_years, party_combinations
from ledgerlens.operators.switching import switch_flows, switch_summary, switchers
from ledgerlens.sources.postal import read_postal_file
from ledgerlens.sources.register import read_contributions, read_register_files

CAQ_OLD = "Coalition avenir Québec - L'équipe Hélène Brassard-Nolet"
PCQ_OLD = "Parti conservateur du Québec - Équipe Gaston Parenteau"
PLQ_OLD = "Parti libéral du Québec/Quebec Liberal Party"
QS_OLD = "Québec solidaire  (avant fusion)"

# Invented register lines.
REGISTER = f"""nom_prenom;code_postal;annee_financiere;entite_politique;type_dentite_politique;montant_total
D01;H1A1A1;2022;Parti québécois;Parti;100,00
D01;H1A1A1;2023;Parti québécois;Parti;50,50
D02;H1A1A1;2022;{PLQ_OLD};Parti;100
D02;H1A1A1;2023;{CAQ_OLD};Parti;100
D03;;2022;{QS_OLD};Parti;25
D03;;2023;Parti québécois;Parti;75
D04;G2B2B2;2021;Coalition avenir Québec;Parti;10
D04;G2B2B2;2022;{PCQ_OLD};Parti;20
D04;G2B2B2;2023;Coalition avenir Québec;Parti;30
D05;G2B2B2;2022;Québec solidaire;Parti;40
D05;G2B2B2;2023;Coalition avenir Québec;Parti;50
D05;G2B2B2;2023;Parti québécois;Parti;60
D05;G2B2B2;2023;Québec solidaire;Parti;10
D06;J3C3C3;2022;Parti québécois;Parti;100
D06;J3C3C3;2023;Parti libéral du Québec;Parti;60
D06;J3C3C3;2023;{PLQ_OLD};Parti;70
D07;H1A1A1;2024;Parti du Cœur;Parti;100
D08;H1A1A1;2023;Parti québécois;Candidat;500
D09;H1A1A1;2023;Parti conservateur du Québec;Parti;1 000,00
"""

# Invented lookup lines: H1A1A1 has two ridings and keeps its first line.
LOOKUP = """CO_POSTL;CO_CIRC;NM_CIRC
H1A1A1;102;Sud
H1A1A1;101;Nord
G2B2B2;201;Est
"""


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landing")
    raw = folder / "raw"
    raw.mkdir()
    (raw / "2023-05-01contributions-pro-fr.csv").write_bytes(REGISTER.encode("cp1252"))
    lookup = folder / "lookup"
    lookup.mkdir()
    (lookup / "ridings.txt").write_bytes(LOOKUP.encode("cp1252"))
    register = read_register_files(spark, str(raw), encoding="windows-1252")
    ridings = read_postal_file(spark, str(lookup), encoding="windows-1252")
    return clean_contributions(read_contributions(register), ridings).cache()


def test_scope_and_encoding(clean):
    assert clean.count() == 17
    names = {r[0] for r in clean.select("entite_politique").distinct().collect()}
    assert "Coalition avenir Québec" in names and "Parti du Cœur" not in names


def _dec(value):
    return None if value is None else Decimal(value)


def test_party_totals(clean):
    rows = {r["entite_politique"]: r for r in party_totals(clean).collect()}
    expected = {
        "Coalition avenir Québec": ("180.00", 3, 1, 2, "30.00", "150.00"),
        "Parti conservateur du Québec": (None, 1, 0, 1, None, None),
        "Parti libéral du Québec": ("130.00", 2, 0, 2, "0.00", "130.00"),
        "Parti québécois": ("185.50", 3, 1, 2, "50.50", "135.00"),
        "Québec solidaire": ("10.00", 1, 1, 0, "10.00", "0.00"),
    }
    assert set(rows) == set(expected)
    for party, (m, d, a, n, ca, cn) in expected.items():
        r = rows[party]
        assert r["annee_financiere"] == 2023
        assert (r["montant_cumulatif"], r["donateurs"], r["anciens_donateurs"], r["nouveaux_donateurs"]) == (_dec(m), d, a, n)
        assert (r["cumulatif_anciens"], r["cumulatif_nouveaux"]) == (_dec(ca), _dec(cn))


def test_riding_uses_first_lookup_line(clean):
    rows = riding_totals(clean).filter(F.col("entite_politique") == "Parti québécois").collect()
    ridings = {(r["co_circ"], r["nm_circ"]): r["donateurs"] for r in rows}
    assert ridings == {("102", "Sud"): 1, (None, None): 1, ("201", "Est"): 1}


def test_switchers_include_null_postal_code(clean):
    moves = {(r["nom_prenom"], r["parti_origine"], r["entite_politique"]) for r in switchers(clean).collect()}
    assert moves == {
        ("D02", "Parti libéral du Québec", "Coalition avenir Québec"),
        ("D03", "Québec solidaire", "Parti québécois"),
        ("D04", "Parti conservateur du Québec", "Coalition avenir Québec"),
    }
    summary = {
        r["entite_politique"]: (r["transfuges_entrants"], r["transfuges_sortants"])
        for r in switch_summary(switch_flows(switchers(clean))).collect()
    }
    assert summary == {
        "Coalition avenir Québec": (2, 0),
        "Parti conservateur du Québec": (0, 1),
        "Parti libéral du Québec": (0, 1),
        "Parti québécois": (1, 0),
        "Québec solidaire": (0, 1),
    }


def test_multi_party_rows_under_threshold(clean):
    years = multi_party_years(clean).collect()
    assert [(r["nom_prenom"], r["annee_financiere"], r["n"]) for r in years] == [("D05", 2023, 2)]
    wide = multi_party_wide(clean).collect()[0]
    assert [wide[c] for c in ("CAQ", "PCQ", "PLQ", "PQ", "QS")] == [
        Decimal("50.00"), Decimal("0.00"), Decimal("0.00"), Decimal("60.00"), Decimal("10.00")
    ]
    assert party_combinations(clean).collect()[0]["combinaison"] == "CAQ-PQ-QS"
