"""Identity clusters, year-end projection and switcher propensity.

These queries have no single right output to state in SQL, so each is checked
against a plain-Python version of its rule on rows built here, and the
propensity also against held-out years of a register with a planted pattern.
All names and postal codes below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.identity import donor_identity_clusters
from ledgerlens.operators.projection import year_end_projection
from ledgerlens.operators.propensity import donor_years, switch_rates, switcher_propensity, training_examples

CLEAN_SCHEMA = (
    "snapshot_date date, nom_prenom string, code_postal string, annee_financiere int, "
    "entite_politique string, montant_total decimal(18,2)"
)
CAQ, PLQ, PQ, QS = "Coalition avenir Québec", "Parti libéral du Québec", "Parti québécois", "Québec solidaire"
DAY = dt.date(2025, 6, 1)


def clean_frame(spark, rows):
    return spark.createDataFrame(
        [(d, n, p, y, party, None if a is None else Decimal(str(a))) for d, n, p, y, party, a in rows], CLEAN_SCHEMA
    )


# Identity clusters.

IDENTITY_ROWS = [
    # Case and accent forms of one person at one address, one written decomposed.
    (DAY, "Tremblay, Hélène", "H1A1A1", 2019, CAQ, 10),
    (DAY, "TREMBLAY, HÉLÈNE", "H1A 1A1", 2020, CAQ, 10),
    (DAY, unicodedata.normalize("NFD", "Tremblay,  Hélène"), "h1a1a1", 2021, PQ, 10),
    # A move: the second address starts after the first stops, then a third.
    (DAY, "Gagnon, Luc", "G1B2C3", 2019, PLQ, 20),
    (DAY, "Gagnon, Luc", "G1B2C3", 2020, PLQ, 20),
    (DAY, "Gagnon, Luc", "J4K5L6", 2022, PLQ, 20),
    (DAY, "Gagnon, Luc", "H7M8N9", 2024, QS, 20),
    # Two people of one name, giving over the same years: never linked.
    (DAY, "Roy, Marie", "G0A1B0", 2020, QS, 5),
    (DAY, "Roy, Marie", "G0A1B0", 2021, QS, 5),
    (DAY, "Roy, Marie", "J0K2L0", 2021, CAQ, 5),
    # Repeated rows, a null postal code, a null year and a null amount.
    (DAY, "Côté, Paul", None, 2020, PQ, None),
    (DAY, "Côté, Paul", None, 2020, PQ, None),
    (DAY, "Cote, Paul", "H2X3Y4", 2022, PQ, 15),
    (DAY, "Lavoie, Anne", "H9Z9Z9", None, CAQ, 15),
    # The same key seen by a second snapshot.
    (dt.date(2025, 6, 2), "Gagnon, Luc", "J4K5L6", 2023, PLQ, 20),
]


def plain_name(name):
    bare = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c))
    return " ".join(bare.lower().split())


def plain_code(code):
    return None if code is None else "".join(code.split()).upper()


def clusters_by_hand(rows):
    """Union-find over code groups of one name that follow each other in time."""
    spans = {}
    for _, name, code, year, _, _ in rows:
        if year is None:
            continue
        first, last = spans.get((name, code), (year, year))
        spans[(name, code)] = (min(first, year), max(last, year))
    groups = defaultdict(lambda: [9999, 0, []])
    for (name, code), (first, last) in spans.items():
        g = groups[(plain_name(name), plain_code(code))]
        g[0], g[1] = min(g[0], first), max(g[1], last)
        g[2].append((name, code))
    parent = {key: key for key in groups}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    by_name = defaultdict(list)
    for (name, code), (first, last, _) in groups.items():
        by_name[name].append((first, "" if code is None else code, code, last))
    for name, items in by_name.items():
        items.sort(key=lambda t: (t[0], t[2] is not None, t[1]))
        for before, after in zip(items, items[1:]):
            if after[2] is not None and after[0] > before[3]:
                parent[find((name, after[2]))] = find((name, before[2]))
    members = defaultdict(set)
    for key, (_, _, keys) in groups.items():
        members[find(key)].update(keys)
    return {frozenset(keys) for keys in members.values()}


def test_identity_clusters_equal_the_rule_worked_by_hand(spark):
    got = donor_identity_clusters(clean_frame(spark, IDENTITY_ROWS)).collect()
    clusters = defaultdict(set)
    for r in got:
        clusters[r["cluster_id"]].add((r["nom_prenom"], r["code_postal"]))
    assert set(map(frozenset, clusters.values())) == clusters_by_hand(IDENTITY_ROWS)
    assert len(got) == len({(n, p) for _, n, p, y, _, _ in IDENTITY_ROWS if y is not None})
    lien = {(r["nom_prenom"], r["code_postal"]): r["lien"] for r in got}
    assert lien[("TREMBLAY, HÉLÈNE", "H1A 1A1")] == "variante"
    assert lien[("Gagnon, Luc", "H7M8N9")] == "demenagement"
    assert lien[("Roy, Marie", "J0K2L0")] == "seul"
    assert ("Lavoie, Anne", "H9Z9Z9") not in lien
    sizes = {r["cluster_id"]: r["cles"] for r in got}
    assert all(sizes[cid] == len(keys) for cid, keys in clusters.items())


def test_keys_without_a_name_are_never_linked(spark):
    codes = ["H1A1A1", "H1A 1A1", "G1B2C3", "", None]
    rows = [(DAY, name, code, 2018 + i, PQ, 5) for name in (None, "", "Anonyme") for i, code in enumerate(codes)]
    got = donor_identity_clusters(clean_frame(spark, rows)).collect()
    assert len({r["cluster_id"] for r in got}) == len(got) == len(rows)
    assert {(r["cles"], r["lien"]) for r in got} == {(1, "seul")}


def test_main_party_has_the_largest_sum(spark):
    rows = [(DAY, "Roy, Marie", "G0A1B0", 2021, party, a) for party, a in ((PQ, 30), (QS, 20), (QS, 20), (CAQ, None))]
    rows += [(DAY, "Roy, Marie", "G0A1B0", 2022, party, 10) for party in (QS, PQ)]
    got = {r["annee_financiere"]: r for r in donor_years(clean_frame(spark, rows)).collect()}
    assert (got[2021]["entite_politique"], got[2021]["__rows"], got[2021]["__amount"]) == (QS, 4, 70)
    assert got[2022]["entite_politique"] == QS


def test_identity_clusters_span_partitions(spark):
    rows = clean_frame(spark, IDENTITY_ROWS).repartition(7)
    one = {tuple(r) for r in donor_identity_clusters(clean_frame(spark, IDENTITY_ROWS)).collect()}
    many = {tuple(r) for r in donor_identity_clusters(rows).collect()}
    assert one == many


# Year-end projection.

def totals_frame(spark):
    rng = random.Random(7)
    rows = []
    for party, rate in ((CAQ, 30.0), (QS, 12.5)):
        day = dt.date(2025, 1, 3)
        amount = 100.0
        while day <= dt.date(2025, 3, 31):
            rows.append((party, 2025, Decimal(f"{amount:.2f}"), day))
            amount += rate * rng.choice((1, 2, 3)) + rng.random()
            day += dt.timedelta(days=rng.choice((1, 1, 2, 7)))
    rows.append((PQ, 2025, Decimal("55.00"), dt.date(2025, 2, 1)))
    rows.append((PQ, 2025, None, dt.date(2025, 2, 2)))
    rows.append((PLQ, 2024, Decimal("900.00"), dt.date(2025, 1, 2)))
    rows.append((PLQ, 2024, Decimal("800.00"), dt.date(2024, 12, 1)))
    return rows, spark.createDataFrame(
        rows, "entite_politique string, annee_financiere int, montant_cumulatif decimal(18,2), date_cumulatif date"
    )


def test_projection_equals_a_least_squares_fit(spark):
    rows, totals = totals_frame(spark)
    got = {(r["entite_politique"], r["annee_financiere"]): r for r in year_end_projection(totals).collect()}
    assert set(got) == {(CAQ, 2025), (QS, 2025), (PQ, 2025), (PLQ, 2024)}
    for party in (CAQ, QS):
        pts = sorted((d, float(a)) for p, _, a, d in rows if p == party)
        x = np.array([d.toordinal() for d, _ in pts], dtype=float)
        y = np.array([a for _, a in pts])
        slope = np.polyfit(x, y, 1)[0]
        last_day, last_amount = pts[-1]
        left = (dt.date(2025, 12, 31) - last_day).days
        r = got[(party, 2025)]
        assert r["points"] == len(pts)
        assert r["pente_jour"] == pytest.approx(slope, rel=1e-9)
        assert r["jours_restants"] == left
        assert float(r["projection_fin_annee"]) == pytest.approx(last_amount + slope * left, abs=0.011)
    single = got[(PQ, 2025)]
    assert single["pente_jour"] is None and single["projection_fin_annee"] == Decimal("55.00")
    closed = got[(PLQ, 2024)]
    assert closed["jours_restants"] == 0 and closed["projection_fin_annee"] == Decimal("900.00")


# Switcher propensity.

def band(amount):
    if amount <= 20:
        return "0-20"
    for label, low, high in (("20-50", 20, 50), ("50-100", 50, 100), ("100-200", 100, 200)):
        if low < amount <= high:
            return label
    return ">200"


def planted_register(n_donors, seed, snapshot=DAY, first_year=2016, last_year=2025):
    """Donors giving once a year; small givers switch often, large givers rarely."""
    rng = random.Random(seed)
    parties = (CAQ, PLQ, PQ, QS)
    rows = []
    for i in range(n_donors):
        amount = rng.choice((10, 75, 500))
        party = rng.choice(parties)
        start = rng.randint(first_year, last_year - 1)
        for year in range(start, last_year + 1):
            rows.append((snapshot, f"Donor {i}", f"H{i % 10}A{i % 7}B{i % 3}", year, party, amount))
            switch = {10: 0.6, 75: 0.2, 500: 0.02}[amount]
            if rng.random() < switch:
                party = rng.choice([p for p in parties if p != party])
            if rng.random() < 0.15:
                break
    return rows


def rates_by_hand(rows):
    """Cell rates of the training transitions, shrunk as the operator documents."""
    per = defaultdict(list)
    for _, name, code, year, party, amount in rows:
        per[(name, code)].append((year, party, amount))
    last_year = max(y for _, _, _, y, _, _ in rows)
    examples = []
    for items in per.values():
        items.sort()
        for tenure, (now, nxt) in enumerate(zip(items, items[1:]), start=1):
            if nxt[0] == now[0] + 1 and nxt[0] <= last_year - 1:
                label = "4+" if tenure >= 4 else str(tenure)
                examples.append((now[1], band(now[2]), label, float(nxt[1] != now[1])))
    base = sum(e[3] for e in examples) / len(examples)
    party_n, party_s, cell_n, cell_s = defaultdict(int), defaultdict(float), defaultdict(int), defaultdict(float)
    for party, b, tenure, switched in examples:
        party_n[party] += 1
        party_s[party] += switched
        cell_n[(party, b, tenure)] += 1
        cell_s[(party, b, tenure)] += switched
    party_rate = {p: (party_s[p] + 50 * base) / (party_n[p] + 50) for p in party_n}
    return {c: (cell_s[c] + 20 * party_rate[c[0]]) / (cell_n[c] + 20) for c in cell_n}


def test_propensity_rates_equal_the_rule_worked_by_hand(spark):
    rows = planted_register(400, seed=3)
    clean = clean_frame(spark, rows)
    rates = switch_rates(training_examples(donor_years(clean)))
    got = {(r["entite_politique"], r["tranche"], r["anciennete"]): r["__rate"] for r in rates.collect()}
    want = rates_by_hand(rows)
    assert set(got) == set(want)
    for cell, rate in want.items():
        assert got[cell] == pytest.approx(rate, rel=1e-9)
    scores = switcher_propensity(clean).collect()
    assert len(scores) == len({(n, p) for _, n, p, y, _, _ in rows if y == 2025})
    for r in scores:
        cell = (r["entite_politique"], r["tranche"], r["anciennete"])
        if cell in want:
            assert r["score"] == pytest.approx(want[cell], rel=1e-9)
        assert 0.0 <= r["score"] <= 1.0


def test_propensity_ranks_held_out_switchers_first(spark):
    rows = planted_register(3000, seed=11)
    clean = clean_frame(spark, rows)
    # Learn from transitions up to 2023, score donors of 2023, check against 2024.
    scored = switcher_propensity(clean, last_target_offset=2, score_offset=2).collect()
    party_of = {(n, p, y): party for _, n, p, y, party, _ in rows}
    pairs = []
    for r in scored:
        nxt = party_of.get((r["nom_prenom"], r["code_postal"], 2024))
        if nxt is not None:
            pairs.append((r["score"], nxt != r["entite_politique"]))
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) > 0.75
    mean_score = sum(s for s, _ in pairs) / len(pairs)
    assert mean_score == pytest.approx(len(pos) / len(pairs), abs=0.05)


def test_propensity_ignores_null_years_and_keeps_null_amounts(spark):
    rows = planted_register(50, seed=5) + [
        (DAY, "Donor X", "G0G0G0", None, CAQ, 10),
        (DAY, "Donor Y", "G0G0G1", 2025, CAQ, None),
        (DAY, "Donor Y", "G0G0G1", 2025, CAQ, None),
    ]
    scores = {(r["nom_prenom"], r["annee_financiere"]): r for r in switcher_propensity(clean_frame(spark, rows)).collect()}
    assert ("Donor X", None) not in scores
    assert scores[("Donor Y", 2025)]["tranche"] == "nul"


# Totals over identity clusters.

def test_identity_adjusted_totals_equal_totals_over_hand_clusters(spark):
    from ledgerlens.operators.cohorts import party_totals
    from ledgerlens.operators.identity import identity_adjusted_totals

    rows = IDENTITY_ROWS + [
        # The move of Gagnon, Luc makes this year-2024 row returning for PLQ by cluster, new by key.
        (DAY, "Gagnon, Luc", "H7M8N9", 2024, PLQ, 40),
        (DAY, "Roy, Marie", "J0K2L0", 2024, CAQ, None),
    ]
    clean = clean_frame(spark, rows).withColumns({"co_circ": F.lit(None).cast("string"), "nm_circ": F.lit(None).cast("string")})
    label = {}
    for i, keys in enumerate(sorted(clusters_by_hand(rows), key=sorted)):
        for key in keys:
            label[key] = f"cluster {i}"
    relabelled = clean_frame(spark, [(d, label.get((n, p), n), None, y, party, a) for d, n, p, y, party, a in rows])
    relabelled = relabelled.withColumns({"co_circ": F.lit(None).cast("string"), "nm_circ": F.lit(None).cast("string")})

    got = {(r["date_cumulatif"], r["entite_politique"]): r for r in identity_adjusted_totals(clean).collect()}
    want = {(r["date_cumulatif"], r["entite_politique"]): r for r in party_totals(relabelled).collect()}
    by_key = {(r["date_cumulatif"], r["entite_politique"]): r for r in party_totals(clean).collect()}
    assert set(got) == set(want) == set(by_key)
    for k, r in got.items():
        assert tuple(r)[:-1] == tuple(want[k])
        assert r["nouveaux_par_cle"] == by_key[k]["nouveaux_donateurs"]
        assert r["donateurs"] == by_key[k]["donateurs"]
    plq = got[(DAY, PLQ)]
    assert plq["anciens_donateurs"] == 1 and plq["nouveaux_donateurs"] == 0 and plq["nouveaux_par_cle"] == 1
