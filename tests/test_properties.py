"""Laws the results must obey, checked on the generated tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import changes, cohorts, estimates, history, switching
from ledgerlens.sources.register import read_contributions


@pytest.fixture(scope="module")
def clean_medium(spark, medium):
    return jobs.clean_rows(spark, medium).cache()


def test_new_plus_returning_is_total(clean_medium):
    totals = cohorts.party_totals(clean_medium)
    bad = totals.filter(F.col("anciens_donateurs") + F.col("nouveaux_donateurs") != F.col("donateurs"))
    assert bad.count() == 0
    split = totals.filter(F.col("montant_cumulatif").isNotNull()).filter(
        F.col("cumulatif_anciens") + F.col("cumulatif_nouveaux") != F.col("montant_cumulatif")
    )
    assert split.count() == 0


def test_ridings_add_up_to_parties(clean_medium):
    party = cohorts.party_totals(clean_medium)
    riding = cohorts.riding_totals(clean_medium)
    check = cohorts.riding_reconciliation(party, riding)
    assert check.count() == party.count()
    assert check.filter(~F.col("ok")).count() == 0


def test_bands_and_distinct_counts_match_totals(clean_medium):
    totals = cohorts.party_totals(clean_medium).select(
        F.col("date_cumulatif").alias("snapshot_date"), "entite_politique", "annee_financiere", "donateurs"
    )
    bands = cohorts.amount_bands(clean_medium).groupBy("snapshot_date", "entite_politique").agg(
        F.sum("lignes").alias("lignes")
    )
    joined = totals.join(bands, ["snapshot_date", "entite_politique"])
    assert joined.filter(F.col("lignes") != F.col("donateurs")).count() == 0
    per_year = cohorts.distinct_donors_per_party(clean_medium)
    at_y = totals.join(per_year, ["snapshot_date", "entite_politique", "annee_financiere"])
    assert at_y.count() == totals.count()
    assert at_y.filter(F.col("lignes") != F.col("donateurs")).count() == 0
    assert per_year.filter(F.col("donateurs_distincts") > F.col("lignes")).count() == 0


def test_flows_balance_and_have_no_diagonal(clean_medium):
    flows = switching.switch_flows(switching.switchers(clean_medium))
    check = switching.flow_balance_check(flows, switching.switch_summary(flows))
    assert check.count() > 0
    assert check.filter(~F.col("ok")).count() == 0


def test_riding_balance_adds_up_to_summary(clean_medium):
    moves = switching.switchers_with_riding(clean_medium)
    per_riding = switching.riding_switch_balance(moves).groupBy("snapshot_date", "entite_politique").agg(
        F.sum("arrivees").alias("a"), F.sum("departs").alias("d")
    )
    summary = switching.switch_summary(switching.switch_flows(switching.switchers(clean_medium)))
    joined = summary.join(
        per_riding,
        (summary["date"] == per_riding["snapshot_date"]) & (summary["entite_politique"] == per_riding["entite_politique"]),
    )
    assert joined.count() == summary.count()
    assert joined.filter((F.col("a") != F.col("transfuges_entrants")) | (F.col("d") != F.col("transfuges_sortants"))).count() == 0


def test_results_do_not_depend_on_partitioning(spark, small):
    before = jobs.party_totals(spark, small).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        reg = spark.read.parquet(f"{small}/register_rows.parquet").repartition(13)
        ridings = spark.read.parquet(f"{small}/postal_ridings.parquet").repartition(5)
        from ledgerlens.operators.clean import clean_contributions

        after = cohorts.party_totals(clean_contributions(read_contributions(reg), ridings)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, before), key=str) == sorted(map(tuple, after), key=str)


def test_snapshot_diff_counts_add_up(spark, small):
    contrib = jobs.contributions(spark, small)
    diff = changes.snapshot_diff(contrib)
    per_date = contrib.groupBy("snapshot_date").count()
    prev = changes.previous_dates(contrib)
    expected = (
        prev.join(per_date, "snapshot_date")
        .join(per_date.withColumnsRenamed({"snapshot_date": "previous_date", "count": "p"}), "previous_date")
        .select("snapshot_date", (F.col("count") - F.col("p")).alias("growth"))
    )
    got = diff.groupBy("snapshot_date").agg(F.sum(F.col("n_cur") - F.col("n_prev")).alias("net"))
    joined = expected.join(got, "snapshot_date", "left").select("growth", F.coalesce("net", F.lit(0)).alias("net"))
    assert joined.filter(F.col("growth") != F.col("net")).count() == 0


def test_versions_merged_one_by_one_equal_all_at_once(spark, small, scratch):
    contrib = jobs.contributions(spark, small).cache()
    dates = sorted(r[0] for r in contrib.select("snapshot_date").distinct().collect())[:6]
    subset = contrib.filter(F.col("snapshot_date").isin(dates))
    at_once = changes.register_versions(subset)
    schema = at_once.schema
    merged = spark.createDataFrame([], schema)
    for i, day in enumerate(dates):
        changes.merge_snapshot(merged, subset, day, set(dates[:i])).write.parquet(f"{scratch}/versions-{i}")
        merged = spark.read.parquet(f"{scratch}/versions-{i}")
    again = changes.merge_snapshot(merged, subset, dates[-1], set(dates))
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, at_once.collect()), key=str)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


def test_history_upsert_equals_full_history(spark, small):
    totals = jobs.party_totals(spark, small).cache()
    dates = sorted(r[0] for r in totals.select("date_cumulatif").distinct().collect())
    late = dates[len(dates) // 2]
    stored = None
    for batch in [[d for d in dates if d != late], [late], dates[-2:]]:
        new = totals.filter(F.col("date_cumulatif").isin(batch))
        stored = history.history_upsert(stored, new).cache()
        stored.count()
    full = history.party_history(totals)
    assert stored.exceptAll(full).count() == 0 and full.exceptAll(stored).count() == 0


def test_asof_baseline_falls_back_to_first_date(spark):
    rows = [("Parti québécois", 2023, "2023-04-27"), ("Parti québécois", 2023, "2023-05-01"), ("Parti québécois", 2023, "2023-05-02")]
    totals = spark.createDataFrame(rows, "entite_politique string, annee_financiere int, d string").select(
        "entite_politique", "annee_financiere", F.to_date("d").alias("date_cumulatif")
    )
    base = {r["report_date"].isoformat(): r for r in history.asof_baselines(totals).collect()}
    last = base["2023-05-02"]
    assert last["date_hier"].isoformat() == "2023-05-01" and last["jours_hier"] == 1
    assert last["date_lastweek"].isoformat() == "2023-04-27" and last["jours_lastweek"] == 5
    first = base["2023-04-27"]
    assert first["date_hier"] is None and first["date_lastweek"].isoformat() == "2023-04-27"


def test_distinct_estimate_within_two_percent(clean_medium):
    flagged = cohorts.flag_returning(clean_medium)
    est = estimates.approx_distinct_donors(flagged)
    exact = flagged.select("snapshot_date", "entite_politique", "nom_prenom", "code_postal").distinct().groupBy(
        "snapshot_date", "entite_politique"
    ).count()
    joined = est.join(exact, ["snapshot_date", "entite_politique"])
    assert joined.count() == est.count()
    assert joined.filter(F.abs(F.col("donateurs_estimes") - F.col("count")) > 0.02 * F.col("count")).count() == 0


def test_quantiles_within_rank_bounds(clean_medium):
    flagged = cohorts.flag_returning(clean_medium).filter(F.col("montant_total").isNotNull())
    q = estimates.contribution_quantiles(flagged)
    ranks = flagged.join(q, ["snapshot_date", "entite_politique"]).groupBy("snapshot_date", "entite_politique", "n").agg(
        F.count_if(F.col("montant_total") < F.col("mediane")).alias("below_m"),
        F.count_if(F.col("montant_total") <= F.col("mediane")).alias("upto_m"),
        F.count_if(F.col("montant_total") < F.col("p90")).alias("below_p"),
        F.count_if(F.col("montant_total") <= F.col("p90")).alias("upto_p"),
    )
    tol = F.greatest(F.lit(1.0), 0.01 * F.col("n"))

    def near(below, upto, frac):
        target = frac * F.col("n")
        return (F.col(below) + 1 - tol <= target) & (target <= F.col(upto) + tol)

    bad = ranks.filter(~(near("below_m", "upto_m", 0.5) & near("below_p", "upto_p", 0.9)))
    assert bad.count() == 0
