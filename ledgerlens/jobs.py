"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds one Parquet table per input: `register_rows` (one row per
line of each saved register file, with source_file and landed_at),
`postal_ridings` (the postal lookup with its line ordinal), `landed_files`
(the data folder listing) and `timeline_posts`.  Every job reads them whole
and returns a DataFrame; jobs that write results write them into a fresh run
folder under the session's checkpoint directory and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import (
    changes,
    cohorts,
    estimates,
    history,
    identity,
    overlap,
    projection,
    propensity,
    quality,
    reports,
    switching,
)
from ledgerlens.operators.clean import (
    CLEAN_COLUMNS,
    LATEST_YEAR,
    canonical_parties as _canonical_parties,
    clean_with_latest_year,
    clean_contributions as _clean_contributions,
    enrich_riding as _enrich_riding,
    filter_scope as _filter_scope,
    latest_year_of_version,
    parse_measures as _parse_measures,
)
from ledgerlens.plans import refresh
from ledgerlens.plans.register_history import RegisterHistory
from ledgerlens.plans.report import all_report_dates, daily_report as _daily_report
from ledgerlens.plans.storage import new_run_folder, write_partitions, write_table
from ledgerlens.plans.study import multi_party_study as _multi_party_study
from ledgerlens.sources import catalog, register
from ledgerlens.sources.postal import postal_lookup as _postal_lookup


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def _register(spark, root):
    return table(spark, root, "register_rows")


def _ridings(spark, root):
    return table(spark, root, "postal_ridings")


def _listing(spark, root):
    return table(spark, root, "landed_files")


def contributions(spark: SparkSession, root: str) -> DataFrame:
    return register.read_contributions(_register(spark, root))


def clean_rows(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows of all snapshots, computed from the raw tables.

    Each row also carries its snapshot's latest fiscal year in column __Y,
    found in the same pass as the version checks, so the operators that need
    it do not clean the register a second time.
    """
    return clean_with_latest_year(_register(spark, root), _ridings(spark, root))


def dated_versions(spark: SparkSession, root: str) -> DataFrame:
    """The accepted file versions whose snapshots have party totals: one row for each date."""
    measure = {LATEST_YEAR: latest_year_of_version()}
    return register.accepted_versions(_register(spark, root), measure).filter(F.col(LATEST_YEAR).isNotNull())


def latest_clean_rows(spark: SparkSession, root: str, snapshots: int) -> DataFrame:
    """Clean rows of the latest snapshots that have totals; lines of other files are skipped in the scan."""
    latest = dated_versions(spark, root).orderBy(F.desc("snapshot_date")).limit(snapshots).collect()
    rows = _register(spark, root).filter(F.col("source_file").isin([r["source_file"] for r in latest]))
    return clean_with_latest_year(rows, _ridings(spark, root))


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write `df` once into a fresh run folder and return the stored table.

    Used for small results that a job reads in several branches: each branch
    prunes other columns, so Spark cannot share one computation between them,
    and without this each would clean the register again.
    """
    path = f"{new_run_folder(spark, name)}/{name}"
    write_table(df, path)
    return spark.read.parquet(path)


def stored_party_totals(spark: SparkSession, root: str) -> DataFrame:
    """The party totals of every snapshot, computed once and read back (dates x parties rows)."""
    return written(spark, cohorts.party_totals(clean_rows(spark, root)), "party_totals")


# Ingest and cleaning.

def snapshot_catalog(spark, root):
    return catalog.snapshot_catalog(_listing(spark, root))


def pending_snapshots(spark, root):
    return catalog.pending_snapshots(_listing(spark, root))


def read_contributions(spark, root):
    return contributions(spark, root)


def validate_snapshots(spark, root):
    """Write the validation report and the quarantined rows; return the report."""
    out = new_run_folder(spark, "validate_snapshots")
    reg = _register(spark, root)
    write_table(register.validate_snapshots(reg), f"{out}/validation")
    write_table(quality.quarantine_rows(reg), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/validation")


def quarantine_rows(spark, root):
    out = new_run_folder(spark, "quarantine_rows")
    write_table(quality.quarantine_rows(_register(spark, root)), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def postal_lookup(spark, root):
    return _postal_lookup(_ridings(spark, root))


def parse_measures(spark, root):
    return _parse_measures(contributions(spark, root))


def canonical_parties(spark, root):
    return _canonical_parties(_parse_measures(contributions(spark, root)))


def filter_scope(spark, root):
    return _filter_scope(_canonical_parties(_parse_measures(contributions(spark, root))))


def enrich_riding(spark, root):
    scoped = _filter_scope(_canonical_parties(_parse_measures(contributions(spark, root))))
    return _enrich_riding(scoped, _postal_lookup(_ridings(spark, root)))


def clean_contributions(spark, root):
    """Write the clean rows partitioned by snapshot date and return the stored table."""
    out = new_run_folder(spark, "clean_contributions")
    write_partitions(clean_rows(spark, root).select(*CLEAN_COLUMNS), f"{out}/clean", "snapshot_date")
    return spark.read.parquet(f"{out}/clean").select(*CLEAN_COLUMNS)


def unmatched_postal_codes(spark, root):
    return quality.unmatched_postal_codes(clean_rows(spark, root), _ridings(spark, root))


def snapshot_row_counts(spark, root):
    return quality.snapshot_row_counts(contributions(spark, root), _ridings(spark, root))


def party_alias_audit(spark, root):
    return quality.party_alias_audit(contributions(spark, root))


def landing_audit(spark, root):
    return quality.landing_audit(_listing(spark, root), _register(spark, root))


def duplicate_rows_report(spark, root):
    return quality.duplicate_rows_report(contributions(spark, root))


# New and returning donors.

def prior_donors(spark, root):
    return cohorts.prior_donors(clean_rows(spark, root))


def flag_returning(spark, root):
    return cohorts.flag_returning(clean_rows(spark, root))


def party_totals(spark, root):
    return cohorts.party_totals(clean_rows(spark, root))


def riding_totals(spark, root):
    return cohorts.riding_totals(clean_rows(spark, root))


def donor_retention_rate(spark, root):
    archive = spark.read.parquet(f"{root}/register_archive.parquet")
    clean = clean_with_latest_year(_register(spark, root).unionByName(archive), _ridings(spark, root))
    return cohorts.donor_retention_rate(written(spark, cohorts.retention_by_year(clean), "retention"))


def lapsed_donors(spark, root):
    return cohorts.lapsed_donors(clean_rows(spark, root))


def donor_first_year_cohorts(spark, root):
    return cohorts.donor_first_year_cohorts(clean_rows(spark, root))


def distinct_donors_per_party(spark, root):
    return cohorts.distinct_donors_per_party(clean_rows(spark, root))


def amount_bands(spark, root):
    return cohorts.amount_bands(clean_rows(spark, root))


def riding_party_share(spark, root):
    return cohorts.riding_party_share(cohorts.riding_totals(clean_rows(spark, root)))


def riding_reconciliation(spark, root):
    clean = clean_rows(spark, root)
    return cohorts.riding_reconciliation(cohorts.party_totals(clean), cohorts.riding_totals(clean))


def approx_distinct_donors(spark, root):
    return estimates.approx_distinct_donors(cohorts.latest_year_rows(clean_rows(spark, root)))


def contribution_quantiles(spark, root):
    return estimates.contribution_quantiles(cohorts.latest_year_rows(clean_rows(spark, root)))


# Snapshot history.

def party_history(spark, root):
    """Write the party history as one table and return it in its written order."""
    out = new_run_folder(spark, "party_history")
    write_table(history.sort_history(history.party_history(cohorts.party_totals(clean_rows(spark, root)))), f"{out}/party_history")
    return history.sort_history(spark.read.parquet(f"{out}/party_history"))


def riding_history(spark, root):
    """Write the riding history as one table and return it in its written order."""
    out = new_run_folder(spark, "riding_history")
    write_table(history.sort_history(history.riding_history(cohorts.riding_totals(clean_rows(spark, root)))), f"{out}/riding_history")
    return history.sort_history(spark.read.parquet(f"{out}/riding_history"))


def latest_snapshot(spark, root):
    return history.latest_snapshot(cohorts.party_totals(latest_clean_rows(spark, root, 1)))


def asof_baselines(spark, root):
    return history.asof_baselines(dated_versions(spark, root).withColumnRenamed("snapshot_date", "date_cumulatif"))


def asof_deltas(spark, root):
    totals = stored_party_totals(spark, root)
    return history.asof_deltas(totals, history.asof_baselines(totals))


def snapshot_movers(spark, root):
    return history.snapshot_movers(cohorts.riding_totals(latest_clean_rows(spark, root, 2)))


def weekly_party_totals(spark, root):
    return history.weekly_party_totals(stored_party_totals(spark, root))


def trend_series(spark, root):
    return history.trend_series(stored_party_totals(spark, root))


def history_upsert(spark, root):
    """Merge the party totals into a stored history one landing batch at a time.

    Dates are merged in the order their files landed, so the late files of the
    register correct the rows they precede; the final history is returned.
    """
    out = new_run_folder(spark, "history_upsert")
    clean = clean_rows(spark, root)
    totals = cohorts.party_totals(clean)
    write_table(totals, f"{out}/totals")
    totals = spark.read.parquet(f"{out}/totals")
    landed = (
        register.accepted_versions(_register(spark, root))
        .groupBy(F.col("snapshot_date").alias("date_cumulatif"))
        .agg(F.max(F.to_date("landed_at")).alias("__landed_day"))
    )
    # Stored, so that the batches below don't each read the register again.
    write_table(landed, f"{out}/landed")
    landed = spark.read.parquet(f"{out}/landed")
    batches = [r["__landed_day"] for r in landed.select("__landed_day").distinct().orderBy("__landed_day").collect()]
    stored = None
    path = f"{out}/history"
    for i, day in enumerate(batches):
        new = totals.join(F.broadcast(landed.filter(F.col("__landed_day") == F.lit(day))), "date_cumulatif", "left_semi")
        merged = history.history_upsert(stored, new)
        write_table(merged, f"{path}-{i}")
        stored = spark.read.parquet(f"{path}-{i}")
    if stored is None:
        return history.party_history(totals.limit(0))
    return stored


def snapshot_diff(spark, root):
    return changes.snapshot_diff(contributions(spark, root))


def amount_revisions(spark, root):
    return changes.amount_revisions(clean_rows(spark, root))


def register_versions_merge(spark, root):
    """Merge all snapshots into a stored table of line versions and return it."""
    lines = RegisterHistory(spark, new_run_folder(spark, "register_versions"))
    lines.merge(contributions(spark, root))
    return lines.read()


# Multi-party giving.

def rows_per_year(spark, root):
    return overlap.rows_per_year(clean_rows(spark, root))


def distinct_donors(spark, root):
    return overlap.distinct_donors(clean_rows(spark, root))


def multi_party_years(spark, root):
    return overlap.multi_party_years(clean_rows(spark, root))


def multi_party_donors(spark, root):
    return overlap.multi_party_donors(overlap.multi_party_years(clean_rows(spark, root)))


def multi_party_wide(spark, root):
    return overlap.multi_party_wide(clean_rows(spark, root))


def party_combinations(spark, root):
    return overlap.party_combinations(clean_rows(spark, root))


def combination_counts(spark, root):
    return overlap.combination_counts(overlap.party_combinations(clean_rows(spark, root)))


def party_pair_overlap(spark, root):
    return overlap.party_pair_overlap(clean_rows(spark, root))


def multi_party_study(spark, root):
    out = new_run_folder(spark, "multi_party_study")
    return _multi_party_study(spark, contributions(spark, root), _ridings(spark, root), out)


# Party switching.

def single_party_donors(spark, root):
    return switching.single_party_donors(clean_rows(spark, root))


def switchers(spark, root):
    return switching.switchers(clean_rows(spark, root))


def switch_flows(spark, root):
    return switching.switch_flows(switching.switchers(clean_rows(spark, root)))


def switch_flow_trend(spark, root):
    return switching.switch_flow_trend(clean_rows(spark, root))


def switch_summary(spark, root):
    return switching.switch_summary(switching.switch_flows(switching.switchers(clean_rows(spark, root))))


def net_migration(spark, root):
    return switching.net_migration(switch_summary(spark, root))


def flow_matrix(spark, root):
    return switching.flow_matrix(switch_flows(spark, root))


def flow_balance_check(spark, root):
    flows = switch_flows(spark, root)
    return switching.flow_balance_check(flows, switching.switch_summary(flows))


def switch_paths(spark, root):
    return switching.switch_paths(clean_rows(spark, root))


def summary_history(spark, root):
    """Write the consolidated switch-summary history and return it in report order."""
    out = new_run_folder(spark, "summary_history")
    write_table(switching.summary_history(switch_summary(spark, root)), f"{out}/summary_history")
    return spark.read.parquet(f"{out}/summary_history").orderBy("rang")


def riding_switch_balance(spark, root):
    return switching.riding_switch_balance(switching.switchers_with_riding(clean_rows(spark, root)))


def switcher_propensity(spark, root):
    return propensity.switcher_propensity(clean_rows(spark, root))


# Donor identity and forecasts.

def donor_identity_clusters(spark, root):
    return identity.donor_identity_clusters(clean_rows(spark, root))


def identity_adjusted_totals(spark, root):
    return identity.identity_adjusted_totals(clean_rows(spark, root))


def year_end_projection(spark, root):
    return projection.year_end_projection(cohorts.party_totals(clean_rows(spark, root)))


# Report tables.

def _report_inputs(spark, root, out):
    """Write the clean rows once, as they come, then the three result kinds the report reads, all from that table."""
    write_table(clean_rows(spark, root), f"{out}/clean")
    clean = spark.read.parquet(f"{out}/clean")
    write_table(cohorts.party_totals(clean), f"{out}/cumulatif")
    write_table(switching.switch_flows(switching.switchers(clean)), f"{out}/transfuges_od")
    flows = spark.read.parquet(f"{out}/transfuges_od")
    write_table(switching.switch_summary(flows), f"{out}/transfuges_summary")
    return spark.read.parquet(f"{out}/cumulatif"), spark.read.parquet(f"{out}/transfuges_summary"), flows


def stored_switch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Switchers arriving and leaving per snapshot and party, computed once and read back."""
    flows = switching.switch_flows(switching.switchers(clean_rows(spark, root)))
    return written(spark, switching.switch_summary(flows), "switch_summary")


def scoreboard(spark, root):
    totals = stored_party_totals(spark, root)
    return reports.scoreboard(history.party_history(totals), stored_switch_summary(spark, root))


def scoreboard_display(spark, root):
    return reports.scoreboard_display(scoreboard(spark, root))


def digest_amounts(spark, root):
    return reports.digest_amounts(asof_deltas(spark, root))


def digest_donors(spark, root):
    return reports.digest_donors(asof_deltas(spark, root))


def digest_switchers(spark, root):
    totals = stored_party_totals(spark, root)
    net = switching.net_migration(stored_switch_summary(spark, root))
    return reports.digest_switchers(net, totals, all_report_dates(totals))


def daily_report(spark, root):
    """Report every date of the history: write the tables and return the texts."""
    out = new_run_folder(spark, "daily_report")
    totals, summary, flows = _report_inputs(spark, root, out)
    return _daily_report(spark, totals, summary, flows, out, all_report_dates(totals))


def retention_candidates(spark, root):
    return reports.retention_candidates(table(spark, root, "timeline_posts"))


# Refresh jobs.

def full_rebuild(spark, root):
    out = new_run_folder(spark, "full_rebuild")
    return refresh.full_rebuild(spark, _register(spark, root), _ridings(spark, root), out)


def nightly_refresh(spark, root):
    out = new_run_folder(spark, "nightly_refresh")
    return refresh.nightly_refresh(spark, _register(spark, root), _ridings(spark, root), _listing(spark, root), out)


def refresh_restart(spark, root):
    out = new_run_folder(spark, "refresh_restart")
    return refresh.refresh_restart(spark, _register(spark, root), _ridings(spark, root), _listing(spark, root), out)
