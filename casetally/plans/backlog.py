"""Backlog queries: flow, aging and request lead times."""

from pyspark.sql import DataFrame, SparkSession

from casetally.operators import backlog, closures, durations, sketches
from casetally.plans.defaults import resolve_output_folder, read_archive
from casetally.sources.parquet import store
from casetally.sources.tables import read_table, read_tables


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the two exports, labelling items as new, gone, phase changed, reassigned or unchanged."""
    return backlog.diff_snapshots(
        *read_tables(spark, folder, "backlog_prev", "backlog_curr")
    )


def backlog_flow_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute opening, inflow, outflow and closing request counts per portfolio between exports."""
    return backlog.flow_balance(read_archive(spark, folder))


def backlog_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Count open and overdue requests per export, portfolio and age band."""
    return backlog.aging(read_table(spark, folder, "backlog_history"))


def phase_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count item phase transitions between consecutive exports."""
    return backlog.phase_transitions(read_archive(spark, folder))


def reopened_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Find requests that were counted as closed and later reopened."""
    return backlog.find_reopened_requests(read_archive(spark, folder))


def closure_deadline_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Count on-time and late closures per portfolio and month, with the mean days late."""
    closure_counts_df = closures.tally_archive_closures(read_archive(spark, folder))
    return durations.deadline_compliance(closure_counts_df)


def closure_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact percentiles of days from entry to closure per portfolio and request type."""
    return durations.lead_times(
        closures.tally_archive_closures(read_archive(spark, folder))
    )


def request_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the share of requests still open by days elapsed, per request type."""
    return durations.survival_curve(read_archive(spark, folder))


def follow_up_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the days between each follow-up and its request's latest closure as of that date."""
    closed_df = closures.archive_closed_items(read_archive(spark, folder))
    return durations.follow_up_lag(
        read_table(spark, folder, "follow_up_history"), closed_df
    )


def approx_distinct_cases(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and estimate distinct cases per portfolio by day, month and overall."""
    daily_sketches_df = sketches.daily_case_sketches(
        read_table(spark, folder, "backlog_history")
    )
    return sketches.estimate_distinct_cases(
        store(daily_sketches_df, resolve_output_folder(spark, output), "case_sketches")
    )


def approx_backlog_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of backlog age per export and phase."""
    return sketches.age_quantiles(read_table(spark, folder, "backlog_history"))


def approx_heavy_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter cases (mass actions) that make up at least 1% of a portfolio's backlog."""
    return sketches.find_heavy_hitter_cases(
        read_table(spark, folder, "backlog_history")
    )
