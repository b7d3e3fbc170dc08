"""Data quality checks on the input tables, to review before relying on a run's results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casetally.jobs.quarantine import validate_plan
from casetally.operators import audits, closures, work_plan
from casetally.plans.defaults import for_plan_day, resolve_output_folder, read_archive
from casetally.sources.tables import read_table, read_tables

_EXPORT_TABLES = ("backlog_prev", "backlog_curr")
_JOIN_INPUT_TABLES = (*_EXPORT_TABLES, "follow_ups", "work_plan")


def input_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile null counts, cardinality and skew of the daily job's join and grouping keys."""
    return audits.profile_inputs(
        {name: read_table(spark, folder, name) for name in _JOIN_INPUT_TABLES}
    )


def label_variant_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find spelling variants of portfolio and phase labels, each with its most common form."""
    return audits.find_label_variants(read_tables(spark, folder, *_JOIN_INPUT_TABLES))


def plan_validation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid plan rows and return them with their validation errors."""
    invalid_df = validate_plan(
        read_table(spark, folder, "work_plan"), resolve_output_folder(spark, output)
    )
    return invalid_df.select(
        "row_seq", "case_id", "portfolio", "phase", "plan_date", "faults"
    )


@for_plan_day
def plan_duplicate_audit(spark: SparkSession, folder: str, day: date) -> DataFrame:
    """List plan rows dropped by deduplication, with the retained row and tie-breaking column."""
    plan_df = work_plan.normalize_plan(read_table(spark, folder, "work_plan"), day)
    return audits.find_dropped_duplicates(plan_df)


def join_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate or incomplete join keys in both exports and how they inflate closures."""
    return audits.audit_join_keys(*read_tables(spark, folder, *_EXPORT_TABLES))


def rekeyed_false_closures(spark: SparkSession, folder: str) -> DataFrame:
    """Find false closures caused by a request's key being corrected between exports."""
    return audits.find_rekeyed_closures(*read_tables(spark, folder, *_EXPORT_TABLES))


def export_completeness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Flag missing or truncated exports, which would be misread as mass closures."""
    return audits.check_export_completeness(read_archive(spark, folder))


def closure_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic audit sample of up to five closed cases per portfolio and day."""
    return audits.sample_closures(
        closures.archive_closed_portfolios(read_archive(spark, folder))
    )


def follow_up_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Classify finished requests as followed up, waiting, or removed without a follow-up."""
    follow_ups_df = read_table(spark, folder, "follow_up_history")
    return audits.reconcile_follow_ups(read_archive(spark, folder), follow_ups_df)
