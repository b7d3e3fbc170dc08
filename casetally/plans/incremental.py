"""Persisted tables built incrementally from the archive."""

from pyspark.sql import DataFrame, SparkSession

from casetally.jobs import merges
from casetally.jobs.backfill import backfill_ledger, ledger_schema
from casetally.plans.defaults import resolve_output_folder
from casetally.sources.ledger import Ledger
from casetally.sources.tables import read_table, read_tables


def ledger_backfill(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill the closure ledger for all archived days, resuming where an earlier run stopped."""
    history_df, follow_ups_df = read_tables(
        spark, folder, "backlog_history", "follow_up_history"
    )
    output = resolve_output_folder(spark, output)
    backfill_ledger(history_df, follow_ups_df, output)
    return Ledger(spark, output).read(ledger_schema(follow_ups_df))


def backlog_state_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert backlog snapshots into a table holding the latest state of each item."""
    state = merges.BacklogState(spark, resolve_output_folder(spark, output))
    snapshots_df = read_table(spark, folder, "backlog_history")
    return merges.merge_in_batches(state, snapshots_df, "snapshot_date")


def backlog_versions_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge backlog snapshots into an SCD Type 2 history of each item's assignment and phase."""
    versions = merges.BacklogVersions(spark, resolve_output_folder(spark, output))
    snapshots_df = read_table(spark, folder, "backlog_history")
    return merges.merge_in_batches(versions, snapshots_df, "snapshot_date")


def late_follow_up_restatement(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update daily follow-up counts, attributing late-arriving rows to their completion date."""
    counts = merges.FollowUpCounts(spark, resolve_output_folder(spark, output))
    return merges.merge_in_batches(
        counts, read_table(spark, folder, "follow_up_history"), "file_day"
    )
