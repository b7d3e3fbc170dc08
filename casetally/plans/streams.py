"""Replay a folder's tables through each streaming job and return the persisted output."""

from pyspark.sql import DataFrame, SparkSession

from casetally.plans.defaults import resolve_output_folder
from casetally.sources.tables import read_table
from casetally.streaming import exports, follow_ups, once
from casetally.streaming.replay import replay
from casetally.streaming.work_plan import PlanUpsertStream
from casetally.streaming.workbooks import WorkbookLandingStream


def stream_closure_ledger(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append closures to the ledger as each backlog snapshot arrives."""
    return replay(
        exports.ClosureLedgerStream(spark, resolve_output_folder(spark, output)), folder
    )


def stream_plan_adherence(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish each team's daily plan adherence when the next snapshot arrives."""
    plan_df = read_table(spark, folder, "work_plan")
    return replay(
        exports.TeamAdherenceStream(
            spark, resolve_output_folder(spark, output), plan_df
        ),
        folder,
    )


def stream_overdue_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Emit one alert per open request and missed due date."""
    return replay(
        once.OverdueAlertStream(spark, resolve_output_folder(spark, output)), folder
    )


def stream_follow_up_dedup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate completed follow-ups across the incoming lists."""
    return replay(
        once.FollowUpDedupStream(spark, resolve_output_folder(spark, output)), folder
    )


def stream_follow_up_hourly(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count follow-ups per team and completion hour, dropping those filed over a week late."""
    return replay(
        follow_ups.HourlyCountStream(spark, resolve_output_folder(spark, output)),
        folder,
    )


def stream_production_progress(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track the running count of filed follow-ups against the planned volume."""
    plan_df = read_table(spark, folder, "work_plan")
    output = resolve_output_folder(spark, output)
    return replay(follow_ups.ProductionProgressStream(spark, output, plan_df), folder)


def stream_plan_follow_up_match(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Classify each planned follow-up as filed on time, up to three days late or unmatched."""
    return replay(
        follow_ups.FollowUpMatchStream(spark, resolve_output_folder(spark, output)),
        folder,
    )


def stream_plan_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming rows into the deduplicated work plan."""
    return replay(PlanUpsertStream(spark, resolve_output_folder(spark, output)), folder)


def stream_workbook_landing(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track the current delivery per file name, replacing it only with a later valid one."""
    return replay(
        WorkbookLandingStream(spark, resolve_output_folder(spark, output)), folder
    )
