"""Queries that compare the plan with the full export archive to score past days accurately."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casetally.functions.labels import MONTH_NAMES
from casetally.operators import adherence, closures, plan_gaps, scorecards, work_plan
from casetally.operators.archive import Archive
from casetally.plans.defaults import for_plan_day, read_archive
from casetally.sources.tables import read_table


def plan_adherence_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute plan adherence per portfolio for every archived day."""
    return adherence.plan_adherence(
        _load_archive_status(spark, folder), ("portfolio", "plan_date")
    )


def plan_adherence_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate historical plan adherence by year and month, labelling every month by name."""
    daily_df = adherence.plan_adherence(_load_archive_status(spark, folder))
    return adherence.monthly(daily_df, by_year=True, month_names=MONTH_NAMES).drop(
        "phase"
    )


def production_adherence_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ratio of closed to planned volume for every archived day."""
    plan_df, archive = _read_plan_and_archive(spark, folder)
    follow_ups_df = read_table(spark, folder, "follow_up_history")
    ledger_df = closures.build_closure_ledger(
        closures.tally_archive_closures(archive), follow_ups_df
    )
    covered_plan_df = work_plan.recode_plan(
        plan_df.filter(archive.has_outcome("plan_date"))
    )
    return adherence.production_history(covered_plan_df, ledger_df)


def production_adherence_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the closed-to-planned ratio by calendar month, with yearly and grand totals."""
    return adherence.roll_up_by_period(production_adherence_history(spark, folder))


def assignee_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank assignees within each team by plan adherence."""
    return scorecards.assignee_scorecard(_load_archive_status(spark, folder))


def adherence_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute plan adherence by portfolio, team and demand type, with all subtotals."""
    return scorecards.adherence_drilldown(_load_archive_status(spark, folder))


def rolling_adherence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trailing-week and month-to-date plan adherence per portfolio."""
    return scorecards.rolling_adherence(_load_archive_status(spark, folder))


def plan_slippage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each planned request's actual closure date and delay in days."""
    return plan_gaps.plan_slippage(*_read_plan_and_archive(spark, folder))


def unplanned_closures(spark: SparkSession, folder: str) -> DataFrame:
    """Find closed requests that were not planned for their closure date."""
    return plan_gaps.unplanned_closures(*_read_plan_and_archive(spark, folder))


def plan_backlog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each daily plan's coverage of the open backlog and the due backlog."""
    return plan_gaps.plan_backlog_coverage(*_read_plan_and_archive(spark, folder))


@for_plan_day
def replanning_streaks(spark: SparkSession, folder: str, day: date) -> DataFrame:
    """Find requests carried over across consecutive daily plans."""
    return plan_gaps.replanning_streaks(read_table(spark, folder, "work_plan"), day)


def _read_plan_and_archive(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, Archive]:
    return read_table(spark, folder, "work_plan"), read_archive(spark, folder)


def _load_archive_status(spark: SparkSession, folder: str) -> DataFrame:
    return work_plan.archive_status(*_read_plan_and_archive(spark, folder))
