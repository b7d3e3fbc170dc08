"""Predictive models, forecasts and scheduling proposals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from casetally.models import predictions, projection, volumes
from casetally.operators import closures, rebalancing, scheduling, work_plan
from casetally.plans.defaults import for_plan_day, resolve_output_folder, read_archive
from casetally.sources.tables import read_table, read_tables


def adherence_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each assignee's effect on plan adherence, controlling for the type of work."""
    plan_df = read_table(spark, folder, "work_plan")
    archive = read_archive(spark, folder)
    return predictions.estimate_adjusted_rates(
        work_plan.archive_status(plan_df, archive)
    )


@for_plan_day
def plan_hit_prediction(
    spark: SparkSession,
    folder: str,
    day: date,
    score_from: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Predict the probability that each planned request closes on its plan date.

    The model is trained on earlier plans. By default, scoring starts 18 days before the plan day.
    """
    plan_df = read_table(spark, folder, "work_plan")
    archive = read_archive(spark, folder)
    score_from = score_from or day - timedelta(18)
    return predictions.predict_plan_hits(
        plan_df, archive, score_from, resolve_output_folder(spark, output)
    )


@for_plan_day
def days_to_close_prediction(
    spark: SparkSession,
    folder: str,
    day: date,
    learn_through: date | None = None,
    score_from: date | None = None,
    score_through: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Predict how long each new request will stay open, training on earlier requests.

    By default, scoring covers the last eleven days whose two-week outcome is known on the
    plan day, and training uses the days whose outcome was known before the scoring period.
    """
    score_through = score_through or day - timedelta(15)
    score_from = score_from or score_through - timedelta(10)
    learn_through = learn_through or score_from - timedelta(15)
    archive = read_archive(spark, folder)
    output = resolve_output_folder(spark, output)
    return predictions.predict_days_to_close(
        archive, learn_through, score_from, score_through, output
    )


@for_plan_day
def closure_volume_forecast(
    spark: SparkSession, folder: str, day: date, start: date | None = None
) -> DataFrame:
    """Return a two-week forecast of daily closures per portfolio, alongside the actuals.

    By default, the forecast covers the last two weeks for which the archive has actuals.
    """
    return volumes.forecast(
        _load_daily_volumes(spark, folder), start or day - timedelta(15)
    )


def closure_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days on which a portfolio's closure volume is unusually high or low for the weekday."""
    return volumes.flag_anomalies(_load_daily_volumes(spark, folder))


def backlog_phase_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project the current backlog's phase distribution and outflow over the next 30 snapshots."""
    backlog_df = read_table(spark, folder, "backlog_curr")
    return projection.project_phases(backlog_df, read_archive(spark, folder))


@for_plan_day
def backlog_clearance_plan(spark: SparkSession, folder: str, day: date) -> DataFrame:
    """Schedule open requests in due date order, using each assignee's usual daily capacity."""
    return scheduling.build_clearance_plan(
        *read_tables(spark, folder, "backlog_curr", "work_plan"), day
    )


@for_plan_day
def plan_overload(spark: SparkSession, folder: str, day: date) -> DataFrame:
    """Flag upcoming days on which an assignee's planned workload exceeds their usual throughput."""
    plan_df = read_table(spark, folder, "work_plan")
    return scheduling.plan_overload(plan_df, read_archive(spark, folder), day)


@for_plan_day
def workload_rebalancing(spark: SparkSession, folder: str, day: date) -> DataFrame:
    """Propose a small number of whole-case reassignments within each team to meet deadlines."""
    return rebalancing.rebalance(
        *read_tables(spark, folder, "backlog_curr", "work_plan"), day
    )


def _load_daily_volumes(spark: SparkSession, folder: str) -> DataFrame:
    archive = read_archive(spark, folder)
    return volumes.daily_volumes(
        closures.tally_archive_closures(archive), archive.days[:-1]
    )
