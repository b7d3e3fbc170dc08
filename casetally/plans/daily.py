"""Daily closures and reports, built from two backlog exports, the follow-ups and the work plan."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casetally.jobs import daily
from casetally.operators import adherence, closures, plan_gaps, work_plan
from casetally.plans.defaults import for_plan_day, resolve_output_folder
from casetally.sources.tables import read_table, read_tables


@for_plan_day
def daily_report_run(
    spark: SparkSession, folder: str, day: date, output: str | None = None
) -> DataFrame:
    """Run the full daily job, writing the ledger, the extracts and six reports."""
    return daily.run_daily(spark, folder, resolve_output_folder(spark, output), day)


@for_plan_day
def request_closures(spark: SparkSession, folder: str, day: date) -> DataFrame:
    """Return requests that left the request phase or the backlog between the two exports."""
    return closures.request_closures(*_read_exports(spark, folder), day)


@for_plan_day
def request_closures_once(spark: SparkSession, folder: str, day: date) -> DataFrame:
    """Return closed requests without the join fan-out from duplicate keys in the later export."""
    return closures.request_closures_once(*_read_exports(spark, folder), day)


@for_plan_day
def closure_ledger(
    spark: SparkSession, folder: str, day: date, output: str | None = None
) -> DataFrame:
    """Write the day's closures and completed follow-ups to the ledger and return them."""
    input_dfs = read_tables(spark, folder, "backlog_prev", "backlog_curr", "follow_ups")
    return daily.store_ledger(*input_dfs, resolve_output_folder(spark, output), day)


@for_plan_day
def normalized_plan(spark: SparkSession, folder: str, day: date) -> DataFrame:
    """Return the plan through the plan day, with portfolio and phase labels normalized."""
    return work_plan.normalize_plan(read_table(spark, folder, "work_plan"), day)


@for_plan_day
def matched_plan(spark: SparkSession, folder: str, day: date) -> DataFrame:
    """Deduplicate the plan and flag rows in any phase that closed as planned."""
    follow_ups_df = read_table(spark, folder, "follow_ups")
    ledger_df = closures.build_closure_ledger(
        _load_closed_items(spark, folder, day), follow_ups_df, day
    )
    return work_plan.match_plan_to_ledger(
        normalized_plan(spark, folder, day), ledger_df, day
    )


@for_plan_day
def plan_status(spark: SparkSession, folder: str, day: date) -> DataFrame:
    """Return all planned requests with their closure status and report line number."""
    return work_plan.add_report_line_numbers(_load_plan_status(spark, folder, day))


@for_plan_day
def portfolio_extracts(
    spark: SparkSession, folder: str, day: date, output: str | None = None
) -> DataFrame:
    """Write an extract of the plan day's requests and their status for each of two portfolios."""
    plan_df = normalized_plan(spark, folder, day)
    extracts_df = work_plan.portfolio_extracts(
        plan_df, _load_closed_items(spark, folder, day), day
    )
    return daily.write_extracts(extracts_df, resolve_output_folder(spark, output))


@for_plan_day
def plan_adherence_daily(spark: SparkSession, folder: str, day: date) -> DataFrame:
    """Compute the share of planned requests closed in the plan day's ledger, per portfolio and day."""
    return adherence.with_adherence_text(
        adherence.plan_adherence(_load_plan_status(spark, folder, day))
    )


@for_plan_day
def plan_adherence_monthly(spark: SparkSession, folder: str, day: date) -> DataFrame:
    """Aggregate plan adherence by portfolio and month of the year."""
    return adherence.with_adherence_text(
        adherence.monthly(plan_adherence_daily(spark, folder, day))
    )


@for_plan_day
def plan_adherence_yearly(spark: SparkSession, folder: str, day: date) -> DataFrame:
    """Aggregate plan adherence by portfolio and year."""
    return adherence.with_adherence_text(
        adherence.yearly(plan_adherence_daily(spark, folder, day))
    )


@for_plan_day
def planned_volume(spark: SparkSession, folder: str, day: date) -> DataFrame:
    """Count planned items per portfolio, phase and day."""
    return adherence.planned_volume(normalized_plan(spark, folder, day))


@for_plan_day
def closed_volume(spark: SparkSession, folder: str, day: date) -> DataFrame:
    """Count items closed on the plan day per portfolio and stage, including unplanned ones."""
    return adherence.with_volume_line_numbers(
        adherence.closed_volume(_load_aggregated_ledger(spark, folder, day))
    )


@for_plan_day
def production_adherence_daily(
    spark: SparkSession, folder: str, day: date
) -> DataFrame:
    """Report whether closed volume exactly matches planned volume per portfolio, phase and day."""
    plan_df = normalized_plan(spark, folder, day)
    ledger_df = _load_aggregated_ledger(spark, folder, day)
    return adherence.with_adherence_text(
        adherence.production_adherence(plan_df, ledger_df)
    )


@for_plan_day
def production_adherence_monthly(
    spark: SparkSession, folder: str, day: date
) -> DataFrame:
    """Aggregate production adherence by month of the year, crediting only exact daily matches."""
    return adherence.with_adherence_text(
        adherence.monthly(production_adherence_daily(spark, folder, day))
    )


@for_plan_day
def production_adherence_total(
    spark: SparkSession, folder: str, day: date
) -> DataFrame:
    """Aggregate production adherence over all dates, crediting only exact daily matches."""
    return adherence.with_adherence_text(
        adherence.roll_up(production_adherence_daily(spark, folder, day))
    )


@for_plan_day
def production_ratio_daily(spark: SparkSession, folder: str, day: date) -> DataFrame:
    """Compute the ratio of closed to planned volume, showing each day's deviation from plan."""
    plan_df = normalized_plan(spark, folder, day)
    ledger_df = _load_aggregated_ledger(spark, folder, day)
    return adherence.with_adherence_text(
        adherence.production_adherence(plan_df, ledger_df, match_counts=False)
    )


@for_plan_day
def missed_plan_reasons(spark: SparkSession, folder: str, day: date) -> DataFrame:
    """Return requests planned for the plan day that were not closed, each with a reason."""
    plan_df = read_table(spark, folder, "work_plan")
    return plan_gaps.missed_plan_reasons(plan_df, *_read_exports(spark, folder), day)


@for_plan_day
def adherence_gap_bridge(spark: SparkSession, folder: str, day: date) -> DataFrame:
    """Reconcile the two adherence metrics per portfolio via duplicates and unplanned closures."""
    plan_df = read_table(spark, folder, "work_plan")
    return plan_gaps.adherence_gap_bridge(plan_df, *_read_exports(spark, folder), day)


def _read_exports(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "backlog_prev", "backlog_curr")


def _load_closed_items(spark: SparkSession, folder: str, day: date) -> DataFrame:
    return closures.closed_items(*_read_exports(spark, folder), day)


def _load_aggregated_ledger(spark: SparkSession, folder: str, day: date) -> DataFrame:
    closure_counts_df = closures.tally_closures(*_read_exports(spark, folder), day)
    return closures.build_closure_ledger(
        closure_counts_df, read_table(spark, folder, "follow_ups"), day
    )


def _load_plan_status(spark: SparkSession, folder: str, day: date) -> DataFrame:
    plan_df = normalized_plan(spark, folder, day)
    return work_plan.plan_status(plan_df, _load_closed_items(spark, folder, day), day)
