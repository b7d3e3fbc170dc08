"""Daily adherence metrics and their rollups.

*Plan adherence* measures whether the specific requests planned were closed on their plan date.
*Production adherence* compares closed volume with planned volume, regardless of which items closed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    date_format,
    desc,
    explode,
    expr,
    lit,
    nvl2,
    transform,
    when,
    year,
)

from casetally.functions.labels import JANUARY_ONLY, month_label
from casetally.functions.ratios import format_percentage, percentage
from casetally.operators.rows import row_weight, add_global_row_number
from casetally.rules import DEFAULT_RULES, Rules

REPORT_KEYS = ("portfolio", "phase")
DAILY_REPORT_KEYS = (*REPORT_KEYS, "plan_date")


def adherence_counts() -> list[Column]:
    """Return ``allocated`` and ``closed`` counts for matched plan rows, ignoring null case IDs."""
    return [
        count("case_id").alias("allocated"),
        count("closed_case_id").alias("closed"),
    ]


def with_adherence_pct(counts: DataFrame) -> DataFrame:
    """Add ``adherence_pct``, computed from ``allocated`` and ``closed``."""
    return counts.withColumn("adherence_pct", percentage("closed", "allocated"))


def with_adherence_text(report: DataFrame) -> DataFrame:
    """Add ``adherence``, the percentage formatted for printed reports."""
    return report.withColumn("adherence", format_percentage("adherence_pct"))


def plan_adherence(
    status: DataFrame, keys: Sequence[str] = DAILY_REPORT_KEYS
) -> DataFrame:
    """Compute each group's share of requests closed on their plan date, excluding null keys."""
    return with_adherence_pct(
        status.dropna(subset=keys).groupBy(*keys).agg(*adherence_counts())
    )


def planned_volume(plan: DataFrame) -> DataFrame:
    """Count plan rows with a case ID per portfolio, phase and day, including duplicates."""
    grouped = plan.dropna(subset=DAILY_REPORT_KEYS).groupBy(*DAILY_REPORT_KEYS)
    return grouped.agg(count("case_id").alias("allocated"))


def closed_volume(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count ledger rows with a case ID per reported portfolio, stage and day, planned or not."""
    keys = ("portfolio", "stage", "closed_date")
    closed_count = F.sum(nvl2("case_id", row_weight(ledger), lit(0))).alias("closed")
    return (
        rules.merge_portfolios(ledger)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(closed_count)
    )


def with_volume_line_numbers(volume: DataFrame) -> DataFrame:
    """Add ``line_no`` to closed volumes, ordered by portfolio, stage (descending) and date."""
    return add_global_row_number(
        volume, ["portfolio", desc("stage"), "closed_date"], "line_no"
    )


def production_adherence(
    plan: DataFrame,
    ledger: DataFrame,
    rules: Rules = DEFAULT_RULES,
    *,
    match_counts: bool = True
) -> DataFrame:
    """Compare closed and planned volume for every planned portfolio, phase and day.

    With ``match_counts``, closures are credited only when the two volumes are equal. Otherwise, the
    actual percentage is reported and may exceed 100. ``closed`` is null where nothing is credited.
    """
    closed_counts = closed_volume(ledger, rules).toDF(*DAILY_REPORT_KEYS, "closed")
    volumes = planned_volume(plan).join(closed_counts, list(DAILY_REPORT_KEYS), "left")
    if match_counts:
        matches_plan = col("closed") == col("allocated")
        volumes = volumes.withColumn("closed", when(matches_plan, col("closed")))
    return with_adherence_pct(volumes)


def production_history(
    plan: DataFrame, ledger: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the actual ratio for days the ledger covers, treating missing closure counts as 0."""
    report = production_adherence(plan, ledger, rules, match_counts=False)
    return with_adherence_pct(report.fillna({"closed": 0}))


def roll_up(daily: DataFrame, *periods: Column | str) -> DataFrame:
    """Aggregate a daily report by portfolio, phase and ``periods``, as a ratio of sums.

    If no periods are given, return all-time totals.
    """
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("allocated", "closed")
    ]
    return with_adherence_pct(daily.groupBy(*REPORT_KEYS, *periods).agg(*sums))


def yearly(daily: DataFrame) -> DataFrame:
    """Aggregate a daily report by ``plan_year``."""
    return roll_up(daily, year("plan_date").alias("plan_year"))


def monthly(
    daily: DataFrame,
    *,
    by_year: bool = False,
    month_names: Sequence[str] = JANUARY_ONLY
) -> DataFrame:
    """Aggregate a daily report by month, with the month label in ``period``.

    The same month is combined across years unless ``by_year`` adds ``plan_year`` and
    ``plan_month`` to the grouping key.
    """
    month = F.month("plan_date")
    keys = (
        [year("plan_date").alias("plan_year"), month.alias("plan_month")]
        if by_year
        else []
    )
    return roll_up(daily, *keys, month_label(month, month_names).alias("period"))


def roll_up_by_period(daily: DataFrame) -> DataFrame:
    """Aggregate a daily report by ``period``: each month (2020-12), each year (2020) and TOTAL."""
    periods = array(
        date_format("plan_date", "yyyy-MM"),
        date_format("plan_date", "yyyy"),
        lit("TOTAL"),
    )
    return roll_up(daily.withColumn("period", explode(periods)), "period")


def sort_report_by_keys(
    report: DataFrame, month_names: Sequence[str] = JANUARY_ONLY
) -> DataFrame:
    """Sort a daily, monthly, yearly or total report by its keys, with months in calendar order."""
    sort_keys = [
        key for key in (*DAILY_REPORT_KEYS, "plan_year") if key in report.columns
    ]
    if "period" in report.columns:
        month_labels = transform(
            expr("sequence(1, 12)"), lambda m: month_label(m, month_names)
        )
        sort_keys.append(array_position(month_labels, col("period")))
    return report.orderBy(*sort_keys)
