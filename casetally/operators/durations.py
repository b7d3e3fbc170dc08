"""Request duration metrics: deadline compliance, lead times, survival and follow-up lag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    product,
    struct,
    transform,
    trunc,
    try_divide,
    when,
)

from casetally.functions.dates import latest_on_or_before
from casetally.operators.archive import Archive
from casetally.operators.joins import with_event_dates
from casetally.operators.rows import row_weight
from casetally.rules import DEFAULT_RULES, ITEM_KEY, REQUEST_KEY, Rules


def deadline_compliance(closures: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count on-time, late and no-deadline closures per portfolio and month."""
    weight = row_weight(closures)
    delay = datediff("closed_date", "due_date")
    conditions = {
        "on_time": delay <= 0,
        "late": delay > 0,
        "no_deadline": isnull("due_date"),
    }
    counts = [
        F.sum(when(cond, weight).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    ]
    return (
        rules.merge_portfolios(closures.dropna(subset=["case_id", "portfolio"]))
        .groupBy("portfolio", trunc("closed_date", "month").alias("month_start"))
        .agg(
            *counts, F.sum(when(conditions["late"], delay * weight)).alias("days_late")
        )
        .withColumn("mean_days_late", try_divide("days_late", "late"))
        .drop("days_late")
    )


def lead_times(closures: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute exact percentiles of days from entry to closure per portfolio and request type.

    Percentiles come from a histogram of days, whose size is independent of the number of closures.
    """
    keys = ("portfolio", "request_type")
    group_window = Window.partitionBy(*keys)
    histogram = (
        rules.merge_portfolios(closures.dropna(subset=[*REQUEST_KEY, *keys]))
        .groupBy(*keys, datediff("closed_date", "entry_ts").alias("days"))
        .agg(F.sum(row_weight(closures)).alias("closures"))
        .withColumn("within", F.sum("closures").over(group_window.orderBy("days")))
        .withColumn("total", F.sum("closures").over(group_window))
    )
    return histogram.groupBy(*keys).agg(
        F.sum("closures").alias("closures"),
        expr("sum(days * closures) / sum(closures)").alias("mean_days"),
        expr("min(days) FILTER (WHERE within * 2 >= total)").alias("p50_days"),
        expr("min(days) FILTER (WHERE within * 10 >= total * 9)").alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def first_spells(
    archive: Archive, attributes: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each item's first continuous interval (spell) in the request phase.

    ``start_date`` is the first export that lists the item as a request, and ``exit_date`` is the
    first later export that does not, or null. ``attributes`` come from the start date's row; if
    there are several, the one with the greatest attribute values is used.
    """
    first_row = F.max(struct(-col("export_no"), "snapshot_date", *attributes))
    spells = (
        archive.on_calendar(rules.case_requests(archive.rows))
        .groupBy(*ITEM_KEY)
        .agg(first_row.alias("first"), collect_set("export_no").alias("exports"))
    )
    first_gap = array_min(
        array_except(transform("exports", lambda n: n + 1), "exports")
    )
    dated_spells = archive.on_calendar(
        spells.withColumn("export_no", first_gap - 1), by="export_no"
    )
    return dated_spells.selectExpr(
        *ITEM_KEY,
        "first.snapshot_date AS start_date",
        "next_date AS exit_date",
        *(f"first.{name}" for name in attributes),
    )


def survival_curve(archive: Archive, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Estimate the share of requests still open after ``days_open`` per type, using Kaplan-Meier.

    Requests in the first export are excluded because their start date is unknown. Requests still
    open in the last export are right-censored at that date.
    """
    first_day = min(archive.days, default=None)
    last_day = max(archive.days, default=None)
    days_open = datediff(coalesce("exit_date", lit(last_day)), "start_date")
    type_window = Window.partitionBy("request_type")
    conditional_survival = 1 - col("exits") / col("at_risk")
    return (
        first_spells(archive, ["request_type"], rules)
        .filter(isnotnull("request_type") & (col("start_date") > lit(first_day)))
        .groupBy("request_type", days_open.alias("days_open"))
        .agg(count("*").alias("items"), count("exit_date").alias("exits"))
        .withColumn(
            "at_risk", F.sum("items").over(type_window.orderBy(desc("days_open")))
        )
        .filter("exits > 0")
        .select("request_type", "days_open", "at_risk", "exits")
        .withColumn(
            "survival",
            product(conditional_survival).over(type_window.orderBy("days_open")),
        )
    )


def follow_up_lag(follow_ups: DataFrame, closures: DataFrame) -> DataFrame:
    """Compute the days since each request's latest closure as of each ``file_day``."""
    follow_up_counts = (
        follow_ups.dropna(subset="case_id")
        .groupBy(*REQUEST_KEY, "file_day")
        .agg(count("*").alias("listed_rows"))
    )
    return (
        with_event_dates(follow_up_counts, closures, REQUEST_KEY, "closed_date")
        .withColumn("closed_date", latest_on_or_before("dates", "file_day"))
        .withColumn("lag_days", datediff("file_day", "closed_date"))
        .drop("dates")
    )
