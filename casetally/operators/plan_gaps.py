"""Plan-versus-actual analysis: late, missed, unplanned and repeatedly replanned requests."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnull,
    lag,
    lit,
    when,
)

from casetally.functions.dates import (
    is_in_dates,
    earliest_on_or_after,
    latest_on_or_before,
)
from casetally.operators.archive import Archive
from casetally.operators.closures import (
    archive_closed_items,
    closed_items,
    tally_closures,
)
from casetally.operators.joins import null_safe_join, with_event_dates, with_match_flag
from casetally.operators.rows import COPY_COUNT_COLUMN, union_by_name
from casetally.operators.work_plan import get_planned_requests
from casetally.rules import DEFAULT_RULES, ITEM_KEY, REQUEST_KEY, Rules


def plan_slippage(
    plan: DataFrame, archive: Archive, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each planned request's first closure on or after its plan date, with the delay."""
    covered_plan = plan.filter(archive.has_outcome("plan_date")).dropna(
        subset="case_id"
    )
    closures = archive_closed_items(archive, rules)
    return (
        with_event_dates(
            get_planned_requests(covered_plan, rules),
            closures,
            REQUEST_KEY,
            "closed_date",
        )
        .withColumn("closed_date", earliest_on_or_after("dates", "plan_date"))
        .select("row_seq", *REQUEST_KEY, "portfolio", "plan_date", "closed_date")
        .withColumn("days_late", datediff("closed_date", "plan_date"))
    )


def unplanned_closures(
    plan: DataFrame, archive: Archive, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return items closed on a day they were not planned for, with the nearest plan dates."""
    closures = archive_closed_items(archive, rules).dropna(subset="case_id")
    is_planned = array_contains("dates", col("closed_date")).eqNullSafe(True)
    return (
        with_event_dates(closures, rules.case_requests(plan), REQUEST_KEY, "plan_date")
        .filter(~is_planned)
        .select(
            *ITEM_KEY,
            "closed_date",
            latest_on_or_before("dates", "closed_date").alias("previous_plan_date"),
            earliest_on_or_after("dates", "closed_date").alias("next_plan_date"),
        )
    )


def missed_plan_reasons(
    plan: DataFrame,
    before: DataFrame,
    after: DataFrame,
    day: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Assign a reason to each request that was planned for ``day`` but not closed.

    ``not_in_backlog``, ``entry_mismatch`` and ``other_phase`` indicate a problem with the plan row;
    ``reassigned`` and ``still_open`` describe what happened to the request.
    """
    planned = get_planned_requests(_cases_planned_on(plan, day), rules)
    closed_keys = (
        closed_items(before, after, day, rules).select(*REQUEST_KEY).distinct()
    )
    backlog_keys = before.groupBy(*REQUEST_KEY).agg(
        bool_or(rules.is_request()).alias("requested")
    )

    missed = null_safe_join(
        null_safe_join(planned, closed_keys, REQUEST_KEY, "left_anti"),
        backlog_keys,
        REQUEST_KEY,
    )
    missed = with_match_flag(missed, before, ["case_id"], "case_listed")
    missed = with_match_flag(missed, after, [*REQUEST_KEY, "assignee"], "still_held")
    reason = (
        when(~col("case_listed"), "not_in_backlog")
        .when(isnull("requested"), "entry_mismatch")
        .when(~col("requested"), "other_phase")
        .when(~col("still_held"), "reassigned")
        .otherwise("still_open")
    )
    return missed.select(
        "row_seq", *REQUEST_KEY, "portfolio", "assignee", reason.alias("reason")
    )


def adherence_gap_bridge(
    plan: DataFrame,
    before: DataFrame,
    after: DataFrame,
    day: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the per-portfolio counts that reconcile the two adherence metrics on ``day``.

    Production adherence is ``closures / plan_rows``; plan adherence is ``kept_closed / kept_rows``.
    Duplicates explain the gap in the denominators, and ``unplanned`` closures in the numerators.
    """
    day_plan = _cases_planned_on(plan, day)
    deduplicated = get_planned_requests(day_plan, rules)
    closures = tally_closures(before, after, day, rules).dropna(subset="case_id")
    contributions = union_by_name(
        day_plan.filter(rules.is_request()).selectExpr("portfolio", "1 AS plan_rows"),
        with_match_flag(
            deduplicated, closed_items(before, after, day, rules), REQUEST_KEY, "closed"
        ).selectExpr("portfolio", "1 AS kept_rows", "int(closed) AS kept_closed"),
        with_match_flag(closures, deduplicated, REQUEST_KEY, "planned").selectExpr(
            "portfolio",
            f"{COPY_COUNT_COLUMN} AS closures",
            f"if(planned, 0, {COPY_COUNT_COLUMN}) AS unplanned",
        ),
    )
    totals = [F.sum(name).alias(name) for name in contributions.columns[1:]]
    by_portfolio = rules.merge_portfolios(contributions).dropna(subset="portfolio")
    return by_portfolio.groupBy("portfolio").agg(*totals).fillna(0)


def replanning_streaks(
    plan: DataFrame, day: date, max_gap_days: int = 3, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find streaks of two or more plan dates for the same request, up to and including ``day``.

    Dates at most ``max_gap_days`` apart belong to the same streak; the default spans a weekend.
    Dates are deduplicated first, so each window partition has at most one row per calendar day.
    """
    requests = rules.case_requests(plan).filter(col("plan_date") <= day)
    requests = requests.select(*REQUEST_KEY, "plan_date", "assignee").distinct()
    date_window = Window.partitionBy(*REQUEST_KEY).orderBy("plan_date")
    streak_window = Window.partitionBy(*REQUEST_KEY, "streak_no")
    metrics = {
        "first_date": F.min("plan_date").over(streak_window),
        "last_date": F.max("plan_date").over(streak_window),
        "times_planned": count("*").over(streak_window),
    }
    streak_days = (
        requests.select(*REQUEST_KEY, "plan_date")
        .distinct()
        .withColumn("gap", datediff("plan_date", lag("plan_date").over(date_window)))
        .withColumn("streak_no", count_if(col("gap") > max_gap_days).over(date_window))
        .withColumns(metrics)
        .filter("times_planned > 1")
    )
    return (
        null_safe_join(requests, streak_days, [*REQUEST_KEY, "plan_date"], "inner")
        .groupBy(*REQUEST_KEY, *metrics)
        .agg(count_distinct("assignee").alias("assignees"))
    )


def plan_backlog_coverage(
    plan: DataFrame, archive: Archive, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count open and due requests and their coverage by that day's plan, per export and portfolio."""
    requests = rules.merge_portfolios(rules.case_requests(archive.rows)).dropna(
        subset="portfolio"
    )
    is_due = col("due_date") <= col("snapshot_date")
    backlog_masks = archive.pack(
        requests, ["portfolio", *ITEM_KEY], listed=lit(True), due=is_due
    )

    planned_requests = rules.case_requests(plan).filter(
        is_in_dates("plan_date", archive.days)
    )
    planned_requests = planned_requests.withColumnRenamed("plan_date", "snapshot_date")
    plan_masks = archive.pack(planned_requests, REQUEST_KEY, planned=lit(True))

    masks = null_safe_join(backlog_masks, plan_masks, [*REQUEST_KEY, "block"]).fillna(
        {"planned": 0}
    )
    counts = (
        archive.unpack(masks, "listed", "due", "planned")
        .filter("listed")
        .groupBy("export_no", "portfolio")
        .agg(
            count("*").alias("open_items"),
            count_if("planned").alias("planned_items"),
            count_if("due").alias("due_items"),
            count_if(expr("due AND NOT planned")).alias("due_unplanned"),
        )
    )
    return archive.on_calendar(counts, by="export_no").select(
        "snapshot_date", *counts.columns[1:]
    )


def _cases_planned_on(plan: DataFrame, day: date) -> DataFrame:
    return plan.filter(col("plan_date") == day).dropna(subset="case_id")
