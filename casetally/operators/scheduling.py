"""Schedule open requests and check whether a plan is feasible."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    size,
)

from casetally.functions.dates import add_working_days
from casetally.functions.ratios import integer_divide
from casetally.operators.archive import Archive
from casetally.operators.closures import tally_archive_closures
from casetally.operators.joins import null_safe_join
from casetally.operators.rows import COPY_COUNT_COLUMN, add_row_number_per_key
from casetally.operators.work_plan import get_planned_requests
from casetally.rules import DEFAULT_RULES, ITEM_KEY, Rules


def get_open_requests(backlog: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each assignee's distinct open requests with their earliest deadline and team."""
    grouped = (
        rules.case_requests(backlog)
        .dropna(subset="assignee")
        .groupBy("assignee", *ITEM_KEY)
    )
    return grouped.agg(F.min("due_date").alias("due_date"), F.max("team").alias("team"))


def compute_daily_capacities(
    plan: DataFrame, day: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each assignee's mean requests per planned day through ``day``, rounded up."""
    return (
        plan.filter(rules.is_request() & (col("plan_date") <= day))
        .groupBy("assignee", "plan_date")
        .count()
        .groupBy("assignee")
        .agg(ceil(F.sum("count") / count("*")).alias("daily_capacity"))
    )


def with_capacity(df: DataFrame, capacities: DataFrame) -> DataFrame:
    """Add ``daily_capacity``, defaulting to 1 for assignees with no plan history."""
    return null_safe_join(df, capacities, ["assignee"]).fillna({"daily_capacity": 1})


def schedule_requests(
    requests: DataFrame, capacities: DataFrame, day: date
) -> DataFrame:
    """Schedule each assignee's requests on working days after ``day``, earliest deadline first.

    Adds ``daily_capacity``, ``proposed_date`` and ``misses_deadline``.
    """
    order_by = [asc_nulls_last(name) for name in ("due_date", *ITEM_KEY)]
    ranked = with_capacity(
        add_row_number_per_key(requests, ["assignee"], order_by, "place"), capacities
    )
    working_day = integer_divide(col("place") - 1, col("daily_capacity")) + 1
    return (
        ranked.withColumn("proposed_date", add_working_days(day, working_day))
        .withColumn("misses_deadline", expr("(proposed_date > due_date) IS TRUE"))
        .drop("place")
    )


def build_clearance_plan(
    backlog: DataFrame, plan: DataFrame, day: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Schedule every open request with its current assignee, at that assignee's daily capacity."""
    requests = get_open_requests(backlog, rules).drop("team")
    return schedule_requests(requests, compute_daily_capacities(plan, day, rules), day)


def plan_overload(
    plan: DataFrame, archive: Archive, day: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each assignee's daily planned requests after ``day`` with their past throughput.

    ``active_days`` counts the archived days on which the assignee had planned requests or closures.
    ``days_achieved`` counts those with at least as many closures as are now planned. A plan is
    ``overloaded`` if that is under half of the active days, or if the assignee has no history.
    """
    keys = ["assignee", "plan_date"]
    assigned = plan.dropna(subset=["assignee", "case_id"])
    future_requests = get_planned_requests(
        assigned.filter(col("plan_date") > day), rules
    )
    past_requests = get_planned_requests(
        assigned.filter(archive.has_outcome("plan_date")), rules
    )
    closures = tally_archive_closures(archive, rules).dropna(
        subset=["assignee", "case_id"]
    )
    closure_history = (
        closures.select("assignee", "closed_date", COPY_COUNT_COLUMN)
        .union(past_requests.select(*keys, lit(0)))
        .groupBy("assignee", "closed_date")
        .agg(F.sum(COPY_COUNT_COLUMN).alias("closed"))
        .groupBy("assignee")
        .agg(collect_list("closed").alias("per_day"))
    )
    daily_closures = coalesce("per_day", array())
    achieved = F.filter(daily_closures, lambda closed: closed >= col("planned"))
    return (
        future_requests.groupBy(*keys)
        .agg(count("*").alias("planned"))
        .join(closure_history, "assignee", "left")
        .withColumns(
            {"active_days": size(daily_closures), "days_achieved": size(achieved)}
        )
        .withColumn("overloaded", expr("days_achieved * 2 < greatest(active_days, 1)"))
        .drop("per_day")
    )
