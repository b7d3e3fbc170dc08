"""Management reports on plan adherence by assignee, by type of work and over time.

Each report takes the status of planned requests, as returned by ``work_plan.archive_status``.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, trunc, try_divide, unix_date

from casetally.functions.ratios import percentage
from casetally.operators.adherence import (
    adherence_counts,
    plan_adherence,
    with_adherence_pct,
)
from casetally.operators.joins import null_safe_join
from casetally.sources.scratch import materialize


def assignee_scorecard(status: DataFrame) -> DataFrame:
    """Compute each assignee's adherence and rank within their team; ties share a rank.

    Ranks come from a histogram of the team's ratios to avoid sorting a team in a single task.
    """
    scores = plan_adherence(status.dropna(subset="case_id"), ("team", "assignee"))
    scores = materialize(scores, "scores").withColumn(
        "ratio", try_divide("closed", "allocated")
    )
    running_count = F.sum("count").over(
        Window.partitionBy("team").orderBy(desc("ratio"))
    )
    rank = (running_count - col("count") + 1).cast("int").alias("team_rank")
    ranks = scores.groupBy("team", "ratio").count().select("team", "ratio", rank)
    return null_safe_join(scores, ranks, ("team", "ratio"), "inner").drop("ratio")


def adherence_drilldown(status: DataFrame) -> DataFrame:
    """Compute an adherence cube over portfolio, team and demand type.

    ``rolled_up`` is the grouping ID (bits 4, 2 and 1), which distinguishes subtotals from nulls.
    """
    dimensions = ("portfolio", "team", "demand_type")
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    cube = (
        status.dropna(subset="case_id")
        .cube(*dimensions)
        .agg(grouping_id, *adherence_counts())
    )
    return with_adherence_pct(
        cube.select("rolled_up", *dimensions, "allocated", "closed")
    )


def rolling_adherence(status: DataFrame) -> DataFrame:
    """Compute each portfolio's adherence for the trailing seven calendar days and month to date."""
    daily = plan_adherence(status.dropna(subset="case_id"), ("portfolio", "plan_date"))
    week_window = (
        Window.partitionBy("portfolio")
        .orderBy(unix_date("plan_date"))
        .rangeBetween(-6, 0)
    )
    month_window = Window.partitionBy("portfolio", trunc("plan_date", "month")).orderBy(
        "plan_date"
    )
    return daily.select(
        "portfolio",
        "plan_date",
        _adherence_over(week_window).alias("week_pct"),
        _adherence_over(month_window).alias("month_to_date_pct"),
    )


def _adherence_over(window: WindowSpec) -> Column:
    return percentage(F.sum("closed").over(window), F.sum("allocated").over(window))
