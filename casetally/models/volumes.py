"""Anomaly detection and forecasting for daily closure volumes."""

from collections.abc import Collection, Mapping
from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_from_entries,
    struct,
    when,
)

from casetally.functions.constants import array_literal
from casetally.operators.rows import row_weight
from casetally.rules import DEFAULT_RULES, Rules
from casetally.sources.scratch import materialize


def daily_volumes(
    closures: DataFrame, days: Collection[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count closures with a case ID per portfolio for each of ``days``, filling gaps with 0."""
    counts_by_date = map_from_entries(collect_list(struct("closed_date", "closed")))
    return (
        rules.merge_portfolios(closures.dropna(subset=["case_id", "portfolio"]))
        .groupBy("portfolio", "closed_date")
        .agg(F.sum(row_weight(closures)).alias("closed"))
        .groupBy("portfolio")
        .agg(counts_by_date.alias("per_day"))
        .withColumn("closed_date", explode(array_literal(days, "date")))
        .selectExpr(
            "portfolio", "closed_date", "coalesce(per_day[closed_date], 0) AS closed"
        )
    )


def flag_anomalies(volumes: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Flag days more than ``threshold`` MADs from the portfolio's median for that weekday.

    The median absolute deviation (MAD) is stored in ``spread`` and floored at 1 for the comparison.
    """
    weekday_window = Window.partitionBy("portfolio", F.weekday("closed_date"))
    deviation = F.abs(col("closed") - col("usual_closed"))
    return (
        volumes.withColumn("usual_closed", F.median("closed").over(weekday_window))
        .withColumn("spread", F.median(deviation).over(weekday_window))
        .withColumn("is_anomaly", deviation > threshold * greatest("spread", lit(1.0)))
    )


def forecast(volumes: DataFrame, start: date, horizon_days: int = 14) -> DataFrame:
    """Return the rows in the horizon from ``start``, with a ``forecast`` based on earlier days.

    A portfolio's forecast is its share of all closures times the median total for the weekday.
    Pooling weekly seasonality stabilizes the estimates for small portfolios, and the median is
    robust to the false spike caused by a truncated export.
    """
    volumes = materialize(volumes, "daily-volumes")
    is_past = col("closed_date") < start
    daily_totals = dict(
        volumes.filter(is_past).groupBy("closed_date").sum("closed").collect()
    )
    shares = [_median_daily_share(daily_totals, weekday) for weekday in range(7)]

    past_closures = F.sum(when(is_past, col("closed"))).over(
        Window.partitionBy("portfolio")
    )
    in_horizon = col("closed_date").between(
        start, start + timedelta(days=horizon_days - 1)
    )
    return (
        volumes.withColumn("past_closures", past_closures)
        .filter(in_horizon & (col("past_closures") > 0))
        .withColumn(
            "forecast", col("past_closures") * lit(shares)[F.weekday("closed_date")]
        )
        .drop("past_closures")
    )


def _median_daily_share(daily_totals: Mapping[date, int], weekday: int) -> float:
    """Return a weekday's median daily share of all closures, using all days if it has no data."""
    if not any(daily_totals.values()):
        return 0.0
    weekday_totals = [
        total for day, total in daily_totals.items() if day.weekday() == weekday
    ]
    return median(weekday_totals or daily_totals.values()) / sum(daily_totals.values())
