"""Approximate archive statistics computed from bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from casetally.rules import DEFAULT_RULES, Rules


def daily_case_sketches(
    history: DataFrame, precision: int = 14, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of case IDs per portfolio and export.

    A sketch has ``2 ** precision`` registers. The default uses at most 8 KiB and has a standard
    error of 0.8%.
    """
    return (
        _portfolio_cases(history, rules)
        .groupBy("portfolio", "snapshot_date")
        .agg(
            count("*").alias("backlog_rows"),
            hll_sketch_agg("case_id", precision).alias("cases"),
        )
    )


def estimate_distinct_cases(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct cases per portfolio by day, month and ``TOTAL``."""
    periods = array(
        date_format("snapshot_date", "yyyy-MM-dd"),
        date_format("snapshot_date", "yyyy-MM"),
        lit("TOTAL"),
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("portfolio", "period")
        .agg(
            F.sum("backlog_rows").alias("backlog_rows"),
            hll_sketch_estimate(hll_union_agg("cases")).alias("distinct_cases"),
        )
    )


def age_quantiles(history: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 age in days per export and phase, with rank error ``1 / accuracy``."""
    age_days = (
        expr("(CAST(snapshot_date AS TIMESTAMP_NTZ) - entry_ts)").cast("bigint")
        / 86_400
    )
    quantiles = percentile_approx(age_days, [0.5, 0.9, 0.99], accuracy)
    return (
        history.dropna(subset=["phase", "entry_ts"])
        .groupBy("snapshot_date", "phase")
        .agg(
            count("*").alias("aged_rows"),
            quantiles[0].alias("p50_days"),
            quantiles[1].alias("p90_days"),
            quantiles[2].alias("p99_days"),
        )
    )


def find_heavy_hitter_cases(
    history: DataFrame, min_share: float = 0.01, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find cases that account for at least ``min_share`` of their portfolio's rows.

    Only one frequent-items sketch per portfolio and task is shuffled. Tracking ``20 / min_share``
    cases keeps the error below ``min_share / 4``, so a threshold of ``0.75 * min_share`` returns
    every heavy hitter and no case below ``min_share / 2``.
    """
    k = lit(math.ceil(2 / min_share))
    max_items_tracked = lit(math.ceil(20 / min_share))
    top_cases = call_function("approx_top_k", col("case_id"), k, max_items_tracked)
    return (
        _portfolio_cases(history, rules)
        .groupBy("portfolio")
        .agg(top_cases.alias("heaviest"), count("*").alias("portfolio_rows"))
        .select(
            "portfolio",
            inline("heaviest").alias("case_id", "estimated_rows"),
            "portfolio_rows",
        )
        .filter(col("estimated_rows") >= col("portfolio_rows") * (0.75 * min_share))
    )


def _portfolio_cases(history: DataFrame, rules: Rules) -> DataFrame:
    return rules.merge_portfolios(history.dropna(subset=["case_id", "portfolio"]))
