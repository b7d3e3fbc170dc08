"""Models that explain and predict whether and when a request is closed."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    nvl,
    signum,
    weekday,
    when,
)

from casetally.models import effects
from casetally.operators.archive import Archive
from casetally.operators.durations import first_spells
from casetally.operators.joins import with_event_dates
from casetally.operators.work_plan import archive_status
from casetally.rules import DEFAULT_RULES, ITEM_KEY, REQUEST_KEY, Rules
from casetally.sources.scratch import materialize

_WORK_FACTORS = ("assignee", "request_type", "demand_type")


def estimate_adjusted_rates(status: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Estimate the adjusted on-plan closure rate per assignee, request type and demand type.

    The three factors are estimated jointly, so assignees are not penalized for harder work.
    ``penalty`` shrinks rates based on few requests towards the overall rate.
    """
    is_closed = isnotnull("closed_case_id")
    model = effects.fit(
        status.dropna(subset="case_id"), is_closed, _WORK_FACTORS, penalty
    )
    return model.levels.select(
        *effects.LEVEL_KEYS,
        col("observations").alias("allocated"),
        (col("effect") + lit(model.mean)).alias("adjusted_rate"),
    )


def predict_plan_hits(
    plan: DataFrame,
    archive: Archive,
    score_from: date,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the ``probability`` that each request is closed on its planned date.

    Requests planned on or after ``score_from`` are scored. The model is trained on earlier dates
    and saved to ``<output_dir>/plan_hit_model``. It uses the plan row and that morning's export:
    anything that is not an open request in that export cannot close that day.
    """
    status = archive_status(plan.dropna(subset="case_id"), archive, rules)
    timing_features = _timing_features("plan_date")
    factors = [*_WORK_FACTORS, *timing_features]
    examples = (
        with_event_dates(
            status, rules.case_requests(archive.rows), REQUEST_KEY, "snapshot_date"
        )
        .withColumns(timing_features)
        .selectExpr(
            "row_seq",
            "plan_date",
            *factors,
            "closed_case_id IS NOT NULL AS was_closed",
            "array_contains(dates, plan_date) IS TRUE AS was_open",
        )
    )
    examples = materialize(examples, "plan-examples")
    in_scoring_period = col("plan_date") >= score_from

    model_path = f"{output_dir}/plan_hit_model"
    training_df = examples.filter(col("was_open") & ~in_scoring_period)
    effects.fit(training_df, col("was_closed"), factors).save(model_path)
    probability = when(
        col("was_open"), _clip_estimate("estimate", 0.01, 0.99)
    ).otherwise(0.0)
    predictions = effects.predict(
        examples.filter(in_scoring_period), model_path, "estimate"
    )
    return predictions.select(
        "row_seq", "plan_date", "was_closed", probability.alias("probability")
    )


def predict_days_to_close(
    archive: Archive,
    train_through: date,
    score_from: date,
    score_through: date,
    output_dir: str,
    horizon_days: int = 14,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return predicted and actual days to close for each new request, capped at the horizon.

    The model is trained on requests that start after the first export and on or before
    ``train_through``, and is saved to ``<output_dir>/days_to_close_model``. Features come only
    from the first export in which a request appears.
    """
    label_cutoff = train_through + timedelta(days=horizon_days)
    if score_from < label_cutoff:
        raise ValueError("The outcomes to learn from must be known when scoring starts")
    timing_features = _timing_features("start_date")
    start_date = col("start_date")
    actual_days = least(datediff("exit_date", "start_date"), lit(horizon_days))

    def build_examples(exports: Archive) -> DataFrame:
        spells = first_spells(exports, ["request_type", "assignee", "due_date"], rules)
        return spells.withColumns({**timing_features, "actual_days": actual_days})

    model_path = f"{output_dir}/days_to_close_model"
    first_export_date = min(archive.days, default=None)
    training_df = build_examples(archive.covering(date.min, label_cutoff))
    training_df = training_df.filter(
        (start_date > lit(first_export_date)) & (start_date <= train_through)
    )
    effects.fit(
        training_df, col("actual_days"), ["assignee", "request_type", *timing_features]
    ).save(model_path)

    scoring_df = build_examples(archive).filter(
        start_date.between(score_from, score_through)
    )
    predictions = effects.predict(scoring_df, model_path, "days")
    predicted_days = _clip_estimate("days", 1.0, float(horizon_days)).alias(
        "predicted_days"
    )
    return predictions.select(*ITEM_KEY, "start_date", "actual_days", predicted_days)


def _timing_features(date_col: str) -> dict[str, Column]:
    """Build a request's weekday, time-to-deadline and age features as of ``date_col``."""
    return {
        "weekday": weekday(date_col),
        "deadline_band": _log2_bucket(datediff("due_date", date_col)),
        "age_band": _log2_bucket(datediff(date_col, "entry_ts")),
    }


def _log2_bucket(days: Column) -> Column:
    """Bucket day counts into 0, 1-2, 3-6, 7-14 and so on, mirrored for negative values."""
    return (signum(days) * log2(F.abs(days) + 1.5)).cast("int")


def _clip_estimate(estimate_col: str, low: float, high: float) -> Column:
    """Clip the estimate to ``[low, high]``, defaulting to the midpoint if it is null."""
    return least(
        greatest(nvl(estimate_col, lit((low + high) / 2)), lit(low)), lit(high)
    )
