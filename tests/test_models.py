"""Validate models against dense reference solutions and holdout data."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from casetally.models import effects, predictions, projection
from casetally.operators.archive import Archive
from casetally.plans import outlook
from casetally.plans.backlog_sql import FIRST_SPELLS
from casetally.plans.common_sql import WITH_ARCHIVE
from casetally.plans.outlook_sql import (
    BACKLOG_PHASE_PROJECTION,
    CLOSURE_VOLUME_ANOMALIES,
)
from casetally.rules import ITEM_KEY
from tests.support.frames import (
    assert_same_rows,
    make_df,
    sort_rows,
    run_sql,
    collect_tuples,
)

SCORED_SQL = f"{WITH_ARCHIVE} FROM scored WHERE case_id IS NOT NULL"
SPELLS_SQL = (
    f"SELECT *, least(exit_date - start_date, 14) AS actual_days FROM ({FIRST_SPELLS})"
)


def fit_dense_ridge(rows: list[dict], target: str, factors: list[str]) -> list[tuple]:
    """Solve the ridge normal equations and return (factor, value, count, mean + effect) per level."""
    levels = sort_rows({(factor, row[factor]) for row in rows for factor in factors})
    design = np.array(
        [[row[factor] == value for factor, value in levels] for row in rows], float
    )
    y = np.array([row[target] for row in rows], float)
    regularized_gram = design.T @ design + 10 * np.eye(len(levels))
    rates = y.mean() + np.linalg.solve(regularized_gram, design.T @ (y - y.mean()))
    return [
        (*level, int(n), rate)
        for level, n, rate in zip(levels, design.sum(0), rates.tolist())
    ]


def test_iterative_solver_matches_dense_ridge_above_level_limit(spark):
    rng = random.Random(2)
    rows = [
        {
            "who": rng.choice(["a", "b"]),
            "what": rng.choice(["a", None]),
            "y": rng.random(),
        }
        for _ in range(200)
    ]
    train_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    model = effects.fit(train_df, col("y"), ["who", "what"], max_direct_levels=1)
    rates_df = model.levels.withColumn("effect", col("effect") + model.mean)
    assert_same_rows(
        collect_tuples(rates_df), fit_dense_ridge(rows, "y", ["who", "what"])
    )


def test_saved_model_scores_null_and_unseen_levels(spark, output):
    train_df = make_df(spark, "who,what,y\na,x,1\na,,1\n,x,0\n,,1")
    model = effects.fit(train_df, col("y"), ["who", "what"])
    model.save(output)
    effect_by_level = {row[:2]: row[3] for row in collect_tuples(model.levels)}
    scored_df = effects.predict(
        make_df(spark, "who,what\nnew,new\n,x"), output, "estimate"
    )
    expected_score = 0.75 + effect_by_level["who", None] + effect_by_level["what", "x"]
    assert_same_rows(
        collect_tuples(scored_df), [("new", "new", 0.75), (None, "x", expected_score)]
    )


def test_plan_hit_prediction_meets_auc_and_calibration_thresholds_on_holdout(
    spark, sample_tables
):
    scored = outlook.plan_hit_prediction(spark, sample_tables).toArrow()
    ground_truth = run_sql(sample_tables, f"{SCORED_SQL} AND plan_date >= '2021-01-11'")
    assert collect_tuples(scored, "row_seq", "was_closed") == collect_tuples(
        ground_truth, "row_seq", "hit"
    )

    pdf = scored.to_pandas()
    num_positives = pdf.was_closed.sum()
    num_negatives = (~pdf.was_closed).sum()
    roc_auc = (
        pdf.probability.rank()[pdf.was_closed].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert roc_auc > 0.7
    assert pdf.probability.between(0, 1).all()
    assert pdf.probability.mean() == pytest.approx(pdf.was_closed.mean(), abs=0.04)


def test_days_to_close_prediction_beats_training_mean_on_holdout(spark, large_tables):
    scored = outlook.days_to_close_prediction(spark, large_tables).toArrow()
    holdout_sql = f"{SPELLS_SQL} WHERE start_date BETWEEN '2021-01-04' AND '2021-01-14'"
    compared_columns = (*ITEM_KEY, "start_date", "actual_days")
    assert collect_tuples(scored, *compared_columns) == collect_tuples(
        run_sql(large_tables, holdout_sql), *compared_columns
    )

    train_sql = f"{SPELLS_SQL} WHERE start_date BETWEEN '2020-11-24' AND '2020-12-20'"
    train_mean = np.mean(run_sql(large_tables, train_sql)["actual_days"])
    pdf = scored.to_pandas()
    assert pdf.predicted_days.between(1, 14).all()
    mse = ((pdf.actual_days - pdf.predicted_days) ** 2).mean()
    assert mse < 0.95 * ((pdf.actual_days - train_mean) ** 2).mean()


def test_rejects_training_window_with_unobserved_outcomes(spark, output):
    archive = Archive(make_df(spark, "snapshot_date\n2021-01-01"))
    split_dates = (date(2021, 1, 1), date(2021, 1, 4), date(2021, 1, 9))
    with pytest.raises(ValueError, match="must be known"):
        predictions.predict_days_to_close(archive, *split_dates, output)


def test_forecast_beats_portfolio_mean_baseline(spark, sample_tables):
    volumes_pdf = run_sql(sample_tables, CLOSURE_VOLUME_ANOMALIES).to_pandas()
    train_means = (
        volumes_pdf[volumes_pdf.closed_date < date(2021, 1, 14)]
        .groupby("portfolio")
        .closed.mean()
    )
    holdout_pdf = volumes_pdf[volumes_pdf.closed_date >= date(2021, 1, 14)]
    holdout_pdf = holdout_pdf[holdout_pdf.portfolio.map(train_means) > 0]

    forecast_pdf = (
        outlook.closure_volume_forecast(spark, sample_tables).toArrow().to_pandas()
    )
    joined_pdf = pd.merge(
        forecast_pdf, holdout_pdf, on=["portfolio", "closed_date", "closed"]
    )
    assert len(joined_pdf) == len(forecast_pdf) == len(holdout_pdf)
    assert (joined_pdf.forecast >= 0).all()
    total_abs_error = (joined_pdf.closed - joined_pdf.forecast).abs().sum()
    assert (
        total_abs_error
        < 0.8 * (joined_pdf.closed - joined_pdf.portfolio.map(train_means)).abs().sum()
    )
