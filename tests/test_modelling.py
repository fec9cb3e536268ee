"""Tests for training, prediction and the end-to-end workflow, evaluated on held-out ratings."""

import logging
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from ratingloom.errors import DataError, JobError
from ratingloom.models import boosting, stacking
from ratingloom.models.boosting import BUDGET_VARIABLE, TrainingBudget, TreeSettings
from ratingloom.models.features import FeatureList
from ratingloom.operators import scoring
from ratingloom.operators.history import RatingHistory
from ratingloom.plans import history_model
from ratingloom.plans.book_data import BookData
from ratingloom.queries import streams, submissions
from tests.support import run_reference_sql, rmse, collect_sorted

PAIR_KEYS = ["user_id", "book_id"]


@pytest.fixture(scope="module")
def split(small_dir):
    return dict(list(run_reference_sql("temporal_split", small_dir).groupby("side")))


@pytest.fixture(scope="module")
def naive_rmse(split):
    return rmse(split["validation"].rating - split["train"].rating.mean())


def check_test_predictions(predictions_pdf: pd.DataFrame, data_dir: str) -> None:
    pairs_pdf = run_reference_sql("canonical_test_pairs", data_dir).rename(
        columns={"book_id": "canonical", "book_id_original": "book_id"}
    )
    joined_pdf = predictions_pdf.merge(pairs_pdf, on=["row_ord", *PAIR_KEYS])
    assert (
        len(joined_pdf) == len(predictions_pdf) == len(pairs_pdf)
        and joined_pdf.rating_predict.between(0, 10).all()
    )
    assert (
        joined_pdf.groupby(["user_id", "canonical"]).rating_predict.nunique().max() == 1
    )
    labelled_pdf = joined_pdf.merge(
        run_reference_sql("true_ratings", data_dir), on=PAIR_KEYS
    )
    global_mean = run_reference_sql("canonical_ratings", data_dir).rating.mean()
    assert rmse(labelled_pdf.rating_predict - labelled_pdf.rating) <= 0.9 * rmse(
        global_mean - labelled_pdf.rating
    )


def test_streaming_predictions_match_batch_predictions(spark, small_dir, tmp_path):
    stream_pdf = (
        streams.stream_score_requests(spark, small_dir, str(tmp_path))
        .toPandas()
        .sort_values("row_ord")
    )
    check_test_predictions(stream_pdf, small_dir)
    features_df = RatingHistory.load(spark, tmp_path / "history").attach(
        BookData(spark, small_dir).authored_targets
    )
    batch_pdf = (
        history_model.load_history_model(spark, tmp_path)
        .predict(features_df)
        .toPandas()
        .sort_values("row_ord")
    )
    assert list(stream_pdf.rating_predict) == list(batch_pdf.prediction.clip(0, 10))


@pytest.mark.parametrize(
    "errors, to_go",
    [
        ([], 3),
        ([1], 2),
        ([3, 2, 1], 2),
        ([3, 2, 2, 2], 0),
        ([1, 2, 0.5, 2], 1),
        ([1, 2, 3], 0),
    ],
)
def test_early_stopping_requires_consecutive_rounds_without_strict_improvement(
    errors, to_go
):
    assert boosting.rounds_until_early_stop(errors, patience=2) == to_go


def grid_rows(spark, label_expr: str):
    grid_df = spark.range(0, 400, 1, 1).selectExpr("id % 2 AS a", "id DIV 2 % 2 AS b")
    return FeatureList(numeric=["a", "b"]).assemble(
        grid_df.selectExpr("*", f"{label_expr} AS rating")
    )


def test_boosting_runs_until_early_stopping_without_refitting_trees(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_TREES_PER_RESIDUAL", 2)
    original_estimator = TreeSettings.estimator
    rounds_per_fit = []

    def spy_estimator(settings, rounds, seed):
        rounds_per_fit.append(rounds)
        return original_estimator(settings, rounds, seed)

    monkeypatch.setattr(TreeSettings, "estimator", spy_estimator)
    # The coefficient of b is halved in the validation set, so validation RMSE falls at first and then rises.
    train_df = grid_rows(spark, "4D * a + 2 * b")
    validation_df = grid_rows(spark, "4D * a + b + 0.5")
    fit = boosting.fit_trees(
        train_df, validation_df, TreeSettings(depth=1), max_rounds=60, patience=2
    )
    assert fit.validation_rmse[:4] == pytest.approx([0.5, 0.4, 0.31, 0.229])
    assert 4 < fit.best_round == len(fit.validation_rmse) - 2
    assert len(rounds_per_fit) > 2 and sum(rounds_per_fit) == len(fit.validation_rmse)
    predictions_pdf = (
        fit.best_model()
        .transform(validation_df)
        .select("prediction", "rating")
        .toPandas()
    )
    assert rmse(predictions_pdf.prediction - predictions_pdf.rating) == pytest.approx(
        min(fit.validation_rmse)
    )


def test_boosting_from_mean_applies_shrinkage_to_every_tree(spark):
    df = grid_rows(spark, "3D + 4 * a")
    fit = boosting.fit_trees(
        df, df, TreeSettings(depth=1), max_rounds=3, patience=5, from_mean=True
    )
    assert fit.validation_rmse == pytest.approx([1.8, 1.62, 1.458])
    assert fit.rmse_by_round(df) == pytest.approx(fit.validation_rmse)


def test_training_budget_defaults_to_full(monkeypatch):
    monkeypatch.delenv(BUDGET_VARIABLE)
    assert TrainingBudget.default() == TrainingBudget(
        trials=50, trial_rounds=1_000, rounds=3_000, history_rounds=3_000, patience=100
    )


def test_hyperparameter_candidates_cover_search_space():
    candidates_pdf = pd.DataFrame(boosting.propose_settings(50))
    assert candidates_pdf.depth.value_counts().to_dict() == dict.fromkeys(
        range(4, 9), 10
    )
    assert (
        candidates_pdf.learning_rate.between(0.01, 0.3).all()
        and candidates_pdf.row_share.between(0.1, 1).all()
    )
    assert candidates_pdf.learning_rate.median() == pytest.approx(
        (0.01 * 0.3) ** 0.5, rel=0.1
    )


def test_selects_features_by_type_and_fills_missing_columns_with_warning(frame, caplog):
    df = frame(
        "age double, title string, pages int, rating double, has_read int, row_ord bigint",
        (33.5, "x", None, 7.0, 1, 1),
    )
    assert FeatureList.of(df) == FeatureList(["age"], ["pages"])
    with caplog.at_level(logging.WARNING):
        assert collect_sorted(
            FeatureList(["gender", "age"], ["weight", "pages"]).align(df)
        ) == [("0", "33.5", 0.0, None)]
    assert "gender, weight" in caplog.text
    assert (
        FeatureList(numeric=["pages", "age"]).assemble(df).first().features[0] < -1e100
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_stacking_finds_optimal_convex_combination(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    weights_pdf = (
        submissions.stack_submissions(spark, data_dir).toPandas().set_index("file_name")
    )
    predictions_pdf = run_reference_sql(
        "restore_and_export_predictions", data_dir
    ).pivot_table("rating_predict", PAIR_KEYS, "file_name")
    assert (
        set(weights_pdf.index) == set(predictions_pdf.columns)
        and weights_pdf.weight.min() >= 0
        and weights_pdf.weight.sum() == pytest.approx(1)
    )
    for stage, stage_pdf in (
        run_reference_sql("true_ratings", data_dir)
        .merge(predictions_pdf.reset_index())
        .groupby("stage")
    ):
        residuals = stage_pdf[weights_pdf.index].sub(stage_pdf.rating, axis=0)
        blend_residuals = residuals @ weights_pdf.weight
        assert list(weights_pdf[f"{stage}_rmse"]) == pytest.approx(
            [rmse(blend_residuals)] * len(weights_pdf)
        )
        if stage == "public":
            # At the optimum, moving weight toward any one file cannot lower the error.
            assert (
                residuals.T @ blend_residuals
            ).min() >= blend_residuals @ blend_residuals - 1e-6


def test_stacking_requires_public_ratings(spark, odd_dir):
    data = BookData(spark, odd_dir)
    with pytest.raises(DataError, match="no public rating"):
        stacking.stack_files(
            data["submissions"],
            data.solution.where("stage = 'private'"),
            data["test_pairs"],
            5.0,
        )


def test_stacking_supports_more_than_1000_files(spark, frame):
    prediction_expr = (
        "CASE id WHEN 3 THEN 4 + 2 * book_id WHEN 1000 THEN 6 - 2 * book_id ELSE 9 END"
    )
    base_df = spark.range(1_001).selectExpr("id", "explode(array(0L, 1L)) AS book_id")
    submissions_df = base_df.selectExpr(
        "2 * id + book_id AS row_ord",
        "string(id) AS file_name",
        "1L AS user_id",
        "book_id",
        prediction_expr,
    )
    ground_truth = [(1, book_id, "5", "public") for book_id in (0, 1)]
    solution_df = frame(
        "user_id bigint, book_id bigint, rating string, stage string", *ground_truth
    )
    weights_df = stacking.stack_files(
        submissions_df.toDF(*submissions_df.columns[:-1], "rating_predict"),
        solution_df,
        solution_df,
        5.0,
    )
    assert weights_df.count() == 1_001
    assert collect_sorted(weights_df.where("weight > 1e-6"), "file_name", "weight") == [
        ("1000", 0.5),
        ("3", 0.5),
    ]


def test_solver_raises_when_not_converged():
    with pytest.raises(JobError, match="not converged"):
        stacking.simplex_least_squares(np.eye(5), max_steps=2)


def test_backtest_skips_folds_without_training_data(frame):
    days = [datetime(2024, 1, day) for day in range(1, 4)]
    schema = "user_id bigint, book_id bigint, author_id bigint, rating double, event_time timestamp_ntz"
    ratings_df = frame(
        schema,
        (1, 1, 1, 4.0, days[1]),
        (2, 2, 1, 8.0, days[1]),
        (1, 2, 1, 7.0, days[2]),
    )
    assert collect_sorted(
        scoring.backtest(ratings_df, {50: days[0], 60: days[1]}),
        "train_percent",
        "predictor",
        "mae",
    ) == [
        (60, "author", 1),
        (60, "book", 1),
        (60, "overall", 1),
        (60, "user", 3),
        (60, "user_book", 1),
    ]
