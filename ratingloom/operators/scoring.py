"""Evaluate predictions against ground-truth ratings."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingloom.domain import STAGES
from ratingloom.functions import metrics
from ratingloom.operators.checks import (
    SUBMISSION_RULES,
    check_solutions,
    submission_violations,
)
from ratingloom.operators.history import ENTITIES, RatingHistory
from ratingloom.operators.joins import lookup_join
from ratingloom.operators.ordering import literal
from ratingloom.operators.submissions import join_ground_truth, truth_rows

# Inclusive lower bound on the historical rating count for each depth band.
DEPTH_BANDS = {"0": 0, "1-4": 1, "5-19": 5, "20+": 20}


def evaluate_files(submissions: DataFrame, solution: DataFrame) -> DataFrame:
    """Return each file's validation ``status`` and, for ``ok`` files, the RMSE, MAE and score per stage.

    The status is ``bad_solution`` if the solution is empty or invalid, and otherwise names the
    first rule the file violates. Validation and scoring use the same join, so ``ok`` guarantees
    that every pair in both stages was matched exactly once.
    """
    metric_names = [
        f"{stage}_{metric}" for stage in STAGES for metric in ("rmse", "mae", "score")
    ]
    if not check_solutions(solution).agg(F.every("passed")).first()[0]:
        failure_columns = {
            "status": F.lit("bad_solution"),
            **{name: F.lit(None).cast("double") for name in metric_names},
        }
        return submissions.select("file_name").distinct().withColumns(failure_columns)

    error = metrics.clipped_error()
    metric_exprs = [
        metric
        for stage in STAGES
        for metric in metrics.error_metrics(
            F.when(F.col("stage") == stage, error), f"{stage}_"
        )
    ]
    when_clauses = " ".join(
        f"WHEN {rule} > 0 THEN '{rule}'" for rule in SUBMISSION_RULES
    )
    return (
        submission_violations(submissions, solution, *metric_exprs)
        .withColumn("status", F.expr(f"CASE {when_clauses} ELSE 'ok' END"))
        .selectExpr(
            "file_name",
            "status",
            *[f"IF(status = 'ok', {name}, NULL) AS {name}" for name in metric_names],
        )
    )


def leaderboard(evaluation: DataFrame, decimals: int = 6) -> DataFrame:
    """Rank the valid files per stage and compute the rank gain from the public to the private stage."""
    ranks = {
        f"{stage}_rank": F.rank().over(
            Window.orderBy(F.round(f"{stage}_score", decimals).desc())
        )
        for stage in STAGES
    }
    ranked_df = (
        evaluation.filter("status = 'ok'")
        .select("file_name", "public_score", "private_score")
        .withColumns(ranks)
    )
    return ranked_df.withColumn("places_gained", F.expr("public_rank - private_rank"))


def stage_coverage(submissions: DataFrame, solution: DataFrame) -> DataFrame:
    """Report matched and unmatched ground-truth counts, and raw and clipped errors, per file and stage.

    A stage without matches scores 0.
    """
    raw_error = F.expr("prediction - rating")
    scores = (
        join_ground_truth(submissions, solution)
        .groupBy("file_name", "stage")
        .agg(
            F.count("*").alias("matched_rows"),
            metrics.rmse(raw_error).alias("raw_rmse"),
            metrics.mae(raw_error).alias("raw_mae"),
            *metrics.error_metrics(metrics.clipped_error()),
        )
    )
    map_args = ", ".join(f"'{stage}', count_if(stage = '{stage}')" for stage in STAGES)
    stage_sizes = truth_rows(solution).selectExpr(f"map({map_args})").scalar()
    files = (
        submissions.select("file_name")
        .distinct()
        .withColumn("stage_sizes", stage_sizes)
    )
    stages = files.select(
        "file_name", F.explode("stage_sizes").alias("stage", "truth_rows")
    )
    scored_df = stages.join(scores, ["file_name", "stage"], "left").fillna(
        0, ["matched_rows", "rmse", "mae", "score"]
    )
    unmatched = F.expr("truth_rows - matched_rows AS unmatched_rows")
    return scored_df.select(
        "file_name",
        "stage",
        "matched_rows",
        unmatched,
        "raw_rmse",
        "raw_mae",
        "rmse",
        "mae",
        "score",
    )


def errors_by_depth(matched_df: DataFrame, history: RatingHistory) -> DataFrame:
    """Compute each file's error metrics, bucketed by the user's and the book's rating count in ``history``."""
    df = matched_df.withColumn("error", metrics.clipped_error())
    band_exprs = []
    for entity in ("user", "book"):
        df = lookup_join(df, history.stats[entity], f"{entity}_id")
        when_clauses = [
            f"WHEN nvl({entity}_ratings_count, 0) >= {start} THEN '{band}'"
            for band, start in DEPTH_BANDS.items()
        ]
        band_exprs.append(f"'{entity}', CASE {' '.join(reversed(when_clauses))} END")
    return (
        df.selectExpr(
            "file_name",
            "rating",
            "error",
            f"stack(2, {', '.join(band_exprs)}) AS (entity, depth_band)",
        )
        .groupBy("file_name", "entity", "depth_band")
        .agg(
            F.count("*").alias("row_count"),
            metrics.rmse(F.col("error")).alias("rmse"),
            metrics.mae(F.col("error")).alias("mae"),
            F.avg(F.expr("rating + error")).alias("mean_prediction"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def backtest(ratings: DataFrame, cutoffs: Mapping[int, datetime | None]) -> DataFrame:
    """Evaluate five mean-based predictors between successive cutoffs, using an expanding training window.

    ``cutoffs`` maps each fold's training percentage to its cutoff time, in ascending order. One aggregation
    per entity computes its means as of every cutoff, so extra folds add columns but no shuffles. Folds with
    no training or validation ratings produce no rows.
    """
    event_time = F.col("event_time")
    bounds = [literal(cutoff).cast("timestamp_ntz") for cutoff in cutoffs.values()]
    means = F.array(
        [F.avg(F.when(event_time <= bound, F.col("rating"))) for bound in bounds]
    )
    fold = F.coalesce(
        *[
            F.when(event_time > bound, index)
            for index, bound in reversed(list(enumerate(bounds)))
        ]
    )

    eval_df = ratings.filter(event_time > bounds[0]).withColumns(
        {"fold": fold, "overall_means": ratings.agg(means).scalar()}
    )
    eval_df = eval_df.filter("overall_means[fold] IS NOT NULL")
    predictors = {"overall": "overall_means[fold]"}
    for entity in ENTITIES:
        eval_df = lookup_join(
            eval_df,
            ratings.groupBy(f"{entity}_id").agg(means.alias(f"{entity}_means")),
            f"{entity}_id",
        )
        predictors[entity] = f"coalesce({entity}_means[fold], overall_means[fold])"
    predictors["user_book"] = "{user} + {book} - {overall}".format(**predictors)

    stack_args = ", ".join(
        f"'{name}', {prediction}" for name, prediction in predictors.items()
    )
    return (
        eval_df.selectExpr(
            "fold",
            "rating",
            f"stack({len(predictors)}, {stack_args}) AS (predictor, prediction)",
        )
        .groupBy(
            F.get(F.lit(list(cutoffs)), "fold").alias("train_percent"), "predictor"
        )
        .agg(
            F.count("*").alias("row_count"),
            *metrics.error_metrics(metrics.clipped_error()),
        )
    )
