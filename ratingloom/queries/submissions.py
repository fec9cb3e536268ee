"""Queries that validate, score, compare and ensemble submission files."""

from pyspark.sql import DataFrame, SparkSession

from ratingloom.models import stacking
from ratingloom.operators import checks, comparison, scoring, submissions
from ratingloom.operators.history import mean_rating
from ratingloom.plans import evaluation
from ratingloom.plans.book_data import BookData
from ratingloom.plans.prediction import SUBMISSION_HEADER
from ratingloom.runtime import materialize, work_folder
from ratingloom.sources.csv_files import write_csv, write_csv_files


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each submission's predictions: missing, non-numeric and out-of-range counts, range and mean."""
    return submissions.summarize_predictions(BookData(spark, data_dir)["submissions"])


def validate_submissions(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate each submission against the test set for row count, missing values, row order and value range."""
    data = BookData(spark, data_dir)
    return evaluation.validate(spark, data["submissions"], data["test_pairs"], strict)


def check_solution_format(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run all validation rules on each solution (ground-truth) file."""
    return evaluation.check_solutions(
        spark, BookData(spark, data_dir)["solutions"], strict
    )


def check_submission_format(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate each submission against the official solution using all of the evaluator's rules."""
    data = BookData(spark, data_dir)
    return evaluation.check_submissions(
        spark, data["submissions"], data["solutions"], strict
    )


def submission_pair_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's missing, extra and duplicate pairs, flagging five examples of each type."""
    data = BookData(spark, data_dir)
    return checks.pair_differences(data["submissions"], data.solution)


def solution_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid rows in each solution file, flagging examples of each violated rule."""
    return checks.solution_violations(BookData(spark, data_dir)["solutions"])


def unmatched_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public and private pairs each submission has no prediction for, flagging five examples per stage."""
    data = BookData(spark, data_dir)
    return checks.find_unmatched_pairs(data["submissions"], data.solution)


def evaluate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evaluation job and return each submission's status, plus public and private scores if valid."""
    data = BookData(spark, data_dir)
    return evaluation.evaluate(spark, data["submissions"], data["solutions"])


def leaderboard_shakeup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public and private rank of each valid submission."""
    return scoring.leaderboard(evaluate_submissions(spark, data_dir))


def join_predictions_to_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each submission's usable predictions to the ground truth, even if the submission is invalid."""
    data = BookData(spark, data_dir)
    return submissions.join_ground_truth(data["submissions"], data.solution)


def stage_errors_and_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report error metrics on matched rows, along with missing predictions, per submission and stage."""
    data = BookData(spark, data_dir)
    return scoring.stage_coverage(data["submissions"], data.solution)


def error_by_history_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each submission's error by the number of training ratings for the user or book."""
    data = BookData(spark, data_dir)
    matched_df = submissions.join_ground_truth(data["submissions"], data.solution)
    return scoring.errors_by_depth(data.remap(matched_df), data.history())


def bootstrap_score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each submission's score to distinguish real gains from noise."""
    return comparison.score_intervals(join_predictions_to_truth(spark, data_dir))


def submission_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise agreement between submissions to identify duplicates and candidates for blending."""
    return comparison.file_agreement(
        submissions.first_valid_predictions(BookData(spark, data_dir)["submissions"])
    )


def restore_and_export_predictions(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Repair each submission, imputing missing predictions with the mean rating, and export it as CSV."""
    data = BookData(spark, data_dir)
    repaired_df = materialize(
        submissions.repair_submissions(
            data["submissions"], data["test_pairs"], mean_rating(data.reads)
        )
    )
    write_csv_files(
        repaired_df,
        work_folder(spark, workdir, "restored"),
        SUBMISSION_HEADER,
        name="file_name",
    )
    return repaired_df


def blend_submissions(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Write the mean of all submissions as one submission, and return both the mean and the median."""
    data = BookData(spark, data_dir)
    blend_df = materialize(
        submissions.blend_files(
            data["submissions"], data["test_pairs"], mean_rating(data.reads)
        )
    )
    write_csv(blend_df, work_folder(spark, workdir, "blend.csv"), SUBMISSION_HEADER)
    return blend_df


def stack_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit blending weights on the public stage and return them with the blend's error on both stages."""
    data = BookData(spark, data_dir)
    return stacking.stack_files(
        data["submissions"], data.solution, data["test_pairs"], mean_rating(data.reads)
    )
