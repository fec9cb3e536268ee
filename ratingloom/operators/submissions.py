"""Parse, repair and blend submission files, and join them to the ground truth.

A submissions table holds the rows of any number of files, identified by ``file_name``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.domain import PAIR_KEYS, RATING_MAX, RATING_MIN, STAGES
from ratingloom.functions import cells
from ratingloom.functions.numbers import clip
from ratingloom.operators.joins import lookup_join
from ratingloom.operators.ordering import with_row_number
from ratingloom.runtime import materialize


def with_parsed_number(
    df: DataFrame, input_col: str = "rating_predict", output_col: str = "prediction"
) -> DataFrame:
    """Parse ``input_col`` into the numeric ``output_col``, adding ``is_missing`` and ``is_non_numeric`` flags."""
    text = F.col(input_col).cast("string")
    parsed_df = df.withColumns(
        {output_col: cells.to_number(text), "is_missing": cells.is_missing(text)}
    )
    return parsed_df.withColumn(
        "is_non_numeric", F.expr(f"{output_col} IS NULL AND NOT is_missing")
    )


def is_out_of_range(column: str) -> Column:
    """Return whether the value is outside the rating scale."""
    return ~F.col(column).between(RATING_MIN, RATING_MAX)


def assign_file_numbers(submissions: DataFrame) -> DataFrame:
    """Assign each distinct ``file_name`` a 1-based ``file_no``, ordered by name."""
    return materialize(
        with_row_number(
            submissions.select("file_name").distinct(), ["file_name"], name="file_no"
        ),
        "files",
    )


def replicate_per_file(df: DataFrame, files: DataFrame) -> DataFrame:
    """Replicate ``df`` once for each of the numbered ``files``, adding its ``file_name``."""
    file_numbers = F.expr(f"explode(sequence(1L, {max(files.count(), 1)}L))")
    return lookup_join(
        df.withColumn("file_no", file_numbers), files, "file_no", "inner"
    ).drop("file_no")


def summarize_predictions(
    submissions: DataFrame, by: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Compute each file's row count, invalid value counts, and minimum, maximum and mean prediction."""
    return (
        with_parsed_number(submissions)
        .groupBy(*by)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_missing").alias("missing_count"),
            F.count_if("is_non_numeric").alias("non_numeric_count"),
            F.count_if(is_out_of_range("prediction")).alias("out_of_range_count"),
            F.min("prediction").alias("min_prediction"),
            F.max("prediction").alias("max_prediction"),
            F.avg("prediction").alias("mean_prediction"),
        )
    )


def first_valid_predictions(submissions: DataFrame) -> DataFrame:
    """Deduplicate by file and user-book pair, keeping the first numeric ``prediction``."""
    return (
        with_parsed_number(submissions.dropna(subset=PAIR_KEYS))
        .groupBy("file_name", *PAIR_KEYS)
        .agg(
            F.expr(
                "min_by(prediction, IF(prediction IS NULL, NULL, row_ord)) AS prediction"
            )
        )
        .filter("prediction IS NOT NULL")
    )


def first_predictions(
    submissions: DataFrame, by: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Deduplicate by file and user-book pair, keeping the first row's ``prediction`` (null if not numeric)."""
    return (
        with_parsed_number(submissions)
        .groupBy(*by, *PAIR_KEYS)
        .agg(F.min_by("prediction", "row_ord").alias("prediction"))
    )


def truth_rows(solution: DataFrame) -> DataFrame:
    """Return the solution rows usable for scoring: those with both IDs, a numeric rating and a known stage."""
    valid_df = solution.filter(F.col("stage").isin(*STAGES)).dropna(subset=PAIR_KEYS)
    return (
        with_parsed_number(valid_df, "rating", "rating")
        .filter("rating IS NOT NULL")
        .select(*PAIR_KEYS, "stage", "rating")
    )


def join_ground_truth(submissions: DataFrame, solution: DataFrame) -> DataFrame:
    """Inner join the ground-truth ratings to each file's first valid prediction per pair."""
    matched_df = truth_rows(solution).join(
        first_valid_predictions(submissions), list(PAIR_KEYS)
    )
    return matched_df.select("file_name", *PAIR_KEYS, "stage", "rating", "prediction")


def fill_predictions(
    pairs: DataFrame,
    predictions: DataFrame,
    fill_value: float | None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each row's clipped prediction, or ``fill_value``; ``predictions`` must be unique per pair and ``by``."""
    return lookup_join(pairs, predictions, [*by, *PAIR_KEYS]).select(
        *pairs.columns,
        F.coalesce(clip(F.col("prediction")), F.lit(fill_value)).alias(
            "rating_predict"
        ),
        F.isnull("prediction").alias("was_filled"),
    )


def repair_submissions(
    submissions: DataFrame, test_pairs: DataFrame, fill_value: float | None
) -> DataFrame:
    """Make every file a valid submission, with exactly one value for each test row."""
    expected_df = replicate_per_file(
        test_pairs, assign_file_numbers(submissions)
    ).select("file_name", "row_ord", *PAIR_KEYS)
    return fill_predictions(
        expected_df, first_predictions(submissions), fill_value, by=["file_name"]
    )


def blend_files(
    submissions: DataFrame, test_pairs: DataFrame, fill_value: float | None
) -> DataFrame:
    """Return the mean and median clipped prediction across files per test row, defaulting to ``fill_value``."""
    clipped = clip(F.col("prediction"))
    per_pair = first_valid_predictions(submissions).groupBy(*PAIR_KEYS)
    blends = per_pair.agg(
        F.count("*").alias("files"),
        F.avg(clipped).alias("mean"),
        F.median(clipped).alias("median"),
    )
    return lookup_join(test_pairs, blends, PAIR_KEYS).select(
        "row_ord",
        *PAIR_KEYS,
        F.coalesce("files", F.lit(0)).alias("file_count"),
        F.coalesce("mean", F.lit(fill_value)).alias("rating_predict"),
        F.coalesce("median", F.lit(fill_value)).alias("median_predict"),
    )
