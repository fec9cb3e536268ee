"""Streaming inference and incremental evaluation of submitted predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.domain import PAIR_KEYS
from ratingloom.functions import metrics
from ratingloom.functions.numbers import clip
from ratingloom.models.rating_model import RatingModel
from ratingloom.operators.history import RatingHistory
from ratingloom.operators.submissions import truth_rows, with_parsed_number
from ratingloom.plans.book_data import BookData
from ratingloom.runtime import materialize
from ratingloom.sources.store import Table
from ratingloom.streaming.sinks import StreamJob, filter_to_batch_keys, start


def score_requests(
    requests_df: DataFrame,
    data: BookData,
    model: RatingModel,
    history: RatingHistory,
    folder,
    every: str | None = None,
) -> StreamJob:
    """Append a prediction for each incoming user-book pair, using a model trained on the history features."""
    table = Table(data.spark, f"{folder}/table")

    def write_batch(batch_df: DataFrame, idempotency_key: str) -> None:
        scored_df = model.predict(history.attach(data.remap_with_author(batch_df)))
        original_id = F.col("book_id_original").alias("book_id")
        rating = clip(F.col("prediction")).alias("rating_predict")
        table.append(
            scored_df.select("row_ord", "user_id", original_id, rating), idempotency_key
        )

    return start(requests_df, write_batch, table.read, folder, every)


def track_scores(
    submissions_df: DataFrame, solution_df: DataFrame, folder, every: str | None = None
) -> StreamJob:
    """Maintain the running RMSE, MAE and score per file and stage, over the submission rows received so far.

    Duplicate ground truth rows are collapsed into a weight, so a pair duplicated on both sides causes no join fan-out.
    """
    truth_df = materialize(
        truth_rows(solution_df).groupBy(*PAIR_KEYS, "stage", "rating").count(), "truth"
    )

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy("file_name", "stage").sum().toDF(*df.columns)

    table = Table(submissions_df.sparkSession, f"{folder}/table", combine=combine)

    def write_batch(batch_df: DataFrame, idempotency_key: str) -> None:
        matched_df = batch_df.join(
            filter_to_batch_keys(truth_df, batch_df, *PAIR_KEYS), list(PAIR_KEYS)
        ).withColumn("error", metrics.clipped_error())
        error_exprs = [
            "count * error * error AS squared",
            "count * abs(error) AS absolute",
        ]
        table.upsert(
            matched_df.selectExpr(
                "file_name", "stage", "count AS matched_rows", *error_exprs
            ),
            idempotency_key,
        )

    def read_scores() -> DataFrame:
        metric_exprs = [
            "sqrt(squared / matched_rows) AS rmse",
            "absolute / matched_rows AS mae",
        ]
        metrics_df = table.read().selectExpr(
            "file_name", "stage", "matched_rows", *metric_exprs
        )
        return metrics_df.withColumn(
            "score", metrics.score(F.col("rmse"), F.col("mae"))
        )

    return start(
        with_parsed_number(submissions_df).filter("prediction IS NOT NULL"),
        write_batch,
        read_scores,
        folder,
        every,
    )
