"""User and book biases relative to the global mean rating."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.domain import PAIR_KEYS
from ratingloom.operators.joins import lookup_join
from ratingloom.operators.pair_sums import PairSums, sums_by_book_and_user
from ratingloom.runtime import IterationCheckpointer, materialize


def aggregate_pair_ratings(ratings: DataFrame) -> DataFrame:
    """Compute the rating count (``ratings``) and sum (``total``) per user-book pair, materialized for reuse."""
    totals_df = ratings.groupBy(*PAIR_KEYS).agg(
        F.count("*").alias("ratings"), F.sum("rating").alias("total")
    )
    return materialize(totals_df, "pairs")


@dataclass(frozen=True)
class Biases:
    """Fitted bias model. ``users`` and ``books`` each have id, ``ratings_count`` and ``bias`` columns."""

    overall_mean: float | None
    users: DataFrame
    books: DataFrame

    def long_form(self) -> DataFrame:
        users = self.users.selectExpr(
            "'user' AS entity", "user_id AS entity_id", "ratings_count", "bias"
        )
        return users.union(
            self.books.selectExpr("'book'", "book_id", "ratings_count", "bias")
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the ``expected`` rating and an ``is_cold`` flag for cold-start rows whose user or book has no bias."""
        df = lookup_join(
            df, self.users.selectExpr("user_id", "bias AS _user_bias"), "user_id"
        )
        df = lookup_join(
            df, self.books.selectExpr("book_id", "bias AS _book_bias"), "book_id"
        )
        output_cols = {
            "expected": F.lit(self.overall_mean)
            + F.expr("coalesce(_user_bias, 0) + coalesce(_book_bias, 0)"),
            "is_cold": F.expr("_user_bias IS NULL OR _book_bias IS NULL"),
        }
        return df.withColumns(output_cols).drop("_user_bias", "_book_bias")


def fit_biases(
    pairs: DataFrame, num_iterations: int = 10, damping: float = 5
) -> Biases:
    """Fit biases to ``aggregate_pair_ratings`` output by alternating updates: books given users, then the reverse.

    ``damping`` is added to every rating count, shrinking the biases of users and books with few ratings toward 0.
    """
    if num_iterations < 1:
        raise ValueError("Fitting biases takes at least one sweep.")
    mean = pairs.selectExpr("sum(total) / sum(ratings)").first()[0]

    def compute_terms(
        biases: np.ndarray, pair: Mapping[str, np.ndarray]
    ) -> list[np.ndarray]:
        residuals = pair["total"] - pair["ratings"] * (mean + biases[0])
        return [pair["ratings"], residuals * pair["is_known"], pair["is_known"]]

    def update_biases(sums: PairSums, fixed_df: DataFrame) -> DataFrame:
        totals_df = sums.update(
            fixed_df.withColumn("vector", F.array("bias")),
            1,
            compute_terms,
            lambda x: x,
            checkpointer,
        )
        count, residual, num_known = (F.col("result")[i] for i in range(3))
        bias = F.when(num_known > 0, residual / (count + damping))
        return totals_df.select(
            sums.target, count.cast("bigint").alias("ratings_count"), bias.alias("bias")
        )

    # User biases are initialized to 0, so the first book update does not need them.
    initial_bias = F.sum(F.col("total") - F.col("ratings") * F.lit(mean)) / (
        F.sum("ratings") + damping
    )
    checkpointer = IterationCheckpointer("biases", keep=2)
    books = checkpointer.store(
        pairs.groupBy("book_id").agg(
            F.sum("ratings").alias("ratings_count"), initial_bias.alias("bias")
        )
    )
    with sums_by_book_and_user(pairs, "ratings", "total") as (by_book, by_user):
        users = update_biases(by_user, books)
        for _ in range(num_iterations - 1):
            books = update_biases(by_book, users)
            users = update_biases(by_user, books)
    return Biases(mean, users, books)
