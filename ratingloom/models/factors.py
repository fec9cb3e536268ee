"""Alternating least squares (ALS) matrix factorisation and rating prediction."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.domain import PAIR_KEYS, SEED
from ratingloom.functions import vectors
from ratingloom.functions.numbers import clip
from ratingloom.models.biases import fit_biases, aggregate_pair_ratings
from ratingloom.operators.joins import lookup_join
from ratingloom.operators.pair_sums import PairSums, sums_by_book_and_user
from ratingloom.runtime import IterationCheckpointer, materialize

_SYSTEMS_PER_BATCH = 4_096


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters.

    Each vector has ``rank`` factors and an L2 penalty of ``regularization`` times its pair count.
    Setting ``confidence`` enables implicit feedback (Hu, Koren and Volinsky, 2008): unobserved pairs
    have value 0 and weight 1, and observed pairs have weight ``1 + confidence``.
    """

    rank: int = 10
    regularization: float = 0.35
    sweeps: int = 4
    confidence: float | None = None
    seed: int = SEED


class Factors(NamedTuple):
    """Fitted ``user_factors`` by ``user_id`` and ``book_factors`` by ``book_id``, each with a pair count."""

    users: DataFrame
    books: DataFrame


def initial_factors(settings: FactorSettings) -> Column:
    """Return deterministic initial factors derived from a seeded hash of ``user_id``."""
    draws = [
        F.xxhash64(F.lit(settings.seed), F.lit(index), "user_id") / 2.0**63
        for index in range(settings.rank)
    ]
    return F.array([draw * (3 / settings.rank) ** 0.5 for draw in draws])


def factorize(pairs: DataFrame, settings: FactorSettings) -> Factors:
    """Fit ALS factors to a materialized DataFrame with one ``value`` per user-book pair.

    The normal equations for each id are sums over its pairs. They are built and solved on the cached partitions,
    so only factors are shuffled. Pairs with a skewed user or book key are spread across all tasks, and that key
    still gets a single exact solution.
    """
    checkpointer = IterationCheckpointer("factors", keep=2)
    users = checkpointer.store(pairs.select("user_id").distinct()).withColumn(
        "user_factors", initial_factors(settings)
    )
    with sums_by_book_and_user(pairs, "value") as (by_book, by_user):
        for _ in range(settings.sweeps):
            books = _solve(
                by_book,
                users.withColumnRenamed("user_factors", "vector"),
                "book",
                settings,
                checkpointer,
            )
            users = _solve(
                by_user,
                books.withColumnRenamed("book_factors", "vector"),
                "user",
                settings,
                checkpointer,
            )
    return Factors(users, books)


def _solve(
    pair_sums: PairSums,
    fixed_factors: DataFrame,
    entity: str,
    settings: FactorSettings,
    checkpointer: IterationCheckpointer,
) -> DataFrame:
    """Solve for the user or book factors, given the other side's ``vector`` column in ``fixed_factors``."""
    rank = settings.rank
    regularization = settings.regularization
    confidence = settings.confidence
    rows, columns = np.triu_indices(rank)
    gramian, pair_weight, target_weight = 0.0, 1.0, 1.0
    if confidence is not None:
        gramian_sql = ", ".join(
            f"sum(vector[{row}] * vector[{column}])"
            for row, column in zip(rows, columns)
        )
        gramian = np.array(
            fixed_factors.selectExpr(f"array({gramian_sql})").first()[0], float
        )
        pair_weight, target_weight = confidence, 1 + confidence

    def generate_equation_terms(
        factors: np.ndarray, pair_columns: Mapping[str, np.ndarray]
    ) -> Iterator[np.ndarray]:
        yield np.ones(factors.shape[1])
        yield from (pair_columns["value"] * factor for factor in factors)
        yield from (
            factors[row] * factors[column] for row, column in zip(rows, columns)
        )

    def solve_batch(totals: np.ndarray) -> np.ndarray:
        counts, targets, products = np.split(totals, [1, 1 + rank], axis=1)
        systems = np.empty((len(totals), rank, rank))
        systems[:, rows, columns] = systems[:, columns, rows] = (
            gramian + pair_weight * products
        )
        systems += regularization * counts[..., None] * np.eye(rank)
        return np.hstack(
            [
                counts,
                np.linalg.solve(systems, target_weight * targets[..., None])[..., 0],
            ]
        )

    def solve_in_batches(totals: np.ndarray) -> np.ndarray:
        return np.vstack(
            [
                solve_batch(batch)
                for batch in np.array_split(
                    totals, 1 + len(totals) // _SYSTEMS_PER_BATCH
                )
            ]
        )

    return pair_sums.update(
        fixed_factors, rank, generate_equation_terms, solve_in_batches, checkpointer
    ).selectExpr(
        f"{entity}_id",
        f"bigint(result[0]) AS {entity}_pairs",
        f"slice(result, 2, {rank}) AS {entity}_factors",
    )


def predict_ratings(
    history: DataFrame, targets: DataFrame, settings: FactorSettings = FactorSettings()
) -> DataFrame:
    """Add ``prediction`` and ``is_cold`` to ``targets``, using user and book biases plus ALS on their residuals."""
    pairs = aggregate_pair_ratings(history)
    biases = fit_biases(pairs, settings.sweeps)
    residuals = materialize(
        biases.attach(pairs).selectExpr(
            *PAIR_KEYS, "total / ratings - expected AS value"
        ),
        "residuals",
    )
    factors = factorize(residuals, settings)
    joined = lookup_join(
        lookup_join(biases.attach(targets), factors.books, "book_id"),
        factors.users,
        "user_id",
    )
    interaction = F.coalesce(
        vectors.dot_unrolled("user_factors", "book_factors", settings.rank), F.lit(0.0)
    )
    return joined.select(
        *targets.columns,
        "is_cold",
        clip(F.col("expected") + interaction).alias("prediction"),
    )
