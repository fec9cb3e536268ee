"""Gradient-boosted regression trees with early stopping and hyperparameter search."""

import json
import logging
import os
import random
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.domain import SEED
from ratingloom.models.binning import BinnedRows, Bins, binned, bound_sample
from ratingloom.models.trees import CACHED, Residuals, Tree, as_model, grow_tree
from ratingloom.runtime import run_concurrently

log = logging.getLogger(__name__)

BUDGET_VARIABLE = "RATINGLOOM_BUDGET"

_TREES_PER_RESIDUAL = 32


@dataclass(frozen=True)
class TrainingBudget:
    """Compute limits for training. The defaults correspond to a full production run.

    ``rounds`` caps the final fit of the main model, and ``history_rounds`` caps that of the history model.
    """

    trials: int = 50
    trial_rounds: int = 1_000
    rounds: int = 3_000
    history_rounds: int = 3_000
    patience: int = 100
    sample_fraction: float = 0.2
    parallel_trials: int = 4

    @classmethod
    def default(cls) -> Self:
        """Return the default budget with any JSON overrides from the ``RATINGLOOM_BUDGET`` environment variable."""
        return cls(**json.loads(os.environ.get(BUDGET_VARIABLE, "{}")))


@dataclass(frozen=True)
class TreeSettings:
    """Tree hyperparameters. ``row_share`` is the row sampling rate per tree, ``feature_share`` the feature rate per split."""

    depth: int = 6
    learning_rate: float = 0.1
    row_share: float = 1.0
    min_leaf_rows: int = 1
    feature_share: float = 1.0

    def estimator(self, rounds: int, seed: int) -> "Run":
        return Run(self, range(seed, seed + rounds))


class Run(NamedTuple):
    """A batch of boosting rounds, one per seed."""

    settings: TreeSettings
    seeds: range

    def fit(self, residuals: Residuals, first_weight: float) -> list[Tree]:
        """Fit trees sequentially, subtracting each tree's predictions from ``residuals`` before fitting the next."""
        trees, params = [], self.settings
        for seed in self.seeds:
            nodes = grow_tree(
                residuals,
                params.depth,
                params.row_share,
                params.min_leaf_rows,
                params.feature_share,
                seed,
            )
            trees.append(Tree(nodes, params.learning_rate if trees else first_weight))
            residuals.subtract(trees[-1:])
        return trees


class BoostedTrees(NamedTuple):
    """A fitted ensemble (an optional base tree, then one per round) with per-round RMSE for each evaluated split."""

    trees: list[Tree]
    bins: Bins
    validation_rmse: list[float]
    train_rmse: Sequence[float] = ()

    @property
    def best_round(self) -> int:
        return self.validation_rmse.index(min(self.validation_rmse)) + 1

    def best_model(self) -> GBTRegressionModel:
        """Return the model truncated at its best round."""
        return as_model(
            self.trees[: len(self.trees) - len(self.validation_rmse) + self.best_round],
            self.bins,
        )

    def rmse_by_round(self, rows: DataFrame | BinnedRows) -> list[float]:
        """Compute the RMSE of unclipped predictions on ``rows`` after each round, in a single pass."""
        if isinstance(rows, DataFrame):
            rows = binned(rows.withColumn("draw", F.lit(0)), self.bins)
        with Residuals(rows, _TREES_PER_RESIDUAL) as residuals:
            return residuals.rmse_by_tree(self.trees)[-len(self.validation_rmse) :]


class Trial(NamedTuple):
    settings: TreeSettings
    best_round: int
    validation_rmse: float


@contextmanager
def cached(rows: BinnedRows) -> Iterator[BinnedRows]:
    """Persist ``rows`` for repeated boosting passes and unpersist on exit."""
    rows.blocks.persist(CACHED)
    try:
        yield rows
    finally:
        rows.blocks.unpersist()


def rounds_until_early_stop(errors: Sequence[float], patience: int) -> int:
    """Return the minimum number of rounds left until ``patience`` consecutive rounds show no improvement."""
    best_round = errors.index(min(errors)) + 1 if errors else 1
    return best_round + patience - len(errors)


def fit_trees(
    train: DataFrame,
    validation: DataFrame,
    settings: TreeSettings,
    max_rounds: int,
    patience: int,
    seed: int = SEED,
    from_mean: bool = False,
) -> BoostedTrees:
    """Bin ratings with a fully assembled ``features`` vector, run ``boost`` and add the training RMSE.

    Rows are sampled by their ``draw`` column. If it is missing, identical rows are sampled together.
    """
    train, validation = (
        (
            df
            if "draw" in df.columns
            else df.withColumn("draw", F.xxhash64("features", "rating"))
        )
        for df in (train, validation)
    )
    bins = Bins.of(bound_sample(train))
    with cached(binned(train, bins)) as train_binned, cached(
        binned(validation, bins)
    ) as val_binned:
        ensemble = boost(
            train_binned, val_binned, settings, max_rounds, patience, seed, from_mean
        )
        return ensemble._replace(train_rmse=ensemble.rmse_by_round(train_binned))


def boost(
    train: BinnedRows,
    validation: BinnedRows,
    settings: TreeSettings,
    max_rounds: int,
    patience: int,
    seed: int = SEED,
    from_mean: bool = False,
) -> BoostedTrees:
    """Boost for up to ``max_rounds``, stopping early once validation error has not improved for ``patience`` rounds.

    Trees are fitted in batches that end at the earliest possible stopping round, so none is refitted or wasted.
    Each batch is evaluated in one pass over the validation set. The first tree has weight 1 and later trees are
    scaled by the learning rate. ``from_mean`` initializes with the mean rating instead and scales every tree.
    """
    with Residuals(train, _TREES_PER_RESIDUAL) as train_residuals, Residuals(
        validation, _TREES_PER_RESIDUAL
    ) as val_residuals:
        trees, errors = [], []
        if from_mean:
            trees += TreeSettings(depth=0).estimator(1, seed).fit(train_residuals, 1.0)
            val_residuals.subtract(trees[:1])
        while rounds := min(
            rounds_until_early_stop(errors, patience), max_rounds - len(errors)
        ):
            new_trees = settings.estimator(rounds, seed + len(errors)).fit(
                train_residuals, settings.learning_rate if trees else 1.0
            )
            errors += val_residuals.rmse_by_tree(new_trees)
            val_residuals.subtract(new_trees)
            trees += new_trees
    return BoostedTrees(trees, train.bins, errors)


def propose_settings(count: int, seed: int = SEED) -> list[TreeSettings]:
    """Sample hyperparameters with a Latin hypercube, covering each range evenly regardless of the trial count."""
    rng = random.Random(seed)

    def sample_range(low: float, high: float, logarithmic: bool = False) -> list[float]:
        quantiles = [
            (stratum + rng.random()) / count
            for stratum in rng.sample(range(count), count)
        ]
        return [
            low * (high / low) ** q if logarithmic else low + (high - low) * q
            for q in quantiles
        ]

    return [
        TreeSettings(
            int(depth), learning_rate, row_share, round(min_leaf_rows), feature_share
        )
        for depth, learning_rate, row_share, min_leaf_rows, feature_share in zip(
            sample_range(4, 9),
            sample_range(0.01, 0.3, logarithmic=True),
            sample_range(0.1, 1.0),
            sample_range(1, 100, logarithmic=True),
            sample_range(0.3, 1.0),
        )
    ]


def search_settings(
    sample: BinnedRows, validation: BinnedRows, budget: TrainingBudget, seed: int = SEED
) -> list[Trial]:
    """Run hyperparameter trials concurrently, fitting on ``sample`` and evaluating on the full ``validation`` set."""

    def run_trial(settings: TreeSettings) -> Trial:
        ensemble = boost(
            sample, validation, settings, budget.trial_rounds, budget.patience, seed
        )
        log.info(
            "RMSE %.4f at round %d with %s.",
            min(ensemble.validation_rmse),
            ensemble.best_round,
            settings,
        )
        return Trial(settings, ensemble.best_round, min(ensemble.validation_rmse))

    trial_fns = [
        partial(run_trial, settings)
        for settings in propose_settings(budget.trials, seed)
    ]
    return run_concurrently(
        SparkSession.active(), *trial_fns, workers=budget.parallel_trials
    )


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest validation RMSE, breaking ties by the earliest trial."""
    return min(trials, key=lambda trial: trial.validation_rmse)
