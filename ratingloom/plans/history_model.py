"""A lightweight model that uses only the five history features, needs no feature table and can score a stream."""

from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ratingloom.domain import HISTORY_FEATURES, SEED
from ratingloom.models import boosting
from ratingloom.models.boosting import TrainingBudget, TreeSettings
from ratingloom.models.features import FeatureList
from ratingloom.models.rating_model import RatingModel
from ratingloom.operators.history import point_in_time_features
from ratingloom.operators.joins import HASH_JOIN_CONF
from ratingloom.operators.sampling import with_draw
from ratingloom.operators.temporal import TimeSplit
from ratingloom.plans.book_data import BookData
from ratingloom.runtime import (
    run_concurrently,
    materialize,
    create_report_df,
    scratch_folder,
    temporary_defaults,
)
from ratingloom.sources.store import VersionStore

_RATING_COLUMNS = ("author_id", "book_id", "user_id", "rating", "event_time")


class HistoryFitResult(NamedTuple):
    """The learning curve (RMSE per round) and the validation set with its features."""

    curve: DataFrame
    validation: DataFrame


def load_history_model(spark: SparkSession, workdir) -> RatingModel:
    return RatingModel(
        VersionStore(spark, f"{workdir}/history_model", "history model").latest()
    )


def fit_history_model(
    data: BookData,
    workdir,
    budget: TrainingBudget = TrainingBudget(),
    settings: TreeSettings = TreeSettings(),
    seed: int = SEED,
    leak_free: bool = False,
) -> HistoryFitResult:
    """Train gradient-boosted trees with early stopping on validation error, and save the model at its best round.

    By default, a training row's features aggregate the whole training set, including its own rating.
    With ``leak_free`` they use only earlier ratings, matching the features available at prediction time.
    """
    spark = data.spark
    split = data.split(authors=False)
    features = FeatureList(numeric=HISTORY_FEATURES)
    history = data.history(split.cut).save(scratch_folder(spark, "history"))
    book_history = materialize(history.by_book(data.book_authors), "book-history")

    def build_train_features() -> DataFrame:
        if leak_free:
            train_ratings = TimeSplit(
                data.authored_ratings.select(*_RATING_COLUMNS), split.cut
            ).train
            return point_in_time_features(with_draw(train_ratings, seed))
        return history.attach(with_draw(split.train, seed), book_history)

    validation_features = history.attach(split.validation, book_history).select(
        *_RATING_COLUMNS, *HISTORY_FEATURES
    )
    with temporary_defaults(spark, HASH_JOIN_CONF):
        train_df, validation_df = run_concurrently(
            spark,
            lambda: materialize(
                build_train_features().select("draw", "rating", *HISTORY_FEATURES),
                "train-side",
            ),
            lambda: materialize(validation_features, "validation-side"),
        )
    train = features.assemble_scalars(train_df)
    validation = features.assemble_scalars(validation_df)
    fit = boosting.fit_trees(
        train,
        validation,
        settings,
        budget.history_rounds,
        budget.patience,
        seed,
        from_mean=True,
    )
    rmse_by_round = zip(fit.train_rmse, fit.validation_rmse)

    with VersionStore(spark, f"{workdir}/history_model").new() as folder:
        report = {
            "settings": asdict(settings),
            "best_round": fit.best_round,
            "validation_rmse": min(fit.validation_rmse),
        }
        RatingModel.save(folder, fit.best_model(), features, report)
    rows = [
        (round_no, *rmses, round_no == fit.best_round)
        for round_no, rmses in enumerate(rmse_by_round, start=1)
    ]
    curve = create_report_df(
        spark,
        rows,
        "round_no int, train_rmse double, validation_rmse double, is_best boolean",
    )
    return HistoryFitResult(curve, validation_df)
