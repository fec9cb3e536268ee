"""Queries for the temporal split and rating history statistics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratingloom.domain import HISTORY_FEATURES, PAIR_KEYS, TEST, TRAIN
from ratingloom.models.encoding import TargetEncoding
from ratingloom.models.features import encoded_name
from ratingloom.operators import facts, history, popularity, sampling, scoring, temporal
from ratingloom.plans import preparation
from ratingloom.plans.book_data import BookData
from ratingloom.runtime import (
    run_concurrently,
    materialize,
    create_report_df,
    repartition_if_small,
    work_folder,
)
from ratingloom.sources.store import Table

_FOLD_PERCENTS = (50, 60, 70, 80, 90)


def _fold_split_points(data: BookData) -> dict[int, temporal.SplitPoint]:
    return dict(
        zip(
            _FOLD_PERCENTS,
            temporal.split_points(
                data.reads, [percent / 100 for percent in _FOLD_PERCENTS]
            ),
        )
    )


def temporal_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact cutoffs that put 50 to 90 percent of read events into training, with the split sizes."""
    rows = [
        (percent, *point, point.passed)
        for percent, point in _fold_split_points(BookData(spark, data_dir)).items()
    ]
    return create_report_df(
        spark,
        rows,
        "train_percent int, cut_time timestamp_ntz, train_rows bigint, validation_rows bigint, "
        "first_validation_time timestamp_ntz, passed boolean",
    )


def approx_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cutoff for every training percentage from 1 to 99 in a single pass."""
    return temporal.approximate_cuts(BookData(spark, data_dir).reads, range(1, 100))


def temporal_split(
    spark: SparkSession, data_dir: str, cut: datetime | None = None
) -> DataFrame:
    """Label timestamped ratings as train up to ``cut`` (by default the 80% cutoff) and as validation after it."""
    return (
        BookData(spark, data_dir)
        .split(cut)
        .labelled()
        .select("side", *PAIR_KEYS, "author_id", "rating", "event_time")
    )


def check_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range of each split; fail if either is empty or they overlap."""
    return temporal.summarize_splits(
        BookData(spark, data_dir).split(authors=False).labelled()
    )


def tuning_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic 20% sample of the training set used for hyperparameter tuning."""
    train = BookData(spark, data_dir).split(authors=False).train
    return sampling.sample_fraction(train).select(*sampling.RATING_IDENTITY)


def history_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean for every user, book and author."""
    return BookData(spark, data_dir).history().long_form()


def validation_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user, book and author history features for each validation rating from the training set."""
    data = BookData(spark, data_dir)
    split = data.split()
    features = data.history(split.cut).attach(split.validation)
    return features.select(
        *PAIR_KEYS, "author_id", "event_time", "rating", *HISTORY_FEATURES
    )


def scoring_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user, book and author history features for each test pair from all ratings."""
    data = BookData(spark, data_dir)
    features = data.history().attach(data.authored_targets)
    return features.select("row_ord", *PAIR_KEYS, "book_id_original", *HISTORY_FEATURES)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's history features from earlier ratings only, to prevent target leakage."""
    features = history.point_in_time_features(
        BookData(spark, data_dir).authored_ratings
    )
    return features.select(*PAIR_KEYS, "event_time", "rating", *HISTORY_FEATURES)


def trailing_book_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each book's ratings per day and over the preceding 30-day and 365-day windows."""
    return history.trailing_activity(BookData(spark, data_dir).ratings)


def _fit_encoding(
    data: BookData, workdir: str | None
) -> tuple[TargetEncoding, DataFrame]:
    """Fit the target encoding on the training set, and return it with the imputed test rows."""
    features, cut = run_concurrently(
        data.spark,
        lambda: preparation.tabular_features(data),
        lambda: temporal.cut_time(data.reads),
    )
    train = temporal.TimeSplit(
        facts.filter_by_tag(features, TRAIN).filter("rating IS NOT NULL"), cut
    ).train
    encoding = TargetEncoding.fit(train, work_folder(data.spark, workdir, "encoding"))
    return encoding, facts.filter_by_tag(features, TEST)


def category_target_means(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Fit and store the smoothed mean rating of every category in the training set."""
    encoding, _ = _fit_encoding(BookData(spark, data_dir), workdir)
    return encoding.table()


def encode_categoricals(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Target-encode the categorical features of the test rows; unseen categories get the global mean."""
    encoding, test_df = _fit_encoding(BookData(spark, data_dir), workdir)
    return encoding.apply(test_df).select(
        "row_ord", *map(encoded_name, encoding.features)
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of five baseline predictors over five successive temporal splits."""
    data = BookData(spark, data_dir)
    ratings, split_points = run_concurrently(
        spark,
        lambda: materialize(repartition_if_small(data.authored_ratings)),
        lambda: _fold_split_points(data),
    )
    return scoring.backtest(
        ratings, {percent: point.cut_time for percent, point in split_points.items()}
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter users, books and authors by share of ratings, using bounded memory."""
    data = BookData(spark, data_dir)
    return popularity.find_heavy_hitters(
        data.authored_ratings, size=data.rated_reads.count()
    )


def approx_genre_readers(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Store monthly reader sketches per genre, and estimate distinct readers per month, per year and overall."""
    data = BookData(spark, data_dir)
    sketches = popularity.monthly_reader_sketches(data.ratings, data.genre_tags)
    return popularity.estimate_readers_by_period(
        Table(spark, work_folder(spark, workdir, "genre_readers")).replace(sketches)
    )
