"""Collaborative filtering queries."""

from pyspark.sql import DataFrame, SparkSession

from ratingloom.domain import PAIR_KEYS
from ratingloom.models import biases, factors, recommender
from ratingloom.operators import affinity, co_rating, graphs
from ratingloom.plans.book_data import BookData


def user_book_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regularized user and book biases, separating a user's rating tendency from a book's quality."""
    return biases.fit_biases(
        biases.aggregate_pair_ratings(BookData(spark, data_dir).ratings)
    ).long_form()


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs in the 5-core, where every user has at least five books and every book at least five users."""
    return graphs.compute_k_core(BookData(spark, data_dir).ratings)


def co_rating_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's ten nearest neighbours by shared raters, normalized for popularity."""
    return co_rating.book_neighbours(BookData(spark, data_dir).ratings)


def neighbour_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test rating from the user's ratings of the book's nearest neighbours."""
    data = BookData(spark, data_dir)
    neighbours = co_rating.book_neighbours(data.ratings)
    return co_rating.predict_from_neighbours(
        data.targets, data.ratings, data.history(), neighbours
    )


def user_genre_author_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test pair's affinity from the user's ratings of other books with the same author or genres."""
    data = BookData(spark, data_dir)
    return affinity.genre_and_author_affinity(
        data.targets, data.ratings, data.catalog, data.genre_tags
    )


def factor_model_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the validation ratings from biases and ten latent factors fitted on the training set."""
    split = BookData(spark, data_dir).split(authors=False)
    return factors.predict_ratings(
        split.train, split.validation.select(*PAIR_KEYS, "event_time", "rating")
    )


def recommend_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten books for each user in the training set, excluding books they rated in that set."""
    return recommender.recommend(BookData(spark, data_dir).split(authors=False).train)
