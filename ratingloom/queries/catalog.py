"""Queries on book editions, genres and descriptions."""

from pyspark.sql import DataFrame, SparkSession

from ratingloom.domain import BOOK_ATTRIBUTES, PAIR_KEYS
from ratingloom.operators import editions, graphs, near_duplicates, popularity
from ratingloom.plans.book_data import BookData


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings by edition id, keeping the first. Editions are not merged."""
    return editions.first_listings(BookData(spark, data_dir)["books"]).select(
        "book_id", *BOOK_ATTRIBUTES
    )


def canonical_book_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each edition to the smallest id with the same title and author."""
    return editions.map_canonical_ids(BookData(spark, data_dir).listings)


def canonical_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one metadata row per canonical book, with its edition count."""
    data = BookData(spark, data_dir)
    catalog_with_counts = data.catalog.join(
        editions.edition_counts(data.listings), "book_id"
    )
    return catalog_with_counts.select("book_id", *BOOK_ATTRIBUTES, "edition_count")


def canonical_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating history with canonical book ids and each book's author."""
    ratings = BookData(spark, data_dir).authored_ratings
    return ratings.select(
        *PAIR_KEYS, "book_id_original", "author_id", "rating", "event_time"
    )


def longest_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest description among each book's editions."""
    return BookData(spark, data_dir).descriptions


def distinct_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book-genre bridge table, deduplicated after merging editions."""
    return BookData(spark, data_dir).genre_tags


def book_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct genres across each book's editions. Catalog books without tags get 0."""
    data = BookData(spark, data_dir)
    return editions.genre_counts(
        data.genre_tags.unionByName(
            data.catalog.select("book_id"), allowMissingColumns=True
        )
    )


def edition_rating_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who rated multiple editions of the same canonical book."""
    return editions.find_rating_conflicts(BookData(spark, data_dir).ratings)


def fuzzy_edition_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find books by the same author whose titles differ only in whitespace, punctuation or one typo."""
    return near_duplicates.find_near_duplicate_books(BookData(spark, data_dir).catalog)


def edition_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster editions into connected components by shared id, and compare with the single-hop mapping."""
    return graphs.edition_clusters(BookData(spark, data_dir).listings)


def top_books_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated books per genre, shrinking the means of rarely rated books toward the global mean."""
    data = BookData(spark, data_dir)
    rankings = popularity.rank_books_by_genre(data.history(), data.genre_tags)
    enriched = rankings.join(data["genres"], "genre_id", "left").join(
        data.catalog, "book_id", "left"
    )
    return enriched.select(
        "genre_id",
        "place",
        "genre_name",
        "book_id",
        "title",
        "ratings_count",
        "damped_mean",
    )
