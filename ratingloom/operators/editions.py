"""Deduplication of book editions to one canonical id.

Listings with the same normalised title and author form an edition group, which is identified by its
smallest ``book_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.functions.text import normalize_text
from ratingloom.operators.joins import first_per_key, lookup_join

GROUP_KEYS = ("title_key", "author_key")


def first_listings(books: DataFrame) -> DataFrame:
    """Deduplicate by ``book_id``, keeping the first listing."""
    return first_per_key(books, "book_id", "row_ord").drop("row_ord")


def with_group_keys(books: DataFrame, null_as: str | None = "nan") -> DataFrame:
    """Add the normalised title and author columns used to group editions."""
    keys = [normalize_text(column, null_as) for column in ("title", "author_name")]
    return books.withColumns(dict(zip(GROUP_KEYS, keys)))


def group_listings(books: DataFrame, null_as: str | None = "nan") -> DataFrame:
    """Add ``group_id``, the smallest book id in each listing's edition group.

    A null title or author is replaced with ``null_as``, so an author's untitled books form one
    group. If ``null_as`` is None, such listings are left ungrouped.
    """
    listings = with_group_keys(books, null_as)
    groups = listings.groupBy(*GROUP_KEYS).agg(F.min("book_id").alias("group_id"))
    grouped = lookup_join(listings, groups, GROUP_KEYS).drop(*GROUP_KEYS)
    return grouped.withColumn("group_id", F.coalesce("group_id", "book_id"))


def _last_group_id() -> Column:
    return F.max_by("group_id", "row_ord").alias("canonical_id")


def map_canonical_ids(listings: DataFrame) -> DataFrame:
    """Map each ``book_id`` to ``canonical_id``, the ``group_id`` of its last listing."""
    return listings.groupBy("book_id").agg(_last_group_id())


def edition_counts(listings: DataFrame) -> DataFrame:
    """Count the distinct book ids in each edition group."""
    return (
        listings.groupBy("group_id")
        .agg(F.count_distinct("book_id"))
        .toDF("book_id", "edition_count")
    )


def build_edition_table(listings: DataFrame) -> DataFrame:
    """Build the ``map_canonical_ids`` mapping, plus the row and author of each canonical book's representative listing.

    The representative listing is the book's first listing whose ``book_id`` equals its ``group_id``.
    """
    canonical_row = "IF(book_id = group_id, row_ord, NULL)"
    return listings.groupBy("book_id").agg(
        _last_group_id(),
        F.expr(f"min({canonical_row}) AS catalog_row"),
        F.expr(f"min_by(author_id, {canonical_row}) AS catalog_author_id"),
    )


def build_canonical_catalog(books: DataFrame, edition_table: DataFrame) -> DataFrame:
    """Return one metadata row per canonical book: the listing selected by ``build_edition_table``."""
    return books.join(
        edition_table.selectExpr("catalog_row AS row_ord"), "row_ord", "left_semi"
    ).drop("row_ord")


def with_canonical_author(edition_table: DataFrame) -> DataFrame:
    """Return the id mapping with the canonical book's ``author_id``, so that fact tables get both in one join."""
    authors = edition_table.selectExpr(
        "book_id AS canonical_id", "catalog_author_id AS author_id"
    )
    return edition_table.join(authors, "canonical_id").select(
        "book_id", "canonical_id", "author_id"
    )


def remap_books(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace ``book_id`` with its canonical id, non-transitively; ids missing from ``mapping`` are unchanged.

    Each row's original id is preserved as ``book_id_original``. Any other columns of
    ``mapping`` are added to the result.
    """
    if "book_id_original" not in rows.columns:
        rows = rows.withColumn("book_id_original", F.col("book_id"))
    mapped = lookup_join(rows, mapping, "book_id")
    return mapped.withColumn("book_id", F.coalesce("canonical_id", "book_id")).drop(
        "canonical_id"
    )


def longest_descriptions(descriptions: DataFrame) -> DataFrame:
    """Return each book's longest description, breaking ties lexicographically, and its ``candidate_rows`` count."""
    sort_key = F.expr(
        "IF(description IS NULL, NULL, struct(-length(description) AS shortness, description))"
    )
    return descriptions.groupBy("book_id").agg(
        F.min(sort_key)["description"].alias("description"),
        F.count("*").alias("candidate_rows"),
    )


def genre_counts(genre_tags: DataFrame) -> DataFrame:
    """Count the genres of each book. Expects deduplicated tags."""
    return genre_tags.groupBy("book_id").agg(
        F.count("genre_id").alias("book_genres_count")
    )


def find_rating_conflicts(ratings: DataFrame) -> DataFrame:
    """Find users who rated multiple editions of one book, with their minimum, maximum and latest rating."""
    per_edition = ratings.groupBy("user_id", "book_id", "book_id_original").agg(
        F.count("*").alias("rating_count"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.max(F.struct("event_time", "rating")).alias("latest"),
    )
    per_book = per_edition.groupBy("user_id", "book_id").agg(
        F.count("*").alias("edition_count"),
        F.sum("rating_count").alias("rating_count"),
        F.min("min_rating").alias("min_rating"),
        F.max("max_rating").alias("max_rating"),
        F.max("latest")["rating"].alias("latest_rating"),
    )
    return per_book.filter("edition_count >= 2")
