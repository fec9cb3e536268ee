"""Data quality reports for issues that can silently degrade model accuracy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingloom.domain import CATEGORICAL_FEATURES, PAIR_KEYS, TEST, TRAIN
from ratingloom.functions.numbers import clip
from ratingloom.operators.history import ENTITIES, RatingHistory
from ratingloom.operators.joins import lookup_join, semi_join, anti_join, union_all
from ratingloom.runtime import materialize


def find_orphan_keys(df: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values missing from ``reference`` as ``missing_id``, with a row count for each."""
    key_counts = df.groupBy(key).agg(F.count("*").alias("row_count"))
    return anti_join(key_counts, reference, key).withColumnRenamed(key, "missing_id")


def history_coverage(df: DataFrame, history: RatingHistory) -> DataFrame:
    """Count the rows of ``df`` by whether their user, book and author appear in ``history``."""
    flag_cols = [f"{entity}_known" for entity in ENTITIES]
    for entity, flag_col in zip(ENTITIES, flag_cols):
        df = lookup_join(
            df, history.stats[entity].withColumn(flag_col, F.lit(True)), f"{entity}_id"
        )
    counts = (
        df.fillna(False, flag_cols)
        .groupBy(flag_cols)
        .agg(F.count("*").alias("row_count"))
    )
    return counts.withColumn(
        "row_share", F.col("row_count") / F.sum("row_count").over(Window.partitionBy())
    )


def find_leaked_pairs(targets: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return the test rows whose user already read or shelved the book.

    Both inputs must already be processed by ``remap_books``.
    """
    events = semi_join(interactions.filter("has_read IN (0, 1)"), targets, PAIR_KEYS)
    per_edition = events.groupBy(*PAIR_KEYS, "book_id_original").agg(
        F.expr("count_if(has_read = 1) AS reads"),
        F.expr("count_if(has_read = 0) AS shelvings"),
        F.expr("count(rating) FILTER (WHERE has_read = 1) AS ratings"),
        F.expr("sum(rating) FILTER (WHERE has_read = 1) AS total"),
    )
    per_edition = materialize(per_edition, "leaked-editions")
    per_book = per_edition.groupBy(*PAIR_KEYS).agg(
        F.sum("reads").alias("all_reads"),
        F.sum("shelvings").alias("shelved_rows"),
        F.try_divide(F.sum("total"), F.sum("ratings")).alias("known_rating"),
    )
    matched = lookup_join(
        lookup_join(targets, per_book, PAIR_KEYS, "inner"),
        per_edition,
        [*PAIR_KEYS, "book_id_original"],
    )
    return matched.selectExpr(
        "row_ord",
        "user_id",
        "book_id_original AS book_id",
        "coalesce(reads, 0) AS same_edition_reads",
        "all_reads - coalesce(reads, 0) AS other_edition_reads",
        "shelved_rows",
        "known_rating",
    )


def category_drift(
    facts: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Compare each feature's train and test distributions; ``distance`` is the total variation distance.

    Each feature is aggregated separately from materialized columns, so no task holds every feature's categories.
    """
    source_counts = [
        F.count_if(F.col("source") == source).alias(source) for source in (TRAIN, TEST)
    ]
    facts = materialize(facts.select("source", *features), "categories")
    category_counts = union_all(
        facts.groupBy(name)
        .agg(*source_counts)
        .select(
            F.lit(name).alias("feature"), F.isnull(name).alias("is_null"), TRAIN, TEST
        )
        for name in features
    )
    # Add a zero-count placeholder per feature so that empty input still produces a full report.
    placeholders = facts.sparkSession.range(1).select(
        F.explode(F.lit(list(features))), F.lit(False), F.lit(0), F.lit(0)
    )
    train_count, test_count = facts.agg(*source_counts).first()
    frequency_diff_sql = (
        f"abs(try_divide(train, {train_count}) - try_divide(test, {test_count}))"
    )
    return (
        category_counts.union(placeholders)
        .groupBy("feature")
        .agg(
            F.expr("count_if(train > 0) AS train_categories"),
            F.expr("count_if(test > 0) AS test_categories"),
            F.expr("sum(IF(train = 0, test, 0)) AS unseen_test_rows"),
            F.expr("sum(IF(is_null, train, 0)) AS train_null_rows"),
            F.expr("sum(IF(is_null, test, 0)) AS test_null_rows"),
            clip(F.expr(f"sum({frequency_diff_sql}) / 2"), 0.0, 1.0).alias("distance"),
        )
    )
