"""Popularity metrics: genre rankings, distinct reader estimates and heavy hitters."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.operators.history import ENTITIES, RatingHistory
from ratingloom.operators.joins import lookup_join, top_n_per_key

# Each HyperLogLog sketch has 2**14 registers: at most 16 KiB, with a standard error under 1%.
SKETCH_BITS = 14


def rank_books_by_genre(
    history: RatingHistory, genre_tags: DataFrame, size: int = 10, damping: float = 10
) -> DataFrame:
    """Return the top ``size`` books per genre by mean rating, smoothed with ``damping`` ratings at the global mean."""
    count = F.col("book_ratings_count")
    damped_mean = (
        count * F.col("book_mean_rating") + damping * F.lit(history.overall_mean)
    ) / (count + damping)
    books = history.stats["book"].select(
        "book_id", count.alias("ratings_count"), damped_mean.alias("damped_mean")
    )
    genre_books = genre_tags.join(books, "book_id")
    return top_n_per_key(
        genre_books, "genre_id", [F.round("damped_mean", 9).desc(), "book_id"], size
    )


def monthly_reader_sketches(ratings: DataFrame, genre_tags: DataFrame) -> DataFrame:
    """Compute the rating count and a HyperLogLog sketch of user IDs per genre and month."""
    dated_ratings = ratings.where("event_time IS NOT NULL").withColumn(
        "month", F.trunc(F.to_date("event_time"), "month")
    )
    return (
        lookup_join(dated_ratings, genre_tags, "book_id", "inner")
        .groupBy("genre_id", "month")
        .agg(
            F.count("*").alias("ratings_count"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("readers"),
        )
    )


def estimate_readers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate each genre's distinct readers per month, per year and overall, by merging monthly sketches."""
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        sketches.withColumn("period_label", F.explode(periods))
        .groupBy("genre_id", "period_label")
        .agg(
            F.sum("ratings_count").alias("ratings_count"),
            F.hll_sketch_estimate(F.hll_union_agg("readers")).alias("readers_estimate"),
        )
    )


def find_heavy_hitters(
    ratings: DataFrame, min_support: float = 0.0002, size: int | None = None
) -> DataFrame:
    """Find all users, books and authors with at least ``min_support`` of the ratings, and none below half of that.

    Each task keeps a fixed-size Misra-Gries summary per entity, and only the summaries are shuffled.
    ``count_estimate`` never overcounts, and undercounts by less than ``min_support / 4`` of all ratings.
    ``size`` is the total number of ratings, if already known.
    """
    capacity = int(4 / min_support)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters = {
            entity: pd.Series(index=pd.Index([], dtype="int64"), dtype="int64")
            for entity in ENTITIES
        }
        for batch in batches:
            for entity, previous_counts in counters.items():
                counts = previous_counts.add(
                    batch[f"{entity}_id"].drop_null().to_pandas().value_counts(),
                    fill_value=0,
                )
                if len(counts) > capacity:
                    counts -= np.partition(counts.to_numpy(), -capacity - 1)[
                        -capacity - 1
                    ]
                counters[entity] = counts[counts > 0].astype("int64")
        for entity, counts in counters.items():
            columns = [
                pa.repeat(entity, len(counts)),
                counts.index.to_numpy(),
                counts.to_numpy(),
            ]
            yield pa.record_batch(columns, names=["entity", "entity_id", "count"])

    ids = ratings.select([F.col(f"{entity}_id").cast("bigint") for entity in ENTITIES])
    summaries = ids.mapInArrow(
        summarize_partition, "entity string, entity_id bigint, count bigint"
    )
    estimates = summaries.groupBy("entity", "entity_id").agg(
        F.sum("count").alias("count_estimate")
    )
    return estimates.where(
        F.col("count_estimate")
        >= 0.75 * min_support * (ratings.count() if size is None else size)
    )
