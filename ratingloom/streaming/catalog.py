"""Incrementally maintain the mapping from editions to canonical books as listings arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.operators.editions import GROUP_KEYS, with_group_keys
from ratingloom.operators.joins import lookup_join
from ratingloom.streaming.sinks import StreamJob, upsert_changes


def track_edition_map(
    listings_df: DataFrame, folder, every: str | None = None
) -> StreamJob:
    """Maintain each book's canonical id, updating existing entries when a smaller id joins their group.

    A single aggregation holds two kinds of state: the latest listing per id and the minimum id per edition group.
    The stored map has the same two row types, and each id row references its group row. Updating one group row
    therefore updates all of its members, and no batch has to read the map.
    """
    keyed_df = with_group_keys(listings_df).select(
        "row_ord", F.expr("book_id AS id"), F.struct(*GROUP_KEYS).alias("keys")
    )
    state_df = (
        keyed_df.selectExpr("*", "stack(2, id, NULL, NULL, keys) AS (book_id, group)")
        .groupBy("book_id", "group")
        .agg(
            F.max_by("keys", "row_ord").alias("keys"),
            F.min("id").alias("group_id"),
            F.count("*").alias("listing_count"),
        )
    )
    job = upsert_changes(state_df, ["book_id", "group"], folder, every)
    return StreamJob(job.query, lambda: _edition_map_entries(job.read()))


def _edition_map_entries(state_df: DataFrame) -> DataFrame:
    groups_df = state_df.filter("book_id IS NULL").select("keys.*", "group_id")
    books_df = state_df.filter("book_id IS NOT NULL").select(
        "book_id", "keys.*", "listing_count"
    )
    entries_df = lookup_join(books_df, groups_df, GROUP_KEYS)
    return entries_df.selectExpr(
        "book_id", "group_id AS canonical_id", *GROUP_KEYS, "listing_count"
    )
