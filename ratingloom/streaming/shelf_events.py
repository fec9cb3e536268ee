"""Streaming jobs over the reading log. ``events_df`` is the input stream, and ``data`` holds the static tables."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.domain import PAIR_KEYS, USER_ATTRIBUTES
from ratingloom.operators import editions, facts
from ratingloom.operators.history import explode_by_entity
from ratingloom.operators.joins import join_dimension, semi_join
from ratingloom.operators.tiles import tiled_join
from ratingloom.plans.book_data import BookData
from ratingloom.runtime import run_concurrently, materialize
from ratingloom.sources.inbox import FeedStore
from ratingloom.sources.store import Table
from ratingloom.streaming.sinks import (
    PERIOD_DAYS,
    StreamJob,
    event_table,
    find_new_events,
    filter_to_batch_keys,
    start,
)


def _remap_book_ids(batch_df: DataFrame, edition_map_df: DataFrame) -> DataFrame:
    return editions.remap_books(
        batch_df, filter_to_batch_keys(edition_map_df, batch_df, "book_id")
    )


def ingest_files(
    inbox_df: DataFrame, folder, feed: str = "train", every: str | None = None
) -> StreamJob:
    """Append the typed records of incoming CSV files to a table, and quarantine invalid files and records."""
    feed_store = FeedStore(inbox_df.sparkSession, f"{folder}/table", feed)
    return start(inbox_df, feed_store.add, feed_store.records, folder, every)


def enrich_ratings(
    events_df: DataFrame, data: BookData, folder, every: str | None = None
) -> StreamJob:
    """Append deduplicated read events, enriched with the canonical book id and cleaned user and book attributes."""
    event_columns = (*PAIR_KEYS, "book_id_original", "rating", "event_time")
    book_columns = ("author_id", "publication_year", "avg_rating")
    users_df, books_df = run_concurrently(
        data.spark,
        lambda: data.repaired_users,
        lambda: materialize(data.catalog.select("book_id", *book_columns), "catalog"),
    )
    table = event_table(data.spark, f"{folder}/table", "event_time")

    def write_batch(batch_df: DataFrame, idempotency_key: str) -> None:
        incoming_df = batch_df.selectExpr(
            "user_id", "book_id AS book_id_original", "rating", "event_time"
        )
        # Look up each edition's canonical book and attributes first, so the events get both in a single join.
        remapped_df = materialize(
            _remap_book_ids(batch_df.select("book_id").distinct(), data.moved_editions),
            "batch-editions",
        )
        batch_books_df = join_dimension(
            remapped_df,
            filter_to_batch_keys(books_df, remapped_df, "book_id"),
            "book_id",
        )
        with_users_df = join_dimension(
            find_new_events(incoming_df, table),
            filter_to_batch_keys(users_df, batch_df, "user_id"),
            "user_id",
        )
        enriched_df = join_dimension(with_users_df, batch_books_df, "book_id_original")
        table.append(
            enriched_df.select(*event_columns, *USER_ATTRIBUTES, *book_columns),
            idempotency_key,
        )

    return start(facts.read_rows(events_df), write_batch, table.read, folder, every)


def track_rating_stats(
    events_df: DataFrame, data: BookData, folder, every: str | None = None
) -> StreamJob:
    """Maintain the rating count, mean rating and latest event time of every user, book and author.

    Each batch is pre-aggregated by edition before joining the edition map, so a hot book does not skew the join.
    """
    stat_columns = ("ratings_count", "rating_total", "last_event_time")

    def aggregate_stats(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[
                agg_fn(name).alias(name)
                for agg_fn, name in zip((F.sum, F.sum, F.max), stat_columns)
            ]
        )

    table = Table(
        data.spark,
        f"{folder}/table",
        combine=lambda df: aggregate_stats(df, "entity", "entity_id"),
    )

    def write_batch(batch_df: DataFrame, idempotency_key: str) -> None:
        ratings_df = batch_df.select(
            *PAIR_KEYS, F.lit(1).cast("long"), "rating", "event_time"
        ).toDF(*PAIR_KEYS, *stat_columns)
        book_stats_df = _remap_book_ids(
            materialize(aggregate_stats(ratings_df, "book_id"), "edition-totals"),
            data.edition_map_with_author,
        )
        user_stats_df = explode_by_entity(ratings_df, *stat_columns, entities=["user"])
        table.upsert(
            user_stats_df.union(
                explode_by_entity(
                    book_stats_df, *stat_columns, entities=["book", "author"]
                )
            ),
            idempotency_key,
        )

    def read_stats() -> DataFrame:
        mean_expr = "rating_total / ratings_count AS mean_rating"
        return table.read().selectExpr(
            "entity", "entity_id", "ratings_count", mean_expr, "last_event_time"
        )

    return start(
        facts.read_rows(events_df).filter("rating IS NOT NULL"),
        write_batch,
        read_stats,
        folder,
        every,
    )


def _timed_shelf_events(events_df: DataFrame) -> DataFrame:
    return events_df.filter("has_read IN (0, 1) AND event_time IS NOT NULL")


def track_shelves(
    events_df: DataFrame, data: BookData, folder, every: str | None = None
) -> StreamJob:
    """Maintain the latest state of each user-book pair. Event time ties go to reads, then to the higher rating."""

    def combine(states_df: DataFrame) -> DataFrame:
        merged_df = states_df.groupBy(*PAIR_KEYS).agg(
            F.expr("max(struct(last_event_time, has_read, rating)) AS last"),
            F.min("first_event_time").alias("first_event_time"),
        )
        return merged_df.select(
            *PAIR_KEYS,
            "last.has_read",
            "last.rating",
            "first_event_time",
            "last.last_event_time",
        )

    table = Table(data.spark, f"{folder}/table", combine=combine)

    def write_batch(batch_df: DataFrame, idempotency_key: str) -> None:
        states_df = _remap_book_ids(batch_df, data.moved_editions).selectExpr(
            *PAIR_KEYS,
            "has_read",
            "IF(has_read = 1, rating, NULL) AS rating",
            "event_time AS first_event_time",
            "event_time AS last_event_time",
        )
        table.upsert(states_df, idempotency_key)

    return start(_timed_shelf_events(events_df), write_batch, table.read, folder, every)


def track_daily_activity(
    events_df: DataFrame, folder, late_after_days: int = 7, every: str | None = None
) -> StreamJob:
    """Maintain each day's row count, distinct user count and mean rating, counting very late rows separately.

    A second table stores the distinct (day, user) pairs, so that each user is counted only once per day.
    """

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy("event_day").sum().toDF(*df.columns)

    daily_table = Table(events_df.sparkSession, f"{folder}/table", combine=combine)
    visits_table = event_table(events_df.sparkSession, f"{folder}/visits", "event_day")

    def write_batch(batch_df: DataFrame, idempotency_key: str) -> None:
        visits_df = batch_df.filter("on_time").select("event_day", "user_id")
        new_visits_df = visits_table.append(
            find_new_events(visits_df, visits_table), idempotency_key
        )
        increments_df = batch_df.selectExpr(
            "event_day",
            "bigint(on_time) AS row_count",
            "0L AS user_count",
            "bigint(is_read) AS read_rows",
            "bigint(is_read AND rating IS NOT NULL) AS ratings",
            "IF(is_read, rating, NULL) AS rating_total",
            "bigint(NOT on_time) AS late_rows",
        ).unionByName(
            new_visits_df.selectExpr("event_day", "1L AS user_count"),
            allowMissingColumns=True,
        )
        daily_table.upsert(increments_df, idempotency_key)

    def read_activity() -> DataFrame:
        mean_expr = "try_divide(rating_total, ratings) AS mean_rating"
        return daily_table.read().selectExpr(
            "event_day", "row_count", "user_count", "read_rows", mean_expr, "late_rows"
        )

    dated_df = events_df.filter("event_time IS NOT NULL").withColumn(
        "event_day", F.to_date("event_time")
    )
    flagged_df = dated_df.withColumn(
        "on_time", F.datediff("batch_day", "event_day") <= late_after_days
    )
    return start(
        flagged_df.withColumn("is_read", F.expr("on_time AND has_read <=> 1")),
        write_batch,
        read_activity,
        folder,
        every,
    )


def match_shelvings_to_reads(
    events_df: DataFrame,
    data: BookData,
    folder,
    within_days: int = 90,
    every: str | None = None,
) -> StreamJob:
    """Join each shelving event to every later read of the same user-book pair within ``within_days``.

    A second table stores the distinct events as join state. A match is appended once both events have arrived.
    """
    matches_table = Table(data.spark, f"{folder}/table")
    state_table = event_table(data.spark, f"{folder}/events", "event_time")

    def write_batch(batch_df: DataFrame, idempotency_key: str) -> None:
        is_first_batch = not state_table.exists()
        incoming_df = _remap_book_ids(batch_df, data.moved_editions).select(
            *PAIR_KEYS, "has_read", "event_time"
        )
        new_df = state_table.append(
            find_new_events(incoming_df, state_table), idempotency_key
        )
        if is_first_batch:
            matches_df = _reads_after_shelvings(new_df, new_df, within_days)
        else:
            candidates_df = materialize(
                semi_join(
                    state_table.read_near(new_df, math.ceil(within_days / PERIOD_DAYS)),
                    new_df,
                    PAIR_KEYS,
                ),
                "near",
            )
            new_shelving_matches_df = _reads_after_shelvings(
                new_df, candidates_df, within_days
            )
            matches_df = new_shelving_matches_df.union(
                _reads_after_shelvings(candidates_df, new_df, within_days)
            ).distinct()
        matches_table.append(matches_df, idempotency_key)

    return start(
        _timed_shelf_events(events_df), write_batch, matches_table.read, folder, every
    )


def _reads_after_shelvings(
    earlier_df: DataFrame, later_df: DataFrame, within_days: int
) -> DataFrame:
    """Join the shelving events in ``earlier_df`` to the read events in ``later_df``.

    Event times are bucketed into periods of ``within_days``. A shelving is joined only to reads in the same
    or the next period, so the range join never scans a pair's full history.
    """
    period_expr = f"floor(unix_date(to_date(event_time)) / {within_days})"
    shelvings_df = earlier_df.filter("has_read = 0").selectExpr(
        *PAIR_KEYS,
        "event_time AS shelved_at",
        f"explode(array({period_expr}, {period_expr} + 1)) AS period",
    )
    reads_df = later_df.filter("has_read = 1").selectExpr(
        *PAIR_KEYS, "event_time AS read_at", f"{period_expr} AS period"
    )
    return (
        tiled_join(shelvings_df, reads_df, [*PAIR_KEYS, "period"])
        .filter(
            f"read_at > shelved_at AND read_at - shelved_at <= INTERVAL {within_days} DAYS"
        )
        .selectExpr(
            *PAIR_KEYS,
            "shelved_at",
            "read_at",
            "double(CAST(read_at - shelved_at AS decimal(18, 6))) / 86400 AS wait_days",
        )
    )
