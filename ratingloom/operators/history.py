"""Historical rating features for users, books and authors."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingloom.domain import HISTORY_FEATURES
from ratingloom.operators.joins import join_dimension, lookup_join, row_hash, union_all
from ratingloom.operators.ordering import with_copy_number
from ratingloom.runtime import run_concurrently, materialize, repartition_if_small
from ratingloom.sources.store import VersionStore

ENTITIES = ("user", "book", "author")

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0 00:00:00.000001' DAY TO SECOND"
_PRIOR_EVENTS_FRAME = f"ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND {_MICROSECOND} PRECEDING"


def explode_by_entity(
    ratings: DataFrame, *columns: str, entities: Sequence[str] = ENTITIES
) -> DataFrame:
    """Unpivot each rating into one row per non-null entity id, with ``entity``, ``entity_id`` and ``columns``."""
    stack_args = ", ".join(f"'{entity}', {entity}_id" for entity in entities)
    stacked = ratings.selectExpr(
        f"stack({len(entities)}, {stack_args}) AS (entity, entity_id)", *columns
    )
    return stacked.filter("entity_id IS NOT NULL")


def mean_rating(ratings: DataFrame) -> float | None:
    """Return the mean of all ratings, or None if there are none."""
    return ratings.agg(F.avg("rating")).first()[0]


def fill_cold_start(df: DataFrame, overall_mean: Column) -> DataFrame:
    """Default entities without history to a zero count and the overall mean, and drop ``author_ratings_count``."""
    defaults = {
        name: F.lit(0) if name.endswith("_count") else overall_mean
        for name in HISTORY_FEATURES
    }
    filled = df.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )
    return filled.drop("author_ratings_count")


@dataclass(frozen=True)
class RatingHistory:
    """Per-entity rating statistics that can be joined onto other DataFrames."""

    stats: Mapping[str, DataFrame]
    overall_mean: float | None

    @classmethod
    def of(
        cls, ratings: DataFrame, remap: Callable[[DataFrame], DataFrame] | None = None
    ) -> RatingHistory:
        """Compute the statistics of ``ratings``.

        If the ratings still use edition ids, ``remap`` must map a DataFrame to canonical book ids and add their
        authors. It is applied to per-edition aggregates, so the raw ratings are never shuffled.
        """
        aggregations = [F.count("rating").alias("n"), F.sum("rating").alias("total")]
        per_user = ratings.groupBy("user_id").agg(*aggregations)
        if remap:
            per_book = remap(ratings.groupBy("book_id").agg(*aggregations))
        else:
            per_book = ratings.groupBy("book_id", "author_id").agg(*aggregations)
        # Materialize so that book stats, author stats and the overall mean share one scan of the ratings.
        per_book = materialize(per_book, "book-totals")
        stats = {
            entity: subtotals.groupBy(f"{entity}_id").agg(
                F.try_divide(F.sum("total"), F.sum("n")).alias(f"{entity}_mean_rating"),
                F.sum("n").alias(f"{entity}_ratings_count"),
            )
            for entity, subtotals in zip(ENTITIES, (per_user, per_book, per_book))
        }
        return cls(
            stats, per_book.selectExpr("try_divide(sum(total), sum(n))").first()[0]
        )

    def long_form(self) -> DataFrame:
        """Return the statistics of all entities as one long-format DataFrame."""
        return union_all(
            stats.filter(f"{entity}_id IS NOT NULL").selectExpr(
                f"'{entity}' AS entity",
                f"{entity}_id AS entity_id",
                f"{entity}_ratings_count AS ratings_count",
                f"{entity}_mean_rating AS mean_rating",
            )
            for entity, stats in self.stats.items()
        )

    def attach(self, df: DataFrame, books: DataFrame | None = None) -> DataFrame:
        """Join the five history features onto ``df`` by user, book and author id.

        Passing ``books`` from ``by_book`` skips the author join, so ``df`` does not need an author id.
        """
        dimensions = (
            self.stats if books is None else {"user": self.stats["user"], "book": books}
        )
        for entity, stats in dimensions.items():
            df = join_dimension(df, stats, f"{entity}_id")
        return fill_cold_start(df, F.lit(self.overall_mean))

    def by_book(self, books: DataFrame) -> DataFrame:
        """Join book and author statistics onto ``books``, adding rows for rated ids that are missing from it."""
        return join_dimension(books, self.stats["author"], "author_id").join(
            self.stats["book"], "book_id", "full"
        )

    def attach_to_details(
        self, users: DataFrame, books: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Join the statistics onto the user and book dimensions, adding rows for rated ids missing from them.

        Joining to both results and applying ``fill_cold_start`` gives the same features as ``attach``.
        """
        users = users.drop(*HISTORY_FEATURES)
        books = books.drop(*HISTORY_FEATURES)
        return users.join(self.stats["user"], "user_id", "full"), self.by_book(books)

    def save(self, path) -> RatingHistory:
        """Write the statistics as a new version at ``path`` and return the reloaded history."""
        spark = self.stats["user"].sparkSession
        with VersionStore(spark, path).new() as version_dir:
            writes = [
                partial(stats.write.parquet, f"{version_dir}/{entity}")
                for entity, stats in self.stats.items()
            ]
            run_concurrently(spark, *writes)
            (version_dir / "overall_mean.json").write_json(self.overall_mean)
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path) -> RatingHistory:
        version_dir = VersionStore(spark, path, "rating history").latest()
        stats = {
            entity: spark.read.parquet(f"{version_dir}/{entity}") for entity in ENTITIES
        }
        return cls(stats, (version_dir / "overall_mean.json").read_json())


def _entity_keys(entity: str) -> list[str]:
    return [] if entity == "overall" else [f"{entity}_id"]


def _prior_totals(
    ratings: DataFrame, keys: Sequence[str], order_by: str, prefix: str
) -> DataFrame:
    """Return the running rating count and sum per ``keys``, excluding the current ``order_by`` value."""
    totals = ratings.groupBy(*keys, order_by).agg(
        F.count("rating").alias("n"), F.sum("rating").alias("total")
    )
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_sums = [
        F.zeroifnull(F.sum(name).over(prior_window)).alias(f"{prefix}_{name}")
        for name in ("n", "total")
    ]
    return totals.select(*keys, order_by, *running_sums)


def _stat_columns(entity: str, count: str, total: str) -> dict[str, Column]:
    """Build the entity's mean and count columns from SQL expressions, falling back to existing values on null."""
    expressions = {
        f"{entity}_mean_rating": f"try_divide({total}, {count})",
        f"{entity}_ratings_count": count,
    }
    return {
        name: F.coalesce(F.expr(expression), name)
        for name, expression in expressions.items()
    }


def _with_intraday_stats(
    df: DataFrame, opening_totals: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute each row's statistics from start-of-day totals plus strictly earlier ratings on the same day.

    ``opening_totals`` are unioned in with a null timestamp so that they sort first. This lets all entities
    share one shuffle by day. Ids without opening totals keep their existing statistics.
    """
    combined = df
    for entity, totals in opening_totals.items():
        combined = combined.unionByName(
            totals.withColumn("_opens", F.lit(entity)), allowMissingColumns=True
        )
    for entity in opening_totals:
        over = f"OVER (PARTITION BY {', '.join(['_day', *_entity_keys(entity)])} {_PRIOR_EVENTS_FRAME})"
        count, total = (
            f"max(IF(_opens = '{entity}', _opening_{name}, NULL)) {over} + coalesce({agg_func}(rating) {over}, 0)"
            for name, agg_func in (("n", "count"), ("total", "sum"))
        )
        combined = combined.withColumns(_stat_columns(entity, count, total))
    return combined.filter("_opens IS NULL").drop(
        "_opens", "_opening_n", "_opening_total"
    )


def _with_stats_by_timestamp(
    df: DataFrame, opening_totals: Mapping[str, DataFrame]
) -> DataFrame:
    """Like ``_with_intraday_stats``, but join per-timestamp totals, for days too large for one window partition."""
    result = df
    for entity, totals in opening_totals.items():
        keys = [*_entity_keys(entity), "_day"]
        intraday_totals = _prior_totals(
            lookup_join(df, totals, keys, "left_semi"), keys, "event_time", "_within"
        )
        result = lookup_join(
            result, lookup_join(intraday_totals, totals, keys), [*keys, "event_time"]
        )
        result = result.withColumns(
            _stat_columns(
                entity, "_opening_n + _within_n", "_opening_total + _within_total"
            )
        )
        result = result.drop(
            "_opening_n", "_opening_total", "_within_n", "_within_total"
        )
    return result


def _with_prior_entity_stats(
    df: DataFrame, entity: str, hot_ids: DataFrame | None
) -> DataFrame:
    """Add the count and mean of the strictly earlier ratings of each row's user, book or author.

    Each regular id is one window partition. Null ids and ``hot_ids`` are salted across tasks
    instead; the statistics of hot ids are computed later.
    """
    key, is_hot = f"{entity}_id", F.lit(False)
    if hot_ids is not None:
        df = lookup_join(df, hot_ids.withColumn("_crowded", F.lit(True)), key)
        is_hot = F.isnotnull("_crowded")
    salted = df.withColumn("scatter", F.when(is_hot | F.isnull(key), row_hash(df)))
    prior_sql = f"(IF(scatter IS NULL, rating, NULL)) OVER (PARTITION BY {key}, scatter {_PRIOR_EVENTS_FRAME})"
    stats = {
        f"{entity}_mean_rating": F.expr(f"avg{prior_sql}"),
        f"{entity}_ratings_count": F.expr(f"count{prior_sql}"),
    }
    return salted.withColumns(stats).drop("scatter", "_crowded")


def with_point_in_time_stats(
    ratings: DataFrame, entities: Sequence[str] = ENTITIES, window_rows: int = 500_000
) -> DataFrame:
    """Add the overall mean and per-entity mean and count of strictly earlier ratings to each timestamped rating.

    An entity ``NAME`` is keyed by ``NAME_id`` and gets ``NAME_mean_rating`` and ``NAME_ratings_count``.
    No window partition exceeds ``window_rows`` ratings, regardless of skew. Hot ids, and all ids of
    low-cardinality entities, are aggregated by day using a single shuffle of the rows.
    """
    events = materialize(
        repartition_if_small(ratings.filter("event_time IS NOT NULL")), "timed-ratings"
    )
    events = events.withColumn("_day", F.to_date("event_time"))
    # Range frame bounds use plain subtraction on an interval since the epoch, but calendar arithmetic on a timestamp.
    is_ntz = dict(events.dtypes)["event_time"] == "timestamp_ntz"
    as_interval, as_timestamp = (
        F.expr(f"event_time {sign} {_EPOCH}" if is_ntz else "event_time")
        for sign in "-+"
    )
    events = events.withColumn("event_time", as_interval)
    counts = union_all(
        events.groupBy(F.col(f"{entity}_id").alias("entity_id"))
        .count()
        .withColumn("entity", F.lit(entity))
        for entity in entities
    ).filter("entity_id IS NOT NULL")
    hot_id = F.when(F.col("count") > window_rows, F.col("entity_id")).alias(
        "crowded_id"
    )
    id_counts, daily_counts = run_concurrently(
        ratings.sparkSession,
        lambda: materialize(
            counts.groupBy("entity", hot_id).agg(F.count("*").alias("ids")), "crowded"
        ),
        lambda: materialize(events.groupBy("_day").count(), "days"),
    )
    mean_daily_rows, max_daily_rows = daily_counts.agg(
        F.avg("count"), F.zeroifnull(F.max("count"))
    ).first()

    daily_inputs, hot_ids = {"overall": events}, {}
    for entity, num_ids, num_hot in sorted(
        id_counts.groupBy("entity").agg(F.sum("ids"), F.count("crowded_id")).collect()
    ):
        key = f"{entity}_id"
        if num_ids <= mean_daily_rows / 2:
            daily_inputs[entity] = events.filter(F.isnotnull(key))
        elif num_hot:
            hot_ids[entity] = id_counts.filter(F.col("entity") == entity).selectExpr(
                f"crowded_id AS {key}"
            )
            daily_inputs[entity] = lookup_join(
                events, hot_ids[entity], key, "left_semi"
            )
    totals = [
        _prior_totals(df, _entity_keys(entity), "_day", "_opening")
        for entity, df in daily_inputs.items()
    ]
    materialized = run_concurrently(
        ratings.sparkSession, *[partial(materialize, df, "openings") for df in totals]
    )
    opening_totals = dict(zip(daily_inputs, materialized))

    # A heavily duplicated row skews its user and its day. Number the duplicates so that they get different salts.
    result = (
        with_copy_number(events)
        if "user" in daily_inputs and max_daily_rows > window_rows
        else events
    )
    for entity in ("overall", *entities):
        if entity in daily_inputs and entity not in hot_ids:
            result = result.selectExpr(
                "*",
                f"double(NULL) AS {entity}_mean_rating",
                f"0L AS {entity}_ratings_count",
            )
        else:
            result = _with_prior_entity_stats(result, entity, hot_ids.get(entity))
    if max_daily_rows <= window_rows:
        return (
            _with_intraday_stats(result, opening_totals)
            .withColumn("event_time", as_timestamp)
            .drop("_day")
        )
    result = materialize(result, "windowed")
    hot_days = daily_counts.filter(F.col("count") > window_rows)
    unskewed = _with_intraday_stats(
        lookup_join(result, hot_days, "_day", "left_anti"), opening_totals
    )
    result = unskewed.unionByName(
        _with_stats_by_timestamp(
            lookup_join(result, hot_days, "_day", "left_semi"), opening_totals
        )
    )
    return result.withColumn("event_time", as_timestamp).drop("copy_no", "_day")


def point_in_time_features(ratings: DataFrame, window_rows: int = 500_000) -> DataFrame:
    """Add the five history features to each timestamped rating, using only strictly earlier ratings."""
    with_stats = with_point_in_time_stats(ratings, window_rows=window_rows)
    return fill_cold_start(with_stats, F.col("overall_mean_rating")).drop(
        "overall_mean_rating"
    )


def trailing_activity(
    ratings: DataFrame, key: str = "book_id", lookback_days: Sequence[int] = (30, 365)
) -> DataFrame:
    """Return the rating count per key and active day, plus trailing counts and means that exclude that day.

    The windows run over daily aggregates, so each partition has at most one row per calendar day.
    """
    daily_totals = (
        ratings.filter("event_time IS NOT NULL")
        .groupBy(key, F.to_date("event_time").alias("event_day"))
        .agg(F.count("*").alias("day_count"), F.sum("rating").alias("day_total"))
        .withColumn("day_no", F.unix_date("event_day"))
    )
    metrics = []
    for days in lookback_days:
        window = Window.partitionBy(key).orderBy("day_no").rangeBetween(-days, -1)
        count = F.sum("day_count").over(window)
        metrics.append(F.coalesce(count, F.lit(0)).alias(f"count_{days}"))
        metrics.append((F.sum("day_total").over(window) / count).alias(f"mean_{days}"))
    return daily_totals.select(key, "event_day", "day_count", *metrics)
