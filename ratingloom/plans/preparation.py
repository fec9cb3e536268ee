"""The preparation job, which builds and persists the feature table from the raw tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.domain import HISTORY_FEATURES, TEST, TRAIN
from ratingloom.errors import DataError
from ratingloom.models.encoding import TargetEncoding
from ratingloom.operators import facts
from ratingloom.operators.embeddings import Encoder
from ratingloom.operators.history import RatingHistory, mean_rating, fill_cold_start
from ratingloom.operators.joins import SharedColumns, lookup_join, semi_join
from ratingloom.operators.ordering import Distribution, with_copy_number
from ratingloom.operators.tfidf import TfidfSettings
from ratingloom.plans.book_data import BookData
from ratingloom.plans.cleaning import union_facts
from ratingloom.plans.text_features import TEXT_VECTORS, TextFeatures
from ratingloom.runtime import (
    run_concurrently,
    materialize,
    repartition_if_small,
    temporary_defaults,
)
from ratingloom.sources.dataset import conform_to_schema
from ratingloom.sources.files import SharedPath
from ratingloom.sources.schemas import TABLES, require_columns
from ratingloom.sources.store import Table, VersionStore

log = logging.getLogger(__name__)

RAW_INPUTS = (
    "reading_log",
    "test_pairs",
    "users",
    "books",
    "book_genres",
    "book_descriptions",
)

# Parquet's legacy two-level list encoding has no wrapper group per element, so vector columns are written faster.
_LEGACY_PARQUET_CONF = {"spark.sql.parquet.writeLegacyFormat": "true"}


@dataclass(frozen=True)
class FillValues:
    """Imputation values for missing ages and missing external book ratings."""

    median_age: float | None
    mean_rating: float | None

    @classmethod
    def of(cls, data: BookData) -> FillValues:
        """Compute the median age over all train and test rows, and the mean training rating."""
        ages = lookup_join(
            union_facts(data).groupBy("user_id").count(),
            data.repaired_users.select("user_id", "age"),
            "user_id",
        )
        return cls(
            Distribution(ages, "age", weight="count").median(), mean_rating(data.reads)
        )


class FeatureTable:
    """One version of the stored feature table and its fitted artifacts.

    Every row includes its book's text vectors. ``text`` also stores them once per book, so jobs
    can shuffle only the narrow columns and join the vectors last.
    """

    def __init__(self, folder: SharedPath):
        self.spark = folder.spark
        self.rows = Table(folder.spark, folder / "rows", partition_by=["source"])
        self.text = TextFeatures(folder)
        self.fills = FillValues(**(folder / "fills.json").read_json())
        self.extra_test_columns: list[str] = (
            folder / "extra_test_columns.json"
        ).read_json()

    @staticmethod
    def versions(spark: SparkSession, workdir) -> VersionStore:
        return VersionStore(
            spark, f"{workdir}/features", "feature table (run the prepare stage first)"
        )

    @classmethod
    def open(cls, spark: SparkSession, workdir) -> FeatureTable:
        return cls(cls.versions(spark, workdir).latest())

    def narrow_rows(self, source: str) -> DataFrame:
        """Read one ``source`` partition without the text vector columns."""
        return facts.filter_by_tag(self.rows.read(), source).drop(*TEXT_VECTORS)


def nullify_unknown_authors(df: DataFrame) -> DataFrame:
    """Reset imputed ``author_id`` values to null, so books with unknown authors are not grouped as one author."""
    return df.withColumn("author_id", F.expr("IF(has_author, author_id, NULL)"))


def encode_with_history(
    df: DataFrame,
    history: RatingHistory,
    encoding: TargetEncoding,
    out_of_fold: bool = False,
    books: SharedColumns | None = None,
) -> DataFrame:
    """Add history features and target-encoded categories to feature rows, sharing one join per id column.

    If the ``books`` columns were dropped from ``df``, all features derived from them are added in a single join.
    """
    stats_by_key = {f"{entity}_id": stats for entity, stats in history.stats.items()}
    encoded = encoding.apply(
        df.drop(*HISTORY_FEATURES), out_of_fold, along=stats_by_key, shared=books
    )
    encoded = encoded.withColumn(
        "author_mean_rating", F.expr("IF(has_author, author_mean_rating, NULL)")
    )
    return fill_cold_start(encoded, F.lit(history.overall_mean))


def prepare(
    data: BookData,
    workdir,
    encoder: Encoder | None = None,
    tfidf: TfidfSettings = TfidfSettings(),
    with_history: bool = False,
) -> FeatureTable:
    """Build the feature table and write it to ``workdir``, replacing any previous version.

    The vocabulary and embeddings are also cached in ``workdir`` and reused while they are valid.
    ``with_history`` adds statistics over all ratings, including each row's own. Training computes its
    own statistics from earlier ratings only, so this option is for other consumers of the table.
    """
    spark = data.spark
    data.open(*RAW_INPUTS, *([] if encoder else ["token_vectors"]))

    with FeatureTable.versions(spark, workdir).new() as folder:
        text_features, fill_values, _ = run_concurrently(
            spark,
            lambda: TextFeatures.build(data, folder, workdir, encoder, tfidf),
            lambda: FillValues.of(data),
            lambda: data.book_details,
        )
        (folder / "fills.json").write_json(asdict(fill_values))
        extra_columns = [
            name
            for name in data["test_pairs"].columns
            if name not in TABLES["test_pairs"].required
        ]
        (folder / "extra_test_columns.json").write_json(extra_columns)
        history = data.history().save(folder / "history") if with_history else None

        def join_books(df: DataFrame, books: DataFrame) -> DataFrame:
            return text_features.attach_for_storage(df, data.fact_counts, books)

        table = FeatureTable(folder)
        features = _build_features(
            data, union_facts(data), fill_values, history, join_books
        )
        with temporary_defaults(spark, _LEGACY_PARQUET_CONF):
            stored = table.rows.replace(features)

    counts = dict(stored.groupBy("source").count().collect())
    log.info(
        "Stored %d train and %d test rows at %s.",
        counts.get(TRAIN, 0),
        counts.get(TEST, 0),
        folder,
    )
    return table


def append_ratings(
    data: BookData, new_log: DataFrame, workdir, encoder: Encoder | None = None
) -> DataFrame:
    """Append the read events in ``new_log`` to the feature table without refitting, and return the written rows.

    Rows already stored for the same ``batch_day`` are skipped, so the job is idempotent and can be
    rerun after more rows arrive for that day.
    """
    table = FeatureTable.open(data.spark, workdir)
    stored = table.rows.read()
    require_columns(new_log, ["batch_day"], "The log to append")
    require_columns(stored, ["batch_day"], "The feature table")
    if "user_mean_rating" in stored.columns:
        raise DataError(
            "New ratings change the history features of earlier rows; prepare the table again instead."
        )

    reads = facts.read_rows(conform_to_schema(new_log, "reading_log")).drop("has_read")
    new_facts = facts.union_sources(
        _exclude_stored_rows(reads, stored), data["test_pairs"].limit(0)
    )
    features = materialize(
        _build_features(data, new_facts, table.fills), "new-features"
    )
    if features.isEmpty():
        return stored.limit(0)
    table.text.add_new_books(data, workdir, encoder or data.encoder)
    return table.rows.append(
        table.text.attach_for_storage(repartition_if_small(features)).select(
            stored.columns
        )
    )


def _exclude_stored_rows(reads: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the log rows not yet in the feature table, counting duplicates separately (``EXCEPT ALL``)."""
    # Materializing the dates lets Spark see how few there are, which avoids shuffling the feature table.
    batch_days = materialize(reads.select("batch_day").distinct(), "new-days")
    stored_batches = semi_join(stored, batch_days, "batch_day").withColumn(
        "book_id", F.col("book_id_original")
    )
    incoming = with_copy_number(reads)
    existing = with_copy_number(stored_batches.select(reads.columns))
    return incoming.subtract(existing).drop("copy_no")


def tabular_features(data: BookData) -> DataFrame:
    """Build the feature rows without text vectors. The result is not persisted."""
    fill_values, _ = run_concurrently(
        data.spark, lambda: FillValues.of(data), lambda: data.book_details
    )
    return _build_features(data, union_facts(data), fill_values)


def _build_features(
    data: BookData,
    df: DataFrame,
    fill_values: FillValues,
    history: RatingHistory | None = None,
    join_books: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build feature rows. The user and book dimensions are assembled first, so facts shuffle once per dimension."""
    users = data.repaired_users.drop("was_repaired")
    books = data.book_details
    if history:
        users, books = history.attach_to_details(users, books)
    enriched = facts.join_dimensions(data.remap(df), users, books, join_books)
    if history:
        enriched = fill_cold_start(enriched, F.lit(history.overall_mean))
    flagged = enriched.withColumn("has_author", F.isnotnull("author_id"))
    filled = facts.fill_nulls(
        flagged,
        age=fill_values.median_age,
        avg_rating=fill_values.mean_rating,
        book_genres_count=0,
    )
    return facts.fill_categories(filled)
