"""Ingest delivered records and upsert them into the stored tables.

Every job is idempotent and produces the same result regardless of delivery order.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.operators.joins import last_per_key, null_safe_equal, union_all
from ratingloom.runtime import run_concurrently, materialize
from ratingloom.sources.dataset import Dataset
from ratingloom.sources.inbox import FEEDS, FeedStore, audit_files
from ratingloom.sources.store import Table

EVENT_COLUMNS = tuple(FEEDS["train"])

_DELIVERY_TYPE = (
    "struct<received_at: timestamp_ntz, file_id: bigint, record_no: bigint>"
)


def audit_inbox(data: Dataset, workdir) -> DataFrame:
    """Report each file's status and record counts, and quarantine invalid files with a rejection reason."""
    report = materialize(audit_files(data["inbox_files"]), "audit")
    invalid_files = report.filter("status <> 'ok'").selectExpr(
        "file_id", "status AS reason"
    )
    Table(data.spark, f"{workdir}/unusable_files").replace(
        data["inbox_files"].join(invalid_files, "file_id")
    )
    return report


def ingest(data: Dataset, feed: str, workdir) -> FeedStore:
    """Ingest the feed's unprocessed files as typed records, and quarantine invalid files and records."""
    store = FeedStore(data.spark, f"{workdir}/intake/{feed}", feed)
    store.add(data["inbox_files"])
    return store


def ingest_all(data: Dataset, workdir) -> DataFrame:
    """Ingest every feed and return all quarantined files and records, including files from unknown feeds."""
    stores = run_concurrently(
        data.spark, *[partial(ingest, data, feed, workdir) for feed in FEEDS]
    )
    rejected = union_all(
        store.quarantine().select(F.lit(store.feed).alias("feed"), "*")
        for store in stores
    )
    unknown_files = data["inbox_files"].filter(~F.col("feed").isin(*FEEDS))
    unknown_files = unknown_files.selectExpr(
        "feed",
        "file_id",
        "received_at",
        "'unknown_feed' AS reason",
        "csv_text AS raw_text",
    )
    return rejected.unionByName(unknown_files, allowMissingColumns=True)


def _init_table_and_ingest(
    data: Dataset, feed: str, workdir, table: Table, initial_df: DataFrame
) -> DataFrame:
    """Create ``table`` from ``initial_df`` if it is missing, ingest the feed and return its accepted records."""

    def create_if_not_exists() -> None:
        if not table.exists():
            table.replace(initial_df)

    store, _ = run_concurrently(
        data.spark, lambda: ingest(data, feed, workdir), create_if_not_exists
    )
    return store.records()


def _deduplicate_events(df: DataFrame, date_column: str) -> DataFrame:
    # The log stores ratings as 32-bit floats, so compare incoming ratings at that precision.
    events = df.withColumn("rating", F.col("rating").cast("float").cast("double"))
    return events.groupBy(*EVENT_COLUMNS).agg(
        F.min(F.to_date(date_column)).alias("first_day")
    )


def merge_log(data: Dataset, workdir) -> DataFrame:
    """Upsert deduplicated shelf events with their earliest delivery date, flagging those not in the original log."""
    table = Table(data.spark, f"{workdir}/log", keys=EVENT_COLUMNS)
    initial_df = _deduplicate_events(data["reading_log"], "batch_day").withColumn(
        "is_new", F.lit(False)
    )
    incoming = _deduplicate_events(
        _init_table_and_ingest(data, "train", workdir, table, initial_df), "received_at"
    )

    existing = table.read()
    existing = existing.join(
        incoming, null_safe_equal(existing, incoming, EVENT_COLUMNS), "left_semi"
    )
    combined = existing.withColumnRenamed("first_day", "held_day").unionByName(
        incoming, allowMissingColumns=True
    )
    merged = combined.groupBy(*EVENT_COLUMNS).agg(
        *[F.min(name).alias(name) for name in ("first_day", "held_day", "is_new")]
    )
    table.upsert(
        merged.filter("held_day IS NULL OR first_day < held_day")
        .drop("held_day")
        .fillna({"is_new": True})
    )
    return table.read()


def _upsert_latest_records(
    data: Dataset, feed: str, key: str, initial_df: DataFrame, workdir
) -> DataFrame:
    """Upsert the latest record per key. The ``delivery`` column stops stale records from overwriting newer ones."""
    columns = list(FEEDS[feed])
    table = Table(data.spark, f"{workdir}/{feed}", keys=[key])
    initial_df = initial_df.select(
        *columns,
        F.lit("kept").alias("outcome"),
        F.lit(None).cast(_DELIVERY_TYPE).alias("delivery"),
    )
    records = _init_table_and_ingest(data, feed, workdir, table, initial_df)

    latest = last_per_key(
        records.withColumn("delivery", F.struct("received_at", "file_id", "record_no")),
        key,
        "delivery",
    )
    existing = table.read().selectExpr(
        key, "outcome AS held_outcome", "delivery AS held_delivery"
    )
    changes = latest.join(existing, key, "left").filter(
        "held_delivery IS NULL OR delivery > held_delivery"
    )
    outcome = F.expr(
        "IF(held_outcome IN ('kept', 'updated'), 'updated', 'inserted') AS outcome"
    )
    table.upsert(changes.select(*columns, outcome, "delivery"))
    return table.read()


def update_catalog(data: Dataset, workdir) -> DataFrame:
    """Upsert incoming catalog records into the editions table, initialized from the last listing per id."""
    return _upsert_latest_records(
        data,
        "books",
        "book_id",
        last_per_key(data["books"], "book_id", "row_ord"),
        workdir,
    )


def update_users(data: Dataset, workdir) -> DataFrame:
    """Upsert incoming profile records into the users table. Ages are stored without cleaning."""
    return _upsert_latest_records(data, "users", "user_id", data["users"], workdir)
