"""Queries that ingest CSV files from the inbox and update the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.domain import BOOK_ATTRIBUTES, PAIR_KEYS, USER_ATTRIBUTES
from ratingloom.operators import facts
from ratingloom.plans import deliveries, restatement
from ratingloom.plans.book_data import BookData
from ratingloom.runtime import work_folder
from ratingloom.sources import inbox
from ratingloom.sources.dataset import Dataset


def audit_inbox_files(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Report each inbox file's status and accepted and rejected record counts, and quarantine invalid files."""
    return deliveries.audit_inbox(Dataset(spark, data_dir), work_folder(spark, workdir))


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each inbox file."""
    return inbox.infer_schemas(Dataset(spark, data_dir)["inbox_files"])


def ingest_catalog_files(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Ingest the catalog files as typed records, preserving their text, and quarantine invalid input."""
    store = deliveries.ingest(
        Dataset(spark, data_dir), "books", work_folder(spark, workdir)
    )
    return store.records().drop("received_at")


def quarantined_records(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Ingest every feed, and return the quarantined files and records with their rejection reason and raw text."""
    return deliveries.ingest_all(Dataset(spark, data_dir), work_folder(spark, workdir))


def merge_log_deliveries(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Merge incoming shelf events into the stored log, removing duplicates."""
    return deliveries.merge_log(Dataset(spark, data_dir), work_folder(spark, workdir))


def upsert_catalog(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Upsert incoming records into the editions table, and return each edition with its upsert outcome."""
    catalog = deliveries.update_catalog(
        Dataset(spark, data_dir), work_folder(spark, workdir)
    )
    return catalog.select("book_id", *BOOK_ATTRIBUTES, "outcome", "delivery.file_id")


def upsert_users(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Upsert incoming profiles into the users table, and impute outlier ages from the updated population."""
    users = deliveries.update_users(
        Dataset(spark, data_dir), work_folder(spark, workdir)
    )
    imputed = facts.impute_outliers(users.withColumn("age_raw", F.col("age")))
    return imputed.select("user_id", "gender", "age_raw", "age", "outcome")


def restate_clean_facts(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Apply profile and catalog updates to the stored train and test rows, and return them with change flags."""
    data = BookData(spark, data_dir)
    workdir = work_folder(spark, workdir)
    if not restatement.fact_table(spark, workdir).exists():
        restatement.store_facts(data, workdir)
    columns = [
        "source",
        *PAIR_KEYS,
        "book_id_original",
        "rating",
        "event_time",
        *USER_ATTRIBUTES,
        *BOOK_ATTRIBUTES,
    ]
    return restatement.restate_facts(data, workdir).select(
        *columns, "previous_book_id", "user_changed", "book_changed"
    )
