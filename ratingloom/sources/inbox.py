"""Audit, parse and quarantine the records of CSV files that arrive as table rows.

An inbox row holds one whole file in ``csv_text``. Every file has its own header, and malformed quoting
has to be reported instead of parsed leniently, so Spark's CSV reader is unsuitable. Records and cells are
extracted with regular expressions, all of which are possessive and so run in linear time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.functions import cells
from ratingloom.operators.joins import anti_join
from ratingloom.runtime import repartition_if_small
from ratingloom.sources.schemas import HEADER_ALIASES, TABLES
from ratingloom.sources.store import Table

# Column names and types for each feed. The bigint columns are ids, which must not be missing.
FEEDS = {
    "train": TABLES["reading_log"].columns,
    "books": TABLES["books"].columns,
    "users": TABLES["users"].columns,
}
_HEADERS = {column: header for header, column in HEADER_ALIASES.items()}

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\n]*+)'
_VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*+\z"
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'


def _split_record(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), inner).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(record, ",")
    )


def parse_files(inbox_df: DataFrame) -> DataFrame:
    """Add each file's ``status``, ``header``, data ``records`` and the ``positions`` of its feed's columns."""
    required_headers = F.coalesce(
        *[
            F.when(
                F.col("feed") == feed,
                F.lit([_HEADERS.get(column, column) for column in columns]),
            )
            for feed, columns in FEEDS.items()
        ]
    )
    status = (
        F.when(F.isnull("positions"), "unknown_feed")
        .when(~F.col("text").rlike(_VALID_QUOTING_PATTERN), "bad_quoting")
        .when(F.size("lines") == 0, "empty")
        .when(F.array_contains("positions", 0), "missing_column")
        .otherwise("ok")
    )
    return (
        repartition_if_small(inbox_df, "file_id")
        .withColumn(
            "text",
            F.regexp_replace(F.coalesce("csv_text", F.lit("")), _BYTE_ORDER_MARK, ""),
        )
        .withColumn("lines", F.regexp_extract_all("text", F.lit(_RECORD_PATTERN), 0))
        .withColumn("header", _split_record(F.get("lines", 0)))
        .withColumn(
            "positions",
            F.transform(
                required_headers,
                lambda name: F.array_position("header", name).cast("int"),
            ),
        )
        .withColumns(
            {"status": status, "records": F.slice("lines", 2, F.size("lines"))}
        )
        .drop("text", "lines")
    )


def _explode_records(
    files_df: DataFrame, readable_statuses: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Explode files in ``readable_statuses`` to one row per record; other files get one row with a null record."""
    records = F.posexplode_outer(
        F.when(F.col("status").isin(*readable_statuses), F.col("records"))
    )
    records_df = files_df.select(
        "file_id", "status", F.size("header").alias("field_count"), "records", *columns
    )
    records_df = records_df.select("*", records.alias("index", "record")).drop(
        "records"
    )
    # Rebalance to distribute the records of a very large file across tasks.
    return records_df.hint("rebalance").withColumns(
        {"record_no": F.expr("index + 1L"), "cells": _split_record(F.col("record"))}
    )


def _cell(index: int) -> Column:
    return F.expr(f"get(cells, positions[{index}] - 1)")


def _record_rejection_reason(feed: str) -> Column:
    """Return the rejection reason for a record of ``feed``, or null if it is valid."""
    reason = F.when(F.expr("size(cells) <> field_count"), "wrong_field_count")
    for index, (column, dtype) in enumerate(FEEDS[feed].items()):
        if dtype != "string":
            cell = _cell(index)
            is_missing = cells.is_missing(cell)
            if dtype == "bigint":
                reason = reason.when(is_missing, f"missing_{column}")
            reason = reason.when(
                ~is_missing & cells.parse(cell, dtype).isNull(), f"invalid_{column}"
            )
    return reason


def _quarantine_reason(record_reason: Column) -> Column:
    return F.when(F.expr("status <> 'ok'"), F.col("status")).when(
        F.expr("record IS NOT NULL"), record_reason
    )


def audit_files(inbox_df: DataFrame) -> DataFrame:
    """Return each file's ``status`` and its accepted and rejected record counts."""
    record_reason = F.coalesce(
        *[
            F.when(F.col("feed") == feed, _record_rejection_reason(feed))
            for feed in FEEDS
        ]
    )
    return (
        _explode_records(parse_files(inbox_df), ["ok"], "feed", "positions")
        .withColumn("reason", _quarantine_reason(record_reason))
        .groupBy("file_id", "feed", "status")
        .agg(
            F.expr(
                "count(record_no) FILTER (WHERE reason IS NULL) AS accepted_records"
            ),
            F.expr(
                "count(record_no) FILTER (WHERE reason IS NOT NULL) AS rejected_records"
            ),
        )
    )


def parse_feed(inbox_df: DataFrame, feed: str) -> DataFrame:
    """Parse one feed into typed records. A file that yields no records gets one row with a null ``record_no``.

    A rejected record or file has a ``reason``, and its original text in ``raw_text``.
    """
    files_df = parse_files(inbox_df.filter(F.col("feed") == feed))
    records_df = _explode_records(
        files_df,
        ["ok"],
        "received_at",
        "positions",
        F.expr("IF(status = 'ok', NULL, csv_text) AS file_text"),
    )
    typed_columns = [
        cells.parse(_cell(index), dtype).alias(column)
        for index, (column, dtype) in enumerate(FEEDS[feed].items())
    ]
    raw_text = F.expr(
        "IF(reason IS NULL, NULL, coalesce(record, file_text)) AS raw_text"
    )
    validated_df = records_df.withColumn(
        "reason", _quarantine_reason(_record_rejection_reason(feed))
    )
    return validated_df.select(
        "file_id", "record_no", *typed_columns, "received_at", "reason", raw_text
    )


def infer_schemas(inbox_df: DataFrame) -> DataFrame:
    """Infer the column types of each readable file from the records whose field count matches the header."""
    readable_statuses = ["ok", "missing_column"]
    files_df = parse_files(inbox_df)
    header = F.when(F.col("status").isin(readable_statuses), F.col("header"))
    columns_df = files_df.select(
        "file_id", F.posexplode(header).alias("index", "column_name")
    )
    cell = F.col("cell")
    column_stats_df = (
        _explode_records(files_df, readable_statuses)
        .selectExpr(
            "file_id",
            "posexplode(IF(size(cells) = field_count, cells, NULL)) AS (index, cell)",
        )
        .groupBy("file_id", "index")
        .agg(
            cells.inferred_type(cell).alias("inferred_type"),
            F.count("*").alias("cell_count"),
            F.count_if(cells.is_missing(cell)).alias("missing_count"),
        )
    )
    defaults = {"inferred_type": "string", "cell_count": 0, "missing_count": 0}
    schemas_df = columns_df.join(column_stats_df, ["file_id", "index"], "left").fillna(
        defaults
    )
    return schemas_df.selectExpr(
        "file_id", "index + 1 AS column_no", "column_name", *defaults
    )


class FeedStore:
    """Stores a feed's accepted and quarantined records as two partitions of one table, written atomically."""

    def __init__(self, spark: SparkSession, path, feed: str):
        self.feed = feed
        self._table = Table(spark, path, partition_by=["outcome"])

    def add(self, inbox_df: DataFrame, idempotency_key: str | None = None) -> None:
        """Parse and append the feed's files. Skip replays by ``idempotency_key`` if given, otherwise by file id."""
        if idempotency_key is None and self._table.exists():
            inbox_df = anti_join(inbox_df, self._table.read(), "file_id")
        outcome = F.expr("IF(reason IS NULL, 'accepted', 'quarantined')")
        self._table.append(
            parse_feed(inbox_df, self.feed).withColumn("outcome", outcome),
            idempotency_key,
        )

    def records(self) -> DataFrame:
        accepted_df = self._table.read().filter(
            "outcome = 'accepted' AND record_no IS NOT NULL"
        )
        return accepted_df.drop("reason", "raw_text", "outcome")

    def quarantine(self) -> DataFrame:
        rejected_df = self._table.read().filter("outcome = 'quarantined'")
        return rejected_df.select(
            "file_id", "record_no", "received_at", "reason", "raw_text"
        )
