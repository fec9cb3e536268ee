"""Streaming table sinks with exactly-once semantics across restarts.

A job's ``folder`` holds its tables and its checkpoint. By default a stream processes the available data
and stops; with a trigger interval in ``every``, such as ``"1 minute"``, it keeps running.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingloom.runtime import apply_defaults, materialize, scratch_scope
from ratingloom.sources.store import Table

PERIOD_DAYS = 7

_NULL_TIME_PERIOD = -(10**9)
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    read: Callable[[], DataFrame],
    folder,
    every: str | None,
) -> StreamJob:
    """Start an update-mode query that passes each micro-batch to ``write_batch`` with a stable idempotency key."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            write_batch(batch_df, f"batch{batch_id}")

    apply_defaults(stream_df.sparkSession, _STATE_STORE_DEFAULTS)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return StreamJob(
        writer.option("checkpointLocation", f"{folder}/checkpoint").start(), read
    )


def upsert_changes(
    aggregated_df: DataFrame, keys: Sequence[str], folder, every: str | None
) -> StreamJob:
    """Upsert the rows of a streaming aggregation that changed in each micro-batch.

    A replayed batch is rewritten instead of skipped, because Spark updates its state store only while the
    batch is being consumed. The rewrite is idempotent, since the batch contains the same rows.
    """
    table = Table(aggregated_df.sparkSession, f"{folder}/table", keys)
    return start(
        aggregated_df,
        lambda batch_df, idempotency_key: table.upsert(batch_df),
        table.read,
        folder,
        every,
    )


def event_table(spark: SparkSession, path, time_column: str) -> Table:
    """Return an event table partitioned by week, so a batch reads and compacts only the weeks it touches."""
    week = F.floor(F.unix_date(F.to_date(time_column)) / PERIOD_DAYS)
    return Table(spark, path, period=F.coalesce(week, F.lit(_NULL_TIME_PERIOD)))


def find_new_events(batch_df: DataFrame, table: Table) -> DataFrame:
    """Return the distinct rows of ``batch_df`` that are not yet in an ``event_table``, using null-safe equality.

    The relevant weekly partitions are first intersected with the batch, to avoid shuffling them for a small batch.
    """
    distinct_df = materialize(batch_df.distinct(), "arrived")
    if not table.exists():
        return distinct_df
    return distinct_df.subtract(
        table.read_near(distinct_df).select(distinct_df.columns).intersect(distinct_df)
    )


def filter_to_batch_keys(
    static_df: DataFrame, batch_df: DataFrame, *keys: str
) -> DataFrame:
    """Semi-join a static table to the batch's keys. Unless the batch is large, the table is not shuffled."""
    return static_df.join(
        materialize(batch_df.select(*keys).distinct(), "batch-keys"),
        list(keys),
        "left_semi",
    )
