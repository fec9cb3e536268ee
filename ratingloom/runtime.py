"""Spark session configuration, shared scratch space and DataFrame materialization."""

import os
import threading
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import Context, ContextVar, copy_context
from functools import cached_property
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratingloom.errors import JobError
from ratingloom.sources.files import SharedPath, TemporaryFolder

# By default, AQE splits a skewed join partition only if it exceeds both 256 MiB and five times the median
# and the split adds no downstream shuffle. Otherwise, a hot join key stays in a single task.
_RUNTIME_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Let a task that writes to two partition directories keep a writer open for each, avoiding a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
}

_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Without ``spark.checkpoint.dir``, scratch space defaults to the warehouse; this variable overrides that in local mode.
SCRATCH_ENV_VAR = "RATINGLOOM_SCRATCH_DIR"

_SPLIT_BYTES = 128 * 2**20

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def build_session(
    app_name: str = "ratingloom",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session with the library's default configuration."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_DEFAULTS, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = _RUNTIME_DEFAULTS
) -> None:
    """Apply ``defaults`` for config keys that are not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` for unset config keys, and unset those keys again on exit."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Name a fresh folder under ``spark.checkpoint.dir``. It lasts as long as the application or ``scratch_scope``."""
    return f"{_scope.get() or _application_folder(spark)}/{label}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. DataFrames created in the block must not be used afterwards."""
    with TemporaryFolder(_application_folder(spark), "scope") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def work_folder(spark: SparkSession, workdir: str | None, *subdirs: str) -> str:
    """Join ``subdirs`` onto ``workdir``, or onto a new scratch path if ``workdir`` is not given."""
    return "/".join([str(workdir or scratch_folder(spark, "work")), *subdirs])


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if sc.master.startswith("local"):
        return os.environ.get(SCRATCH_ENV_VAR, warehouse_dir)
    if warehouse_dir.startswith("file:"):
        raise JobError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return warehouse_dir


def _application_folder(spark: SparkSession) -> TemporaryFolder:
    root = _checkpoint_root(spark)
    key = spark.sparkContext.applicationId, root
    if key not in _application_folders:
        _application_folders[key] = TemporaryFolder(
            SharedPath(spark, root), "ratingloom"
        )
    return _application_folders[key]


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Write ``rows`` to shared scratch space and return a DataFrame that reads the result.

    This truncates the lineage and survives executor loss. It also gives the optimizer accurate
    size statistics, so the result is broadcast only if it is small.
    """
    return _checkpoint_to_parquet(rows, scratch_folder(rows.sparkSession, label))


def _checkpoint_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoints each iteration's result, retaining only the latest ``keep`` checkpoints."""

    def __init__(self, label: str, keep: int = 1):
        self._label, self._keep = label, keep
        self._folders: deque[TemporaryFolder] = deque()

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` like ``materialize``, deleting the oldest checkpoint if over the retention limit."""
        spark = rows.sparkSession
        checkpoint_dir = TemporaryFolder(
            _scope.get() or _application_folder(spark), self._label
        )
        checkpointed_df = _checkpoint_to_parquet(rows, f"{checkpoint_dir}/rows")
        self._folders.append(checkpoint_dir)
        if len(self._folders) > self._keep:
            self._folders.popleft().remove()
        return checkpointed_df


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side results that can be read without launching tasks."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def repartition_if_small(rows: DataFrame, *keys: str, min_bytes: int = 0) -> DataFrame:
    """Repartition a small input across all cores when it has too few input splits to use them.

    Call this before expensive per-row operations. The input is returned unchanged if it is large,
    if its files are already balanced across the cores, or if it is under ``min_bytes``, where the
    shuffle would cost more than it saves.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = [] if rows.isStreaming else rows.inputFiles()
    if not 0 < len(files) <= 4 * num_cores:
        return rows
    file_sizes = [SharedPath.from_uri(spark, file).size() for file in files]
    if len(files) >= num_cores and max(file_sizes) <= 1.5 * sum(file_sizes) / num_cores:
        return rows
    return (
        rows.repartition(num_cores, *keys)
        if min_bytes <= sum(file_sizes) < num_cores * _SPLIT_BYTES
        else rows
    )


def repartition_without_coalescing(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with a fixed partition count, preventing AQE coalescing before expensive operations."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], workers: int | None = None
) -> list:
    """Run independent steps in a thread pool so their Spark jobs share the cluster."""
    with ThreadPoolExecutor(workers or len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


class locked_cached_property(cached_property):
    """A thread-safe cached property: the first caller computes the value while the others block."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"{self.attrname} lock", threading.Lock()):
            # Compute in an empty context because the cached value outlives the caller's scratch scope.
            return Context().run(super().__get__, instance, owner)
