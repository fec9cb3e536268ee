"""Atomic, versioned outputs stored in plain folders.

Every write goes to a new numbered folder and is committed by writing a marker file. A job that
fails midway therefore leaves the previous output readable, and nothing is deleted or overwritten.
Concurrent writes to the same path are not supported.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingloom.errors import MissingInputError, SchemaError
from ratingloom.operators.joins import last_per_key, null_safe_equal
from ratingloom.sources.files import SharedPath

_VERSION = "output_version"
_PERIOD = "output_period"
_COMMIT_MARKER = "_COMPLETE"
_MANIFEST = "_manifest.json"
_MAX_RETAINED_LABELS = 64
_FULL_COPY = -1


def _parse_folder_number(folder: SharedPath) -> int:
    return int(re.search(r"\d+", folder.name)[0])


class VersionStore:
    """Manages the successive versions of one output, such as a model.

    The folder is listed once. Later lookups only probe for versions above the highest known one.
    """

    def __init__(self, spark: SparkSession, path, output_name: str = "output"):
        self.path = SharedPath(spark, path)
        self.what = output_name
        self._highest = 0

    def folder(self, version: int) -> SharedPath:
        return self.path / f"{_VERSION}={version:08d}"

    def completed(self) -> list[SharedPath]:
        return [
            marker.parent for marker in self.path.glob(f"{_VERSION}=*/{_COMMIT_MARKER}")
        ]

    def find_latest(self) -> SharedPath | None:
        folders = map(self.folder, range(self._last_number(), 0, -1))
        return next(
            (folder for folder in folders if (folder / _COMMIT_MARKER).exists()), None
        )

    def latest(self) -> SharedPath:
        if not (folder := self.find_latest()):
            raise MissingInputError(f"There is no complete {self.what} at {self.path}.")
        return folder

    @contextmanager
    def new(self) -> Iterator[SharedPath]:
        """Yield an unused folder and commit it as the latest version if the block exits without an error."""
        folder = self.folder(self._last_number() + 1)
        yield folder
        (folder / _COMMIT_MARKER).write_bytes(b"")

    def _last_number(self) -> int:
        self._highest = self._highest or max(
            map(_parse_folder_number, self.path.glob(f"{_VERSION}=*")), default=0
        )
        while self.folder(self._highest + 1).exists():
            self._highest += 1
        return self._highest


@dataclass
class _Manifest:
    """Metadata describing a table's schema and data folders.

    ``runs`` maps each period partition to its (version, compaction level) pairs, oldest first.
    ``labels`` maps recent idempotency keys to the versions written with them.
    """

    schema: dict = field(default_factory=dict)
    runs: dict[str, list[tuple[int, int]]] = field(default_factory=dict)
    labels: dict[str, int] = field(default_factory=dict)


class Table:
    """A merge-on-read Parquet table that supports replace, append and, given ``keys`` or ``combine``, upsert.

    A write stores only the incoming rows. Reads keep the latest row per ``keys``, or pass all rows through
    ``combine``, an aggregation that must accept its own output. Compaction is tiered: every ``fanout`` writes
    are merged into one run, every ``fanout`` such runs into one, and so on. File count and write amplification
    therefore grow only logarithmically with the number of writes.

    ``period`` is an optional integer partition expression; each partition is stored, read and compacted
    independently. ``once`` is an optional idempotency key; a write that repeats a recent key is skipped as a replay.
    """

    def __init__(
        self,
        spark: SparkSession,
        path,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        *,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        period: Column | None = None,
        fanout: int = 8,
    ):
        self.spark = spark
        self.keys, self.combine = list(keys), combine
        self.partition_by = list(partition_by)
        self.period = period
        self.fanout = fanout
        self._versions = VersionStore(spark, path, "table")

    def exists(self) -> bool:
        return self._versions.find_latest() is not None

    def state(self) -> str:
        """Return a version identifier that changes with every write."""
        return self._versions.latest().name

    def superseded(self) -> list[str]:
        """List the folders that new readers and replays no longer need, which a retention policy can delete."""
        manifest = self._manifest()
        live_versions = {
            version for runs in manifest.runs.values() for version, _ in runs
        }
        live_versions.add(max(manifest.labels.values(), default=0))
        return [
            str(folder)
            for folder in self._versions.completed()[:-1]
            if _parse_folder_number(folder) not in live_versions
        ]

    def read(self) -> DataFrame:
        manifest = self._manifest()
        return self._resolve(manifest, manifest.runs)

    def read_near(self, df: DataFrame, margin: int = 0) -> DataFrame:
        """Read only the partitions for the periods in ``df`` and those within ``margin`` periods of them."""
        manifest = self._manifest()
        periods = [period for (period,) in df.select(self.period).distinct().collect()]
        partitions = {
            f"{_PERIOD}={period + offset}"
            for period in periods
            for offset in range(-margin, margin + 1)
        }
        return self._resolve(
            manifest,
            {name: runs for name, runs in manifest.runs.items() if name in partitions},
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the rows read back from storage."""
        return self._write(
            df,
            _Manifest(labels=self._manifest().labels if self.exists() else {}),
            _FULL_COPY,
        )

    def append(self, df: DataFrame, once: str | None = None) -> DataFrame:
        """Append ``df`` and return the appended rows read back from storage."""
        manifest = self._manifest() if self.exists() else _Manifest()
        if once in manifest.labels:
            return self._scan(manifest, [(manifest.labels[once], "")]).drop(_VERSION)
        stored_df = self._write(df, manifest, 0, once)
        self._merge_runs(manifest)
        return stored_df

    def upsert(self, df: DataFrame, once: str | None = None) -> None:
        """Upsert ``df`` (one row per key), replacing or combining with any stored rows that have the same keys."""
        if not (self.keys or self.combine):
            raise ValueError(
                "Only a table with keys, or one that combines rows, can be upserted into."
            )
        self.append(self.combine(df) if self.combine else df, once)

    def _manifest(self) -> _Manifest:
        return _Manifest(**(self._versions.latest() / _MANIFEST).read_json())

    def _merge_runs(self, manifest: _Manifest, level: int = 0) -> None:
        runs_to_merge = {}
        for partition, runs in manifest.runs.items():
            num_eligible = next(
                (
                    count
                    for count, run in enumerate(reversed(runs))
                    if not 0 <= run[1] <= level
                ),
                len(runs),
            )
            if num_eligible >= self.fanout:
                manifest.runs[partition], runs_to_merge[partition] = (
                    runs[:-num_eligible],
                    runs[-num_eligible:],
                )
        if runs_to_merge:
            self._write(
                self._resolve(manifest, runs_to_merge).hint("rebalance"),
                manifest,
                level + 1,
            )
            self._merge_runs(manifest, level + 1)

    def _write(
        self, df: DataFrame, manifest: _Manifest, level: int, label: str | None = None
    ) -> DataFrame:
        """Write ``df`` as a new version, register it in ``manifest`` and commit both together."""
        if {_VERSION, _PERIOD} & set(df.columns):
            raise SchemaError(
                f"A stored table cannot have a column named {_VERSION} or {_PERIOD}."
            )
        manifest.schema = df.schema.jsonValue()
        with self._versions.new() as folder:
            if self.period is None:
                df.write.parquet(
                    str(folder), partitionBy=self.partition_by, compression="snappy"
                )
            else:
                partitioned_df = df.withColumn(_PERIOD, self.period).hint(
                    "rebalance", F.col(_PERIOD)
                )
                partitioned_df.write.parquet(
                    str(folder),
                    partitionBy=[_PERIOD, *self.partition_by],
                    compression="snappy",
                )
            for partition in (
                [""]
                if self.period is None
                else [path.name for path in folder.glob(f"{_PERIOD}=*")]
            ):
                manifest.runs.setdefault(partition, []).append(
                    (_parse_folder_number(folder), level)
                )
            if label:
                manifest.labels = dict(
                    [*manifest.labels.items(), (label, _parse_folder_number(folder))][
                        -_MAX_RETAINED_LABELS:
                    ]
                )
            (folder / _MANIFEST).write_json(asdict(manifest))
        return self._scan(manifest, [(_parse_folder_number(folder), "")]).drop(_VERSION)

    def _resolve(
        self, manifest: _Manifest, runs: dict[str, list[tuple[int, int]]]
    ) -> DataFrame:
        """Read ``runs`` and merge their rows by ``keys`` or with ``combine``, if either is set."""
        locations = sorted(
            (version, partition)
            for partition, entries in runs.items()
            for version, _ in entries
        )
        if not self.keys or len(locations) < 2:
            df = self._scan(manifest, locations).drop(_VERSION)
            return self.combine(df) if self.combine and len(locations) > 1 else df
        base_df = self._scan(manifest, locations[:1])
        updates_df = self._scan(manifest, locations[1:])
        if len(locations) > 2:
            updates_df = last_per_key(updates_df, self.keys, _VERSION)
        unchanged_df = base_df.join(
            updates_df, null_safe_equal(base_df, updates_df, self.keys), "left_anti"
        )
        return unchanged_df.unionByName(updates_df).drop(_VERSION)

    def _scan(
        self, manifest: _Manifest, locations: Iterable[tuple[int, str]]
    ) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add(_VERSION, "string")
        folders = [
            str(self._versions.folder(version) / partition)
            for version, partition in locations
        ]
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", str(self._versions.path)
        )
        return reader.parquet(*folders).drop(_PERIOD)
