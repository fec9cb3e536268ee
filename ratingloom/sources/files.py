"""Path utilities for Hadoop-compatible file systems: local, HDFS and object stores."""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A Hadoop path wrapper for small-file operations that DataFrame readers and writers don't support."""

    def __init__(self, spark: SparkSession, path):
        self.spark = spark
        self._text = str(path).rstrip("/")

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> SharedPath:
        """Create a path from a percent-encoded URI, such as one returned by ``DataFrame.inputFiles``."""
        return cls(
            spark,
            _jvm_class(spark, "org.apache.hadoop.fs.Path")(
                _jvm_class(spark, "java.net.URI")(uri)
            ).toString(),
        )

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return SharedPath(
            self.spark, self._text.rpartition("/")[0] if "/" in self._text else "."
        )

    @cached_property
    def _path(self):
        return _jvm_class(self.spark, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        return self._system.getFileStatus(self._path).getLen()

    def modified(self) -> int:
        return self._system.getFileStatus(self._path).getModificationTime()

    def fingerprint(self) -> list[int]:
        """Return the file count, total size and modification time of this path, for change detection."""
        summary = self._system.getContentSummary(self._path)
        return [summary.getFileCount(), summary.getLength(), self.modified()]

    def glob(self, pattern: str) -> list[SharedPath]:
        """Return the paths under this directory that match ``pattern``, sorted by name."""
        statuses = self._system.globStatus((self / pattern)._path) or []
        return [
            SharedPath(self.spark, path)
            for path in sorted(status.getPath().toString() for status in statuses)
        ]

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if it already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(content)

    def write_joined(self, part_files: Sequence[SharedPath]) -> None:
        """Create this file by concatenating temporary files from the same directory, possibly deleting them.

        HDFS relinks their blocks without copying data. Other file systems fall back to a stream copy.
        """
        if self._system.hasPathCapability(self._path, "fs.capability.paths.concat"):
            self.write_bytes(b"")
            for part in part_files:
                source = self.spark.sparkContext._gateway.new_array(
                    _jvm_class(self.spark, "org.apache.hadoop.fs.Path"), 1
                )
                source[0] = part._path
                self._system.concat(self._path, source)
            return
        with closing(self._system.create(self._path, False)) as target:
            for part in part_files:
                with closing(self._system.open(part._path)) as source:
                    source.transferTo(target)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename this file or directory, failing if ``target`` already exists."""
        target.parent.make_folder()
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"{self} cannot be moved to {target}.")

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value, indent=2).encode())

    def read_json(self) -> Any:
        with closing(self._system.open(self._path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))


class TemporaryFolder(SharedPath):
    """A uniquely named temporary directory, deleted when its ``with`` block or the application exits."""

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent.spark, parent / f"{prefix}-{uuid4().hex}")
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


@contextmanager
def publishing(path: SharedPath) -> Iterator[SharedPath]:
    """Yield a staging path, then replace ``path`` with the staged output if the block succeeds.

    Use this for outputs whose downstream consumers expect exactly one complete copy at a fixed path.
    If the block fails, existing output is left untouched. Replaced output moves to a sibling ``_replaced`` directory.
    """
    with TemporaryFolder(path.parent, "_staging") as staging_dir:
        yield staging_dir / path.name
        if path.exists():
            path.move_to(path.parent / "_replaced" / f"{time.time_ns()}-{path.name}")
        (staging_dir / path.name).move_to(path)


def _jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
