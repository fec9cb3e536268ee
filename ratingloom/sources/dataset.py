"""Load raw input tables from DataFrames, Parquet or CSV and conform them to their schemas."""

import os
import zlib
from functools import partial
from typing import Self

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.errors import DataError, MissingInputError
from ratingloom.functions import cells
from ratingloom.runtime import apply_defaults, run_concurrently, materialize
from ratingloom.sources.csv_files import read_csv
from ratingloom.sources.files import SharedPath
from ratingloom.sources.schemas import HEADER_ALIASES, TABLES, require_columns

Source = DataFrame | str | os.PathLike


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Rename and cast the columns of ``df`` to match the schema of ``table``.

    Floats are widened to doubles for arithmetic, and NaN is converted to null so that missing
    values have a single representation throughout the library.
    """
    spec = TABLES[table]
    renames = {
        old: new
        for old, new in HEADER_ALIASES.items()
        if new in spec.columns and new not in df.columns
    }
    df = df.withColumnsRenamed(renames) if renames else df
    require_columns(df, spec.required, table)

    casts = {}
    for name, source_type in df.dtypes:
        target_type = spec.types.get(name, source_type)
        if source_type == target_type and target_type not in ("float", "double"):
            continue
        column = F.col(f"`{name}`")
        if source_type == "string":
            column = cells.parse_or_fail(column, target_type, name)
        if target_type in ("float", "double"):
            casts[name] = F.nanvl(column.cast("double"), F.lit(None))
        else:
            casts[name] = column.cast(target_type)
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, table: str, source: Source) -> DataFrame:
    """Read the input ``table`` from a DataFrame, a Parquet path or a CSV path (header required)."""
    if isinstance(source, DataFrame):
        return conform_to_schema(source, table)
    path = SharedPath(spark, source)
    spec = TABLES[table]
    if not path.exists():
        raise MissingInputError(f"The input {table} does not exist at {path}.")
    if path.name.endswith(".parquet") or path.glob("*.parquet"):
        return conform_to_schema(spark.read.parquet(str(path)), table)
    aliases = {old: new for old, new in HEADER_ALIASES.items() if new in spec.columns}
    df = read_csv(
        spark,
        path,
        spec.types,
        aliases=aliases,
        multiline=spec.multiline,
        keep_order=spec.ordered,
    )
    # Jobs scan their inputs several times, so parse the CSV once and materialize it as Parquet.
    try:
        return materialize(conform_to_schema(df, table), table)
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise DataError(
            f"{path}: {error.getMessageParameters()['errorMessage']}"
        ) from None


class Dataset:
    """Lazily loaded raw tables, accessed by name: ``dataset["books"]``.

    An entry in ``sources`` takes precedence. Otherwise, the table is looked up in ``folder``
    as ``NAME.parquet``, ``NAME.csv`` or its default CSV file name, such as ``train.csv``.
    """

    def __init__(self, spark: SparkSession, folder=None, **sources: Source):
        unknown_tables = sorted(sources.keys() - TABLES.keys())
        if unknown_tables:
            raise ValueError(f"Unknown input table(s): {', '.join(unknown_tables)}.")
        apply_defaults(spark)
        self.spark = spark
        self._folder = folder
        self._sources = sources
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = read_table(self.spark, table, self._locate(table))
        return self._tables[table]

    def open(self, *tables: str) -> None:
        """Load ``tables`` eagerly so that a job fails fast on a missing file or column."""
        run_concurrently(
            self.spark, *[partial(self.__getitem__, table) for table in tables]
        )

    def fingerprint(self, table: str) -> list:
        """Return a fingerprint for detecting changes to the table's source or its files."""
        source = self._locate(table)
        if isinstance(source, DataFrame):
            return [
                source.semanticHash(),
                zlib.crc32(" ".join(sorted(source.inputFiles())).encode()),
            ]
        return [str(source), *SharedPath(self.spark, source).fingerprint()]

    def replacing(self, **sources: Source) -> Self:
        """Return a copy of this dataset with the given table sources overridden."""
        return type(self)(self.spark, self._folder, **{**self._sources, **sources})

    def stream(self, table: str, bytes_per_batch: int = 2**30) -> DataFrame:
        """Read the Parquet files of ``table`` as a stream, using its declared schema.

        ``bytes_per_batch`` limits the micro-batch size, which also limits the rows a hot key can send to one task.
        """
        source = self._locate(table)
        if isinstance(source, DataFrame):
            return conform_to_schema(source, table)
        path = SharedPath(self.spark, source)
        if path.name.endswith(".csv"):
            raise DataError(
                f"Only Parquet can be followed as a stream, and {path} is CSV; deliver it through the inbox."
            )
        # The streaming file source requires a directory or glob, so express a single file as a glob.
        pattern = path.parent / f"{{{path.name}}}" if path.is_file() else path
        reader = self.spark.readStream.schema(TABLES[table].ddl).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        return conform_to_schema(reader.parquet(str(pattern)), table)

    def _locate(self, table: str) -> Source:
        if table in self._sources:
            return self._sources[table]
        candidate_names = dict.fromkeys(
            [f"{table}.parquet", f"{table}.csv", TABLES[table].csv_name]
        )
        if self._folder is not None:
            for name in candidate_names:
                path = SharedPath(self.spark, self._folder) / name
                if path.exists():
                    return str(path)
        raise MissingInputError(
            f"The input {table} was not given, and {self._folder} holds none of {', '.join(candidate_names)}."
        )
