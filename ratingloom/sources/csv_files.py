"""Read CSV files with columns resolved by header name, and write them in a given row order."""

import csv
import io
from collections.abc import Mapping, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingloom.errors import DataError, MalformedCsvError, MissingInputError
from ratingloom.functions import cells
from ratingloom.operators.ordering import with_row_number
from ratingloom.runtime import run_concurrently
from ratingloom.sources.files import SharedPath, publishing

_MALFORMED_RECORD_COLUMN = "_malformed_record"
# Matches a quoted field, or an unquoted field in which quotes after the first character are literal.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
# Escaped quotes are doubled, so an unpaired quote opens or closes a field.
_UNPAIRED_QUOTE_PATTERN = r'(?<!")(?:"")*+"'
_UNCLOSED_FIELD_PATTERN = rf'(?:\A|,){_UNPAIRED_QUOTE_PATTERN}(?:[^"]++|"")*+\z'

_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_csv(
    spark: SparkSession,
    path,
    dtypes: Mapping[str, str] | None = None,
    *,
    aliases: Mapping[str, str] | None = None,
    multiline: bool = True,
    keep_order: bool = False,
) -> DataFrame:
    """Read a CSV file with a header, or a directory of CSV files with the same header.

    Columns in ``dtypes`` are matched by name (after applying ``aliases``) and cast to the given
    type; a value that cannot be cast fails the job. All other column types are inferred.
    Missing-value markers become null. With ``keep_order``, ``row_ord`` numbers the rows from 1,
    ordering a directory's files by name. Disable ``multiline`` when quoted fields contain no
    newlines, so that a large file can be split across tasks.

    Extra fields or malformed quoting raise ``MalformedCsvError`` eagerly, in a separate validation
    pass that column pruning cannot skip. Missing trailing fields are read as null.
    """
    if not SharedPath(spark, path).exists():
        raise MissingInputError(f"The file {path} does not exist.")
    raw_df = spark.read.csv(
        str(path), header=True, escape='"', multiLine=multiline, enforceSchema=False
    )
    if not raw_df.columns:
        raise DataError(f"The file {path} is empty.")
    error = (
        _find_multiline_error(raw_df, str(path))
        if multiline
        else _find_single_line_error(raw_df, str(path))
    )
    if error:
        raise MalformedCsvError(f"The file {path} has {error[:300]}")
    if keep_order and "row_ord" not in raw_df.columns:
        raw_df = _with_line_order(raw_df)
    raw_df = raw_df.withColumnsRenamed(
        {old: new for old, new in (aliases or {}).items() if new not in raw_df.columns}
    )

    declared = {
        name: (dtypes or {}).get(name)
        for name, dtype in raw_df.dtypes
        if dtype == "string"
    }
    inferred = _infer_types(
        raw_df, [name for name, dtype in declared.items() if dtype is None]
    )
    return raw_df.withColumns(
        {
            name: cells.parse_or_fail(_quoted_column(name), dtype, name)
            for name, dtype in {**declared, **inferred}.items()
        }
    )


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _fits_header(record_col: str, raw_df: DataFrame) -> Column:
    return F.col(record_col).rlike(
        rf"\A\x{{FEFF}}?+{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(raw_df.columns) - 1}}}\r?\n?\z"
    )


def _find_single_line_error(raw_df: DataFrame, path: str) -> str | None:
    """Validate a CSV file with one record per line; return an error message, or None if it is valid."""
    line = (
        raw_df.sparkSession.read.text(path)
        .filter(~_fits_header("value", raw_df))
        .agg(F.min("value"))
        .first()[0]
    )
    return line and f"a surplus field or broken quoting in the line: {line}"


def _find_multiline_error(raw_df: DataFrame, path: str) -> str | None:
    """Validate a CSV file whose records may span lines; return an error message, or None if it is valid."""
    spark = raw_df.sparkSession
    # Spark's parser treats EOF as a closing quote, so check the raw lines for unclosed quotes.
    unpaired_df = spark.read.text(path).filter(
        F.col("value").rlike(_UNPAIRED_QUOTE_PATTERN)
    )
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    by_file = unpaired_df.select(
        "value", "_metadata.file_path", position.alias("place")
    ).groupBy("file_path")
    quote_count = F.sum(F.regexp_count("value", F.lit('"'))).alias("quotes")
    last_line_df = by_file.agg(F.max_by("value", "place").alias("line"), quote_count)
    if unclosed := last_line_df.filter(
        (F.col("quotes") % 2 == 1) & F.col("line").rlike(_UNCLOSED_FIELD_PATTERN)
    ).first():
        return f"an unclosed quote in the line: {unclosed.line}"

    schema = StructType(list(raw_df.schema)).add(_MALFORMED_RECORD_COLUMN, "string")
    strict_options = {
        "columnNameOfCorruptRecord": _MALFORMED_RECORD_COLUMN,
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    parsed_df = spark.read.csv(
        path, schema, header=True, escape='"', multiLine=True, **strict_options
    )
    # Prevent column pruning: Spark checks a record's field count only when all columns are read.
    all_columns_agg = F.count(F.coalesce(*map(_quoted_column, raw_df.columns)))
    try:
        record, _ = parsed_df.agg(
            F.min(
                F.when(
                    ~_fits_header(_MALFORMED_RECORD_COLUMN, raw_df),
                    F.col(_MALFORMED_RECORD_COLUMN),
                )
            ),
            all_columns_agg,
        ).first()
    except Py4JJavaError as error:
        if "Unescaped quote character" not in str(error):
            raise
        return "broken quoting: a quoted field is unclosed or holds a lone quote."
    return record and f"a surplus field in the record: {record.strip()}"


def _with_line_order(raw_df: DataFrame) -> DataFrame:
    # Sort part numbers numerically because Spark only zero-pads them to five digits.
    sort_keys = {
        "_part": F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast(
            "bigint"
        ),
        "_file": F.col("_metadata.file_path"),
        "_block": F.col("_metadata.file_block_start"),
        "_line": F.monotonically_increasing_id(),
    }
    return with_row_number(
        raw_df.withColumns(sort_keys), list(sort_keys), name="row_ord"
    ).drop(*sort_keys)


def _infer_types(raw_df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    if not columns:
        return {}
    return dict(
        zip(
            columns,
            raw_df.agg(
                *[cells.inferred_type(_quoted_column(name)) for name in columns]
            ).first(),
        )
    )


def write_csv(
    df: DataFrame, path, columns: Sequence[str], order_by: str = "row_ord"
) -> None:
    """Write ``columns``, sorted by ``order_by``, as a single CSV file with a header, overwriting ``path``.

    Rows are sorted and written in parallel, and the part files are then concatenated.
    """
    with publishing(SharedPath(df.sparkSession, path)) as staging_path:
        parts_dir = staging_path.parent / "_parts"
        df.orderBy(order_by).select(*map(_quoted_column, columns)).write.options(
            **_WRITE_OPTIONS
        ).csv(str(parts_dir))
        _merge_part_files(parts_dir, columns, staging_path)


def write_csv_files(
    df: DataFrame, folder, columns: Sequence[str], name: str, order_by: str = "row_ord"
) -> None:
    """Like ``write_csv``, but write one file per value of the column ``name``, overwriting all of ``folder``.

    Characters that are invalid in file names are percent-encoded.
    """
    with publishing(SharedPath(df.sparkSession, folder)) as staging_path:
        parts_dir = staging_path.parent / "_parts"
        sorted_df = df.orderBy(name, order_by).select(
            name, *map(_quoted_column, columns)
        )
        sorted_df.write.partitionBy(name).options(**_WRITE_OPTIONS).csv(str(parts_dir))
        staging_path.make_folder()
        merge_steps = [
            partial(
                _merge_part_files,
                partition,
                columns,
                staging_path / _file_name(partition),
            )
            for partition in parts_dir.glob(f"{name}=*")
        ]
        run_concurrently(df.sparkSession, *merge_steps, workers=16)


def _file_name(partition: SharedPath) -> str:
    value = partition.name.partition("=")[2]
    return value if value.strip(".") else value.replace(".", "%2E")


def _merge_part_files(
    folder: SharedPath, columns: Sequence[str], target: SharedPath
) -> None:
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(columns)
    (folder / "header").write_bytes(header.getvalue().encode())
    part_files = sorted(
        folder.glob("part-*"), key=lambda part: int(part.name.split("-")[1])
    )
    (folder / "joined").write_joined(
        [folder / "header", *(part for part in part_files if part.size())]
    )
    (folder / "joined").move_to(target)
