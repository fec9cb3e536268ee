"""Shared DataFrame helpers for preparing operator inputs and outputs."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.llm.words import BATCH_BYTES, iter_batch_slices
from ratingloom.runtime import apply_defaults
from ratingloom.sources.schemas import require_columns

# By default Spark sizes Arrow batches mainly by row count, which does not bound memory when rows are whole documents.
# Each task holds several copies of a batch off-heap, so cap batches at twice BATCH_BYTES.
_ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * BATCH_BYTES)}


def validate_and_configure(rows: DataFrame, *columns: str) -> None:
    """Validate that the input has ``columns`` and apply the session defaults that the operators rely on."""
    require_columns(rows, columns, "corpus")
    apply_defaults(rows.sparkSession)
    apply_defaults(rows.sparkSession, _ARROW_DEFAULTS)


def nest_columns(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with the operator's ``extra_cols``."""
    return rows.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in extra_cols.items()]
    )


def unnest_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing any columns of the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            columns | {name: column.alias(name) for name, column in result_cols.items()}
        ).values()
    )


def realias_columns(rows: DataFrame) -> DataFrame:
    """Re-alias all columns to avoid ambiguous references in a cogroup with the original DataFrame."""
    return rows.toDF(*rows.columns)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus, so the plan is the same at every size."""
    return df.hint("merge")


def sanitize_text() -> Column:
    """Return ``text`` with invalid UTF-8 converted to replacement characters so Python can decode it."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def text_bytes() -> Column:
    """Return the UTF-8 byte length of ``text``, or 0 if it is null."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def hash_to_uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(hash_col, 11) / 2.0**53


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply a vectorized function to the ``text`` column in batches of about ``batch_bytes``."""

    @F.arrow_udf(result_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[batch_slice])
                for batch_slice in iter_batch_slices(texts, batch_bytes)
            ]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter or join on its result.
    return apply_in_batches.asNondeterministic()(sanitize_text())
