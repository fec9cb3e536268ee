"""CSV cell parsers that distinguish missing values from invalid ones.

Spark's casts are too permissive for this: they accept ``8d`` as a number and ``2025`` as a timestamp.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value.
MISSING_MARKERS = ("", "NA", "NaN")
# Additional null markers written by spreadsheets and data tools; accepted in the typed columns of input tables.
EXPORTED_NULLS = (
    "nan",
    "-nan",
    "-NaN",
    "null",
    "NULL",
    "None",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaT",
)

_INTEGER = r"\A[+-]?[0-9]++\z"
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def is_missing(cell: Column) -> Column:
    """Check whether a typed cell is null or matches a missing-value marker after trimming spaces."""
    return cell.isNull() | F.trim(cell).isin(*MISSING_MARKERS)


def to_text(cell: Column) -> Column:
    """Return the cell unchanged, or null if it exactly matches a missing-value marker."""
    return F.when(~cell.isin(*MISSING_MARKERS), cell)


def to_number(cell: Column) -> Column:
    """Parse the cell as a finite double; return null if it is missing or not a valid decimal number."""
    text = F.trim(cell)
    value = text.try_cast("double")
    return F.when((F.abs(value) < math.inf) & text.rlike(_NUMBER), value)


def to_integer(cell: Column, data_type: str = "bigint") -> Column:
    """Parse the cell as an integer; return null if it is not an integer or overflows ``data_type``."""
    text = F.trim(cell)
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def to_time(cell: Column) -> Column:
    """Parse the cell as ``timestamp_ntz``; return null unless it is a valid ``yyyy-MM-dd[ HH:mm:ss]``."""
    text = F.trim(cell)
    return F.when(text.rlike(_TIME), text.try_cast("timestamp_ntz"))


def parse(cell: Column, data_type: str) -> Column:
    """Parse the cell as the declared ``data_type``; return null if it is missing or invalid."""
    if data_type in ("int", "bigint"):
        return to_integer(cell, data_type)
    return {
        "string": to_text,
        "float": to_number,
        "double": to_number,
        "timestamp_ntz": to_time,
    }[data_type](cell)


def parse_or_fail(cell: Column, data_type: str, column_name: str) -> Column:
    """Parse the cell as ``data_type``, failing the job if a non-missing value is invalid.

    Accepts integers ending in ``.0``, timestamps in any ISO 8601 format, and JSON-encoded arrays.
    """
    if data_type == "string":
        return to_text(cell)
    if data_type in ("int", "bigint"):
        value = to_integer(F.regexp_replace(cell, r"\.0*+\z", ""), data_type)
    elif data_type in ("float", "double"):
        value = to_number(cell).cast(data_type)
    else:
        value = (
            F.from_json(cell, data_type)
            if data_type.startswith("array")
            else cell.try_cast(data_type)
        )
    error_message = F.concat(
        F.lit(f"Column {column_name} holds a cell that is not a valid {data_type}: "),
        cell,
    )
    is_null = is_missing(cell) | cell.isin(*EXPORTED_NULLS)
    return F.coalesce(
        value, F.when(~is_null, F.raise_error(error_message)).cast(data_type)
    )


def inferred_type(cell: Column) -> Column:
    """Return an aggregate that infers the narrowest type (bigint, double or string) that fits all cells.

    A missing value widens an integer column to double, and a column with no rows is inferred as string.
    """
    type_rank = F.when(to_integer(cell).isNotNull(), 1).when(
        to_number(cell).isNotNull() | is_missing(cell), 2
    )
    max_rank = F.max(type_rank.otherwise(3))
    return (
        F.when(max_rank == 1, "bigint")
        .when(max_rank == 2, "double")
        .otherwise("string")
    )
