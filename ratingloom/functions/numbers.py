"""Column expressions for clipping, comparing and formatting numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratingloom.domain import RATING_MAX, RATING_MIN


def clip(value: Column, low: float = RATING_MIN, high: float = RATING_MAX) -> Column:
    """Clip ``value``, by default to the rating range. Preserves nulls, unlike ``least`` and ``greatest``."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def ranking_key(value: Column, decimals: int = 9) -> Column:
    """Return a sort key for ``value`` rounded half up, so that floating-point error cannot break a tie."""
    return F.floor(value * 10.0**decimals + 0.5)


def plain_decimal(value: Column) -> Column:
    """Format a double as its shortest round-trip string without an exponent, such as ``33.0`` or ``0.00025``."""
    text = value.cast("string")
    # For values of 2**53 and above, Java prints more digits than necessary.
    candidates = [
        F.format_string(f"%.{precision}E", value) for precision in (14, 15, 16)
    ]
    scientific = F.coalesce(
        *[
            F.when(candidate.cast("double") == value, candidate)
            for candidate in candidates
        ],
        text,
    )
    return F.when(
        text.contains("E"),
        F.transform(F.array(scientific), _expand_scientific_notation)[0],
    ).otherwise(text)


def _expand_scientific_notation(scientific: Column) -> Column:
    sign = F.regexp_extract(scientific, r"^-?", 0)
    digits = F.regexp_replace(scientific, r"^-|\.|0*E.*", "")
    decimal_pos = F.substring_index(scientific, "E", -1).cast("int") + 1
    padded = F.rpad(digits, F.greatest(F.length(digits), decimal_pos + 1), "0")
    with_integer_part = F.concat(
        F.left(padded, decimal_pos), F.lit("."), F.substr(padded, decimal_pos + 1)
    )
    fraction_only = F.concat(F.lit("0."), F.repeat(F.lit("0"), -decimal_pos), digits)
    return F.concat(
        sign, F.when(decimal_pos > 0, with_integer_part).otherwise(fraction_only)
    )


def format_category(value: Column, data_type: str) -> Column:
    """Format a categorical ``value`` of Spark type ``data_type`` as the category string used by models."""
    return (
        plain_decimal(value.cast("double"))
        if data_type in ("float", "double")
        else value.cast("string")
    )
