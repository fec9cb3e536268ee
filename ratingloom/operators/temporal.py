"""Time-based train/validation splits, so that models are evaluated only on data after their training period."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.domain import TRAIN_RATIO
from ratingloom.errors import DataError
from ratingloom.functions import cells
from ratingloom.operators.ordering import Distribution, literal
from ratingloom.sources.schemas import require_columns


def with_time(df: DataFrame, column: str = "event_time") -> DataFrame:
    """Check that ``column`` exists and convert it to ``timestamp_ntz``, parsing it if it is a string."""
    require_columns(df, [column], "The table to split")
    dtype = dict(df.dtypes)[column]
    if dtype == "string":
        return df.withColumn(
            column, cells.parse_or_fail(F.col(column), "timestamp_ntz", column)
        )
    return (
        df
        if dtype == "timestamp_ntz"
        else df.withColumn(column, F.col(column).cast("timestamp_ntz"))
    )


class SplitPoint(NamedTuple):
    cut_time: datetime | None = None
    train_rows: int = 0
    validation_rows: int = 0
    first_validation_time: datetime | None = None

    @property
    def passed(self) -> bool:
        return self.train_rows > 0 and self.validation_rows > 0


def split_points(
    df: DataFrame, ratios: Sequence[float], column: str = "event_time"
) -> list[SplitPoint]:
    """Return each ratio's exact cutoff, at sorted position ``floor(row_count * ratio)``, and its split statistics.

    Null timestamps are counted and sort last; a position that falls among them has no cutoff.
    """
    for ratio in ratios:
        if not 0 < ratio < 1:
            raise ValueError(
                f"A training ratio must lie strictly between 0 and 1, not {ratio}."
            )
    times = Distribution(with_time(df, column), column)
    cutoffs = times.at(
        [int((times.count + times.null_count) * ratio) for ratio in ratios]
    )
    return [
        (
            SplitPoint(
                cutoff.value,
                cutoff.rows_up_to,
                times.count - cutoff.rows_up_to,
                cutoff.next_value,
            )
            if cutoff
            else SplitPoint()
        )
        for cutoff in cutoffs
    ]


def cut_time(
    df: DataFrame, ratio: float = TRAIN_RATIO, column: str = "event_time"
) -> datetime:
    """Return the cutoff time at quantile ``ratio``, raising ``DataError`` if too few rows have a timestamp."""
    (split_point,) = split_points(df, [ratio], column)
    if split_point.cut_time is None:
        raise DataError(
            f"There is no cut at the ratio {ratio}: too few rows have a value in {column}."
        )
    return split_point.cut_time


def approximate_cuts(
    df: DataFrame,
    percents: Sequence[int],
    column: str = "event_time",
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate multiple cutoffs in one pass, each with a relative rank error of at most ``1 / accuracy``."""
    quantiles = ", ".join(f"{percent / 100}D" for percent in percents)
    summary = with_time(df, column).selectExpr(
        f"array({', '.join(map(str, percents))}) AS train_percent",
        f"percentile_approx({column}, array({quantiles}), {accuracy}) AS cut_time",
        f"count({column}) AS timed_rows",
    )
    return summary.select(
        F.inline(F.arrays_zip("train_percent", "cut_time")), "timed_rows"
    )


@dataclass(frozen=True)
class TimeSplit:
    """A train/validation split at a cutoff time. Ties go to training, and null timestamps are excluded."""

    rows: DataFrame
    cut: datetime
    column: str = "event_time"

    @property
    def _is_early(self) -> Column:
        return F.col(self.column) <= literal(self.cut)

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(self._is_early)

    @property
    def validation(self) -> DataFrame:
        return self.rows.filter(~self._is_early)

    def labelled(self) -> DataFrame:
        """Return the training and validation rows, labelled by a ``side`` column."""
        split_label = F.when(self._is_early, "train").otherwise("validation")
        return self.rows.filter(F.col(self.column).isNotNull()).withColumn(
            "side", split_label
        )


def summarize_splits(labelled_df: DataFrame, column: str = "event_time") -> DataFrame:
    """Return the row count and the earliest and latest timestamp per ``side``."""
    return labelled_df.groupBy("side").agg(
        F.count("*").alias("row_count"),
        F.min(column).alias("first_time"),
        F.max(column).alias("last_time"),
    )


def validate_splits(labelled_df: DataFrame, column: str = "event_time") -> None:
    """Raise ``DataError`` unless both splits are non-empty and validation starts strictly after training ends."""
    summaries = {
        row.side: row for row in summarize_splits(labelled_df, column).collect()
    }
    for split_label in ("train", "validation"):
        if split_label not in summaries:
            raise DataError(f"The {split_label} side of the split is empty.")
    train_end = summaries["train"].last_time
    validation_start = summaries["validation"].first_time
    if validation_start <= train_end:
        raise DataError(
            f"The sides overlap: training ends at {train_end} and validation begins at {validation_start}."
        )


def split_by_time(
    df: DataFrame,
    cutoff: datetime | None = None,
    ratio: float = TRAIN_RATIO,
    column: str = "event_time",
) -> TimeSplit:
    """Split ``df`` at ``cutoff``, which defaults to the time at quantile ``ratio``, and validate the result."""
    df = with_time(df, column)
    split = TimeSplit(df, cutoff or cut_time(df, ratio, column), column)
    validate_splits(split.labelled(), column)
    return split


def split_off_latest_month(
    df: DataFrame, column: str = "batch_day"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows before the latest batch's calendar month and the rows within it."""
    require_columns(df, [column], "The table to split")
    month_start = F.lit(df.agg(F.trunc(F.max(column), "month")).first()[0])
    return df.filter(F.col(column) < month_start), df.filter(
        F.col(column) >= month_start
    )
