"""Row numbering and order statistics without sorting a whole table or group in a single task."""

import bisect
import itertools
from collections.abc import Sequence
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingloom.operators.joins import lookup_join
from ratingloom.runtime import repartition_without_coalescing, materialize

_BINS_PER_PASS = 16_384
_COPIES_PER_RUN = 100_000


def with_row_number(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number ordered by ``order_by``, restarting for each non-null value of ``within``.

    The rows are range-partitioned and sorted across the cluster. Each partition's local positions
    are then offset by the row count of the preceding partitions.
    """
    position_columns = {
        "_range": F.spark_partition_id(),
        "_offset": F.monotonically_increasing_id(),
    }
    sorted_rows = materialize(
        rows.orderBy(*within, *order_by).withColumns(position_columns), "sorted"
    )
    ranges = sorted_rows.groupBy(*within, "_range").agg(
        F.count("*").alias("_rows"), F.min("_offset").alias("_first")
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*within).orderBy("_range")
    ) - F.col("_rows")
    offsets = ranges.select(
        *within, "_range", (preceding_count - F.col("_first") + 1).alias("_shift")
    )
    numbered = lookup_join(sorted_rows, offsets, [*within, "_range"]).withColumn(
        name, F.col("_offset") + F.col("_shift")
    )
    return numbered.drop("_shift", *position_columns)


def with_copy_number(
    rows: DataFrame, name: str = "copy_no", materialize_counts: bool = False
) -> DataFrame:
    """Make duplicate rows distinct by numbering the copies of each row from 1.

    Duplicates are counted and exploded rather than sorted. Heavily duplicated rows are exploded across many tasks.
    With ``materialize_counts``, the counts are computed once and read back from scratch storage.
    """
    counts = rows.groupBy(rows.columns).agg(F.count("*").alias("_copies"))
    if materialize_counts:
        counts = materialize(counts, "counted")
    chunk_starts = F.expr(
        f"explode(sequence({_COPIES_PER_RUN + 1}L, _copies, {_COPIES_PER_RUN}L))"
    )
    extra_chunks = counts.filter(F.col("_copies") > _COPIES_PER_RUN).withColumn(
        "_start", chunk_starts
    )
    chunks = counts.withColumn("_start", F.expr("1L")).union(
        repartition_without_coalescing(extra_chunks, "_start")
    )
    copy_numbers = F.expr(
        f"explode(sequence(_start, least(_copies, _start + {_COPIES_PER_RUN - 1})))"
    )
    return chunks.withColumn(name, copy_numbers).drop("_copies", "_start")


def literal(value: Any) -> Column:
    """Return a literal column, treating a ``datetime`` as ``timestamp_ntz``."""
    return (
        F.lit(value.isoformat()).cast("timestamp_ntz")
        if isinstance(value, datetime)
        else F.lit(value)
    )


class OrderStatistic(NamedTuple):
    """The value at a sorted position, the number of rows at or below it, and the next larger value."""

    value: Any
    rows_up_to: int
    next_value: Any


class _Bin(NamedTuple):
    low: Any
    high: Any
    rows: int


class Distribution:
    """Exact order statistics of a numeric or timestamp column.

    Keeps a histogram and refines only the bins containing a requested position, until each has
    one distinct value. Every pass is a partial aggregation with a bounded number of groups, so it
    scales regardless of row count or ties. Ages take one pass and timestamps two or three.
    """

    def __init__(self, rows: DataFrame, column: str, weight: str | None = None):
        """Build the initial histogram. ``weight`` optionally names a column of frequency weights."""
        self._is_time = dict(rows.dtypes)[column].startswith("timestamp")
        value = F.col(column).cast("timestamp_ntz" if self._is_time else "double")
        self._values = rows.select(value, weight or F.lit(1)).toDF("value", "weight")
        coarse_bin_sql = (
            "to_date(value)"
            if self._is_time
            else "rint(signum(value) * log1p(abs(value)) * 256)"
        )
        bins = self._histogram(self._values.withColumn("bin", F.expr(coarse_bin_sql)))
        self._bins = sorted(bin_ for bin_ in bins if bin_.low is not None)
        self.count = sum(bin_.rows for bin_ in self._bins)
        self.null_count = sum(bin_.rows for bin_ in bins) - self.count

    def at(self, positions: Sequence[int]) -> list[OrderStatistic | None]:
        """Return the order statistic at each zero-based position in ascending order, or None past the last value."""
        while True:
            cum_counts = list(itertools.accumulate(bin_.rows for bin_ in self._bins))
            indices = [
                bisect.bisect_right(cum_counts, position) for position in positions
            ]
            target_bins = {
                self._bins[index] for index in indices if index < len(cum_counts)
            }
            to_refine = sorted(bin_ for bin_ in target_bins if bin_.low < bin_.high)
            if not to_refine:
                lows = [bin_.low for bin_ in self._bins] + [None]
                return [
                    (
                        OrderStatistic(lows[i], cum_counts[i], lows[i + 1])
                        if i < len(cum_counts)
                        else None
                    )
                    for i in indices
                ]
            self._bins = sorted(
                [bin_ for bin_ in self._bins if bin_ not in to_refine]
                + self._refine(to_refine)
            )

    def median(self) -> float | None:
        """Return the exact median, averaging the middle two values for an even count, or None if there are none."""
        if not self.count:
            return None
        lower, upper = self.at([(self.count - 1) // 2, self.count // 2])
        return (lower.value + upper.value) / 2

    def _refine(self, bins: Sequence[_Bin]) -> list[_Bin]:
        value, sub_bin_ids = F.col("value"), []
        for index, bin_ in enumerate(bins):
            offset = value - literal(bin_.low)
            width = bin_.high - bin_.low
            if self._is_time:
                offset = offset.cast("decimal(18, 6)").cast("double")
                width = width.total_seconds()
            in_bin = value.between(literal(bin_.low), literal(bin_.high))
            sub_bin_ids.append(
                F.when(
                    in_bin,
                    F.floor(offset / width * _BINS_PER_PASS)
                    + 2 * index * _BINS_PER_PASS,
                )
            )
        candidates = self._values.filter(
            value.between(literal(bins[0].low), literal(bins[-1].high))
        )
        return self._histogram(
            candidates.withColumn("bin", F.coalesce(*sub_bin_ids)).filter(
                "bin IS NOT NULL"
            )
        )

    @staticmethod
    def _histogram(binned: DataFrame) -> list[_Bin]:
        summary = (
            binned.groupBy("bin")
            .agg(F.min("value"), F.max("value"), F.sum("weight"))
            .drop("bin")
        )
        return [_Bin(*row) for row in summary.collect()]
