"""Partition joins and pairwise comparisons into tiles of bounded size to handle key skew."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratingloom.operators.joins import lookup_join, row_hash
from ratingloom.runtime import repartition_without_coalescing, materialize

TILE_COLUMNS = ("left_chunk", "right_chunk")


def assign_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], chunk_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``TILE_COLUMNS`` to two deduplicated tables so each row pair with equal ``keys`` shares exactly one tile.

    A non-skewed key gets a single tile. A key with more than ``chunk_rows`` rows on one side is salted into
    chunks by row hash, and each chunk is replicated for every chunk of the other side.
    """
    all_keys = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    chunk_counts = all_keys.groupBy(*keys).agg(
        F.expr(f"ceil(count_if(is_left) / {chunk_rows}) AS left_chunks"),
        F.expr(f"ceil(count_if(NOT is_left) / {chunk_rows}) AS right_chunks"),
    )
    skewed_keys = materialize(
        chunk_counts.where("left_chunks * right_chunks > 1"), "large-keys"
    )

    def add_tile_columns(df: DataFrame, side: str, other_side: str) -> DataFrame:
        chunk_columns = {
            f"{side}_chunk": F.pmod(
                row_hash(df), F.expr(f"coalesce({side}_chunks, 1)")
            ),
            f"{other_side}_chunk": F.expr(
                f"explode(sequence(0L, coalesce({other_side}_chunks, 1) - 1))"
            ),
        }
        return (
            lookup_join(df, skewed_keys, keys)
            .withColumns(chunk_columns)
            .drop("left_chunks", "right_chunks")
        )

    return add_tile_columns(left, "left", "right"), add_tile_columns(
        right, "right", "left"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], chunk_rows: int = 2_000
) -> DataFrame:
    """Perform a salted inner join that spreads its output across tasks even if a key is skewed on both sides."""
    left, right = assign_tiles(left, right, keys, chunk_rows)
    return (
        repartition_without_coalescing(left, *keys, *TILE_COLUMNS)
        .join(right, [*keys, *TILE_COLUMNS])
        .drop(*TILE_COLUMNS)
    )


def compare_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    chunk_rows: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to every tile that has rows on both sides; its output must match ``schema``."""
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    # Re-alias each side's columns, because Spark confuses the sides of a cogroup that share column references.
    sides = [
        side.toDF(*side.columns) for side in assign_tiles(left, right, keys, chunk_rows)
    ]
    left, right = (
        repartition_without_coalescing(side, *keys, *TILE_COLUMNS).groupBy(
            *keys, *TILE_COLUMNS
        )
        for side in sides
    )
    return left.cogroup(right).applyInArrow(
        lambda a, b: compare(a, b) if len(a) and len(b) else empty_table, schema
    )
