"""Skew-tolerant joins and per-key row selection."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingloom.runtime import materialize

Keys = str | Sequence[str]

_SALT_BUCKETS_PER_PARTITION = 32
_FILTER_BITS = 2**26

# Lets ``lookup_join`` skip sorting by using a shuffled hash join when every lookup partition is small at runtime.
HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


def _normalize_keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Keys, how: str = "left"
) -> DataFrame:
    """Join ``lookup`` onto ``df``, whose join keys may be heavily skewed.

    Spark broadcasts ``lookup`` if its runtime size allows, and otherwise shuffles both sides and
    splits skewed partitions. AQE can split them only if both sides come directly from a shuffle,
    which is not the case when ``lookup`` was just aggregated by ``keys``. Wrapping the keys in
    ``greatest(key, key)`` preserves their values but forces a new shuffle on that side.
    """
    keys = _normalize_keys(keys)
    return df.join(
        lookup.withColumns({key: F.greatest(key, key) for key in keys}), keys, how
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows of ``df`` whose keys occur in ``other``. Either side may have hot keys."""
    return lookup_join(
        df, other.select(_normalize_keys(keys)).distinct(), keys, "left_semi"
    )


def anti_join(df: DataFrame, other: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows of ``df`` whose keys do not occur in ``other``. Either side may have hot keys."""
    return lookup_join(
        df, other.select(_normalize_keys(keys)).distinct(), keys, "left_anti"
    )


def with_possible_match(
    df: DataFrame, other: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true for every row whose ``key`` occurs in ``other``. False positives are possible.

    ``df`` is never shuffled. The keys are broadcast as a single-hash Bloom filter of bounded size.
    """
    bit_index = f"pmod(xxhash64(CAST({key} AS {dict(df.dtypes)[key]})), {_FILTER_BITS})"
    word_index = F.expr(f"{bit_index} DIV 64")
    mask = F.expr(f"shiftleft(1L, int({bit_index} % 64))")
    bloom_filter = materialize(
        other.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits")),
        "key-filter",
    )
    joined = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return joined.withColumn(
        flag_column, F.zeroifnull("_bits").bitwiseAND(mask) != 0
    ).drop("_word", "_bits")


def row_hash(df: DataFrame) -> Column:
    """Return a row hash for partitioning that is deterministic across task retries.

    Floating-point columns are excluded because a recomputed sum can differ in its last bit.
    """
    return F.xxhash64(
        *[
            f"`{name}`"
            for name, dtype in df.dtypes
            if "double" not in dtype and "float" not in dtype
        ]
    )


class PartitionLayout(NamedTuple):
    """A partition count and the ``order`` column that sorts each key's rows within a partition."""

    partitions: int
    order: str


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    key_counts: DataFrame | None = None,
    layout: PartitionLayout | None = None,
    sort_by_key: bool = False,
    extra_lookup: DataFrame | None = None,
) -> DataFrame:
    """Run a left ``lookup_join``, salting each key in proportion to its share of the rows.

    Use this when the join makes rows much wider. Spark detects skew from a join's input size,
    so it misses partitions with small input and huge output. ``key_counts`` optionally provides
    precomputed row counts per key. ``layout`` is applied before the join and preserved by it, so the
    wide rows need no shuffle. Similarly, ``sort_by_key`` requests a sort-merge join, which leaves each
    partition sorted by key without sorting the wide rows. ``extra_lookup`` is an additional table
    that is joined using the same shuffle of ``df``.
    """
    num_partitions = (
        layout.partitions
        if layout
        else int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    key_counts = (key_counts or df.groupBy(key).count()).toDF(key, "rows")
    share = F.col("rows") / key_counts.agg(F.sum("rows")).scalar()
    salt_buckets = key_counts.select(
        key,
        F.ceil(share * _SALT_BUCKETS_PER_PARTITION * num_partitions).alias("_pieces"),
    )
    # Safe to broadcast: the shares sum to 1, so there are fewer hot keys than salt buckets across all partitions.
    hot_keys = F.broadcast(materialize(salt_buckets.filter("_pieces > 1"), "hot-keys"))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        side = (
            side.join(hot_keys, key, "left")
            .fillna({"_pieces": 1})
            .withColumn("_salt", salt)
            .drop("_pieces")
        )
        # Use at least two partitions; Spark would reshuffle a single one for the join in a timing-dependent way.
        return (
            side.repartition(max(num_partitions, 2), key, "_salt") if layout else side
        )

    df = add_salt(
        df, F.pmod(F.xxhash64(layout.order) if layout else row_hash(df), "_pieces")
    )
    if layout:
        # The always-true, nondeterministic filter stops the optimizer from eliminating a sort that only feeds a join.
        df = df.sortWithinPartitions(key, "_salt", layout.order).filter(
            F.spark_partition_id() >= 0
        )
    for right in [lookup] if extra_lookup is None else [extra_lookup, lookup]:
        right = add_salt(right, F.expr("explode(sequence(0L, _pieces - 1))"))
        if layout:
            df = df.join(right, [key, "_salt"], "left")
        else:
            df = lookup_join(
                df, right.hint("merge") if sort_by_key else right, [key, "_salt"]
            )
    return df.drop("_salt")


def join_dimension(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left-join a dimension with one row per ``key``; its columns replace any of the same name in ``df``."""
    return lookup_join(
        df.drop(*[name for name in dimension.columns if name != key]), dimension, key
    )


def null_safe_equal(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> list[Column]:
    """Build null-safe equality join conditions on ``columns``."""
    return [left[name].eqNullSafe(right[name]) for name in columns]


class SharedColumns(NamedTuple):
    """Columns shared by the rows of a key, deduplicated into ``table`` to keep them out of shuffles.

    ``keys`` are the join keys used to restore them.
    """

    table: DataFrame
    keys: list[str]

    @classmethod
    def of(cls, df: DataFrame, key: str, columns: Sequence[str]) -> Self:
        """Extract ``columns`` per ``key``. If they vary within any key, they become join keys too."""
        table = materialize(df.select(key, *columns).distinct(), "shared-columns")
        return cls(
            table,
            (
                [key]
                if table.groupBy(key).count().filter("count > 1").isEmpty()
                else table.columns
            ),
        )

    def strip(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.table.drop(*self.keys).columns)

    def restore(self, df: DataFrame) -> DataFrame:
        """Join the shared columns back onto a stripped ``df``. The join is null-safe and tolerates hot keys."""
        aliases = {key: f"_shared_{key}" for key in self.keys}
        conditions = [
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
        ]
        return df.join(self.table.withColumnsRenamed(aliases), conditions, "left").drop(
            *aliases.values()
        )


def top_n_per_key(
    df: DataFrame,
    keys: Keys,
    order_by: Sequence[Column | str],
    count: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``count`` rows per key, ordered by ``order_by`` and numbered from 1 in ``rank_column``.

    Spark applies the limit within each input partition before the shuffle, so a hot key sends
    few rows to its task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(_normalize_keys(keys)).orderBy(*order_by)
    )
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= count)


def first_per_key(df: DataFrame, keys: Keys, *order_by: Column | str) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def last_per_key(df: DataFrame, keys: Keys, *order_by: str) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``."""
    return first_per_key(df, keys, *map(F.desc, order_by))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs``, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
