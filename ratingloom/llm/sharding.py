"""Stratified sharding that preserves the corpus distribution in each shard, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingloom.domain import SEED
from ratingloom.llm.draws import crowded_draws, rehash_skewed_draws
from ratingloom.llm.frames import (
    validate_and_configure,
    nest_columns,
    unnest_columns,
    hash_to_uniform,
)
from ratingloom.operators.joins import lookup_join
from ratingloom.operators.ordering import with_row_number
from ratingloom.runtime import materialize


def _interleave(keys_df: DataFrame) -> DataFrame:
    """Assign a 1-based ``position`` that evenly spaces the rows of each ``stratum``, ordered by ``draw``."""
    ranked_df = with_row_number(keys_df, ["draw"], within=["stratum"], name="rank")
    sized_df = lookup_join(ranked_df, keys_df.groupBy("stratum").count(), "stratum")
    # Offset each stratum by its hash; otherwise all single-row strata would land in the middle shard.
    fraction = (F.col("rank") - hash_to_uniform(F.col("stratum"))) / F.col("count")
    return with_row_number(
        sized_df.select("stratum", "draw", fraction.alias("fraction")),
        ["fraction", "stratum", "draw"],
    )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    strata: Sequence[str] = ("source",),
    identity: Sequence[str] = ("doc_id",),
    seed: int = SEED,
) -> DataFrame:
    """Add a 0-based ``shard`` and a contiguous 0-based ``slot`` within it, replacing columns with those names.

    Rows are ranked within each stratum by a seeded hash of the ``identity`` columns. A global sort by
    rank divided by stratum size interleaves the strata proportionally, and that order is split into equal
    ranges. Shard row counts differ by at most one, and each shard, or any contiguous range of one, matches
    the corpus distribution. Both sorts are range sorts on two hashes per row; the text is shuffled once.

    Null is a valid stratum or identity value, and identical texts are assigned independently. Every row gets
    a unique slot: rows sharing an identity get consecutive ranks, unless the key is skewed, in which case they
    are rehashed. After ``mix_sources``, add ``copy`` to ``identity`` to spread out all copies. With fewer rows
    than shards, some shards are empty.
    """
    validate_and_configure(docs, "text", *strata, *identity)
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}.")
    stratum_hash = F.xxhash64(F.lit(seed), F.to_json(F.struct(*strata)))
    hashed_df = nest_columns(
        docs, stratum=stratum_hash, draw=F.xxhash64(F.lit(seed), *identity)
    )
    key_cols = ["stratum", "draw"]

    keys_df = materialize(hashed_df.select(key_cols), "tickets")
    if not (skewed_keys_df := crowded_draws(keys_df)).isEmpty():
        hashed_df = rehash_skewed_draws(
            hashed_df, skewed_keys_df, "stratum", "row.text"
        )
        keys_df = materialize(hashed_df.select(key_cols), "tickets")
    positions_df = (
        _interleave(keys_df)
        .groupBy(key_cols)
        .agg(F.sort_array(F.collect_list(F.col("position") - 1)).alias("seats"))
    )
    ranked_df = hashed_df.withColumn(
        "turn",
        F.row_number().over(
            Window.partitionBy(key_cols).orderBy(F.xxhash64("row.text"))
        ),
    )
    num_rows = max(keys_df.count(), 1)
    assigned_df = ranked_df.join(positions_df, key_cols).withColumn(
        "seat", F.element_at("seats", F.col("turn"))
    )
    assigned_df = assigned_df.withColumn(
        "shard", F.expr(f"seat * {num_shards} div {num_rows}")
    )
    shard_start = F.expr(f"(shard * {num_rows} + {num_shards - 1}) div {num_shards}")
    return unnest_columns(
        assigned_df, shard=F.col("shard").cast("int"), slot=F.col("seat") - shard_start
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard and sorted by slot.

    A large shard is written by multiple tasks; read its files in name order to preserve slot order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
