"""Iterative per-user and per-book sums over user-book pairs, where each term depends on the other id's vector."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.domain import PAIR_KEYS
from ratingloom.operators.arrays import equal_runs, from_matrix, to_matrix
from ratingloom.runtime import IterationCheckpointer, run_concurrently

_PAIRS_PER_BLOCK = 1_000_000
_MIN_PAIRS_PER_BLOCK = 20_000

# Takes a (width, num_pairs) matrix of source vectors and the pairs' value columns by name; yields each term to sum.
Terms = Callable[[np.ndarray, Mapping[str, np.ndarray]], Iterable[np.ndarray]]


def _block(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(num_blocks))


@dataclass(frozen=True)
class PairSums:
    """Pairs cached in blocks, hash-partitioned by ``target`` id, so that each iteration shuffles only vectors.

    ``routes`` lists the ``source`` ids each block needs, so a vector is sent to a block once regardless of how many
    pairs use it. Pairs of skewed targets (``crowded``) are spread across all blocks and their partial sums are merged.
    """

    source: str
    target: str
    values: Sequence[str]
    blocks: int
    crowded: Sequence[int | None]
    tiles: DataFrame
    routes: DataFrame

    def update(
        self,
        vectors: DataFrame,
        width: int,
        terms: Terms,
        finalize: Callable[[np.ndarray], np.ndarray],
        checkpointer: IterationCheckpointer,
    ) -> DataFrame:
        """Sum ``terms`` per target and apply ``finalize`` to the sums to produce the ``result`` column.

        ``vectors`` must have a ``vector`` of length ``width`` for every source. Pairs with a null source get a zero
        vector and a false ``is_known`` value. The per-block output is stored with ``checkpointer``.
        """
        target = self.target
        names = self.values
        skewed_ids = pa.array(self.crowded, pa.int64())

        def aggregate_block(tiles: pa.Table, messages: pa.Table) -> pa.Table:
            ids, sums = _block_sums(tiles, messages, names, width, terms)
            is_partial = pc.is_in(ids, skewed_ids).to_numpy(zero_copy_only=False)
            masked_results = (~is_partial, finalize(sums[~is_partial])), (
                is_partial,
                sums[is_partial],
            )
            return pa.concat_tables(
                pa.table(
                    {
                        target: ids.filter(mask),
                        "result": from_matrix(result),
                        "is_part": is_partial[mask],
                    }
                )
                for mask, result in masked_results
            )

        def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
            sums = to_matrix(partial_sums["result"]).sum(axis=0, keepdims=True)
            return pa.table(
                {
                    target: partial_sums[target][:1],
                    "result": from_matrix(finalize(sums)),
                }
            )

        source_vectors = vectors.filter(F.isnotnull(self.source)).select(
            _block(self.source, self.blocks).alias("block"),
            F.col(self.source).cast("bigint").alias("id"),
            "vector",
        )
        source_cogroup = self.routes.groupBy("source_block").cogroup(
            source_vectors.repartition(self.blocks, "block").groupBy("block")
        )
        messages = source_cogroup.applyInArrow(
            _route_vectors, "sender bigint, block bigint, vectors binary"
        )
        target_cogroup = self.tiles.groupBy("target_block").cogroup(
            messages.repartition(self.blocks, "block").groupBy("block")
        )
        schema = f"{target} bigint, result array<double>"
        block_results = checkpointer.store(
            target_cogroup.applyInArrow(aggregate_block, f"{schema}, is_part boolean")
        )
        finalized_results = block_results.filter("NOT is_part").drop("is_part")
        if not self.crowded:
            return finalized_results
        return finalized_results.union(
            block_results.filter("is_part")
            .groupBy(target)
            .applyInArrow(merge_partial_sums, schema)
        )


@contextmanager
def sums_by_book_and_user(pairs: DataFrame, *values: str) -> Iterator[list[PairSums]]:
    """Cache materialized ``pairs`` and their ``values`` once by book and once by user, unpersisting on exit."""
    spark = pairs.sparkSession
    num_pairs = pairs.count()
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_pairs // _MIN_PAIRS_PER_BLOCK
    )
    num_blocks = max(2, parallelism, math.ceil(num_pairs / _PAIRS_PER_BLOCK))

    with ExitStack() as stack:

        def sort_and_persist(df: DataFrame, key: str) -> DataFrame:
            df = df.sortWithinPartitions(key).persist(StorageLevel.DISK_ONLY)
            stack.callback(df.unpersist)
            # Spark only uses a cache's partitioning once the cache is materialized.
            df.count()
            return df

        def build_pair_sums(source: str, target: str) -> PairSums:
            # Safe to collect: there are at most twice as many skewed ids as blocks.
            skewed_counts = (
                pairs.groupBy(target)
                .count()
                .filter(F.col("count") > _PAIRS_PER_BLOCK / 2)
            )
            skewed_ids = (
                [key for key, _ in skewed_counts.collect()]
                if num_pairs > _PAIRS_PER_BLOCK / 2
                else []
            )
            is_skewed = F.col(target).isin(skewed_ids) | (
                F.isnull(target) & F.lit(None in skewed_ids)
            )
            id_columns = F.col(source).cast("bigint").alias("source"), F.col(
                target
            ).cast("bigint").alias("target")
            pairs_with_blocks = pairs.select(
                _block(source, num_blocks).alias("source_block"),
                F.when(is_skewed, _block(source, num_blocks))
                .otherwise(_block(target, num_blocks))
                .alias("target_block"),
                *id_columns,
                *values,
            )
            columns = ["source", "target", *values]
            tiles = pairs_with_blocks.repartition(num_blocks, "target_block").groupBy(
                "target_block", "source_block"
            )
            tiles = tiles.agg(
                F.sort_array(F.collect_list(F.struct(columns))).alias("pairs")
            )
            tiles = tiles.select(
                "target_block", "source_block", *[f"pairs.{name}" for name in columns]
            )
            tiles = sort_and_persist(tiles, "target_block")
            routes = tiles.selectExpr(
                "source_block",
                "target_block",
                "array_compact(array_distinct(source)) AS ids",
            )
            routes = sort_and_persist(
                routes.repartition(num_blocks, "source_block"), "source_block"
            )
            return PairSums(
                source, target, values, num_blocks, skewed_ids, tiles, routes
            )

        yield run_concurrently(
            spark,
            partial(build_pair_sums, *PAIR_KEYS),
            partial(build_pair_sums, *reversed(PAIR_KEYS)),
        )


def _route_vectors(routes: pa.Table, own: pa.Table) -> pa.Table:
    """Build one message per route, containing the serialized vectors for its ``ids`` in order."""
    vector_indices = pc.index_in(pc.list_flatten(routes["ids"]), own["id"]).to_numpy()
    end_offsets = np.cumsum(pc.list_value_length(routes["ids"]).to_numpy())
    vectors = to_matrix(own["vector"])
    payloads = pa.array(
        [
            vectors[indices].tobytes()
            for indices in np.split(vector_indices, end_offsets)[:-1]
        ],
        pa.binary(),
    )
    return pa.table(
        {
            "sender": routes["source_block"],
            "block": routes["target_block"],
            "vectors": payloads,
        }
    )


def _block_sums(
    tiles: pa.Table, messages: pa.Table, names: Sequence[str], width: int, terms: Terms
) -> tuple[pa.Array, np.ndarray]:
    """Return a block's distinct target ids and a matrix of summed ``terms`` with one row per target."""
    tiles = tiles.sort_by("source_block")
    sources = pc.list_flatten(tiles["source"])
    is_known = sources.is_valid().to_numpy()
    vector_buffer = b"".join(
        [np.zeros(width).tobytes(), *messages.sort_by("sender")["vectors"].to_pylist()]
    )
    _, run_lengths = equal_runs(sources.drop_null().to_numpy())
    vector_indices = np.zeros(len(sources), np.int64)
    vector_indices[is_known] = np.repeat(np.arange(len(run_lengths)) + 1, run_lengths)
    vectors = (
        np.frombuffer(vector_buffer).reshape(-1, width).T.take(vector_indices, axis=1)
    )
    values = {name: pc.list_flatten(tiles[name]).to_numpy() for name in names} | {
        "is_known": is_known
    }
    targets = (
        pc.list_flatten(tiles["target"])
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
    )
    target_indices = targets.indices.to_numpy().astype(np.intp)
    return (
        targets.dictionary,
        np.array(
            [np.bincount(target_indices, term) for term in terms(vectors, values)]
        ).T,
    )
