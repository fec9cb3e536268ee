"""Item-based collaborative filtering: book similarity from co-ratings, and rating predictions based on it."""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.domain import PAIR_KEYS
from ratingloom.functions.numbers import clip, ranking_key
from ratingloom.operators import arrays
from ratingloom.operators.history import RatingHistory
from ratingloom.operators.joins import lookup_join, top_n_per_key
from ratingloom.operators.ordering import with_row_number
from ratingloom.operators.tiles import tiled_join
from ratingloom.runtime import repartition_without_coalescing, materialize

_PRODUCTS_PER_TILE = 8_000_000
_PRODUCTS_PER_BATCH = 1_000_000
_SHELVES_PER_CHUNK = 64
_MAX_PARTITIONS = 100_000
_MASK_BITS = 6
_TILE_FILL = 0.8
_PACKS_PER_PART = 16

_TILE_KEYS = ("left_block", "right_block")
_PACK_SCHEMA = (
    "draw bigint, left_block int, right_block int, left array<int>, right array<int>"
)
_COUNT_SCHEMA = "book bigint, neighbour bigint, common_users bigint, busiest bigint, scale double, is_whole boolean"


class _BookLayout(NamedTuple):
    """Run-length encoded book metadata. Books are indexed from 0 by descending rater count, then by mask and id.

    Each run of indices begins at one of ``starts`` and shares a rater count and a bitmask of the most active
    users who rated the book. The number of runs grows at most with the square root of the number of ratings.
    """

    starts: np.ndarray
    raters: np.ndarray
    masks: np.ndarray
    blocks: int
    hot_books: int

    def run_of(self, book_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, book_indices, "right") - 1

    def block_of(self, book_indices: np.ndarray) -> np.ndarray:
        """Assign books to blocks round-robin, except that each hot book gets a dedicated block."""
        return np.where(
            book_indices < self.hot_books,
            self.blocks + book_indices,
            book_indices % self.blocks,
        )


class _ProductPlan(NamedTuple):
    """Matrix product inputs: ``books`` indexed by ``number``, user-book ``pairs``, and ``users`` with their ``count``."""

    books: DataFrame
    pairs: DataFrame
    users: DataFrame
    layout: _BookLayout


def book_neighbours(
    ratings: DataFrame,
    count: int = 10,
    min_common: int = 3,
    max_tile_entries: int = 2_000_000,
) -> DataFrame:
    """Return each book's exact ``count`` nearest neighbours, by cosine similarity between their sets of raters.

    This is a blocked sparse matrix product. Books are assigned to blocks of about equal load, and each tile
    (a pair of blocks) receives the users who rated books in both. A user's books are shuffled as one shelf
    (an array of book indices) per block, at four bytes a book, so the shuffle at worst holds each pair of them
    once. A tile has every common rater of its books, so it emits only each book's top candidates. The block
    count keeps an unskewed tile under ``max_tile_entries`` shelf entries. A larger tile is split by user, and
    the partial counts are summed.

    Up to ``min_common - 1`` of the most active users are excluded from the product. They cannot make two books
    neighbours on their own, so it is enough to add their contribution, from a per-book bitmask, to the counts
    produced by other users.
    """
    plan = _plan_product(
        materialize(ratings.select(*PAIR_KEYS).distinct(), "raters"),
        min_common,
        max_tile_entries,
    )
    layout = plan.layout
    tile_parts = _parts(plan, max_tile_entries).groupBy(*_TILE_KEYS, "part")
    tile_counts = tile_parts.applyInArrow(
        lambda tile: _count_in_tile(tile, layout, count, min_common), _COUNT_SCHEMA
    )
    tile_counts = materialize(tile_counts, "co-ratings")
    merged_counts = tile_counts.filter("NOT is_whole").groupBy(
        "book", "neighbour", "busiest", "scale"
    )
    merged_counts = merged_counts.agg(F.sum("common_users").alias("common_users"))
    candidates = (
        merged_counts.unionByName(tile_counts.filter("is_whole").drop("is_whole"))
        .withColumn("common_users", F.expr("common_users + busiest"))
        .filter(F.col("common_users") >= min_common)
        .withColumn("similarity", F.expr("common_users / scale"))
    )
    candidates = lookup_join(
        candidates, plan.books.toDF("neighbour_id", "neighbour"), "neighbour"
    )
    nearest = top_n_per_key(
        candidates,
        "book",
        [ranking_key(F.col("similarity")).desc(), "neighbour_id"],
        count,
    )
    nearest = nearest.join(plan.books.toDF("book_id", "book"), "book")
    return nearest.select(
        "book_id", "place", "neighbour_id", "common_users", "similarity"
    )


def partition_tiles(
    pairs: DataFrame, min_common: int, max_tile_entries: int
) -> DataFrame:
    """Return packs (the ``left`` and ``right`` shelves of a batch of users), partitioned by tile and ``part``.

    A shelf is one user's book indices within a block. A pack concatenates shelves, and marks the start of each
    by inverting the bits of its first index.
    """
    return _parts(_plan_product(pairs, min_common, max_tile_entries), max_tile_entries)


def _plan_product(
    pairs: DataFrame, min_common: int, max_tile_entries: int
) -> _ProductPlan:
    """Exclude the most active users, index the books with at least ``min_common`` raters, and plan their blocks."""
    users = materialize(
        pairs.filter("user_id IS NOT NULL").groupBy("user_id").count(), "degrees"
    )
    top_users = [
        user
        for user, _ in users.orderBy(F.desc("count"), "user_id").take(
            min(min_common - 1, _MASK_BITS)
        )
    ]
    bit_exprs = [
        F.when(F.col("user_id") == user, 1 << rank)
        for rank, user in enumerate(top_users)
    ]
    user_bit = F.coalesce(*bit_exprs, F.lit(0))
    books = pairs.groupBy("book_id").agg(
        F.count("*").alias("raters"), F.bit_or(user_bit).alias("mask")
    )
    books = materialize(
        books.filter(f"book_id IS NOT NULL AND raters >= {min_common}"), "rated-books"
    )
    books = with_row_number(books, [F.desc("raters"), "mask", "book_id"])
    books = books.selectExpr(
        "bigint(book_id) AS book_id", "position - 1 AS number", "raters", "mask"
    )
    books, users = materialize(books, "book-numbers"), users.filter(user_bit == 0)

    runs = (
        books.groupBy("raters", "mask")
        .agg(F.min("number").alias("start"), F.count("*"))
        .toArrow()
        .sort_by("start")
    )
    rater_counts, masks, run_starts, run_lengths = (
        column.to_numpy() for column in runs.columns
    )
    degree_counts = users.groupBy(F.col("count").alias("degree")).count().toArrow()
    cores = pairs.sparkSession.sparkContext.defaultParallelism
    num_blocks = _block_count(
        *(column.to_numpy().astype(float) for column in degree_counts.columns),
        cores,
        max_tile_entries,
    )
    num_hot_books = int(
        run_lengths[rater_counts > rater_counts @ run_lengths / num_blocks / 2].sum()
    )
    layout = _BookLayout(
        run_starts, rater_counts.astype(float), masks, num_blocks, num_hot_books
    )
    return _ProductPlan(
        books.select("book_id", "number"),
        pairs.filter(user_bit == 0).dropna(),
        users,
        layout,
    )


def _block_count(
    degrees: np.ndarray, users: np.ndarray, cores: int, max_tile_entries: int
) -> int:
    """Choose a block count that bounds products and entries per tile; ``users[i]`` users rated ``degrees[i]`` books."""
    num_blocks = math.ceil(
        math.sqrt(2 * max(users @ degrees**2 / 2 / _PRODUCTS_PER_TILE, cores))
    )
    # A user's book is sent to a tile only if that user rated another book in the tile's other block.
    while (
        2 * users @ (degrees / num_blocks * (1 - (1 - 1 / num_blocks) ** (degrees - 1)))
        > _TILE_FILL * max_tile_entries
    ):
        num_blocks += 1 + num_blocks // 50
    return num_blocks


def _parts(plan: _ProductPlan, max_tile_entries: int) -> DataFrame:
    """Repartition packs by tile, salting oversized tiles into multiple parts.

    The packs are computed twice, once to size the tiles and once to fill them, to avoid materializing them.
    """
    layout = plan.layout
    packs = _build_packs(plan, math.ceil(max_tile_entries / _PACKS_PER_PART))
    part_counts = packs.groupBy(*_TILE_KEYS).agg(
        F.ceil(F.sum(F.size("left") + F.size("right")) / max_tile_entries).alias(
            "parts"
        )
    )
    packs = lookup_join(
        packs, materialize(part_counts.filter("parts > 1"), "large-tiles"), _TILE_KEYS
    ).fillna({"parts": 1})
    packs = packs.withColumn("part", F.pmod("draw", "parts"))
    return packs.repartition(
        min(math.comb(layout.blocks + 1, 2), _MAX_PARTITIONS), *_TILE_KEYS, "part"
    )


def _build_packs(plan: _ProductPlan, pack_entries: int) -> DataFrame:
    """Build ``_PACK_SCHEMA`` rows, each with a hash of its first user. Diagonal tiles have only left shelves.

    A heavy user's shelves are self-joined in chunks to spread the work across tasks.
    """
    layout = plan.layout
    heavy_users = plan.users.filter(F.col("count") > _SHELVES_PER_CHUNK**2)

    def index_books(pairs: DataFrame) -> DataFrame:
        entries = lookup_join(pairs, plan.books, "book_id", "inner")
        return entries.selectExpr("user_id", "int(number) AS number")

    def pack_pairs(pairs: DataFrame) -> DataFrame:
        histories = repartition_without_coalescing(
            index_books(pairs), "user_id"
        ).groupBy("user_id")
        histories = histories.agg(F.collect_list("number").alias("books")).filter(
            "size(books) > 1"
        )
        histories = materialize(
            histories.selectExpr("xxhash64(user_id) AS draw", "books"), "shelves"
        )
        return histories.mapInArrow(
            partial(_pack_user_histories, layout=layout, pack_entries=pack_entries),
            _PACK_SCHEMA,
        )

    if heavy_users.isEmpty():
        return pack_pairs(plan.pairs)
    heavy_users = materialize(heavy_users.select("user_id"), "heavy-users")
    block = F.expr(
        f"IF(number < {layout.hot_books}, {layout.blocks} + number, number % {layout.blocks})"
    )
    shelves = index_books(
        lookup_join(plan.pairs, heavy_users, "user_id", "left_semi")
    ).groupBy("user_id", block.alias("block"))
    shelves = shelves.agg(
        F.expr(
            "transform(collect_list(number), (book, i) -> IF(i = 0, ~book, book)) AS books"
        )
    )
    shelves = materialize(shelves, "heavy-shelves")
    join_sides = [
        shelves.toDF("user_id", f"{side}_block", side) for side in ("left", "right")
    ]
    heavy_packs = tiled_join(*join_sides, ["user_id"], _SHELVES_PER_CHUNK)
    heavy_packs = heavy_packs.filter(
        "left_block < right_block OR (left_block = right_block AND size(left) > 1)"
    )
    heavy_packs = heavy_packs.selectExpr(
        "xxhash64(user_id)",
        *_TILE_KEYS,
        "left",
        "IF(left_block = right_block, array(), right)",
    )
    return pack_pairs(
        lookup_join(plan.pairs, heavy_users, "user_id", "left_anti")
    ).union(heavy_packs)


def _pack_user_histories(
    batches: Iterator[pa.RecordBatch], layout: _BookLayout, pack_entries: int
) -> Iterator[pa.RecordBatch]:
    """Convert per-user ``books`` lists to ``_PACK_SCHEMA`` rows, in chunks with a bounded number of entries."""
    for batch in batches:
        sizes = pc.list_value_length(batch["books"]).to_numpy().astype(np.int64)
        chunk_ids = np.cumsum(
            sizes * np.minimum(sizes, layout.blocks + layout.hot_books)
        ) // (4 * _PRODUCTS_PER_BATCH)
        for start, size in zip(*arrays.equal_runs(chunk_ids)):
            yield _pack_users(batch.slice(start, size), layout, pack_entries)


def _pack_users(
    users: pa.RecordBatch, layout: _BookLayout, pack_entries: int
) -> pa.RecordBatch:
    total_blocks, book_indices = (
        layout.blocks + layout.hot_books,
        users["books"].flatten().to_numpy(),
    )
    user_indices = np.repeat(
        np.arange(len(users)), pc.list_value_length(users["books"]).to_numpy()
    )
    shelf_keys = user_indices * total_blocks + layout.block_of(book_indices)
    order = np.argsort(shelf_keys, kind="stable")
    book_indices, shelf_keys = book_indices[order], shelf_keys[order]
    starts, sizes = arrays.equal_runs(shelf_keys)
    user_indices, block_ids = np.divmod(shelf_keys[starts], total_blocks)
    book_indices[starts] = ~book_indices[starts]

    # Pair each shelf with the same user's later shelves, and with itself if it has at least two books.
    first_match = np.arange(len(starts)) + (sizes == 1)
    match_counts = np.searchsorted(user_indices, user_indices, "right") - first_match
    left, right = np.repeat(
        np.arange(len(starts)), match_counts
    ), arrays.concatenated_ranges(first_match, match_counts)
    tile_ids = block_ids[left] * total_blocks + block_ids[right]
    order = np.argsort(
        tile_ids.astype(np.min_scalar_type(total_blocks**2)), kind="stable"
    )
    left, right = left[order], right[order]
    left_sizes = sizes[left]
    right_sizes = sizes[right] * (left != right)
    pack_starts, _ = arrays.equal_runs(
        tile_ids[order], np.cumsum(left_sizes + right_sizes) // pack_entries
    )

    def pack_side(shelves: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
        offsets = np.append((np.cumsum(sizes) - sizes)[pack_starts], sizes.sum())
        return pa.ListArray.from_arrays(
            offsets, book_indices[arrays.concatenated_ranges(starts[shelves], sizes)]
        )

    tile_columns = [
        block_ids[shelves[pack_starts]].astype(np.int32) for shelves in (left, right)
    ]
    columns = [
        users["draw"].take(user_indices[left[pack_starts]]),
        *tile_columns,
        pack_side(left, left_sizes),
        pack_side(right, right_sizes),
    ]
    return pa.record_batch(columns, ["draw", *_TILE_KEYS, "left", "right"])


class _SparseBlock:
    """One side of a tile: a sparse matrix with a row per user and a column per book."""

    def __init__(self, packs: pa.ChunkedArray, layout: _BookLayout):
        entries = pc.list_flatten(packs).to_numpy()
        is_row_start = entries < 0
        books = pa.array(np.where(is_row_start, ~entries, entries)).dictionary_encode()
        self.numbers, self.columns = (
            array.to_numpy().astype(np.int64)
            for array in (books.dictionary, books.indices)
        )
        run_ids = layout.run_of(self.numbers)
        self.raters = layout.raters[run_ids]
        self.masks = layout.masks[run_ids]
        self.rows = np.cumsum(is_row_start) - 1
        self.row_starts, self.row_sizes = arrays.equal_runs(self.rows)


def _multiply(
    left: _SparseBlock, right: _SparseBlock
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (left column, right column, common users) for the nonzero cells, in bounded batches of left columns."""
    column_bits = len(right.numbers).bit_length()
    column_batch_ids = (
        np.cumsum(np.bincount(left.columns, right.row_sizes[left.rows]))
        // _PRODUCTS_PER_BATCH
    )
    batch_ids = column_batch_ids.astype(np.min_scalar_type(int(column_batch_ids[-1])))[
        left.columns
    ]
    order = np.argsort(batch_ids, kind="stable")
    for entry_indices in np.split(order, np.flatnonzero(np.diff(batch_ids[order])) + 1):
        rows = left.rows[entry_indices]
        sizes = right.row_sizes[rows]
        cell_keys = np.repeat(left.columns[entry_indices] << column_bits, sizes)
        cell_keys |= right.columns[
            arrays.concatenated_ranges(right.row_starts[rows], sizes)
        ]
        cell_keys.sort()
        starts, common_users = arrays.equal_runs(cell_keys)
        yield cell_keys[starts] >> column_bits, cell_keys[starts] & (
            1 << column_bits
        ) - 1, common_users


def _select_top_k_candidates(
    book: np.ndarray,
    neighbour: np.ndarray,
    key: np.ndarray,
    layout: _BookLayout,
    count: int,
) -> np.ndarray:
    """Return the indices of rows that can rank in a book's top ``count`` by ``key``, with ties broken by smaller id.

    Book indices follow id order only within a run of the layout, so the leading rows of every tied run are kept.
    """
    order = np.lexsort((neighbour, -key, book))
    book, key, run = book[order], key[order], layout.run_of(neighbour[order])
    book_starts, tie_starts, run_starts = (
        np.repeat(*arrays.equal_runs(*keys))
        for keys in ([book], [book, key], [book, key, run])
    )
    return order[tie_starts - book_starts + np.arange(len(order)) - run_starts < count]


def _count_in_tile(
    tile: pa.Table, layout: _BookLayout, count: int, min_common: int
) -> pa.Table:
    """Return ``_COUNT_SCHEMA`` rows: each book's top candidates for a whole tile, or all partial counts for a part."""
    is_diagonal = tile["left_block"][0] == tile["right_block"][0]
    is_whole = tile["parts"][0].as_py() == 1
    left = _SparseBlock(tile["left"], layout)
    right = left if is_diagonal else _SparseBlock(tile["right"], layout)
    results = []
    for i, j, common_users in _multiply(left, right):
        common_top_users = np.bitwise_count(left.masks[i] & right.masks[j]).astype(
            np.int64
        )
        keep = ((common_users + common_top_users >= min_common) | (not is_whole)) & (
            (i != j) | (not is_diagonal)
        )
        i = i[keep]
        j = j[keep]
        common_users = common_users[keep]
        common_top_users = common_top_users[keep]
        scale = np.sqrt(left.raters[i] * right.raters[j])
        stats = {
            "common_users": common_users,
            "busiest": common_top_users,
            "scale": scale,
            "is_whole": np.full(len(i), is_whole),
        }
        key = arrays.ranking_key((common_users + common_top_users) / scale)
        directions = [
            (left.numbers[i], right.numbers[j]),
            (right.numbers[j], left.numbers[i]),
        ]
        for book, neighbour in directions[: 1 if is_diagonal else 2]:
            rows = pa.table({"book": book, "neighbour": neighbour, **stats})
            results.append(
                rows.take(_select_top_k_candidates(book, neighbour, key, layout, count))
                if is_whole
                else rows
            )
    return pa.concat_tables(results)


def predict_from_neighbours(
    targets: DataFrame,
    ratings: DataFrame,
    history: RatingHistory,
    neighbours: DataFrame,
) -> DataFrame:
    """Predict the book's mean plus the similarity-weighted average of the user's mean-centred neighbour ratings.

    The ratings are shuffled once, and only those of a target's neighbours are joined to the book means.
    """
    book_means = history.stats["book"].selectExpr(
        "book_id", "book_mean_rating AS book_mean"
    )
    user_ratings = ratings.selectExpr("user_id", "book_id AS neighbour_id", "rating")
    user_book_means = user_ratings.groupBy("user_id", "neighbour_id").agg(
        F.avg("rating").alias("own_mean")
    )
    candidates = lookup_join(
        targets.select(*PAIR_KEYS).distinct(), neighbours, "book_id", "inner"
    )
    rated_neighbours = candidates.join(user_book_means, ["user_id", "neighbour_id"])
    adjustments = (
        lookup_join(
            rated_neighbours,
            book_means.withColumnRenamed("book_id", "neighbour_id"),
            "neighbour_id",
        )
        .withColumn("deviation", F.expr("own_mean - book_mean"))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count("*").alias("used"),
            F.expr("sum(similarity * deviation) / sum(similarity) AS shift"),
        )
    )
    baseline = F.coalesce("book_mean", F.lit(history.overall_mean))
    joined = lookup_join(
        lookup_join(targets, book_means, "book_id"), adjustments, PAIR_KEYS
    ).withColumn("base", baseline)
    return joined.select(
        "row_ord",
        "user_id",
        F.col("book_id_original").alias("book_id"),
        F.expr("coalesce(used, 0) AS neighbours_used"),
        clip(F.expr("base + coalesce(shift, 0)")).alias("rating_predict"),
    )
