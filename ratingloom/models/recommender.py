"""Implicit-feedback collaborative filtering: the exact top-k unrated books for each user."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.domain import PAIR_KEYS
from ratingloom.functions import vectors
from ratingloom.models.factors import Factors, FactorSettings, factorize
from ratingloom.operators.arrays import equal_runs, to_matrix
from ratingloom.operators.joins import lookup_join, semi_join
from ratingloom.operators.ordering import with_row_number
from ratingloom.operators.tiles import compare_tiles
from ratingloom.runtime import materialize

IMPLICIT_ALS_SETTINGS = FactorSettings(regularization=0.05, sweeps=5, confidence=5.0)

_BLOCKS_PER_SECTION = 64
_USERS_PER_BATCH = 256


def recommend(
    history: DataFrame,
    count: int = 10,
    settings: FactorSettings = IMPLICIT_ALS_SETTINGS,
) -> DataFrame:
    """Return the top ``count`` unrated books by ``preference`` for each user in ``history``."""
    pairs = materialize(
        history.select(*PAIR_KEYS).distinct().withColumn("value", F.lit(1.0)), "raters"
    )
    return rank_unrated_books(factorize(pairs, settings), pairs, count)


def rank_unrated_books(
    factors: Factors, pairs: DataFrame, count: int = 10, block_rows: int = 2_000
) -> DataFrame:
    """Return each user's exact top ``count`` books, excluding the user-book pairs in ``pairs``.

    The score is the book's popularity (the fraction of users who rated it) plus the dot product of the factors.

    Books are split into blocks in descending order of maximum score. Every user is scored against the first
    block, and their ``count``-th best score becomes their pruning threshold (``bar``). The search stops once no
    later block can reach it, since a dot product is bounded by the product of the norms (Cauchy-Schwarz). Blocks
    are grouped into sections; a user is shuffled at most once per section, which returns only the books that
    meet their threshold.
    """
    users = factors.users.select("user_id", "user_factors")
    popularity = F.col("book_pairs") / users.count()
    book_norm = vectors.norm("book_factors")
    books = factors.books.select(
        "book_id",
        "book_factors",
        popularity.alias("popularity"),
        book_norm.alias("length"),
    )
    books = with_row_number(books, [F.expr("length + popularity").desc(), "book_id"])
    books = books.withColumn("block", F.expr(f"(position - 1) DIV {block_rows}"))
    books = materialize(
        books.withColumn("section", _section(F.col("block"))).drop("position"), "blocks"
    )
    rated = lookup_join(pairs, books.select("book_id", "section"), "book_id").groupBy(
        "user_id", "section"
    )
    rated = materialize(rated.agg(F.collect_list("book_id").alias("rated")), "rated")

    def search_sections(user_sections: DataFrame, chunk_rows: int) -> DataFrame:
        """Return candidate ``book_ids`` and ``preferences`` per user and tile, in descending score order."""
        queries = materialize(
            user_sections.join(rated, ["user_id", "section"], "left"), "visits"
        )
        section_books = semi_join(books, queries, "section")
        schema = "user_id bigint, book_ids array<bigint>, preferences array<double>"
        candidates = compare_tiles(
            queries,
            section_books,
            ["section"],
            chunk_rows,
            partial(_top_k_in_tile, count=count),
            schema,
        )
        return materialize(candidates, "found")

    all_users = users.selectExpr("*", "double('-inf') AS bar", "0L AS section")
    initial_candidates = search_sections(
        all_users, block_rows * math.isqrt(_BLOCKS_PER_SECTION)
    )
    thresholds = initial_candidates.select(
        "user_id", F.get("preferences", count - 1).alias("bar")
    )
    active_users = users.join(thresholds, "user_id", "left").fillna({"bar": -math.inf})
    active_users = active_users.withColumn(
        "last", _section(_last_candidate_block(books))
    ).filter("last > 0")
    user_sections = active_users.selectExpr(
        *users.columns, "bar", "explode(sequence(1L, last)) AS section"
    )
    candidates = initial_candidates.union(
        search_sections(user_sections, block_rows * (_BLOCKS_PER_SECTION + 1))
    )
    entries = F.expr(
        "zip_with(preferences, book_ids, (score, book) -> struct(-score AS cost, book AS book_id))"
    )
    top_k = candidates.repartition("user_id").groupBy("user_id")
    top_k = top_k.agg(
        F.slice(F.sort_array(F.flatten(F.collect_list(entries))), 1, count).alias(
            "best"
        )
    )
    return top_k.selectExpr("user_id", "posexplode(best)").selectExpr(
        "user_id",
        "pos + 1 AS place",
        "col.book_id AS book_id",
        "-col.cost AS preference",
    )


def _section(block: Column) -> Column:
    """Map a block number to its section. Section 0 contains only the first block."""
    return F.ceil(block / _BLOCKS_PER_SECTION)


def _last_candidate_block(books: DataFrame) -> Column:
    """Return the block after which no book can reach the user's threshold (``bar``).

    Upper bounds are aggregated over buckets of blocks that grow by 20% each, so few rows are collected
    for any catalog size.
    """
    buckets = books.groupBy(F.floor(F.log1p("block") / math.log(1.2)))
    bounds = sorted(
        buckets.agg(F.max("block"), F.max("popularity"), F.max("length")).collect(),
        reverse=True,
    )
    threshold = F.col("bar") - 1e-9

    def find_last_block(user_norm: Column) -> Column:
        candidate_blocks = [
            F.when(popularity + user_norm * book_norm >= threshold, block)
            for _, block, popularity, book_norm in bounds
        ]
        return F.coalesce(*candidate_blocks, F.lit(0))

    return F.transform(F.array(vectors.norm("user_factors")), find_last_block)[0].cast(
        "bigint"
    )


def _top_k_in_tile(users: pa.Table, books: pa.Table, count: int) -> pa.Table:
    """Return each user's top ``count`` unrated books that meet their threshold (``bar``), tightened per block."""
    books = books.sort_by([("block", "ascending"), ("book_id", "ascending")])
    # Append popularity as an extra factor, with a constant 1 on the user side.
    user_matrix = np.column_stack(
        [to_matrix(users["user_factors"]), np.ones(len(users))]
    )
    book_matrix = np.column_stack(
        [to_matrix(books["book_factors"]), books["popularity"].to_numpy()]
    )
    rater_indices = np.repeat(
        np.arange(len(users)),
        pc.list_value_length(users["rated"]).fill_null(0).to_numpy(),
    )
    rated_book_indices = pc.index_in(
        pc.list_flatten(users["rated"]), books["book_id"]
    ).to_numpy()
    thresholds = users["bar"].to_numpy()
    user_norms = np.linalg.norm(user_matrix[:, :-1], axis=1)
    top_scores = np.full((len(users), count), -np.inf)
    top_indices = np.zeros((len(users), count), np.int64)

    # A block's bounding box along the books' principal axes often gives a tighter score bound than the norms.
    axes = np.linalg.eigh(book_matrix.T @ book_matrix).eigenvectors
    projected_users = user_matrix @ axes
    projected_users = np.hstack(
        [projected_users.clip(min=0), projected_users.clip(max=0)]
    )
    for start, size in zip(*equal_runs(books["block"].to_numpy())):
        block = book_matrix[start : start + size]
        thresholds = np.maximum(thresholds, top_scores[:, -1])
        norm_bounds = (
            user_norms * np.linalg.norm(block[:, :-1], axis=1).max()
            + block[:, -1].max()
        )
        box_bounds = projected_users @ np.append(
            (block @ axes).max(axis=0), (block @ axes).min(axis=0)
        )
        is_active = np.minimum(norm_bounds, box_bounds) >= thresholds - 1e-9
        active_users = np.flatnonzero(is_active)
        in_block = (
            (rated_book_indices >= start)
            & (rated_book_indices < start + size)
            & is_active[rater_indices]
        )
        rows = np.searchsorted(active_users, rater_indices[in_block])
        columns = rated_book_indices[in_block] - start
        for batch_start in range(0, len(active_users), _USERS_PER_BATCH):
            batch_users = active_users[batch_start : batch_start + _USERS_PER_BATCH]
            rated_span = slice(
                *np.searchsorted(rows, [batch_start, batch_start + _USERS_PER_BATCH])
            )
            scores = user_matrix[batch_users] @ block.T
            scores[rows[rated_span] - batch_start, columns[rated_span]] = -np.inf
            has_candidate = scores.max(axis=1) >= thresholds[batch_users]
            batch_users = batch_users[has_candidate]
            scores = scores[has_candidate]
            block_top_k = np.argpartition(scores, -min(count, size), axis=1)[:, -count:]
            merged_scores = np.hstack(
                [
                    top_scores[batch_users],
                    np.take_along_axis(scores, block_top_k, axis=1),
                ]
            )
            order = np.argsort(-merged_scores, axis=1, kind="stable")[:, :count]
            top_scores[batch_users] = np.take_along_axis(merged_scores, order, axis=1)
            top_indices[batch_users] = np.take_along_axis(
                np.hstack([top_indices[batch_users], start + block_top_k]),
                order,
                axis=1,
            )

    is_valid = np.isfinite(top_scores) & (top_scores >= thresholds[:, None])
    offsets = np.append(0, np.cumsum(is_valid.sum(axis=1)))
    flat_values = (
        books["book_id"].take(top_indices[is_valid]).combine_chunks(),
        top_scores[is_valid],
    )
    columns = [
        users["user_id"],
        *(pa.ListArray.from_arrays(offsets, values) for values in flat_values),
    ]
    return pa.table(columns, ["user_id", "book_ids", "preferences"]).filter(
        is_valid.any(axis=1)
    )
