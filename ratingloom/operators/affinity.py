"""Affinity features that compare a target book with the user's rating history.

``targets`` are test rows already processed by ``remap_books``. Results use the original book ids.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.domain import PAIR_KEYS
from ratingloom.functions import vectors
from ratingloom.functions.numbers import ranking_key
from ratingloom.operators import arrays
from ratingloom.operators.joins import first_per_key, lookup_join, semi_join
from ratingloom.operators.tiles import TILE_COLUMNS, assign_tiles
from ratingloom.runtime import (
    run_concurrently,
    repartition_without_coalescing,
    materialize,
)

MIN_LIKED_RATING = 8
CHUNK_ROWS = 2_000

_ORIGINAL_ID_COLUMNS = ("row_ord", "user_id", "book_id_original AS book_id")


def _aggregate_ratings(rows: DataFrame, key: str, prefix: str = "") -> DataFrame:
    """Sum ``ratings`` and ``total`` by user and ``key``."""
    return rows.groupBy("user_id", key).agg(
        *[F.sum(name).alias(prefix + name) for name in ("ratings", "total")]
    )


def _build_user_histories(ratings: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the rating count (``ratings``) and sum (``total``) per user-book pair, for users in ``targets``."""
    user_ratings = semi_join(ratings, targets, "user_id").selectExpr(
        *PAIR_KEYS, "1 AS ratings", "rating AS total"
    )
    return materialize(_aggregate_ratings(user_ratings, "book_id"), "histories")


def _user_tiles(
    targets: DataFrame, history: DataFrame, sparse_vectors: DataFrame, chunk_rows: int
) -> DataFrame:
    """Return one row per user and tile, with chunks of ``targets`` and ``history`` books and their sparse vectors.

    Even for skewed users, each side of a tile is limited to roughly ``chunk_rows`` books. The two sides
    are compared with one matrix multiplication, which avoids exploding the book pairs into rows.
    """
    tile_keys = ["user_id", *TILE_COLUMNS]

    def collect_by_tile(df: DataFrame, name: str) -> DataFrame:
        with_vectors = lookup_join(df, sparse_vectors, "book_id", "inner")
        entry = F.struct(
            [column for column in with_vectors.columns if column not in tile_keys]
        )
        return (
            repartition_without_coalescing(with_vectors, *tile_keys)
            .groupBy(tile_keys)
            .agg(F.sort_array(F.collect_list(entry)).alias(name))
        )

    tiled_targets, tiled_history = assign_tiles(
        targets.select(*PAIR_KEYS).distinct(), history, ["user_id"], chunk_rows
    )
    return (
        collect_by_tile(tiled_targets, "targets")
        .join(collect_by_tile(tiled_history, "history").hint("merge"), tile_keys)
        .drop(*TILE_COLUMNS)
    )


class _TileSide:
    """The books on one side of a batch of tiles, stored as flat arrays.

    If ``idf`` is given, the input weights are term counts and are converted to L2-normalized TF-IDF.
    """

    def __init__(self, book_lists: pa.ListArray, idf: Sequence[float] | None = None):
        self.books = book_lists.flatten()
        terms = self.books.field("terms")
        self._owners = terms.value_parent_indices().to_numpy()
        self._terms = terms.flatten().to_numpy()
        self._weights = self.books.field("weights").flatten().to_numpy()
        if idf is not None:
            tfidf = self._weights * np.asarray(idf)[self._terms]
            self._weights = (
                tfidf / np.sqrt(np.bincount(self._owners, tfidf**2))[self._owners]
            )
        self._book_starts = np.concatenate(
            [[0], np.cumsum(book_lists.value_lengths().to_numpy())]
        )
        self._entry_starts = np.searchsorted(self._owners, self._book_starts)

    def column(self, name: str) -> np.ndarray:
        return self.books.field(name).to_numpy()

    def span(self, tile: int) -> slice:
        return slice(*self._book_starts[tile : tile + 2])

    def terms(self, tile: int) -> np.ndarray:
        return self._terms[slice(*self._entry_starts[tile : tile + 2])]

    def matrix(self, tile: int, terms: np.ndarray) -> np.ndarray:
        """Return the tile's vectors as a dense matrix over the sorted ``terms``, dropping all other terms."""
        span = self.span(tile)
        entries = slice(*self._entry_starts[tile : tile + 2])
        columns = np.searchsorted(terms, self._terms[entries])
        is_match = columns < np.searchsorted(terms, self._terms[entries], "right")
        matrix = np.zeros((span.stop - span.start, len(terms)))
        matrix[self._owners[entries][is_match] - span.start, columns[is_match]] = (
            self._weights[entries][is_match]
        )
        return matrix


def _tile_products(
    targets: _TileSide, rated: _TileSide, num_tiles: int
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield each tile's target slice, rated-book slice and matrix of pairwise dot products."""
    for tile in range(num_tiles):
        terms = np.unique(targets.terms(tile))
        yield targets.span(tile), rated.span(tile), targets.matrix(
            tile, terms
        ) @ rated.matrix(tile, terms).T


def _build_result_batch(batch: pa.RecordBatch, **result_columns) -> pa.RecordBatch:
    """Build a record batch with one row per target: ``user_id``, ``book_id`` and the ``result_columns``."""
    user_ids = batch["user_id"].take(batch["targets"].value_parent_indices())
    return pa.record_batch(
        {
            "user_id": user_ids,
            "book_id": batch["targets"].flatten().field("book_id"),
            **result_columns,
        }
    )


def genre_and_author_affinity(
    targets: DataFrame,
    ratings: DataFrame,
    catalog: DataFrame,
    genre_tags: DataFrame,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return the count and mean of the user's ratings for other books by the same author, and for those sharing a genre.

    Books with identical genre sets are pre-aggregated under one representative book id before the sets
    are compared. The target book's own ratings are subtracted at the end.
    """
    genres = genre_tags.groupBy("book_id").agg(
        F.sort_array(F.collect_set("genre_id")).alias("terms")
    )
    genres = lookup_join(
        genres,
        genres.groupBy("terms").agg(F.min("book_id").alias("genre_set")),
        "terms",
    )
    history, books = run_concurrently(
        targets.sparkSession,
        lambda: _build_user_histories(ratings, targets),
        lambda: materialize(
            catalog.select("book_id", "author_id").join(genres, "book_id", "full"),
            "genre-sets",
        ),
    )
    target_books, rated_books = (
        lookup_join(df, books.drop("terms"), "book_id") for df in (targets, history)
    )

    genre_vectors = books.filter("book_id = genre_set").selectExpr(
        "book_id", "terms", "array_repeat(1D, size(terms)) AS weights"
    )
    target_sets = target_books.filter("genre_set IS NOT NULL").selectExpr(
        "user_id", "genre_set AS book_id"
    )
    rated_sets = _aggregate_ratings(
        rated_books.filter("genre_set IS NOT NULL"), "genre_set"
    )
    rated_sets = rated_sets.withColumnRenamed("genre_set", "book_id")
    overlaps = _user_tiles(
        target_sets, rated_sets, genre_vectors, chunk_rows
    ).mapInArrow(
        _overlaps_in_tiles,
        "user_id bigint, book_id bigint, ratings double, total double",
    )
    by_genre = _aggregate_ratings(
        overlaps.withColumnRenamed("book_id", "genre_set"), "genre_set", "genre_"
    )

    joined = lookup_join(target_books, history, PAIR_KEYS).fillna(
        0, ["ratings", "total"]
    )
    joined = lookup_join(
        joined,
        _aggregate_ratings(rated_books, "author_id", "author_"),
        ["user_id", "author_id"],
    )
    feature_exprs = []
    for entity in ("author", "genre"):
        feature_exprs.append(
            f"bigint(coalesce({entity}_ratings - ratings, 0)) AS {entity}_count"
        )
        feature_exprs.append(
            f"try_divide({entity}_total - total, {entity}_ratings - ratings) AS {entity}_mean"
        )
    return lookup_join(joined, by_genre, ["user_id", "genre_set"]).selectExpr(
        *_ORIGINAL_ID_COLUMNS, *feature_exprs
    )


def _overlaps_in_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        targets = _TileSide(batch["targets"])
        rated = _TileSide(batch["history"])
        rating_stats = np.stack([rated.column("ratings"), rated.column("total")])
        sums = np.empty((2, len(targets.books)))
        for target_span, rated_span, shared_genres in _tile_products(
            targets, rated, len(batch)
        ):
            sums[:, target_span] = (
                rating_stats[:, rated_span] @ np.minimum(shared_genres, 1).T
            )
        yield _build_result_batch(batch, ratings=sums[0], total=sums[1])


def nearest_rated_books(
    targets: DataFrame,
    ratings: DataFrame,
    text_vectors: DataFrame,
    chunk_rows: int = CHUNK_ROWS,
    idf: Sequence[float] | None = None,
) -> DataFrame:
    """Find each target's nearest neighbour by ``tfidf`` similarity among the other books the user rated.

    A book's vector is shuffled once per user who rated it. If ``idf`` is given, the much smaller
    ``term_counts`` are shuffled instead, and the same TF-IDF weights are recomputed after the shuffle.
    """
    sparse = F.unwrap_udt("tfidf" if idf is None else "term_counts")
    terms = sparse["indices"]
    weights = sparse["values"]
    if idf is not None:
        terms = terms.cast("array<smallint>") if len(idf) <= 2**15 else terms
        weights = weights.cast("array<int>")
    sparse_vectors = text_vectors.select(
        "book_id", terms.alias("terms"), weights.alias("weights")
    )
    history, sparse_vectors = run_concurrently(
        targets.sparkSession,
        lambda: _build_user_histories(ratings, targets),
        partial(materialize, sparse_vectors, "sparse-vectors"),
    )
    per_tile = _user_tiles(targets, history, sparse_vectors, chunk_rows).mapInArrow(
        partial(_nearest_in_tiles, idf=idf),
        "user_id bigint, book_id bigint, nearest_book_id bigint, similarity double, nearest_rating double",
    )
    similarity_desc = ranking_key(F.col("similarity")).desc()
    nearest = first_per_key(
        per_tile.filter("similarity > 0"), PAIR_KEYS, similarity_desc, "nearest_book_id"
    )
    return lookup_join(targets, nearest, PAIR_KEYS).selectExpr(
        *_ORIGINAL_ID_COLUMNS, "nearest_book_id", "similarity", "nearest_rating"
    )


def _nearest_in_tiles(
    batches: Iterator[pa.RecordBatch], idf: Sequence[float] | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        targets = _TileSide(batch["targets"], idf)
        rated = _TileSide(batch["history"], idf)
        target_ids = targets.column("book_id")
        rated_ids = rated.column("book_id")
        nearest = np.empty(len(target_ids), dtype=np.int64)
        similarity = np.empty(len(target_ids))
        for target_span, rated_span, products in _tile_products(
            targets, rated, len(batch)
        ):
            products[target_ids[target_span, None] == rated_ids[rated_span]] = 0
            # The history is sorted by book id, so argmax breaks ties by the smallest id.
            best_indices = np.argmax(
                arrays.ranking_key(products) + (products > 0), axis=1
            )
            nearest[target_span], similarity[target_span] = (
                rated_span.start + best_indices,
                products[np.arange(len(best_indices)), best_indices],
            )
        mean_ratings = rated.column("total") / rated.column("ratings")
        yield _build_result_batch(
            batch,
            nearest_book_id=rated_ids[nearest],
            similarity=similarity,
            nearest_rating=mean_ratings[nearest],
        )


def taste_affinity(
    targets: DataFrame, ratings: DataFrame, embeddings: DataFrame, width: int
) -> DataFrame:
    """Return the cosine similarity of the target's ``embedding`` to the mean embedding of the user's liked books."""
    liked = (
        semi_join(ratings, targets, "user_id")
        .filter(F.col("rating") >= MIN_LIKED_RATING)
        .select(*PAIR_KEYS)
        .distinct()
    )
    profiles = (
        lookup_join(liked, embeddings, "book_id", "inner")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("liked_books"),
            vectors.mean_vector("embedding", width).alias("profile"),
        )
    )
    return lookup_join(
        lookup_join(targets, embeddings, "book_id"), profiles, "user_id"
    ).select(
        *map(F.expr, _ORIGINAL_ID_COLUMNS),
        F.expr("coalesce(liked_books, 0) AS liked_books"),
        vectors.cosine("profile", "embedding").alias("affinity"),
    )
