"""Approximate nearest neighbour search by cosine similarity, using a two-level inverted file (IVF) index.

Points are grouped into coarse clusters, and each of those into fine clusters. The centroids are broadcast; for
``n`` points there are about ``n ** (2/3) / 2``. Fine clusters from the same coarse clusters are batched into
sections, so a query vector is shuffled once per section it probes rather than once per cluster.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.domain import SEED
from ratingloom.functions import vectors
from ratingloom.operators.arrays import equal_runs, to_matrix
from ratingloom.operators.joins import (
    first_per_key,
    lookup_join,
    semi_join,
    top_n_per_key,
)
from ratingloom.operators.tiles import compare_tiles
from ratingloom.runtime import (
    IterationCheckpointer,
    repartition_without_coalescing,
    materialize,
)

_COSINES_PER_PRODUCT = 1_000_000
_VALUES_PER_CHUNK = 16_000_000
_KMEANS_ITERATIONS = 2

_MATCHES_SCHEMA = "id bigint, match array<bigint>, rank array<float>"


def nearest_books(
    embeddings: DataFrame,
    count: int = 10,
    depth: int = 24,
    chunk_rows: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Find the ``count`` approximate nearest neighbours of each book with a non-zero ``embedding``, excluding itself.

    Each query probes the ``depth`` nearest fine clusters within its ``depth / 2`` nearest coarse clusters.
    Increasing ``depth`` improves recall at a proportional cost. The numbers of coarse clusters, of fine clusters
    per coarse cluster and of books per fine cluster each grow with the cube root of the number of books.
    Duplicate vectors are queried once, and oversized sections are split into tiles of ``chunk_rows`` rows,
    which defaults to 64 MB of vectors.
    """
    unit_vector = vectors.unit("embedding").cast("array<float>")
    books = materialize(
        embeddings.select("book_id", unit_vector.alias("vector")), "unit-vectors"
    ).filter("vector IS NOT NULL")
    # A neighbour list needs at most ``count`` duplicates of a vector, plus one for the query book itself.
    k = count + 1
    points = top_n_per_key(books.toDF("id", "vector"), "vector", ["id"], k, "copy_no")
    points = materialize(points.withColumn("area", F.lit(0).cast("bigint")), "points")
    num_points, width = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    spark = embeddings.sparkSession
    cube_root = math.cbrt(max(num_points, 1))
    width = width or 1
    chunk_rows = chunk_rows or _VALUES_PER_CHUNK // width

    candidates = points.drop("copy_no")
    queries = points.filter("copy_no = 1").drop("copy_no")
    index_levels = []
    for cluster_size in (2 * cube_root**2, 2 * cube_root):
        centres = _fit_spherical_kmeans(candidates, cluster_size, width, seed)
        candidates = materialize(
            candidates.withColumn("area", _nearest_centroid_id(centres)), "residents"
        )
        index_levels.append(
            _sort_by_area(
                semi_join(centres, candidates.selectExpr("area AS id"), "id").toArrow()
            )
        )
    coarse_centres, fine_centres = index_levels
    dense_ids = pa.array(np.arange(len(fine_centres)))
    id_lookup = F.broadcast(
        spark.createDataFrame(
            pa.table({"area": fine_centres["id"], "number": dense_ids})
        )
    )
    candidates = candidates.join(id_lookup, "area").selectExpr(
        "id", "vector", "number AS area"
    )
    fine_centres = fine_centres.drop_columns("id").append_column("id", dense_ids)

    # Every probed cluster is non-empty, so probing ``k`` of them fills every neighbour list.
    probe_ids = _make_nearest_centroids_udf(spark, coarse_centres, max(depth // 2, k))(
        "vector", F.array("area")
    )
    probe_ids = _make_nearest_centroids_udf(spark, fine_centres, max(depth, k))(
        "vector", probe_ids
    )
    probes = materialize(
        queries.select("id", "vector", probe_ids.alias("areas")), "visits"
    )
    num_sections = max(
        spark.sparkContext.defaultParallelism, num_points * depth // (2 * chunk_rows)
    )
    neighbours = _search_neighbours(
        probes,
        candidates,
        k,
        max(math.ceil(len(fine_centres) / num_sections), 1),
        chunk_rows,
    )
    explode_expr = f"posexplode(slice(filter(near, entry -> entry.match <> book_id), 1, {count})) AS (index, entry)"
    return (
        lookup_join(
            lookup_join(books, queries, "vector").drop("vector"), neighbours, "id"
        )
        .selectExpr("book_id", explode_expr)
        .selectExpr(
            "book_id",
            "index + 1 AS place",
            "entry.match AS neighbour_id",
            "-double(entry.rank) AS similarity",
        )
    )


def _search_neighbours(
    probes: DataFrame,
    candidates: DataFrame,
    count: int,
    clusters_per_section: int,
    chunk_rows: int,
) -> DataFrame:
    """Find each query's ``count`` nearest candidates in its probed clusters, by ascending ``rank`` (negated cosine)."""

    def search_tile(queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        matches, ranks = _top_k_matches(
            queries["vector"],
            queries["areas"].combine_chunks(),
            _sort_by_area(tile_candidates),
            count,
        )
        return pa.table({"id": queries["id"], "match": matches, "rank": ranks})

    section_expr = f"area DIV {clusters_per_section}"
    probes = probes.selectExpr(
        "*",
        f"explode(array_distinct(transform(areas, area -> {section_expr}))) AS section",
    )
    probes = probes.withColumn(
        "areas", F.expr(f"filter(areas, area -> {section_expr} = section)")
    )
    candidates = candidates.withColumn("section", F.expr(section_expr))
    tile_matches = repartition_without_coalescing(
        compare_tiles(
            probes, candidates, ["section"], chunk_rows, search_tile, _MATCHES_SCHEMA
        ),
        "id",
    )
    top_k_expr = f"slice(sort_array(flatten(collect_list(arrays_zip(rank, match)))), 1, {count}) AS near"
    return tile_matches.groupBy("id").agg(F.expr(top_k_expr))


def _sort_by_area(points: pa.Table) -> pa.Table:
    return points.sort_by([("area", "ascending"), ("id", "ascending")])


def _make_nearest_centroids_udf(
    spark: SparkSession, centres: pa.Table, count: int
) -> Callable[..., Column]:
    """Build a UDF that returns the IDs of a vector's ``count`` nearest centroids within the given parent clusters."""
    broadcast_centres = spark.sparkContext.broadcast(centres)

    @F.arrow_udf("array<bigint>")
    def find_nearest_centroids(queries: pa.Array, probe_ids: pa.Array) -> pa.Array:
        return _top_k_matches(queries, probe_ids, broadcast_centres.value, count)[0]

    return find_nearest_centroids


def _nearest_centroid_id(centres: DataFrame) -> Column:
    """Return the ID of the nearest centroid within a point's parent cluster (``area``)."""
    return _make_nearest_centroids_udf(
        centres.sparkSession, _sort_by_area(centres.toArrow()), 1
    )("vector", F.array("area"))[0]


def _fit_spherical_kmeans(
    points: DataFrame, cluster_size: float, width: int, seed: int
) -> DataFrame:
    """Fit spherical k-means on all points in each ``area``, with about one centroid per ``cluster_size`` points."""
    sample_key = F.xxhash64(F.lit(seed), "area", "id") / 2.0**64 + 0.5
    checkpointer = IterationCheckpointer("centres")
    is_sampled = sample_key < 1 / cluster_size
    centres = checkpointer.store(
        points.filter(is_sampled).union(
            first_per_key(points, "area", sample_key).filter(~is_sampled)
        )
    )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = points.withColumn("match", _nearest_centroid_id(centres))
        means = assignments.groupBy("match", "area").agg(
            vectors.mean_vector("vector", width).alias("mean")
        )
        unit_mean = F.coalesce(vectors.unit("mean"), "mean").cast("array<float>")
        centres = checkpointer.store(
            means.select(F.col("match").alias("id"), unit_mean.alias("vector"), "area")
        )
    return centres


def _top_k_matches(
    queries: pa.Array, probe_ids: pa.ListArray, candidates: pa.Table, count: int
) -> list[pa.ListArray]:
    """Return the IDs and negated cosines of each query's ``count`` nearest candidates in its probed clusters.

    ``candidates`` must be sorted by cluster ID (``area``).
    """
    queries = to_matrix(queries)
    candidate_vectors = to_matrix(candidates["vector"])
    cluster_ids = candidates["area"].to_numpy()
    top_indices = np.full((len(queries), count), -1)
    top_scores = np.full((len(queries), count), -np.inf, np.float32)
    flat_probe_ids = probe_ids.flatten().to_numpy()
    order = np.argsort(flat_probe_ids, kind="stable")
    flat_probe_ids, query_indices = (
        flat_probe_ids[order],
        probe_ids.value_parent_indices().to_numpy()[order],
    )
    for start, size in zip(*equal_runs(flat_probe_ids)):
        lo, hi = (
            np.searchsorted(cluster_ids, flat_probe_ids[start], side)
            for side in ("left", "right")
        )
        for batch in np.array_split(
            query_indices[start : start + size],
            1 + size * (hi - lo) // _COSINES_PER_PRODUCT,
        ):
            scores = np.hstack(
                [top_scores[batch], queries[batch] @ candidate_vectors[lo:hi].T]
            )
            top_positions = np.argpartition(scores, -count, axis=1)[:, -count:]
            previous_indices = np.take_along_axis(
                top_indices[batch], top_positions.clip(max=count - 1), axis=1
            )
            top_indices[batch] = np.where(
                top_positions < count, previous_indices, lo + top_positions - count
            )
            top_scores[batch] = np.take_along_axis(scores, top_positions, axis=1)
    match_mask = top_indices >= 0
    offsets = np.append(0, match_mask.sum(axis=1).cumsum())
    flat_results = candidates["id"].to_numpy()[top_indices[match_mask]], -top_scores[
        match_mask
    ].clip(-1, 1)
    return [pa.ListArray.from_arrays(offsets, values) for values in flat_results]
