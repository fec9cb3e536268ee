"""Near-duplicate detection for embeddings, using an inverted multi-index with probe depth tuned to a target recall.

Identical vectors are deduplicated into one point. Each point is assigned to a home cell and probes its nearest
cells, where it is compared exactly with their members. Skewed cells are split into tiles, which emit a count
and one link per point rather than every pair. Points within half the threshold angle of a skewed cell's
centroid (its core) are all linked to each other, so dense clusters are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.domain import SEED
from ratingloom.functions.vectors import mean_vector
from ratingloom.llm.components import find_component_roots, find_local_components
from ratingloom.llm.frames import (
    validate_and_configure,
    disable_broadcast,
    hash_to_uniform,
)
from ratingloom.llm.multi_index import (
    MultiIndex,
    pairwise_cosine,
    directions,
    is_candidate_pair,
)
from ratingloom.operators.arrays import from_matrix, to_matrix
from ratingloom.operators.joins import lookup_join, semi_join, anti_join, union_all
from ratingloom.operators.tiles import compare_tiles
from ratingloom.runtime import materialize, create_report_df

_LINK_STATS_SCHEMA = "point long, n_links long, node long, root long"


@dataclass(frozen=True)
class SearchSettings:
    """Settings for finding pairs whose cosine similarity is at least ``threshold``.

    Codebooks are fitted on a seeded sample of at most ``sample_rows`` vectors and sized to give about
    ``cell_rows`` vectors per cell. The probe depth grows until it reaches ``target_recall`` on both synthetic
    pairs exactly at the threshold and the ground-truth links of ``audit_rows`` sampled vectors, found by
    brute-force comparison with all vectors. Each task compares a ``tile_rows`` by ``tile_rows`` tile.
    """

    threshold: float = 0.95
    target_recall: float = 0.99
    sample_rows: int = 32_768
    audit_rows: int = 512
    cell_rows: int = 256
    tile_rows: int = 1_024
    seed: int = SEED

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.target_recall <= 1):
            raise ValueError(
                f"The threshold and the target recall must lie between 0 and 1: {self}."
            )


def _sample_vectors(
    points: DataFrame, count: int, settings: SearchSettings
) -> np.ndarray:
    randomized = points.select(
        hash_to_uniform(F.xxhash64(F.lit(settings.seed), "point")).alias("draw"),
        "vector",
    )
    oversampled = randomized.filter(
        F.col("draw") < (1.1 * settings.sample_rows + 100) / count
    )
    return to_matrix(
        oversampled.orderBy("draw").limit(settings.sample_rows).toArrow()["vector"]
    )


def _perturb_to_threshold(
    vectors: np.ndarray, threshold: float, rng: np.random.Generator
) -> np.ndarray:
    """Perturb each vector in a random direction so its cosine similarity to the original is ``threshold``."""
    vectors, noise = directions(vectors), rng.normal(size=vectors.shape)
    noise -= (noise * vectors).sum(axis=1, keepdims=True) * vectors
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    return threshold * vectors + math.sqrt(1 - threshold**2) * noise


def estimate_recall(
    points: DataFrame,
    queries: np.ndarray,
    index: MultiIndex,
    depth: int,
    settings: SearchSettings,
) -> float:
    """Return the fraction of the true links of ``queries`` found by probing ``depth`` cells, or 1 if there are none.

    The queries are a subset of the vectors in ``points`` and are compared with all of them, block by block.
    """
    query_cells = index.nearest_cells(queries, depth)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_links = n_found = 0
        for batch in batches:
            for start in range(0, len(batch), settings.tile_rows):
                vectors = to_matrix(batch["vector"][start : start + settings.tile_rows])
                is_linked = pairwise_cosine(queries, vectors) >= settings.threshold
                neighbors = np.flatnonzero(is_linked.any(axis=0))
                cells = index.nearest_cells(vectors[neighbors], depth)
                for query_idx in np.flatnonzero(is_linked.any(axis=1)):
                    is_neighbor = is_linked[query_idx, neighbors] & (
                        vectors[neighbors] != queries[query_idx]
                    ).any(axis=1)
                    n_links += int(is_neighbor.sum())
                    n_found += int(
                        is_candidate_pair(
                            query_cells[query_idx], cells[is_neighbor]
                        ).sum()
                    )
        yield pa.record_batch({"links": [n_links], "found": [n_found]})

    link_counts = points.select("vector").mapInArrow(
        count_links, "links long, found long"
    )
    n_links, n_found = link_counts.agg(F.sum("links"), F.sum("found")).first()
    return n_found / n_links if n_links else 1.0


def fit_index(
    points: DataFrame, count: int, settings: SearchSettings
) -> tuple[MultiIndex, int]:
    """Fit an index on ``count`` points of equal dimension; return it with the probe depth for the target recall."""
    rng = np.random.default_rng(settings.seed)
    sample = _sample_vectors(points, count, settings)
    index = MultiIndex.fit(
        sample, max(4, math.ceil(math.sqrt(count / settings.cell_rows))), rng
    )
    anchors = sample[rng.integers(len(sample), size=8 * settings.audit_rows)]
    perturbed = _perturb_to_threshold(anchors, settings.threshold, rng)

    def meets_target_recall(depth: int) -> bool:
        is_candidate = is_candidate_pair(
            index.nearest_cells(anchors, depth), index.nearest_cells(perturbed, depth)
        )
        if is_candidate.mean() < settings.target_recall:
            return False
        return (
            estimate_recall(
                points, sample[: settings.audit_rows], index, depth, settings
            )
            >= settings.target_recall
        )

    depth = 1
    while depth < index.codewords**2 and not meets_target_recall(depth):
        depth = math.ceil(depth * 1.25)
    return index, depth


def _compare_tile(threshold: float, probes: pa.Table, members: pa.Table) -> pa.Table:
    """Return each linked point's link count and smallest connected id within one tile."""
    point, node, copies = (
        np.concatenate([probes[name], members[name]])
        for name in ("point", "node", "copies")
    )
    is_linked = (
        pairwise_cosine(to_matrix(probes["vector"]), to_matrix(members["vector"]))
        >= threshold
    )
    probe_idx, member_idx = np.nonzero(
        is_linked & (point[: len(probes), None] != point[len(probes) :])
    )

    # A probe counts all its links here. To avoid double counting, a member counts only those its own probes miss.
    home_cells = probes["home"].to_numpy()[probe_idx]
    is_one_way = np.ones(len(probe_idx), bool)
    for probed_cells in to_matrix(members["cells"]).T:
        is_one_way &= probed_cells[member_idx] != home_cells
    member_idx = member_idx + len(probes)
    counts = np.bincount(probe_idx, copies[member_idx], len(point))
    counts += np.bincount(member_idx, copies[probe_idx] * is_one_way, len(point))

    nodes, roots = find_local_components(node[probe_idx], node[member_idx])
    has_link = np.isin(node, nodes)
    columns = [
        point[has_link],
        counts[has_link].astype(np.int64),
        node[has_link],
        roots[np.searchsorted(nodes, node[has_link])],
    ]
    return pa.table(columns, ["point", "n_links", "node", "root"])


def _find_skewed_probes(
    probes: DataFrame, width: int, settings: SearchSettings
) -> DataFrame:
    """Return the probes of cells larger than one tile, flagging whether each point is in the cell's core."""
    cos_half_angle = math.sqrt((1 + settings.threshold) / 2) + 1e-9

    @F.arrow_udf("array<double>")
    def normalize(vectors: pa.Array) -> pa.Array:
        return from_matrix(directions(to_matrix(vectors)))

    @F.arrow_udf("boolean")
    def is_in_core(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        dot_products = (directions(to_matrix(vectors)) * to_matrix(centroids)).sum(
            axis=1
        )
        return pa.array(
            dot_products > cos_half_angle * np.linalg.norm(to_matrix(centroids), axis=1)
        )

    members = probes.filter("cell = home")
    skewed = semi_join(
        members,
        members.groupBy("cell").count().filter(F.col("count") > settings.tile_rows),
        "cell",
    )
    centroids = (
        skewed.withColumn("unit", normalize("vector"))
        .groupBy("cell")
        .agg(mean_vector("unit", width))
    )
    joined = probes.join(
        materialize(centroids.toDF("cell", "middle"), "middles"), "cell"
    )
    return materialize(
        joined.select(*probes.columns, is_in_core("vector", "middle").alias("in_core")),
        "crowded",
    )


def _compute_core_link_stats(core: DataFrame) -> DataFrame:
    """Compute the same stats as ``_compare_tile`` for each cell's core points, which are known to be linked."""
    members = core.filter("cell = home")
    totals = members.groupBy("cell").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    n_links_expr = "total - IF(cell = home, copies, 0) AS n_links"
    probe_stats = lookup_join(core, totals, "cell", "inner").selectExpr(
        "point", n_links_expr, "node", "root"
    )
    origin_counts = core.groupBy("cell", F.col("home").alias("origin")).agg(
        F.sum("copies").alias("n_links")
    )
    one_way = lookup_join(members, origin_counts, "cell", "inner").filter(
        "NOT array_contains(cells, origin)"
    )
    return probe_stats.union(
        one_way.select("point", "n_links", "node", F.col("node").alias("root"))
    )


def _compute_link_stats(
    points: DataFrame, width: int, count: int, settings: SearchSettings
) -> DataFrame:
    """Compute ``_LINK_STATS_SCHEMA`` rows, zero or more per point, for ``count`` points of dimension ``width``."""
    index, depth = fit_index(points, count, settings)

    @F.arrow_udf("array<long>")
    def nearest_cells(vectors: pa.Array) -> pa.Array:
        return from_matrix(index.nearest_cells(to_matrix(vectors), depth))

    def compare(probes: pa.Table, members: pa.Table) -> pa.Table:
        return _compare_tile(settings.threshold, probes, members)

    assigned = points.select(
        "point", "node", "copies", "vector", nearest_cells("vector").alias("cells")
    )
    probes = materialize(assigned, "routed").selectExpr(
        "*", "cells[0] AS home", "explode(cells) AS cell"
    )
    skewed = _find_skewed_probes(probes, width, settings)
    probes = (
        anti_join(probes, skewed, "cell")
        .withColumn("in_core", F.lit(False))
        .unionByName(skewed)
    )

    # Compare non-core probes with all members of the cell, and core probes with non-core members only.
    targets = {False: probes, True: skewed.filter("NOT in_core")}
    members = union_all(
        df.filter("cell = home").withColumn("in_core", F.lit(in_core))
        for in_core, df in targets.items()
    )
    group_keys = ["cell", "in_core"]
    tile_stats = compare_tiles(
        probes.drop("cells"),
        members,
        group_keys,
        settings.tile_rows,
        compare,
        _LINK_STATS_SCHEMA,
    )
    return tile_stats.union(_compute_core_link_stats(skewed.filter("in_core")))


def _vector_hash() -> Column:
    """Return a 128-bit hash of ``vector``, or null if the row is not eligible for linking."""
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("node").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return F.when(
        is_valid,
        F.struct(
            F.xxhash64("vector").alias("low"),
            F.xxhash64(F.lit(1), "vector").alias("high"),
        ),
    )


def find_embedding_duplicates(
    vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    ``n_links`` counts the other rows found whose cosine similarity, in double precision, meets the threshold.
    ``component_id`` is the smallest id in the row's connected component, and that vector is kept.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Rows with a
    null id are also unlinked; they are kept and have no component. Only vectors of equal dimension are linked.
    Duplicate rows count as separate, identical vectors, and rows that share an id share a component. Other
    columns are ignored, and an empty input returns no rows.
    """
    validate_and_configure(vectors, "vec_id", "embedding")
    hashed = vectors.selectExpr(
        "bigint(vec_id) AS node", "embedding AS vector"
    ).withColumn("content", _vector_hash())
    by_hash = hashed.filter("content IS NOT NULL").groupBy(
        "content", F.size("vector").alias("width")
    )
    points = by_hash.agg(
        F.min("node").alias("node"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    points = materialize(
        points.withColumn("point", F.monotonically_increasing_id()), "points"
    )

    width_counts = points.groupBy("width").count().filter("count > 1").collect()
    stats_dfs = [
        _compute_link_stats(
            points.filter(F.col("width") == width), width, count, settings
        )
        for width, count in width_counts
    ]
    link_stats = materialize(
        union_all(
            [create_report_df(vectors.sparkSession, [], _LINK_STATS_SCHEMA), *stats_dfs]
        ),
        "tallies",
    )

    link_counts = points.join(
        disable_broadcast(
            link_stats.groupBy("point").agg(F.sum("n_links").alias("n_links"))
        ),
        "point",
        "left",
    )
    link_counts = link_counts.selectExpr(
        "content", "node AS root", "coalesce(n_links, 0) + copies - 1 AS n_links"
    )
    nodes = lookup_join(
        hashed.drop("vector"),
        disable_broadcast(link_counts.filter("n_links > 0")),
        "content",
    )
    nodes = materialize(nodes.drop("content").fillna({"n_links": 0}), "members")
    edges = union_all(
        df.select("node", "root").filter("node <> root") for df in (nodes, link_stats)
    )
    components = nodes.drop("root").join(
        disable_broadcast(find_component_roots(edges)), "node", "left"
    )
    return components.selectExpr(
        "node AS vec_id",
        "n_links",
        "nvl(root, node) AS component_id",
        "root IS NULL AS kept",
    )
