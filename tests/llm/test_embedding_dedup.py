import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingloom.llm import embedding_dedup, queries
from ratingloom.llm.embedding_dedup import (
    SearchSettings,
    estimate_recall,
    find_embedding_duplicates,
)
from ratingloom.llm.multi_index import MultiIndex, directions
from tests.llm.corpus import CLASHING_NAMES
from tests.support import collect_sorted

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def exact_adjacency_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def brute_force(vectors):
    adjacency, labels = exact_adjacency_matrix(vectors), np.arange(len(vectors))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = next_labels
    return [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in enumerate(labels)
    ]


def noisy_pairs(count, noise):
    rng = np.random.default_rng(0)
    originals = rng.normal(size=(count, 64))
    return np.concatenate(
        [originals, originals + noise * rng.normal(size=originals.shape)]
    )


def test_high_recall_and_no_false_positives_near_threshold(frame):
    vectors = noisy_pairs(2_000, 0.32)
    result = collect_sorted(
        find_embedding_duplicates(
            frame(VECTOR_SCHEMA, *enumerate(vectors.tolist())),
            SearchSettings(cell_rows=8),
        )
    )
    counts = np.array([row[1] for row in result])
    expected = exact_adjacency_matrix(vectors).sum(axis=1)
    assert 1_000 < expected.sum() < 3_500
    assert (counts <= expected).all()
    assert counts.sum() >= 0.98 * expected.sum()


@pytest.mark.parametrize("tile_rows", [1_024, 30])
def test_dense_cluster_counts_are_exact_across_tile_sizes(frame, tile_rows):
    vectors = noisy_pairs(150, 0.1)
    cluster = vectors[0] + np.linspace(0.01, 0.3, 400)[:, None] * np.random.default_rng(
        1
    ).normal(size=(400, 64))
    vectors = np.concatenate(
        [vectors, cluster, np.tile(vectors[1], (40, 1)), 3 * vectors[:5]]
    )
    settings = SearchSettings(target_recall=1.0, tile_rows=tile_rows)
    assert collect_sorted(
        find_embedding_duplicates(
            frame(VECTOR_SCHEMA, *enumerate(vectors.tolist())), settings
        )
    ) == brute_force(vectors)


def test_counts_near_duplicates_without_all_pairs_comparison(frame, monkeypatch):
    background = noisy_pairs(100, 1.0)
    vectors = np.concatenate(
        [
            background,
            background[0] + 0.03 * np.random.default_rng(1).normal(size=(1_500, 64)),
        ]
    )
    compare_tiles = embedding_dedup.compare_tiles
    pair_counts = []

    def compare_tiles_spy(probe_df, indexed_df, join_keys, *args):
        pair_counts.append(
            probe_df.select(join_keys)
            .join(indexed_df.select(join_keys), join_keys)
            .count()
        )
        return compare_tiles(probe_df, indexed_df, join_keys, *args)

    monkeypatch.setattr(embedding_dedup, "compare_tiles", compare_tiles_spy)
    settings = SearchSettings(target_recall=1.0, tile_rows=50)
    assert collect_sorted(
        find_embedding_duplicates(
            frame(VECTOR_SCHEMA, *enumerate(vectors.tolist())), settings
        )
    ) == brute_force(vectors)
    assert pair_counts[0] < 1_500**2 / 3


def test_query_matches_brute_force(spark, small_dir):
    vectors = np.array(
        [row[1] for row in collect_sorted(queries.read(spark, small_dir, "embeddings"))]
    )
    assert collect_sorted(
        queries.embedding_duplicates(spark, small_dir)
    ) == brute_force(vectors)


def test_nearest_cells_are_ordered_by_distance():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(200, 9))
    index = MultiIndex.fit(vectors, 6, rng)
    centroids = np.array(
        [np.concatenate(codewords) for codewords in product(*index.codebooks)]
    )
    expected = np.linalg.norm(directions(vectors)[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    for n_probes in (1, 4, 11, 50):
        assert np.array_equal(
            index.nearest_cells(vectors, n_probes), expected[:, :n_probes]
        )


def test_recall_estimate_detects_too_few_probes(frame):
    vectors = noisy_pairs(300, 0.25)
    rng = np.random.default_rng(3)
    vectors_df = frame("vector array<double>", *zip(vectors.tolist()))
    index = MultiIndex.fit(rng.normal(size=vectors.shape), 8, rng)
    assert estimate_recall(vectors_df, vectors[:200], index, 1, SearchSettings()) < 0.95
    assert estimate_recall(vectors_df, vectors[:200], index, 64, SearchSettings()) == 1


def test_edge_case_rows(frame):
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        [0.0] * 5,
        [1.0, None, 0, 0, 0],
        [1.0, math.nan, 0, 0, 0],
        [-math.inf, 0, 0, 0, 0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1.0, 0, 0, 0, 0]),
        (11, [19.0, 5, 3, 2, 1]),
        (12, [0, 0, 1e300, 0, -1e300]),
        (13, [0, 0, 1e-300, 0, -1e-300]),
        (14, [1.0, 0]),
        (15, [2.0]),
        (15, [2.0]),
        (16, [5.0]),
        (17, [-5.0]),
        (None, [1.0, 0, 0, 0, 0]),
    ]
    vectors_df = frame(VECTOR_SCHEMA, *rows).select(
        "*", *[F.lit(name).alias(name) for name in CLASHING_NAMES]
    )
    assert collect_sorted(find_embedding_duplicates(vectors_df)) == [
        (None, 0, None, True),
        *[(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))],
        (10, 1, 10, True),
        (11, 1, 10, False),
        (12, 1, 12, True),
        (13, 1, 12, False),
        (14, 0, 14, True),
        (15, 2, 15, True),
        (15, 2, 15, True),
        (16, 2, 15, False),
        (17, 0, 17, True),
    ]


def test_empty_input(frame):
    assert find_embedding_duplicates(frame(VECTOR_SCHEMA)).isEmpty()
