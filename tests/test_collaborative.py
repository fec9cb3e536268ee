"""Tests for graph, neighbour and matrix factorization jobs against brute-force results and held-out ratings."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingloom.models import factors, recommender
from ratingloom.models.factors import FactorSettings
from ratingloom.operators import affinity, co_rating, graphs, near_duplicates, tfidf
from ratingloom.plans.book_data import BookData
from ratingloom.queries import collaborative
from ratingloom.queries.registry import plain_sql
from tests.support import (
    assert_same_table,
    run_reference_sql,
    open_tables,
    rmse,
    collect_sorted,
)

PAIR_KEYS = ["user_id", "book_id"]


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_train_validation(data_dir):
    split = run_reference_sql("temporal_split", data_dir)
    return split[split.side == "train"], split[split.side == "validation"]


def test_biases_match_reference_after_ten_iterations(spark, folder):
    ratings = run_reference_sql("canonical_ratings", folder)
    biases, other_bias = {}, 0
    for entity in ["book", "user"] * 10:
        residuals = (ratings.rating - ratings.rating.mean() - other_bias).groupby(
            ratings[f"{entity}_id"]
        )
        biases[entity] = residuals.sum() / (residuals.count() + 5)
        other_bias = ratings[f"{entity}_id"].map(biases[entity])
    for entity, actual in (
        collaborative.user_book_biases(spark, folder).toPandas().groupby("entity")
    ):
        actual = actual.set_index("entity_id").sort_index()
        assert (
            actual.ratings_count.to_dict()
            == ratings[f"{entity}_id"].value_counts().to_dict()
        )
        np.testing.assert_allclose(actual.bias, biases.pop(entity), atol=1e-10)
    assert not biases


def test_k_core_matches_reference_pruning(spark, folder):
    pairs, previous_count = (
        run_reference_sql("canonical_ratings", folder)[PAIR_KEYS].drop_duplicates(),
        None,
    )
    while previous_count != len(pairs):
        previous_count = len(pairs)
        degrees = {
            f"{key}_degree": pairs.groupby(key)[key].transform("size")
            for key in PAIR_KEYS
        }
        pairs = pairs.assign(**degrees).query(
            "user_id_degree >= 5 and book_id_degree >= 5"
        )
    assert collect_sorted(collaborative.dense_rating_core(spark, folder)) == sorted(
        pairs.itertuples(index=False, name=None)
    )


def test_k_core_prunes_entire_chain(frame):
    cycle = [(0, 0), (0, -1), (-1, 0), (-1, -1)]
    chain = [(user, book) for user in range(1, 400) for book in (user - 1, user)]
    ratings = frame("user_id bigint, book_id bigint", *cycle, *chain)
    assert collect_sorted(graphs.compute_k_core(ratings, 2)) == sorted(
        (*pair, 2, 2) for pair in cycle
    )
    assert collect_sorted(graphs.compute_k_core(ratings, 3)) == []


def test_connected_components_handles_long_permuted_chain_and_star_graph(frame):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2_000, leaf) for leaf in range(1_000, 1_200)),
        (7_000, 7_000),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1_000) for node in (*range(1_001, 1_200), 2_000)
    ]
    assert (
        collect_sorted(graphs.connected_components(frame("a bigint, b bigint", *edges)))
        == expected
    )


@pytest.mark.parametrize("min_common, tile_entries", [(1, 10**6), (3, 10**6), (3, 80)])
def test_neighbours_are_exact_with_bounded_task_size_under_skew(
    frame, monkeypatch, min_common, tile_entries
):
    monkeypatch.setattr(co_rating, "_SHELVES_PER_CHUNK", 2)
    random_values = np.random.default_rng(0).random((400, 60))
    rated = random_values < 0.06
    rated[:4], rated[4:14], rated[:, 0] = True, random_values[4:14] < 0.9, True
    cooccurrence = rated.T.astype(int) @ rated
    similarity = cooccurrence / np.sqrt(
        np.outer(cooccurrence.diagonal(), cooccurrence.diagonal())
    )
    expected = []
    for book in range(60):
        candidates = [
            other
            for other in range(60)
            if other != book and cooccurrence[book, other] >= min_common
        ]
        top_k = sorted(
            candidates, key=lambda other: (-round(similarity[book, other], 9), other)
        )[:10]
        expected += [
            (book, rank, other, cooccurrence[book, other])
            for rank, other in enumerate(top_k, start=1)
        ]
    ratings = frame("user_id bigint, book_id bigint", *np.argwhere(rated).tolist())
    assert (
        collect_sorted(
            co_rating.book_neighbours(ratings, 10, min_common, tile_entries).drop(
                "similarity"
            )
        )
        == expected
    )
    partitions = co_rating.partition_tiles(ratings, min_common, tile_entries).groupBy(
        "left_block", "right_block", "part"
    )
    assert (
        max(
            row[-1]
            for row in partitions.agg(F.sum(F.size("left") + F.size("right"))).collect()
        )
        < 3 * tile_entries
    )


def test_tiled_results_match_reference_sql(spark, odd_dir):
    data = BookData(spark, odd_dir)
    vectors = tfidf.fit_vocabulary(data.corpus).transform(data.texts)
    tiled_results = {
        "nearest_rated_book": affinity.nearest_rated_books(
            data.targets, data.ratings, vectors, chunk_rows=2
        ),
        "user_genre_author_affinity": affinity.genre_and_author_affinity(
            data.targets, data.ratings, data.catalog, data.genre_tags, chunk_rows=2
        ),
        "fuzzy_edition_candidates": near_duplicates.find_near_duplicate_books(
            data.catalog, chunk_rows=1
        ),
    }
    for name, result in tiled_results.items():
        assert_same_table(
            result.toArrow(), open_tables(odd_dir).sql(plain_sql(name)).to_arrow_table()
        )


def test_factor_model_predicts_every_validation_rating(spark, folder, small_dir):
    train, validation = load_train_validation(folder)
    actual = collaborative.factor_model_ratings(spark, folder).toPandas()
    assert (
        actual[[*PAIR_KEYS, "rating"]].value_counts().to_dict()
        == validation[[*PAIR_KEYS, "rating"]].value_counts().to_dict()
    )
    assert (
        actual.is_cold
        == ~(actual.user_id.isin(train.user_id) & actual.book_id.isin(train.book_id))
    ).all()
    assert (
        actual.prediction.between(0, 10).all()
        and actual.groupby(PAIR_KEYS).prediction.nunique().max() == 1
    )
    if folder == small_dir:
        assert rmse(actual.prediction - actual.rating) <= 0.9 * rmse(
            train.rating.mean() - actual.rating
        )


@pytest.mark.parametrize("confidence", [None, 5.0])
def test_factors_match_reference_als_regardless_of_hot_key_partitioning(
    frame, confidence
):
    rng = np.random.default_rng(0)
    observed = rng.random((60, 12)) < 0.3
    observed[0], observed[:, 0] = True, True
    values = observed * (1.0 if confidence else rng.normal(size=observed.shape))
    entries = [
        (2**40 + user, book, values[user, book])
        for user, book in np.argwhere(observed).tolist()
    ]
    pairs = frame("user_id bigint, book_id bigint, value double", *entries)
    settings = FactorSettings(
        rank=3, regularization=0.1, sweeps=2, confidence=confidence
    )

    def solve_als_step(fixed_factors, observed, values):
        weights = 1 + confidence * observed if confidence else observed
        normal_matrices = [
            fixed_factors.T * row @ fixed_factors + 0.1 * count * np.eye(3)
            for row, count in zip(weights, observed.sum(axis=1))
        ]
        return np.linalg.solve(
            normal_matrices, (weights * values @ fixed_factors)[..., None]
        )[..., 0]

    initial_df = pairs.select("user_id", factors.initial_factors(settings)).distinct()
    user_factors = np.array([row[1] for row in collect_sorted(initial_df)])
    for _ in range(2):
        book_factors = solve_als_step(user_factors, observed.T, values.T)
        user_factors = solve_als_step(book_factors, observed, values)
    for partitioned_df in (pairs.coalesce(1), pairs.repartition(7)):
        for factors_df, expected in zip(
            factors.factorize(partitioned_df, settings), (user_factors, book_factors)
        ):
            np.testing.assert_allclose(
                [row[-1] for row in collect_sorted(factors_df)], expected, atol=1e-9
            )


@pytest.mark.parametrize("block_rows", [2_000, 16])
def test_recommendations_match_brute_force_top_k(frame, block_rows):
    rng = np.random.default_rng(1)
    rated = rng.random((80, 120)) < 0.6 * rng.random(120) ** 3
    rated[0], rated[1, 4:], rated[:, 0] = True, True, True
    pairs = frame(
        "user_id bigint, book_id bigint", *np.argwhere(rated).tolist()
    ).withColumn("value", F.lit(1.0))
    model = factors.factorize(
        pairs, FactorSettings(regularization=0.05, sweeps=2, confidence=5.0)
    )
    user_factors, book_factors = (
        np.array([row[-1] for row in collect_sorted(factors_df)])
        for factors_df in model
    )
    preference = user_factors @ book_factors.T + rated.mean(axis=0)
    expected = [
        (user, rank, book)
        for user in range(80)
        for rank, book in enumerate(
            [book for book in np.argsort(-preference[user]) if not rated[user, book]][
                :10
            ],
            1,
        )
    ]
    assert (
        collect_sorted(
            recommender.rank_unrated_books(model, pairs, block_rows=block_rows).drop(
                "preference"
            )
        )
        == expected
    )


def test_recommendations_are_unrated_personalised_and_relevant(
    spark, folder, small_dir
):
    train, validation = load_train_validation(folder)
    actual = (
        collaborative.recommend_books(spark, folder)
        .toPandas()
        .sort_values(["user_id", "place"])
    )
    rated_by_user = train.groupby("user_id").book_id.agg(set)
    catalog = set(train.book_id)
    recs_by_user = dict(list(actual.groupby("user_id")))
    for user, rated in rated_by_user.items():
        user_recs = recs_by_user.pop(user, actual[:0])
        assert list(user_recs.place) == list(
            range(1, min(10, len(catalog - rated)) + 1)
        )
        assert user_recs.book_id.is_unique and set(user_recs.book_id) <= catalog - rated
        assert user_recs.preference.is_monotonic_decreasing
    assert not recs_by_user and np.isfinite(actual.preference).all()
    assert actual.groupby("book_id").preference.nunique().max() > 1
    if folder == small_dir:
        validation_pairs = set(zip(validation.user_id, validation.book_id))
        popular_books = list(
            train[PAIR_KEYS].drop_duplicates().book_id.value_counts().index
        )
        baseline_recs = {
            (user, book)
            for user, rated in rated_by_user.items()
            for book in [b for b in popular_books if b not in rated][:10]
        }
        assert (
            len(set(zip(actual.user_id, actual.book_id)) & validation_pairs)
            >= len(baseline_recs & validation_pairs) / 2
        )
