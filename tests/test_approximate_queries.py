"""Tests that sketches, samples and approximate searches stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from ratingloom.operators import comparison, popularity, vector_search
from ratingloom.queries import history, submissions, text
from tests.support import run_reference_sql, open_tables, rmse, collect_sorted


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_split_points_are_within_rank_tolerance(spark, folder):
    cutoffs = (
        history.approx_split_points(spark, folder)
        .toPandas()
        .sort_values("train_percent")
    )
    event_times = (
        open_tables(folder)
        .sql("SELECT event_time FROM reading_log WHERE has_read = 1")
        .df()
        .event_time
    )
    event_times = event_times.dropna().sort_values()
    rank = len(event_times) * cutoffs.train_percent / 100
    tolerance = 0.001 * len(event_times) + 1
    assert list(cutoffs.train_percent) == list(range(1, 100)) and set(
        cutoffs.timed_rows
    ) == {len(event_times)}
    assert (
        cutoffs.cut_time.isin(event_times).all()
        and cutoffs.cut_time.is_monotonic_increasing
    )
    assert (
        event_times.searchsorted(cutoffs.cut_time, "left") <= rank + tolerance
    ).all()
    assert (
        event_times.searchsorted(cutoffs.cut_time, "right") >= rank - tolerance
    ).all()


def test_reader_estimates_are_within_five_percent(spark, folder):
    exact = run_reference_sql("genre_readers", folder)
    estimated = history.approx_genre_readers(spark, folder).toPandas()
    joined = exact.merge(estimated, on=["genre_id", "period_label", "ratings_count"])
    scaled_error = (joined.readers_estimate - joined.readers).abs() / np.maximum(
        0.05 * joined.readers, 2
    )
    assert len(joined) == len(exact) == len(estimated)
    assert (scaled_error <= 1).mean() >= 0.99 and scaled_error.max() <= 2


def check_frequent_keys(
    actual, true_counts: dict, num_rows: int, min_support: float
) -> None:
    estimates = {(entity, key): count for entity, key, count in actual.collect()}
    assert {
        key for key, count in true_counts.items() if count >= min_support * num_rows
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert true_counts[key] >= min_support / 2 * num_rows
        assert 0 <= true_counts[key] - estimate <= min_support / 4 * num_rows


def test_finds_all_frequent_keys(spark, folder):
    counts = (
        run_reference_sql("history_rating_stats", folder)
        .set_index(["entity", "entity_id"])
        .ratings_count
    )
    check_frequent_keys(
        history.approx_frequent_keys(spark, folder),
        counts.to_dict(),
        counts["user"].sum(),
        0.0002,
    )


def test_finds_frequent_keys_when_sketches_reach_capacity(spark):
    ratings = spark.range(0, 60_000, 1, 3).selectExpr(
        "IF(id % 3 = 0, -1, id) AS user_id",
        "IF(id > 59000, -2, id % 5000) AS book_id",
        "nullif(id % 70, 0) AS author_id",
    )
    ratings_pdf = ratings.toPandas()
    counts = {
        (name[:-3], key): count
        for name in ratings_pdf
        for key, count in ratings_pdf[name].value_counts().items()
    }
    check_frequent_keys(
        popularity.find_heavy_hitters(ratings, 0.01), counts, len(ratings_pdf), 0.01
    )


def test_tuning_sample_is_representative_twenty_percent_of_train_split(spark, folder):
    sample = history.tuning_sample(spark, folder).toPandas()
    train = run_reference_sql("temporal_split", folder).query("side == 'train'")[
        sample.columns
    ]
    assert (train.value_counts().sub(sample.value_counts(), fill_value=0) >= 0).all()
    assert abs(len(sample) - 0.2 * len(train)) <= 2.5 * len(train) ** 0.5 + 1
    for column in ("book_id", "rating"):
        sizes = train[column].value_counts()
        assert (
            sample[column].value_counts().sub(0.2 * sizes, fill_value=0).abs()
            - 2.5 * sizes**0.5
            <= 1
        ).all()


def check_neighbours(actual: pd.DataFrame, embeddings: pd.DataFrame) -> None:
    embeddings = embeddings[embeddings.any(axis=1)]
    unit_vectors = embeddings.to_numpy() / np.linalg.norm(
        embeddings, axis=1, keepdims=True
    )
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)
    k = min(10, len(unit_vectors) - 1)
    actual = actual.sort_values(["book_id", "place"])
    book_idx = embeddings.index.get_indexer(actual.book_id)
    neighbour_idx = embeddings.index.get_indexer(actual.neighbour_id)
    assert list(actual.place) == list(range(1, k + 1)) * len(unit_vectors)
    assert not actual.duplicated(["book_id", "neighbour_id"]).any()
    assert (actual.groupby("book_id").similarity.diff().dropna() <= 0).all()
    np.testing.assert_allclose(
        actual.similarity, similarities[book_idx, neighbour_idx], atol=1e-5, rtol=0
    )
    assert (
        similarities[book_idx, neighbour_idx]
        >= np.sort(similarities)[book_idx, -k] - 1e-5
    ).mean() >= 0.8


def test_embedding_neighbours_meet_recall_threshold(spark, folder):
    embeddings = run_reference_sql("description_embeddings", folder).pivot(
        index="book_id", columns="dim_index", values="component"
    )
    check_neighbours(
        text.approx_embedding_neighbours(spark, folder).toPandas(), embeddings
    )


def test_neighbour_search_handles_many_cells_duplicates_and_zero_vectors(frame):
    vectors = np.random.default_rng(0).normal(size=(1_500, 12))
    vectors[:500], vectors[500:505] = vectors[0], 0
    books = frame(
        "book_id bigint, embedding array<double>", *enumerate(vectors.tolist())
    )
    check_neighbours(
        vector_search.nearest_books(books, chunk_rows=100).toPandas(),
        pd.DataFrame(vectors),
    )


def test_score_intervals_match_reference_bootstrap(spark, folder):
    intervals = (
        submissions.bootstrap_score_intervals(spark, folder)
        .toPandas()
        .set_index(["file_name", "stage"])
    )
    groups = run_reference_sql("join_predictions_to_truth", folder).groupby(
        ["file_name", "stage"]
    )
    assert len(intervals) == len(groups)
    for key, matches in groups:
        errors = (matches.prediction.clip(0, 10) - matches.rating).abs().to_numpy()
        actual = intervals.loc[key]
        assert (
            actual.matched_rows == len(errors)
            and 0 <= actual.score_low <= actual.score_high <= 1
        )
        assert actual.score == pytest.approx(1 - (rmse(errors) + errors.mean()) / 20)
        samples = np.random.default_rng(0).choice(errors, (4_000, len(errors)))
        low, high = np.quantile(
            1 - (np.sqrt(np.square(samples).mean(axis=1)) + samples.mean(axis=1)) / 20,
            [0.025, 0.975],
        )
        if len(errors) >= 50:
            assert [actual.score_low, actual.score_high] == pytest.approx(
                [low, high], abs=0.3 * (high - low)
            )


def test_multi_shard_score_intervals_are_independent_of_partitioning(spark):
    matches = spark.range(40_000).selectExpr(
        "'a' AS file_name",
        "'public' AS stage",
        "5D AS rating",
        "id % 997 / 100 AS prediction",
    )
    baseline, repartitioned = (
        comparison.score_intervals(df) for df in (matches, matches.repartition(3))
    )
    assert collect_sorted(
        baseline, "matched_rows", "score_low", "score_high"
    ) == collect_sorted(repartitioned, "matched_rows", "score_low", "score_high")
