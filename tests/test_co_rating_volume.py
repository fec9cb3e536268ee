"""Tests for shuffle volume in the tiled co-rating matrix product."""

import numpy as np

from ratingloom.operators import co_rating
from ratingloom.operators.history import RatingHistory
from tests.support import collect_sorted, count_shuffles


def test_tiles_are_not_split_without_skew(frame):
    rated = np.random.default_rng(0).random((600, 200)) < 0.05
    pairs = frame("user_id bigint, book_id bigint", *np.argwhere(rated).tolist())
    assert collect_sorted(
        co_rating.partition_tiles(pairs, 3, 2_000).select("parts").distinct()
    ) == [(1,)]


def test_top_k_selection_keeps_first_candidates_per_tie_group():
    layout = co_rating._BookLayout(
        np.array([0, 1, 4, 7]), np.array([20.0, 16, 4, 3]), np.zeros(4, int), 1, 0
    )
    sort_keys = np.array([9, 5, 5, 5, 5, 5, 5, 1])
    assert list(
        co_rating._select_top_k_candidates(
            np.zeros(8, int), np.arange(8), sort_keys, layout, 3
        )
    ) == [0, 1, 2, 4, 5]


def test_ratings_are_aggregated_before_shuffle(frame, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ratings = frame(
        "user_id int, book_id int, author_id int, rating double",
        (1, 1, 1, 8),
        (2, 1, 1, 4),
        (2, 2, 1, 5),
    )
    targets = frame(
        "row_ord int, user_id int, book_id int, book_id_original int",
        (1, 1, 2, 2),
        (2, 3, 2, 2),
    )
    neighbours = frame(
        "book_id int, neighbour_id int, similarity double", (2, 1, 0.5), (1, 2, 0.5)
    )
    predictions = co_rating.predict_from_neighbours(
        targets, ratings, RatingHistory.of(ratings), neighbours
    )
    assert count_shuffles(predictions, "rating") == 0
    assert collect_sorted(predictions) == [(1, 1, 2, 1, 7), (2, 3, 2, 0, 5)]
