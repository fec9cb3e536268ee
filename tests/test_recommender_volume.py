"""Tests for the candidates that a single catalog tile contributes to each user's top-k recommendations."""

import numpy as np
import pyarrow as pa

from ratingloom.models import recommender
from ratingloom.operators.arrays import from_matrix


def test_tile_returns_only_top_k_unrated_books_meeting_score_threshold():
    rng = np.random.default_rng(0)
    user_factors = rng.normal(size=(600, 3))
    book_factors = rng.normal(size=(200, 3)) / np.linspace(1, 9, 200)[:, None]
    popularity = rng.random(200) / 10
    rated_mask = rng.random((600, 200)) < 0.2
    thresholds = np.where(np.arange(600) % 3, 3 * rng.random(600), -np.inf)
    rated_book_ids = pa.array([np.flatnonzero(row).tolist() for row in rated_mask])
    users = pa.table(
        {
            "user_id": np.arange(600),
            "user_factors": from_matrix(user_factors),
            "bar": thresholds,
            "rated": rated_book_ids,
        }
    )
    book_ids = np.arange(200)
    books = {
        "book_id": book_ids,
        "book_factors": from_matrix(book_factors),
        "popularity": popularity,
        "block": book_ids // 8,
    }
    scores = np.where(rated_mask, np.nan, user_factors @ book_factors.T + popularity)
    expected = [
        [book_id for book_id in np.argsort(-row)[:10] if row[book_id] >= threshold]
        for row, threshold in zip(scores, thresholds)
    ]
    actual = recommender._top_k_in_tile(users, pa.table(books), 10).to_pydict()
    assert dict(zip(actual["user_id"], actual["book_ids"])) == {
        user_id: top_books for user_id, top_books in enumerate(expected) if top_books
    }
