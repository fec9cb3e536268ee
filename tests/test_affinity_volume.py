"""Tests for shuffle volume when comparing target books with each user's rated books."""

import pytest

from ratingloom.operators import affinity
from ratingloom.operators.tfidf import Term, Vocabulary


def test_shuffles_term_counts_instead_of_tfidf_weights(frame, monkeypatch):
    original_user_tiles = affinity._user_tiles
    captured_schemas = []
    monkeypatch.setattr(
        affinity,
        "_user_tiles",
        lambda *args: captured_schemas.append(dict(args[2].dtypes))
        or original_user_tiles(*args),
    )
    texts = frame(
        "book_id bigint, description string", (1, "oak oak pine"), (2, "pine")
    )
    vectors = Vocabulary((Term("oak", 1, 2, 1.5), Term("pine", 2, 2, 4.0))).transform(
        texts
    )
    targets = frame(
        "row_ord bigint, user_id bigint, book_id bigint, book_id_original bigint",
        (1, 1, 2, 2),
    )
    ratings = frame("user_id bigint, book_id bigint, rating double", (1, 1, 7.0))
    (result,) = affinity.nearest_rated_books(
        targets, ratings, vectors, idf=[1.5, 4.0]
    ).collect()
    assert result.similarity == pytest.approx(0.8)
    assert captured_schemas == [
        {"book_id": "bigint", "terms": "array<smallint>", "weights": "array<int>"}
    ]
