"""Tests for aggregating user-book pairs by user or by book."""

import numpy as np

from ratingloom.operators import pair_sums
from ratingloom.runtime import IterationCheckpointer
from tests.support import collect_sorted


def test_sums_are_exact_for_hot_and_null_keys(frame, monkeypatch):
    monkeypatch.setattr(pair_sums, "_PAIRS_PER_BLOCK", 30)
    rows = [
        (user_id, book_id, 2.0)
        for user_id in range(40)
        for book_id in (0, None, 1 + user_id % 4)
    ]
    pairs_df = frame(
        "user_id bigint, book_id bigint, value double", *rows, (None, 1, 2.0)
    )
    vectors_df = frame(
        "user_id bigint, vector array<double>",
        *[(user_id, [float(user_id)]) for user_id in range(40)],
    )

    def compute_terms(vector, pair):
        return [pair["value"] * vector[0], pair["value"], pair["is_known"]]

    with pair_sums.sums_by_book_and_user(pairs_df, "value") as (by_book, _):
        actual = dict(
            collect_sorted(
                by_book.update(
                    vectors_df,
                    1,
                    compute_terms,
                    np.square,
                    IterationCheckpointer("test"),
                )
            )
        )
        assert set(by_book.crowded) == {0, None}
    expected = {
        book_id: [340 + 20 * book_id, 22 if book_id == 1 else 20, 10]
        for book_id in range(1, 5)
    }
    expected |= dict.fromkeys([0, None], [1_560, 80, 40])
    assert actual == {
        book_id: list(np.square(sums)) for book_id, sums in expected.items()
    }
    assert not by_book.tiles.storageLevel.useDisk
