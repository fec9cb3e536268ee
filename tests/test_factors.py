"""Tests that matrix factorization runs without joining the user-book pairs."""

import numpy as np

from ratingloom.models.factors import FactorSettings, factorize
from ratingloom.operators import pair_sums
from tests.support import collect_sorted


def test_factorize_avoids_joins_and_is_unaffected_by_hot_key_splitting(
    frame, monkeypatch, written
):
    entries = [
        (user, book, user % 5 - book / 2)
        for user in range(40)
        for book in (0, 1 + user % 4)
    ]
    pairs = frame("user_id bigint, book_id bigint, value double", *entries)
    settings = FactorSettings(rank=3, sweeps=1)
    baseline = [
        [row[-1] for row in collect_sorted(factors_df)]
        for factors_df in factorize(pairs, settings)
    ]
    assert not any("Join" in plan for _, plan in written)
    monkeypatch.setattr(pair_sums, "_PAIRS_PER_BLOCK", 20)
    for factors_df, expected in zip(factorize(pairs, settings), baseline):
        np.testing.assert_allclose(
            [row[-1] for row in collect_sorted(factors_df)], expected, atol=1e-12
        )
