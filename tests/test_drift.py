"""Tests for categorical feature drift between train and test data."""

from ratingloom.operators.audits import category_drift
from tests.support import physical_plan, collect_sorted


def test_features_are_aggregated_separately_without_expand(frame):
    df = frame(
        "source string, age double, gender string",
        ("train", 3, "f"),
        ("train", None, "f"),
        ("test", 3, "m"),
    )
    drift = category_drift(df, ["age", "gender"])
    assert "Expand" not in physical_plan(drift)
    assert collect_sorted(drift) == [
        ("age", 2, 1, 0, 1, 0, 0.5),
        ("gender", 1, 1, 1, 0, 0, 1.0),
    ]
