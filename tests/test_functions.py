"""Tests for column expressions against hand-computed values and Python's text and number handling."""

import re
from datetime import datetime

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratingloom.functions import cells, metrics, numbers, text, vectors

FEW_LARGE_EXAMPLES = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture
def evaluate(frame):
    """Return a helper that applies a column expression to a list of values of the given type."""

    def apply(expression, dtype: str, values) -> list:
        df = frame(f"value {dtype}", *[(value,) for value in values])
        return [result for (result,) in df.select(expression(F.col("value"))).collect()]

    return apply


def test_to_number_accepts_only_finite_decimals(evaluate):
    valid = {
        " 7.25": 7.25,
        "+8": 8,
        ".5": 0.5,
        "9.": 9,
        "6.90e+00": 6.9,
        "-1E-1 ": -0.1,
    }
    invalid = [
        None,
        "",
        "NA",
        "NaN",
        "7,5",
        "8d",
        "7.2f",
        "inf",
        "1e999",
        "\t7",
        "7\n",
        ".",
        "0x1p3",
    ]
    assert evaluate(cells.to_number, "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_missing_markers_are_case_sensitive(evaluate):
    assert (
        evaluate(cells.is_missing, "string", [None, "  ", " NA", "NaN", "nan", "0"])
        == [True] * 4 + [False] * 2
    )


def test_to_integer_returns_null_for_overflow_and_decimals(evaluate):
    actual = evaluate(
        lambda cell: cells.to_integer(cell, "int"),
        "string",
        ["+07", "-2147483648", "2147483648", "1.0"],
    )
    assert actual == [7, -(2**31), None, None]


def test_to_time_returns_null_for_invalid_or_incomplete_timestamps(evaluate):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "2023-02-29",
        "2024",
        "2024-01-01 10:00",
        "2024-01-01 23:59:60",
        "2024-01-01 10:00:00+03:00",
    ]
    assert evaluate(cells.to_time, "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


@FEW_LARGE_EXAMPLES
@given(
    st.lists(
        st.text("aZ_9яЖÉİß²\N{COMBINING ACUTE ACCENT}📚 -\t\n\x1c\x85\xa0\N{EM SPACE}"),
        min_size=60,
    )
)
def test_normalisation_and_tokenisation_match_python(evaluate, texts):
    assert evaluate(text.normalize_text, "string", texts) == [
        value.lower().strip() for value in texts
    ]
    assert evaluate(text.tokens, "string", texts) == [
        re.findall(r"\b\w\w+\b", value.lower()) for value in texts
    ]


def test_word_ngrams(evaluate):
    words = [[], ["a"], ["a", "b", "c"]]
    assert evaluate(
        lambda column: text.word_ngrams(column, 2), "array<string>", words
    ) == [[], [], ["a b", "b c"]]
    assert evaluate(
        lambda column: text.word_ngrams(column, 3), "array<string>", words
    ) == [[], [], ["a b c"]]


@FEW_LARGE_EXAMPLES
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False, width=32), min_size=60)
)
def test_plain_decimal_uses_shortest_representation(evaluate, values):
    values = [*values, 33.0, 33.5, -1.0, 1e7, 12345678.0, 1e-4, 2e23]
    assert evaluate(numbers.plain_decimal, "double", values) == [
        np.format_float_positional(v, trim="0") for v in values
    ]


def test_clip_preserves_nulls(evaluate):
    assert evaluate(numbers.clip, "double", [-1.0, 0.0, 5.5, 11.2, None]) == [
        0,
        0,
        5.5,
        10,
        None,
    ]


def test_unit_and_cosine_return_null_for_zero_vectors(evaluate):
    values = [[3.0, 4.0], [0.0, 0.0], None]
    assert evaluate(vectors.unit, "array<double>", values) == [[0.6, 0.8], None, None]
    x_axis = F.lit([1.0, 0.0])
    assert evaluate(
        lambda column: vectors.cosine(column, x_axis), "array<double>", values
    ) == [0.6, None, None]


def test_error_metrics_with_and_without_clipping(frame):
    df = frame("rating double, prediction double", (10, 12), (0, -1), (5, 8))
    assert df.agg(
        *metrics.error_metrics(metrics.clipped_error())
    ).first() == pytest.approx((1.732051, 1, 0.863397))
    assert df.agg(*metrics.error_metrics(F.expr("prediction - rating"))).first()[
        :2
    ] == pytest.approx((2.160247, 2))
