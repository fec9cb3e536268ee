"""Tests for the cleaning, splitting and history operators on small inputs with hand-computed results."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from ratingloom.domain import HISTORY_FEATURES
from ratingloom.errors import DataError, SchemaError
from ratingloom.operators import editions, facts, history, submissions, temporal
from ratingloom.operators.joins import join_dimension
from ratingloom.operators.ordering import Distribution, with_row_number
from ratingloom.plans.book_data import BookData
from ratingloom.queries.registry import plain_sql
from ratingloom.sources.schemas import TABLES
from tests.support import assert_same_table, open_tables, collect_sorted


def day(day_of_month: int | None) -> datetime | None:
    return day_of_month and datetime(2024, 1, day_of_month)


@pytest.fixture
def days(frame):
    return lambda *days_of_month: frame(
        "event_time timestamp_ntz", *[(day(n),) for n in days_of_month]
    )


def test_age_outliers_are_imputed_with_global_median(frame):
    users_df = frame(
        "user_id int, age double", *enumerate([4, 5, 30, 100, 101, 120, None])
    )
    imputed_rows = collect_sorted(facts.impute_outliers(users_df))
    assert [age for _, age, _ in imputed_rows] == [65, 5, 30, 100, 65, 65, None]
    assert [user_id for user_id, _, is_imputed in imputed_rows if is_imputed] == [
        0,
        4,
        5,
    ]


def test_editions_map_non_transitively_to_min_id_and_keep_its_metadata(spark, frame):
    listings = [
        (7, " Мир\t", "Ann"),
        (3, "мир", "ANN"),
        (9, None, "Bo"),
        (11, None, "bo"),
        (1, "Other", "Cy"),
        (3, "other", "Cy"),
    ]
    rows = [
        (row_ord, book_id, title, row_ord, author, None, None, None, None)
        for row_ord, (book_id, title, author) in enumerate(listings)
    ]
    data = BookData(spark, books=frame(TABLES["books"].ddl, *rows))
    assert collect_sorted(data.edition_map) == [(1, 1), (3, 1), (7, 3), (9, 9), (11, 9)]
    assert collect_sorted(data.catalog, "book_id", "title") == [
        (1, "Other"),
        (3, "мир"),
        (9, None),
    ]
    assert collect_sorted(
        editions.map_canonical_ids(editions.group_listings(data["books"], null_as=None))
    )[-1] == (11, 11)
    remapped_df = data.remap_with_author(frame("book_id bigint", (7,), (99,)))
    assert collect_sorted(remapped_df, "book_id_original", "book_id", "author_id") == [
        (7, 3, 1),
        (99, 99, None),
    ]
    assert collect_sorted(data.remap(remapped_df), "book_id_original") == [(7,), (99,)]


def test_join_dimension_replaces_stale_columns(frame):
    facts_df = frame("user_id int, age int, rating int", (1, 200, 7), (2, 200, 8))
    assert collect_sorted(
        join_dimension(facts_df, frame("user_id int, age int", (1, 30)), "user_id")
    ) == [(1, 7, 30), (2, 8, None)]


def test_split_points_assign_ties_to_train_and_count_null_timestamps(days):
    assert temporal.split_points(days(*range(1, 11)), [0.8]) == [
        (day(9), 9, 1, day(10))
    ]
    assert temporal.split_points(days(1, 2, 3, 3, 3), [0.8]) == [(day(3), 5, 0, None)]
    assert temporal.split_points(days(1, 2, 3, 4, 5, None), [0.5, 0.9]) == [
        (day(4), 4, 1, day(5)),
        (None, 0, 0, None),
    ]
    assert temporal.split_points(days(), [0.5]) == [(None, 0, 0, None)]


def test_split_by_time_accepts_explicit_cutoff_and_parses_string_timestamps(frame):
    split = temporal.split_by_time(
        frame("at string", ("2024-01-01",), ("2024-01-03 10:00:00",), (None,)),
        day(1),
        column="at",
    )
    assert (
        split.train.count(),
        split.validation.count(),
        split.labelled().count(),
    ) == (1, 1, 2)


def test_invalid_splits_raise(days, frame):
    for ratio in (0, 1):
        with pytest.raises(ValueError, match="strictly between"):
            temporal.split_points(days(1), [ratio])
    with pytest.raises(SchemaError, match="event_time"):
        temporal.split_by_time(frame("rating int", (1,)))
    with pytest.raises(DataError, match="validation side of the split is empty"):
        temporal.split_by_time(days(1, 2, 3, 3, 3))
    with pytest.raises(DataError, match="no cut"):
        temporal.split_by_time(days(1, None, None))
    with pytest.raises(DataError, match="overlap"):
        temporal.validate_splits(
            frame(
                "side string, event_time timestamp_ntz",
                ("train", day(2)),
                ("validation", day(2)),
            )
        )


def test_order_statistics_are_exact_for_close_and_extreme_values(frame):
    rng = np.random.default_rng(0)
    numbers = [
        *(1 + rng.random(500) * 1e-9).tolist(),
        *[1.0] * 300,
        -np.inf,
        np.inf,
        1e300,
        -0.0,
        5e-324,
        1e-200,
    ]
    timestamps = [
        datetime(9999, 1, 1) + timedelta(microseconds=int(offset))
        for offset in rng.integers(50, size=300)
    ]
    for dtype, values in [
        ("double", numbers),
        ("timestamp_ntz", [*timestamps, datetime(1, 1, 1), datetime(9999, 1, 1, 23)]),
    ]:
        positions = [0, 1, 2, 3, len(values) // 2, len(values) - 2, len(values) - 1]
        actual = Distribution(
            frame(f"value {dtype}", *[(value,) for value in [None, *values]]), "value"
        ).at(positions)
        assert [statistic.value for statistic in actual] == [
            sorted(values)[position] for position in positions
        ]


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = (
        spark.range(1_000)
        .selectExpr("IF(id < 900, 'big', 'small') AS name", "-id * id AS row_ord")
        .repartition(5)
    )
    expected = [("big", -n * n, 900 - n) for n in range(900)] + [
        ("small", -n * n, 1_000 - n) for n in range(900, 1_000)
    ]
    assert collect_sorted(with_row_number(df, ["row_ord"], within=["name"])) == sorted(
        expected
    )


def test_cold_start_falls_back_to_global_mean_and_zero_count(frame):
    id_schema = "user_id int, book_id int, author_id int"
    ratings_df = frame(
        f"{id_schema}, rating double",
        (1, 1, 1, 8),
        (1, 2, 1, 6),
        (2, 1, 1, 10),
        (2, 3, None, 2),
    )
    features_df = history.RatingHistory.of(ratings_df).attach(
        frame(id_schema, (3, 1, 1), (1, 3, None))
    )
    assert collect_sorted(features_df, *HISTORY_FEATURES) == [
        (6.5, 0, 9, 2, 8),
        (7, 2, 2, 1, 6.5),
    ]


@pytest.mark.parametrize("window_rows", [0, 12])
def test_point_in_time_features_match_reference_for_hot_keys(
    spark, odd_dir, window_rows
):
    expected = (
        open_tables(odd_dir).sql(plain_sql("point_in_time_features")).to_arrow_table()
    )
    features_df = history.point_in_time_features(
        BookData(spark, odd_dir).authored_ratings, window_rows
    )
    assert_same_table(features_df.select(expected.column_names).toArrow(), expected)


def test_fill_predictions_clips_values_and_fills_missing(frame):
    pairs_df = frame(
        "row_ord int, user_id int, book_id int", (1, 1, 7), (2, 1, 7), (3, 2, 99)
    )
    predictions_df = frame(
        "user_id int, book_id int, prediction double", (1, 7, 11.2), (5, 5, 1)
    )
    filled_df = submissions.fill_predictions(pairs_df, predictions_df, 6.5)
    assert collect_sorted(filled_df) == [
        (1, 1, 7, 10, False),
        (2, 1, 7, 10, False),
        (3, 2, 99, 6.5, True),
    ]
