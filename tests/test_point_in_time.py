"""Tests for point-in-time rating statistics on hot keys that are too large for a single window partition."""

from datetime import datetime

from ratingloom.operators.history import with_point_in_time_stats
from tests.support import physical_plan, collect_sorted, count_shuffles


def test_non_skewed_rows_bypass_hot_key_join(frame):
    rows = [
        (book_id, float(day), datetime(2024, 1, day))
        for day, book_id in enumerate([1, 1, 2, 1, 2], start=1)
    ]
    ratings_df = frame("book_id bigint, rating double, event_time timestamp_ntz", *rows)
    stats_df = with_point_in_time_stats(ratings_df, ["book"], window_rows=2)
    assert "Union" in physical_plan(stats_df)
    assert collect_sorted(stats_df, "rating", "book_mean_rating") == [
        (1, None),
        (2, 1),
        (3, None),
        (4, 1.5),
        (5, 3),
    ]


def test_skewed_key_columns_share_one_shuffle_of_input_rows(frame):
    rows = [
        (
            n % 2,
            n % 3 or None,
            float(n),
            datetime(2024, 1, 1 + n // 8, n % 8 // 2),
            "note",
        )
        for n in range(48)
    ]
    ratings_df = frame(
        "a_id bigint, b_id bigint, rating double, event_time timestamp_ntz, note string",
        *rows
    )
    stats_df = with_point_in_time_stats(ratings_df, ["a", "b"], window_rows=10)
    assert count_shuffles(stats_df, "note") == 1
    for row in stats_df.collect():
        prior_ratings = [
            rating
            for _, b_id, rating, ts, _ in rows
            if b_id and b_id == row.b_id and ts < row.event_time
        ]
        assert row.b_ratings_count == len(prior_ratings)
        assert row.b_mean_rating == (
            sum(prior_ratings) / len(prior_ratings) if prior_ratings else None
        )


def test_window_frame_ends_one_microsecond_earlier_without_calendar_arithmetic(frame):
    timestamps = [
        datetime(1969, 12, 31),
        *(datetime(2024, 3, 10, 2, 30, 0, micros) for micros in (0, 0, 1)),
    ]
    ratings_df = frame(
        "book_id bigint, rating double, event_time timestamp_ntz",
        *[(1, 5.0, ts) for ts in timestamps]
    )
    stats_df = with_point_in_time_stats(ratings_df, ["book"])
    assert (
        "1970-01-01" in physical_plan(stats_df)
        and dict(stats_df.dtypes)["event_time"] == "timestamp_ntz"
    )
    assert collect_sorted(stats_df, "event_time", "book_ratings_count") == list(
        zip(timestamps, [0, 1, 1, 3])
    )
