"""Tests for the number of shuffles when joining ratings to their history statistics."""

from ratingloom.plans.book_data import BookData
from tests.support import collect_sorted, count_shuffles


def test_prejoining_author_stats_to_books_saves_one_shuffle(spark, odd_dir, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data = BookData(spark, odd_dir)
    history = data.history(data.split().cut)
    baseline = history.attach(data.authored_ratings)
    prejoined = history.attach(data.ratings, history.by_book(data.book_authors))
    assert (
        count_shuffles(prejoined, "event_time")
        == count_shuffles(baseline, "event_time") - 1
    )
    assert collect_sorted(prejoined, *baseline.columns) == collect_sorted(baseline)
