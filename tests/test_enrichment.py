"""Tests for enriching the ratings stream with book metadata."""

from ratingloom.operators import editions
from ratingloom.queries import streams
from ratingloom.queries.registry import plain_sql
from tests.support import assert_same_table, open_tables


def test_only_batch_book_ids_are_joined_to_edition_map(spark, odd_dir, monkeypatch):
    original_remap = editions.remap_books
    captured_columns = []

    def remap_spy(df, mapping):
        captured_columns.append(df.columns)
        return original_remap(df, mapping)

    monkeypatch.setattr(editions, "remap_books", remap_spy)
    actual = streams.stream_enriched_ratings(spark, odd_dir).toArrow()
    assert_same_table(
        actual,
        open_tables(odd_dir).sql(plain_sql("stream_enriched_ratings")).to_arrow_table(),
    )
    assert captured_columns == [["book_id"]]
