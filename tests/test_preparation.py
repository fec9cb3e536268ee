"""Tests for the preparation job: input validation, reuse of earlier outputs and incremental appends."""

import pyarrow.dataset
import pytest
from pyspark.sql import functions as F

from ratingloom.errors import DataError, MalformedCsvError, SchemaError
from ratingloom.operators import temporal
from ratingloom.operators.embeddings import TokenTableEncoder
from ratingloom.plans import preparation
from ratingloom.plans.book_data import BookData
from ratingloom.queries.registry import plain_sql
from tests.support import collect_sorted


def test_missing_column_fails_job_before_any_write(spark, odd_dir, tmp_path):
    data = BookData(spark, odd_dir)
    with pytest.raises(SchemaError, match="author_name"):
        preparation.prepare(
            data.replacing(books=data["books"].drop("author_name")), tmp_path
        )
    assert not list(tmp_path.iterdir())


# The malformed lines are synthetic test data.
@pytest.mark.parametrize("line", ["2,first part, second part", '2,"unclosed'])
def test_malformed_csv_input_fails_job(spark, odd_dir, tmp_path, line):
    (tmp_path / "blurbs.csv").write_text(f"book_id,description\n1,a\n{line}\n3,c\n")
    with pytest.raises(MalformedCsvError, match="blurbs.csv"):
        preparation.prepare(
            BookData(spark, odd_dir, book_descriptions=tmp_path / "blurbs.csv"),
            tmp_path / "work",
        )


def test_append_ratings_is_idempotent_and_encodes_new_books(spark, odd_dir, tmp_path):
    data = BookData(spark, odd_dir)
    history_df, latest_df = temporal.split_off_latest_month(data["reading_log"])
    latest_df = latest_df.withColumns({"book_id": F.lit(4_000), "has_read": F.lit(1)})
    table = preparation.prepare(data.replacing(reading_log=history_df), tmp_path).rows
    initial_count = table.read().count()

    new_book_df = spark.sql("SELECT 4000L, 'aa bb мир', DATE '2025-01-01'")
    data = data.replacing(
        book_descriptions=data["book_descriptions"].union(new_book_df)
    )
    with pytest.raises(DataError, match="encoder"):
        preparation.append_ratings(
            data,
            latest_df,
            tmp_path,
            TokenTableEncoder(data["token_vectors"], max_tokens=8),
        )
    appended_df = preparation.append_ratings(data, latest_df, tmp_path)
    assert appended_df.first().tfidf.norm(2) == pytest.approx(1) and any(
        appended_df.first().embedding
    )
    assert collect_sorted(preparation.append_ratings(data, latest_df, tmp_path)) == []
    assert table.read().count() == initial_count + latest_df.count()
    assert (
        preparation.append_ratings(data, latest_df.union(latest_df), tmp_path).count()
        == latest_df.count()
    )
