"""Tests for the Parquet layout of the feature table's vector columns."""

import pyarrow.parquet as pq

from ratingloom.plans import preparation
from ratingloom.plans.book_data import BookData


def test_vectors_are_written_with_two_level_list_encoding(spark, odd_dir, tmp_path):
    table = preparation.prepare(BookData(spark, odd_dir), tmp_path)
    file = pq.ParquetFile(table.rows.read().inputFiles()[0].removeprefix("file://"))
    assert {"embedding.array", "tfidf.values.array"} <= {
        column.path for column in file.schema
    }
    assert set(map(len, file.read()["embedding"].to_pylist())) == {
        table.text.widths["embedding"]
    }
    assert spark.conf.get("spark.sql.parquet.writeLegacyFormat") == "false"
