"""Check that corpus queries with exact results match their reference SQL run in DuckDB."""

import duckdb
import pytest

from ratingloom.llm import plain_sql, queries
from tests.support import assert_same_table

SQL_BY_QUERY = {
    queries.backoff_scores: plain_sql.BACKOFF_SCORES_SQL,
    queries.document_duplicates: plain_sql.DOCUMENT_DUPLICATES_SQL,
    queries.documents_without_repeats: plain_sql.DOCUMENTS_WITHOUT_REPEATS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, small_dir, query):
    connection = duckdb.connect()
    connection.register("documents", queries.read(spark, small_dir).toArrow())
    assert_same_table(
        query(spark, small_dir).toArrow(),
        connection.sql(SQL_BY_QUERY[query]).to_arrow_table(),
    )
