"""Tests that rows joined with text vectors are written without an additional sort or shuffle."""

from functools import partial

import pytest

from ratingloom.plans import preparation
from ratingloom.plans.book_data import BookData


@pytest.mark.parametrize(
    "job", [preparation.prepare, partial(preparation.prepare, with_history=True)]
)
def test_no_sort_or_shuffle_after_text_vector_join(
    spark, odd_dir, tmp_path, written, job
):
    job(BookData(spark, odd_dir), tmp_path)
    (plan,) = [
        plan
        for columns, plan in written
        if "source" in columns and {"tfidf", "tfidf_0"} & set(columns)
    ]
    post_join_plan = plan.partition("Join")[0]
    assert (
        post_join_plan.endswith("SortMerge")
        and "Sort " not in post_join_plan
        and "Exchange" not in post_join_plan
    )
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 2
