"""Tests for which stored facts are reprocessed after an incremental load."""

from ratingloom.plans import cleaning, restatement
from ratingloom.plans.book_data import BookData


def test_restatement_skips_up_to_date_facts(spark, odd_dir, tmp_path, monkeypatch):
    data = BookData(spark, odd_dir)
    original_clean_rows = cleaning.clean_rows
    reprocessed_counts = []
    fact_count = restatement.store_facts(data, tmp_path).count()
    monkeypatch.setattr(
        cleaning,
        "clean_rows",
        lambda data, df: reprocessed_counts.append(df.count())
        or original_clean_rows(data, df),
    )
    first_df, second_df = (restatement.restate_facts(data, tmp_path) for _ in range(2))
    assert reprocessed_counts[0] > 0 == reprocessed_counts[1]
    assert (
        second_df.count() == fact_count
        and second_df.exceptAll(first_df.select(second_df.columns)).isEmpty()
    )
