"""Streaming and merge jobs match the batch result regardless of input batching, ordering or failures."""

from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratingloom.models.boosting import TrainingBudget
from ratingloom.plans import history_model
from ratingloom.plans.book_data import BookData
from ratingloom.queries.registry import named_queries, plain_sql
from ratingloom.sources.store import Table
from ratingloom.streaming import scoring, shelf_events
from tests.support import assert_same_table, open_tables, collect_sorted

STREAM_SOURCE_TABLES = {
    "ingest_log_files": "inbox_files",
    "stream_enriched_ratings": "reading_log",
    "stream_history_stats": "reading_log",
    "stream_shelf_state": "reading_log",
    "stream_daily_activity": "reading_log",
    "stream_shelf_to_read": "reading_log",
    "stream_edition_map": "books",
    "stream_submission_scores": "submissions",
    "merge_log_deliveries": "inbox_files",
    "upsert_catalog": "inbox_files",
    "upsert_users": "inbox_files",
    "restate_clean_facts": "inbox_files",
}


@contextmanager
def stop_after_a_write():
    """Inject a failure after a job writes its rows but before it commits its progress."""
    original_write = Table._write

    def write_then_fail(*args):
        original_write(*args)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Table, "_write", write_then_fail)
        yield


@pytest.mark.parametrize("name, table", STREAM_SOURCE_TABLES.items())
def test_out_of_order_input_with_restarts_matches_batch_result(
    spark, odd_dir, tmp_path, name, table
):
    query = named_queries()[name]
    data_dir = tmp_path / "data"
    workdir = str(tmp_path / "work")
    source_dir = data_dir / f"{table}.parquet"
    source_dir.mkdir(parents=True)
    for path in Path(odd_dir).iterdir():
        if path.name != source_dir.name:
            (data_dir / path.name).symlink_to(path)
    source_table = pq.read_table(Path(odd_dir) / source_dir.name)
    batch_indices = np.array_split(
        np.random.default_rng(0).permutation(len(source_table)), 3
    )

    def write_batch(batch_id: int) -> None:
        pq.write_table(
            source_table.take(batch_indices[batch_id]),
            source_dir / f"{batch_id}.parquet",
        )

    write_batch(0)
    query(spark, str(data_dir), workdir)
    write_batch(1)
    with stop_after_a_write():
        query(spark, str(data_dir), workdir)
    write_batch(2)

    expected = open_tables(odd_dir).sql(plain_sql(name)).to_arrow_table()
    for _ in range(2):
        assert_same_table(query(spark, str(data_dir), workdir).toArrow(), expected)


def test_running_stream_processes_new_files_in_micro_batches(spark, odd_dir, tmp_path):
    reading_log = pq.read_table(Path(odd_dir) / "reading_log.parquet")
    source_dir = tmp_path / "log"
    source_dir.mkdir()
    data = BookData(spark, odd_dir, reading_log=source_dir)
    events_df = data.stream("reading_log", bytes_per_batch=1)
    job = shelf_events.match_shelvings_to_reads(
        events_df, data, tmp_path / "work", every="1 second"
    )
    try:
        for offset in range(0, len(reading_log), 300):
            pq.write_table(reading_log.slice(offset, 300), tmp_path / "incoming")
            (tmp_path / "incoming").rename(source_dir / f"{offset}.parquet")
        job.query.processAllAvailable()
        assert (
            sum(progress.numInputRows > 0 for progress in job.query.recentProgress) == 3
        )
    finally:
        job.query.stop()
    expected = (
        open_tables(odd_dir).sql(plain_sql("stream_shelf_to_read")).to_arrow_table()
    )
    assert_same_table(job.read().toArrow(), expected)


def test_score_requests_recovers_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path
):
    pairs = pq.read_table(Path(odd_dir) / "test_pairs.parquet")
    source_dir = tmp_path / "requests"
    source_dir.mkdir()
    data = BookData(spark, odd_dir, test_pairs=source_dir)
    history_model.fit_history_model(data, tmp_path, TrainingBudget(history_rounds=2))
    model = history_model.load_history_model(spark, tmp_path)
    history = data.history()

    def write_and_score_batch(batch_id: int):
        pq.write_table(
            pairs.take(np.arange(batch_id, len(pairs), 3)),
            source_dir / f"{batch_id}.parquet",
        )
        return scoring.score_requests(
            data.stream("test_pairs"), data, model, history, tmp_path / "stream"
        ).finish()

    write_and_score_batch(0)
    with stop_after_a_write():
        write_and_score_batch(1)
    stream_rows = collect_sorted(write_and_score_batch(2), "row_ord", "rating_predict")
    batch_rows = collect_sorted(
        model.predict(history.attach(data.authored_targets)), "row_ord", "prediction"
    )
    assert stream_rows == [
        (row_ord, min(max(prediction, 0), 10)) for row_ord, prediction in batch_rows
    ]


def test_files_scanned_per_batch_stay_bounded_as_history_grows(
    spark, settings, tmp_path, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": "2"})
    (source_dir := tmp_path / "log").mkdir()
    for day in range(50):
        event_time = datetime(2024, 1, 1) + timedelta(days=day)
        events = {
            "user_id": [1, 1, day + 2],
            "event_time": [event_time] * 3,
            "batch_day": [event_time.date()] * 3,
        }
        pq.write_table(pa.table(events), source_dir / f"{day:02d}.parquet")

    original_scan, file_counts = Table._scan, []

    def spy_scan(*args):
        df = original_scan(*args)
        file_counts.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr(Table, "_scan", spy_scan)
    events = BookData(spark, reading_log=source_dir).stream(
        "reading_log", bytes_per_batch=1
    )
    job = shelf_events.track_daily_activity(events, tmp_path / "work")
    assert collect_sorted(job.finish(), "row_count", "user_count") == [(3, 2)] * 50
    assert job.query.lastProgress.batchId == 49
    assert max(file_counts) <= 8
