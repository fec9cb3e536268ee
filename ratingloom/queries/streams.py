"""Streaming jobs that each process all currently available input.

Rerun a job with the same ``workdir`` to process only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from ratingloom.models.boosting import TrainingBudget
from ratingloom.plans import history_model
from ratingloom.plans.book_data import BookData
from ratingloom.runtime import run_concurrently, work_folder
from ratingloom.streaming import catalog, scoring, shelf_events


def _folder(spark: SparkSession, workdir: str | None, name: str) -> str:
    return work_folder(spark, workdir, "streams", name)


def ingest_log_files(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Parse incoming shelf-event files into typed records, quarantining invalid files and records."""
    inbox_df = BookData(spark, data_dir).stream("inbox_files")
    return (
        shelf_events.ingest_files(inbox_df, _folder(spark, workdir, "log_files"))
        .finish()
        .drop("received_at")
    )


def stream_enriched_ratings(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Deduplicate read events and enrich them with the canonical book and cleaned metadata."""
    data = BookData(spark, data_dir)
    return shelf_events.enrich_ratings(
        data.stream("reading_log"), data, _folder(spark, workdir, "ratings")
    ).finish()


def stream_history_stats(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Return the current rating statistics for each user, book and author."""
    data = BookData(spark, data_dir)
    return shelf_events.track_rating_stats(
        data.stream("reading_log"), data, _folder(spark, workdir, "stats")
    ).finish()


def stream_shelf_state(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Return the latest status (shelved or read) for each user and book, handling out-of-order events."""
    data = BookData(spark, data_dir)
    return shelf_events.track_shelves(
        data.stream("reading_log"), data, _folder(spark, workdir, "shelves")
    ).finish()


def stream_daily_activity(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Aggregate event volume, users and mean rating by day, counting very late events separately."""
    events_df = BookData(spark, data_dir).stream("reading_log")
    return shelf_events.track_daily_activity(
        events_df, _folder(spark, workdir, "days")
    ).finish()


def stream_shelf_to_read(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Match shelving events to the read events that follow within 90 days."""
    data = BookData(spark, data_dir)
    stream_dir = _folder(spark, workdir, "shelf_to_read")
    return shelf_events.match_shelvings_to_reads(
        data.stream("reading_log"), data, stream_dir
    ).finish()


def stream_edition_map(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Return the current mapping from editions to canonical books."""
    listings_df = BookData(spark, data_dir).stream("books")
    return catalog.track_edition_map(
        listings_df, _folder(spark, workdir, "editions")
    ).finish()


def stream_submission_scores(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Compute provisional scores for submissions whose rows are still arriving."""
    data = BookData(spark, data_dir)
    return scoring.track_scores(
        data.stream("submissions"), data.solution, _folder(spark, workdir, "scores")
    ).finish()


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    budget: TrainingBudget | None = None,
) -> DataFrame:
    """Fit and save the history model and the rating statistics, then score the test pairs as they arrive."""
    data, workdir = BookData(spark, data_dir), work_folder(spark, workdir)
    _, history = run_concurrently(
        spark,
        lambda: history_model.fit_history_model(
            data, workdir, budget or TrainingBudget.default()
        ),
        lambda: data.history().save(f"{workdir}/history"),
    )
    model = history_model.load_history_model(spark, workdir)
    stream_dir = _folder(spark, workdir, "predictions")
    return scoring.score_requests(
        data.stream("test_pairs"), data, model, history, stream_dir
    ).finish()
