"""Load the raw tables into a single fact table and clean it."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from ratingloom.domain import TRAIN_RATIO
from ratingloom.operators import editions, facts, temporal
from ratingloom.plans.book_data import BookData
from ratingloom.runtime import run_concurrently

log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    facts: DataFrame
    report: dict[str, int]


class CleaningResult(NamedTuple):
    facts: DataFrame
    edition_map: DataFrame
    report: dict[str, int]


def union_facts(data: BookData) -> DataFrame:
    """Union the raw read events and test pairs, tagged with a ``source`` column."""
    return facts.union_sources(data.reads.drop("has_read"), data["test_pairs"])


def load(data: BookData) -> LoadResult:
    """Join the facts to the raw user attributes and the first listing of each book."""
    report = load_report(data)
    log.info(
        "Kept %(train_rows)d of %(log_rows)d log rows, in which the book was read.",
        report,
    )
    books = editions.first_listings(data["books"])
    return LoadResult(
        facts.join_dimensions(union_facts(data), data["users"], books), report
    )


def clean_rows(data: BookData, rows: DataFrame) -> DataFrame:
    """Remap ``rows`` to canonical book ids, then join the cleaned user attributes and catalog metadata."""
    remapped, users = run_concurrently(
        data.spark, lambda: data.remap(rows), lambda: data.repaired_users
    )
    return facts.join_dimensions(remapped, users.drop("was_repaired"), data.catalog)


def clean(data: BookData) -> CleaningResult:
    """Return the cleaned facts, the edition-to-canonical-book mapping and the cleaning report."""
    report, _ = run_concurrently(
        data.spark, lambda: cleaning_report(data), lambda: data.repaired_users
    )
    log.info(
        "Repaired %(repaired_ages)d ages, merged %(duplicate_editions)d duplicate editions "
        "and remapped %(remapped_rows)d rows.",
        report,
    )
    return CleaningResult(clean_rows(data, union_facts(data)), data.edition_map, report)


def load_report(data: BookData) -> dict[str, int]:
    """Count all log rows, read events, and read events with a null rating or a null event time."""
    counts = data["reading_log"].selectExpr(
        "count(*) AS log_rows",
        "count_if(has_read = 1) AS train_rows",
        "count_if(has_read = 1 AND rating IS NULL) AS unrated_rows",
        "count_if(has_read = 1 AND event_time IS NULL) AS untimed_rows",
    )
    return counts.first().asDict()


def cleaning_report(data: BookData) -> dict[str, int]:
    """Count imputed ages, duplicate listings of canonical books, and facts with a remapped book id."""
    counters = {
        "repaired_ages": data["users"].filter(facts.is_outlier()).count,
        "duplicate_editions": lambda: data["books"].count() - data.catalog.count(),
        "remapped_rows": lambda: _count_remapped_rows(data),
    }
    return dict(zip(counters, run_concurrently(data.spark, *counters.values())))


def _count_remapped_rows(data: BookData) -> int:
    counts_by_edition = data.remap(union_facts(data).groupBy("book_id").count())
    return (
        counts_by_edition.filter("book_id <> book_id_original")
        .selectExpr("coalesce(sum(count), 0)")
        .first()[0]
    )


def preparation_counts(data: BookData, ratio: float = TRAIN_RATIO) -> dict[str, int]:
    """Return row counts for the filtering, cleaning and temporal split steps."""
    load_counts, cleaning_counts, (split_point,), test_row_count = run_concurrently(
        data.spark,
        lambda: load_report(data),
        lambda: cleaning_report(data),
        lambda: temporal.split_points(data.reads, [ratio]),
        data["test_pairs"].count,
    )
    return {
        "log_rows": load_counts["log_rows"],
        "train_rows": load_counts["train_rows"],
        "test_rows": test_row_count,
        **cleaning_counts,
        "unrated_rows": load_counts["unrated_rows"],
        "early_rows": split_point.train_rows,
        "late_rows": split_point.validation_rows,
        "untimed_rows": load_counts["untimed_rows"],
    }
