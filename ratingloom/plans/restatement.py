"""Persist the train and test facts, and restate them when user or book updates arrive."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.domain import BOOK_ATTRIBUTES, USER_ATTRIBUTES
from ratingloom.operators.joins import join_dimension, anti_join, with_possible_match
from ratingloom.operators.ordering import with_row_number
from ratingloom.plans import cleaning, deliveries
from ratingloom.plans.book_data import BookData
from ratingloom.runtime import run_concurrently, materialize
from ratingloom.sources.store import Table

log = logging.getLogger(__name__)

_TRACKED_COLUMNS = {"user": USER_ATTRIBUTES, "book": ("book_id", *BOOK_ATTRIBUTES)}


def fact_table(spark: SparkSession, workdir) -> Table:
    """Return the cleaned fact table. Each row retains its book id and attribute hashes from the initial load."""
    return Table(spark, f"{workdir}/facts")


def edition_map_table(spark: SparkSession, workdir) -> Table:
    return Table(spark, f"{workdir}/edition_map")


def _hash_columns(df: DataFrame, columns: Sequence[str]) -> Column:
    # The tables store numbers as 32-bit floats, so compare incoming values at that precision.
    dtypes = dict(df.dtypes)
    values = [
        F.col(name).cast("float") if dtypes[name] == "double" else F.col(name)
        for name in columns
    ]
    return F.xxhash64(*[part for value in values for part in (value.isNull(), value)])


def _replace_facts(data: BookData, facts: DataFrame, workdir) -> DataFrame:
    change_flags = {
        f"{entity}_changed": _hash_columns(facts, columns) != F.col(f"first_{entity}")
        for entity, columns in _TRACKED_COLUMNS.items()
    }
    edition_map_table(data.spark, workdir).replace(data.edition_map)
    return fact_table(data.spark, workdir).replace(facts.withColumns(change_flags))


def store_facts(data: BookData, workdir) -> DataFrame:
    """Clean and persist the train and test rows, along with the edition-to-canonical-book mapping."""
    facts = cleaning.clean_rows(data, cleaning.union_facts(data))
    hashes = {
        f"first_{entity}": _hash_columns(facts, columns)
        for entity, columns in _TRACKED_COLUMNS.items()
    }
    return _replace_facts(
        data,
        facts.withColumns({"previous_book_id": F.col("book_id"), **hashes}),
        workdir,
    )


def _apply_listing_updates(data: BookData, workdir) -> DataFrame:
    """Return the listings with all rows for each delivered book id replaced by its latest record."""
    books = data["books"]
    updates = (
        deliveries.update_catalog(data, workdir)
        .filter("delivery IS NOT NULL")
        .select("book_id", *BOOK_ATTRIBUTES)
    )
    max_row_ord = books.agg(F.max("row_ord")).first()[0] or 0
    appended = with_row_number(updates, ["book_id"], name="row_ord").withColumn(
        "row_ord", F.col("row_ord") + max_row_ord
    )
    unchanged = anti_join(books, appended, "book_id")
    return materialize(
        unchanged.unionByName(appended, allowMissingColumns=True), "books"
    )


def _with_outdated_flag(stored: DataFrame, updated: BookData) -> DataFrame:
    """Flag facts as ``_outdated`` if their user or edition differs in ``updated``. False positives are possible."""
    dtypes = dict(stored.dtypes)
    users = updated.repaired_users.drop("was_repaired")
    books = updated.catalog

    def hash_attributes(dimension: DataFrame) -> Column:
        values = [
            F.col(f"`{name}`").cast(dtypes[name])
            for name in dimension.drop("user_id").columns
        ]
        return F.xxhash64(
            *[part for value in values for part in (value.isNull(), value)]
        )

    def get_stored_hashes(key: str, dimension: DataFrame) -> DataFrame:
        return stored.select(key, hash_attributes(dimension).alias("_held")).distinct()

    changed_users = join_dimension(
        get_stored_hashes("user_id", users), users, "user_id"
    ).filter(F.col("_held") != hash_attributes(users))
    editions = get_stored_hashes("book_id_original", books).withColumn(
        "book_id", F.col("book_id_original")
    )
    changed_editions = join_dimension(updated.remap(editions), books, "book_id").filter(
        F.col("_held") != hash_attributes(books)
    )
    flagged = with_possible_match(stored, changed_users, "user_id", "_by_user")
    flagged = with_possible_match(
        flagged, changed_editions, "book_id_original", "_by_edition"
    )
    return flagged.withColumn("_outdated", F.expr("_by_user OR _by_edition")).drop(
        "_by_user", "_by_edition"
    )


def restate_facts(data: BookData, workdir) -> DataFrame:
    """Apply incoming profile and catalog updates to the fact table, and return its new contents.

    Canonical book ids are recomputed from the original ids, so ratings are remapped when editions
    merge or split. Neither the log nor the test pairs are read, and unchanged facts are not shuffled.
    """
    stored = fact_table(data.spark, workdir).read()
    users, books = run_concurrently(
        data.spark,
        lambda: deliveries.update_users(data, workdir),
        lambda: _apply_listing_updates(data, workdir),
    )
    updated = data.replacing(
        users=users.select("user_id", *USER_ATTRIBUTES), books=books
    )
    empty_dimensions = updated.catalog.limit(0).crossJoin(
        updated.repaired_users.drop("was_repaired")
    )
    stored = _with_outdated_flag(
        stored.unionByName(empty_dimensions, allowMissingColumns=True), updated
    )
    outdated = stored.filter("_outdated").withColumn(
        "book_id", F.col("book_id_original")
    )
    restated = cleaning.clean_rows(updated, outdated).unionByName(
        stored.filter("NOT _outdated")
    )
    facts = _replace_facts(updated, restated.drop("_outdated"), workdir)
    counts = facts.selectExpr(
        "count_if(user_changed OR book_changed)",
        "count_if(book_id <> previous_book_id)",
    )
    log.info(
        "%d rows differ from how they were first stored, and %d of them moved to another book.",
        *counts.first(),
    )
    return facts
