"""Fuzzy matching for editions missed by exact matching on title and author."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.functions.text import letters_and_numbers
from ratingloom.operators.joins import lookup_join
from ratingloom.operators.tiles import tiled_join
from ratingloom.runtime import materialize, repartition_if_small

# Blocking keys: a single edit leaves either the first or the last half of the shorter title intact.
_HALF_TITLE_HASHES = """
    explode(flatten(transform(array(length(title), length(title) - 1), shorter -> array(
        xxhash64(author, shorter, 'first', left(title, shorter DIV 2)),
        xxhash64(author, shorter, 'last', right(title, shorter DIV 2))))))
"""

# Hashes of the title variants with one wildcard, either replacing a character or inserted at any position.
_DELETION_HASHES = """
    explode(concat(
        transform(sequence(1, length(title)), i -> xxhash64(author, i, left(title, i - 1), substr(title, i + 1))),
        transform(sequence(1, length(title) + 1), i -> xxhash64(author, i, left(title, i - 1), substr(title, i)))))
"""


def find_near_duplicate_books(catalog: DataFrame, chunk_rows: int = 2_000) -> DataFrame:
    """Return same-author book pairs whose titles, normalized to letters and numbers, are within edit distance 1.

    Avoids an all-pairs comparison of each author's books. Two distinct titles are one edit apart
    if and only if they share a wildcard variant, so joining on the variants yields only matching pairs.
    """
    text_columns = [
        letters_and_numbers("author_name").alias("author"),
        letters_and_numbers("title").alias("title"),
    ]
    normalized = materialize(
        repartition_if_small(catalog, "book_id").select("book_id", *text_columns),
        "letters",
    )
    normalized = normalized.filter("author <> '' AND title <> ''")
    spellings = normalized.groupBy("author", "title").agg(
        F.min("book_id").alias("spelling"), F.count("*").alias("books")
    )
    books = materialize(
        lookup_join(normalized, spellings, ["author", "title"]), "spellings"
    )

    single_edit_pairs = _find_single_edit_pairs(books.filter("book_id = spelling"))
    exact_matches = books.filter("books > 1").selectExpr(
        "book_id", "spelling", "0 AS edits"
    )
    fuzzy_matches = books.join(single_edit_pairs, "spelling").selectExpr(
        "book_id", "other AS spelling", "1 AS edits"
    )
    matches = materialize(exact_matches.union(fuzzy_matches), "seekers")

    pairs = tiled_join(
        matches,
        books.selectExpr("book_id AS partner", "spelling"),
        ["spelling"],
        chunk_rows,
    )
    return pairs.filter("edits = 1 OR book_id < partner").selectExpr(
        "least(book_id, partner) AS book_id_a",
        "greatest(book_id, partner) AS book_id_b",
        "edits",
    )


def _find_single_edit_pairs(titles: DataFrame) -> DataFrame:
    """Return (``spelling``, ``other``) pairs one edit apart, generating variants only for titles that share a half."""
    half_hashes = titles.select("spelling", F.expr(_HALF_TITLE_HASHES).alias("half"))
    shared_halves = lookup_join(
        half_hashes,
        half_hashes.groupBy("half").count().filter("count > 1"),
        "half",
        "left_semi",
    )
    variants = titles.join(shared_halves, "spelling", "left_semi").select(
        "spelling", F.expr(_DELETION_HASHES).alias("form")
    )
    candidates = (
        variants.join(variants.toDF("other", "form"), "form")
        .filter("spelling < other")
        .select("spelling", "other")
    )

    # Hashes can collide, so verify each candidate against the actual strings.
    other_titles = titles.selectExpr(
        "spelling AS other", "author AS other_author", "title AS other_title"
    )
    title_pairs = (
        candidates.distinct().join(titles, "spelling").join(other_titles, "other")
    )
    verified = title_pairs.filter(
        "author = other_author AND levenshtein(title, other_title, 1) = 1"
    )
    return verified.select("spelling", "other")
