"""Deduplicate runs of lines across a corpus with winnowing, using only DataFrame operations.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum hash of each window as a
fingerprint. Identical windows select the same one, so any repeated run at least one window long is guaranteed
to share a fingerprint with its original. Headers and footers are shorter than a window, so they are
detected by counting every line across all documents.
"""

from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.llm.frames import (
    validate_and_configure,
    nest_columns,
    disable_broadcast,
    unnest_columns,
)
from ratingloom.operators.joins import lookup_join
from ratingloom.runtime import materialize

_LINE_SCHEMA = "struct<number: int, hash: bigint, chars: int>"


def _document_key() -> Column:
    """Return the composite key that identifies and orders documents."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _hash_lines() -> Column:
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r"))
    )
    return F.transform(
        trimmed,
        lambda line, idx: F.struct(idx, F.xxhash64(line), F.length(line)).cast(
            _LINE_SCHEMA
        ),
    )


def _build_line_contexts(docs: DataFrame, before: int, after: int) -> DataFrame:
    """Return one row per non-blank line, with the line and its null-padded context in columns ``line_0`` onward."""
    lines = docs.select(_document_key().alias("document"), _hash_lines().alias("lines"))
    null_line = F.lit(None).cast(_LINE_SCHEMA)
    non_blank = F.filter("lines", lambda line: line.chars > 0)
    padded = F.concat(
        F.array_repeat(null_line, before), non_blank, F.array_repeat(null_line, after)
    )
    lines = lines.select(
        "document", F.size("lines").alias("n_lines"), padded.alias("padded")
    )
    count = F.size("padded") - before - after
    shifted = [
        F.slice("padded", offset + 1, count).alias(f"line_{offset}")
        for offset in range(before + 1 + after)
    ]
    return lines.select("document", "n_lines", F.inline(F.arrays_zip(*shifted)))


def _select_fingerprints(
    docs: DataFrame, min_lines: int, min_chars: int | None, keep_all_lines: bool
) -> DataFrame:
    """Select lines whose hash is the rightmost minimum of a window, listing those windows in ``extensions``.

    If ``keep_all_lines`` is set, the remaining lines are also returned, with empty ``extensions``.
    """
    radius = min_lines - 1
    lines = [F.col(f"line_{offset}") for offset in range(2 * min_lines)]
    anchor = lines[radius]

    def window_bounds(before: int, after: int) -> list[Column]:
        next_line_idx = F.coalesce(lines[radius + after + 1].number, "n_lines")
        return [
            lines[radius - before].number.alias("first_line"),
            (next_line_idx - 1).alias("last_line"),
        ]

    def build_extension(before: int, after: int) -> Column:
        left = lines[radius - before : radius]
        right = lines[radius + 1 : radius + 1 + after]
        run = [*left, anchor, *right]
        conditions = [anchor.hash <= line.hash for line in left] + [
            anchor.hash < line.hash for line in right
        ]
        if len(run) < min_lines:
            conditions.append(
                reduce(add, [line.chars for line in run]) >= F.lit(min_chars)
            )
        content_hash = F.xxhash64(*[line.hash for line in run]).alias("content")
        return F.when(
            reduce(and_, conditions, F.lit(True)),
            F.struct(content_hash, *window_bounds(before, after)),
        )

    extensions = [
        build_extension(before, after)
        for before in range(min_lines)
        for after in range(min_lines - before)
    ]
    contexts = _build_line_contexts(docs, radius, min_lines)
    if not keep_all_lines:
        contexts = contexts.filter(F.coalesce(*extensions).isNotNull())
    valid_extensions = F.array_compact(F.array(extensions)).alias("extensions")
    return contexts.select(
        "document",
        anchor.hash.alias("fingerprint"),
        *window_bounds(0, 0),
        valid_extensions,
    )


def find_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int | None = 200,
    shared_lines: bool = True,
) -> DataFrame:
    """Find duplicates of earlier windows, as ``document``, ``first_line``, ``last_line`` (0-based) and ``origin``.

    Each occurrence of a repeated fingerprint is extended in both directions to the windows that selected
    it, then joined to the earliest window with the same content. The windows of a long duplicate overlap and
    cover it fully. Occurrences are never joined pairwise, so even a line found in a third of all documents
    costs only one partial aggregation and one join that Spark can split.

    If ``shared_lines`` is set, any line found in multiple documents is its own window, regardless of length.
    """
    validate_and_configure(docs, "doc_id", "text")
    if min_lines < 1:
        raise ValueError(f"A run has at least one line, not {min_lines}.")
    fingerprints = materialize(
        _select_fingerprints(docs, min_lines, min_chars, shared_lines), "fingerprints"
    )
    doc_hash = F.xxhash64("document")
    is_shared = (F.min(doc_hash) < F.max(doc_hash)).alias("is_shared")
    repeated = (
        fingerprints.groupBy("fingerprint")
        .agg(F.count("*").alias("count"), is_shared)
        .filter("count > 1")
    )
    matches = lookup_join(
        fingerprints, disable_broadcast(repeated), "fingerprint", "inner"
    )
    if shared_lines:
        single_line = F.struct(
            F.xxhash64("fingerprint").alias("content"), "first_line", "last_line"
        )
        with_single_line = F.array_union("extensions", F.array(single_line))
        matches = matches.withColumn(
            "extensions",
            F.when(matches.is_shared, with_single_line).otherwise(matches.extensions),
        )
    windows = matches.select("document", "fingerprint", F.inline("extensions"))
    position = F.struct("document", "first_line")
    join_keys = ["fingerprint", "content"]
    origins = windows.groupBy(join_keys).agg(F.min(position).alias("origin"))
    return (
        lookup_join(windows, disable_broadcast(origins), join_keys, "inner")
        .filter(position > F.col("origin"))
        .drop(*join_keys)
    )


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int | None = 200,
    shared_lines: bool = True,
) -> DataFrame:
    """Deduplicate lines shared across documents and long runs of lines, keeping the first occurrence.

    A run of at least ``min_lines`` lines or ``min_chars`` characters is removed if it also occurs earlier.
    Shorter duplicates are kept only if no other document has their lines (e.g. a refrain) or ``shared_lines`` is off.

    Occurrences are ordered by document id (nulls first, ties broken by text hash) and then by line number,
    so the first occurrence of every line is kept. Lines are trimmed and compared by 64-bit hash.
    Blank lines neither count toward nor break a run, and are removed along with the preceding line.

    All rows are returned, with ``n_removed_lines`` added or replaced and ``n_chars`` updated if
    present. Null and empty texts are unchanged, and a text with all its lines removed becomes
    empty. Rows with the same id and text are treated as one document and get the same result.
    """
    windows = find_repeated_runs(docs, min_lines, min_chars, shared_lines)
    lines = windows.select(
        "document", F.explode(F.sequence("first_line", "last_line")).alias("line")
    )
    removals = lines.groupBy("document").agg(F.collect_set("line").alias("removed"))
    joined = lookup_join(
        nest_columns(docs, document=_document_key()),
        disable_broadcast(removals),
        "document",
    )

    has_removals = F.col("removed").isNotNull()
    joined = joined.withColumn("lines", F.when(has_removals, F.split("row.text", "\n")))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda idx: F.get("lines", idx)), "\n"
    )
    deduped = unnest_columns(
        joined,
        text=F.when(has_removals, deduped_text).otherwise(F.col("row.text")),
        n_removed_lines=F.when(has_removals, F.size("removed"))
        .otherwise(0)
        .cast("long"),
    )
    if "n_chars" not in deduped.columns:
        return deduped
    length = F.length("text").cast(deduped.schema["n_chars"].dataType)
    return deduped.withColumn(
        "n_chars",
        F.when(F.col("n_removed_lines") > 0, length).otherwise(F.col("n_chars")),
    )
