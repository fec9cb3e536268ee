"""Quality rules with adaptive thresholds per language and source.

Text metrics are summarised in mergeable quantile sketches. Each group's quartiles define outlier thresholds
(Tukey fences), which are joined back to its documents. The thresholds lie several interquartile ranges
out, so a clean group loses no documents, whereas a fixed percentile cutoff always drops some.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.llm import quantile_sketch
from ratingloom.llm.frames import (
    validate_and_configure,
    nest_columns,
    map_text_batches,
    unnest_columns,
)
from ratingloom.llm.words import Words, code_points, map_characters, offsets, run_starts
from ratingloom.operators.joins import lookup_join
from ratingloom.runtime import materialize

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOLS = "#*$%&|<>"
_REPEAT_NGRAM_SIZE = 3


class Signal(NamedTuple):
    """A ratio of two metrics that rejects a document when unusually high or, if ``two_sided``, unusually low.

    ``least_spread`` is a lower bound on the interquartile range, needed for example when most values are zero.
    """

    name: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return F.try_divide(self.part, self.whole)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.4, two_sided=True),
    Signal("letters", "n_letters", "word_chars", 0.06, two_sided=True),
    Signal("capitals", "n_capitals", "n_letters", 0.05),
    Signal("symbols", "n_symbols", "n_words", 0.025),
    Signal("dup_lines", "n_dup_lines", "n_lines", 0.1),
    Signal("repeat_words", "n_repeat_words", "n_words", 0.1),
)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines_per_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines_per_text).to_numpy()[has_word]
    keys = np.sort(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        keys[run_starts(keys)] >> 32, minlength=len(texts)
    )


def _compute_batch_metrics(texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    vocab_code_points = code_points(
        words.vocabulary.to_numpy(zero_copy_only=False).tolist()
    )

    def count_characters(predicate) -> np.ndarray:
        per_term = np.diff(
            offsets(map_characters(vocab_code_points, predicate, bool))[
                offsets(lengths)
            ]
        )
        return words.total(per_term[words.ids])

    line_counts, distinct_line_counts = _count_lines(texts)
    metrics = {
        "n_words": words.counts,
        "word_chars": words.total(lengths[words.ids]),
        "n_symbols": count_characters(lambda character: character in _SYMBOLS),
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": words.total(words.repeated(_REPEAT_NGRAM_SIZE)),
        "n_lines": line_counts,
        "n_letters": count_characters(str.isalpha),
        "n_capitals": count_characters(str.isupper),
    }
    return pa.StructArray.from_arrays([metrics[name] for name in METRICS], METRICS)


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``METRICS`` of each full text, replacing columns with those names. All are 0 for a null text.

    ``word_chars`` counts the code points in words and ``n_symbols`` counts those in ``#*$%&|<>``. ``n_lines``
    counts non-blank lines and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words in trigrams that occur more than once in the text.
    """
    validate_and_configure(docs, "text")
    metrics_df = nest_columns(
        docs,
        measures=map_text_batches(
            _compute_batch_metrics, ", ".join(f"{name} long" for name in METRICS)
        ),
    )
    return unnest_columns(
        metrics_df, **{name: F.col("measures")[name] for name in METRICS}
    )


def sketch_signals(
    metrics_df: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``signal``. A union of results is also a valid sketch table."""
    validate_and_configure(metrics_df, "lang", "source")
    values = [
        F.struct(F.lit(signal.name).alias("signal"), signal.value().alias("value"))
        for signal in signals
    ]
    rows = metrics_df.select("lang", "source", F.inline(F.array(values)))
    return quantile_sketch.build_sketch(rows, ["lang", "source", "signal"], "value")


def _fallback_scopes() -> Column:
    """Explode a group into its fallback scopes, narrowest first: the group, its language and the corpus."""
    levels = [(0, "lang", "source"), (1, "lang", "NULL"), (2, "NULL", "NULL")]
    scopes = [
        f"struct({level} AS level, {lang} AS lang, {source} AS source)"
        for level, lang, source in levels
    ]
    return F.explode(F.array(*map(F.expr, scopes))).alias("scope")


def fit_thresholds(
    sketches: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    *,
    reach: float = 4.0,
    min_documents: int = 100,
) -> DataFrame:
    """Compute ``fences`` per ``lang`` and ``source``: a map from each signal to its ``low`` and ``high`` threshold.

    Thresholds are ``reach`` interquartile ranges beyond the quartiles. A group with fewer than
    ``min_documents`` documents falls back to the merged sketches of its language, then of the corpus.
    """
    sketches = materialize(sketches, "sketches")
    keys = ["scope", "signal"]
    merged = quantile_sketch.merge(
        sketches.select(_fallback_scopes(), "signal", "bucket", "count"), keys
    )
    quartiles = quantile_sketch.estimate_quantiles(
        merged.repartition("scope"), keys, {"lower": 0.25, "upper": 0.75}
    )

    def compute_bounds(signal: Signal) -> Column:
        margin = reach * F.greatest(
            F.col("upper") - F.col("lower"), F.lit(signal.least_spread)
        )
        low = F.col("lower") - margin if signal.two_sided else F.lit(0.0)
        high = F.col("upper") + margin
        return F.when(
            F.col("signal") == signal.name,
            F.struct(low.alias("low"), high.alias("high")),
        )

    entries = F.collect_list(
        F.struct("signal", F.coalesce(*map(compute_bounds, signals)))
    )
    scope_thresholds = quartiles.groupBy("scope").agg(
        F.max("count").alias("count"), F.map_from_entries(entries).alias("fences")
    )
    eligible_scopes = scope_thresholds.filter(
        (F.col("count") >= min_documents) | (F.col("scope.level") == 2)
    )
    groups = (
        sketches.select("lang", "source")
        .distinct()
        .select("lang", "source", _fallback_scopes())
    )
    candidates = lookup_join(groups, eligible_scopes, "scope", "inner").groupBy(
        "lang", "source"
    )
    return materialize(
        candidates.agg(F.min_by("fences", "scope.level").alias("fences")), "thresholds"
    )


def apply_thresholds(
    metrics_df: DataFrame, thresholds: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Add or replace ``base_failed``, ``outliers`` (the signals outside their thresholds) and ``kept``.

    The base rules reject texts with fewer than ``MIN_WORDS`` words, including null and empty ones, or with over
    ``MAX_REPEAT_PERCENT`` of their words in repeated trigrams. Thresholds are inclusive. A null language or
    source forms its own group, and groups missing from ``thresholds`` are checked against the base rules only.
    """
    group_key = F.struct("lang", "source")
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    values = F.struct([signal.value().alias(signal.name) for signal in signals])
    rows = nest_columns(
        metrics_df, group=group_key, base_failed=base_failed, values=values
    )
    rows = rows.join(
        thresholds.select(group_key.alias("group"), "fences"), "group", "left"
    )

    def flag_outlier(signal: Signal) -> Column:
        bounds = F.col("fences")[signal.name]
        return F.when(
            ~F.col("values")[signal.name].between(bounds.low, bounds.high), signal.name
        )

    outliers = F.array_compact(F.array(*map(flag_outlier, signals)))
    passes_rules = ~F.col("base_failed") & (F.size(outliers) == 0)
    return unnest_columns(
        rows, base_failed=F.col("base_failed"), outliers=outliers, kept=passes_rules
    )


def evaluate_quality(
    docs: DataFrame, signals: Sequence[Signal] = SIGNALS, **fit_kwargs
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, metrics and rule results for each input row, including duplicates.

    Thresholds are fitted on all of ``docs``; ``fit_kwargs`` is passed to ``fit_thresholds``. Texts are read once.
    """
    validate_and_configure(docs, "doc_id", "text", "lang", "source")
    metrics_df = materialize(
        with_text_metrics(docs).select("doc_id", "lang", "source", *METRICS), "measures"
    )
    return apply_thresholds(
        metrics_df,
        fit_thresholds(sketch_signals(metrics_df, signals), signals, **fit_kwargs),
        signals,
    )


def filter_documents(
    docs: DataFrame, signals: Sequence[Signal] = SIGNALS, **fit_kwargs
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns unchanged.

    Metrics are computed once for the sketches and again for the filter, to avoid persisting or shuffling texts.
    """
    validate_and_configure(docs, "text", "lang", "source")
    metrics_df = with_text_metrics(
        docs.select(F.struct("*").alias("document"), "text", "lang", "source")
    ).drop("text")
    thresholds = fit_thresholds(
        sketch_signals(metrics_df, signals), signals, **fit_kwargs
    )
    return (
        apply_thresholds(metrics_df, thresholds, signals)
        .filter("kept")
        .select("document.*")
    )
