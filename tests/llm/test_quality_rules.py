import re
from collections import Counter

import numpy as np
import pytest

from ratingloom.llm import quantile_sketch, queries
from ratingloom.llm.quality_rules import (
    apply_thresholds,
    filter_documents,
    fit_thresholds,
    evaluate_quality,
    with_text_metrics,
    sketch_signals,
)
from tests.llm.corpus import edge_case_documents, generate_text, split_words
from tests.support import physical_plan, collect_sorted

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(rows):
    expected = []
    for doc_id, text, *_ in rows:
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        n_repeat_words = len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        )
        n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        metrics = (
            len(words),
            sum(map(len, words)),
            n_symbols,
            len(lines) - len(set(lines)),
        )
        expected.append(
            (
                doc_id,
                *metrics,
                n_repeat_words,
                len(words) < 50 or 2 * n_repeat_words > len(words),
            )
        )
    return sorted(expected, key=str)


def test_query_computes_exact_metrics_and_agrees_with_quality_labels(spark, small_dir):
    results = queries.quality_verdicts(spark, small_dir)
    assert sorted(collect_sorted(results, *BASE_COLUMNS), key=str) == brute_force(
        queries.read(spark, small_dir).collect()
    )
    assert results.where("base_failed AND kept").isEmpty()
    labelled = (
        results.where("NOT base_failed")
        .join(queries.read(spark, small_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert (labelled.kept == (labelled.quality == 1)).mean() > 0.99


def test_thresholds_adapt_to_source_and_language(documents):
    def make_symbol_heavy_text(seed):
        return generate_text(seed, 80).replace(" ", "# ", 30 + seed % 10)

    def make_long_word_text(seed):
        return generate_text(seed, 80, "talossa kirjasto mennessa ajatella vuorella")

    groups = [
        (
            "en",
            "web",
            [generate_text(seed, 80) for seed in range(400)]
            + [make_symbol_heavy_text(1), make_long_word_text(1)],
        ),
        ("en", "code", [make_symbol_heavy_text(seed) for seed in range(100)]),
        ("fi", "web", [make_long_word_text(seed) for seed in range(100)]),
        # These groups have too few documents to fit their own thresholds.
        ("fi", "tiny", [make_long_word_text(500), generate_text(500, 80)]),
        (
            None,
            None,
            [
                generate_text(501, 80),
                make_symbol_heavy_text(2),
                make_symbol_heavy_text(3),
            ],
        ),
    ]
    docs = documents(
        [
            (doc_id, text, *group_key)
            for *group_key, texts in groups
            for doc_id, text in enumerate(texts)
        ]
    )
    assert collect_sorted(
        evaluate_quality(docs).where("NOT kept"), "lang", "source", "doc_id", "outliers"
    ) == [
        (None, None, 1, ["symbols"]),
        (None, None, 2, ["symbols"]),
        ("en", "web", 400, ["symbols"]),
        ("en", "web", 401, ["word_length"]),
        ("fi", "tiny", 1, ["word_length"]),
    ]


def test_merged_sketches_match_full_dataset_thresholds(spark, tiny_dir):
    metrics = with_text_metrics(queries.read(spark, tiny_dir))
    partial_sketches = sketch_signals(metrics.where("doc_id < 70")).union(
        sketch_signals(metrics.where("doc_id >= 70"))
    )
    assert collect_sorted(fit_thresholds(partial_sketches)) == collect_sorted(
        fit_thresholds(sketch_signals(metrics))
    )


def test_quantiles_are_within_relative_error(frame):
    values = np.concatenate(
        [np.zeros(200), np.random.default_rng(0).lognormal(0, 4, 801)]
    )
    df = frame("key int, value double", *[(0, value) for value in values])
    sketches = quantile_sketch.build_sketch(df, ["key"], "value")
    (row,) = quantile_sketch.estimate_quantiles(
        sketches, ["key"], {"low": 0.1, "middle": 0.5, "high": 0.99}
    ).collect()
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert row[2:] == pytest.approx(tuple(exact), rel=quantile_sketch.RELATIVE_ERROR)


def test_unknown_group_falls_back_to_base_rules(documents):
    thresholds = fit_thresholds(sketch_signals(with_text_metrics(documents([]))))
    results = apply_thresholds(
        with_text_metrics(
            documents([generate_text(0, 50).upper(), generate_text(0, 49)])
        ),
        thresholds,
    )
    assert collect_sorted(results, "doc_id", "kept") == [(0, True), (1, False)]


def test_filter_computes_metrics_once_without_shuffling_documents(spark, tiny_dir):
    filtered = filter_documents(queries.read(spark, tiny_dir))
    filtered.collect()
    assert physical_plan(filtered).count("ArrowEvalPython") == 1
    assert "hashpartitioning" not in physical_plan(filtered)


def test_edge_case_rows(odd_docs):
    results = evaluate_quality(odd_docs)
    filtered = filter_documents(odd_docs)
    assert sorted(collect_sorted(results, *BASE_COLUMNS), key=str) == brute_force(
        edge_case_documents()
    )
    assert filtered.columns == odd_docs.columns
    assert collect_sorted(filtered, "doc_id") == collect_sorted(
        results.where("kept"), "doc_id"
    )
    assert [doc_id for (doc_id,) in collect_sorted(filtered, "doc_id")] == [
        None,
        -(2**63),
        7,
        9,
        9,
        10,
        2**63 - 1,
    ]


def test_empty_input_and_null_or_empty_text(documents):
    assert evaluate_quality(documents([])).isEmpty()
    assert filter_documents(documents([None, ""])).isEmpty()
