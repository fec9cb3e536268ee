from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ratingloom.runtime import materialize
from tests.llm.corpus import CLASHING_NAMES, replace_random_words, generate_text
from tests.support import collect_sorted


def stage_results(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, "unused"))
    return results


def test_each_stage_takes_effect(spark, documents):
    clean_texts = [generate_text(seed, 240) for seed in range(30)]
    shared_line = generate_text("shared", 60)
    dirty_texts = {
        30: "too short",
        31: generate_text(31, 240).replace(" ", " ### "),
        32: f"{generate_text(32, 240)}\n{shared_line}",
        33: f"{shared_line}\n{generate_text(33, 240)}",
        34: clean_texts[0],
        35: replace_random_words(clean_texts[1], 2, 0),
    }
    results = stage_results(spark, documents([*clean_texts, *dirty_texts.values()]))
    id_counts = {
        name: Counter(row.doc_id for row in df.collect())
        for name, df in results.items()
    }
    assert set(id_counts["quality_rules"]) == {*range(30), 32, 33, 34, 35}
    assert set(id_counts["line_dedup"]) == {*range(30), 32, 33, 35}
    expected_rows = [
        *enumerate(clean_texts),
        (32, dirty_texts[32]),
        (33, generate_text(33, 240)),
    ]
    assert collect_sorted(results["near_dedup"], "doc_id", "text") == expected_rows
    assert set(id_counts["mixing"]) < set(id_counts["near_dedup"])
    assert max(id_counts["mixing"].values()) > 1
    assert (
        Counter(row.doc_id for row in results["packing"].filter("start = 0").collect())
        == id_counts["mixing"]
    )


def test_keeps_only_first_occurrence_of_short_footer(spark, documents):
    texts = [generate_text(seed, 60) for seed in range(4)]
    deduped = corpus_pipeline.remove_repeated_lines(
        spark, documents([f"{text}\nBack to top" for text in texts]), "unused"
    )
    assert collect_sorted(deduped, "doc_id", "text") == list(
        enumerate([f"{texts[0]}\nBack to top", *texts[1:]])
    )


def test_pipeline_is_deterministic(spark, tiny_dir):
    pieces = collect_sorted(corpus_pipeline.run(spark, tiny_dir))
    assert len(pieces) > 100
    assert pieces == collect_sorted(corpus_pipeline.run(spark, tiny_dir))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_columns_of_edge_case_rows(spark, odd_docs, stage):
    output_columns = ("copy", "shuffle_key", "n_removed_lines", "n_words", "kept")
    docs = odd_docs.select("*", *[F.lit(name).alias(name) for name in output_columns])
    result = stage(spark, docs, "unused")
    assert result.dtypes == docs.dtypes
    assert {tuple(row[4:]) for row in result.collect()} == {
        (*CLASHING_NAMES, *output_columns)
    }


def test_empty_input(spark, documents):
    assert all(df.isEmpty() for df in stage_results(spark, documents([])).values())
