import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratingloom.llm import queries
from ratingloom.llm.mixing import mix_sources, compute_sampling_rates, replicate
from tests.llm.corpus import CLASHING_NAMES, edge_case_documents
from tests.support import physical_plan, collect_sorted


@pytest.fixture
def skewed(spark):
    source_expr = (
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source"
    )
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('x', int(id % 10)) AS text", source_expr
    )


def test_sampling_rates_match_hand_computed_values(documents):
    docs = documents(
        [
            (0, "x" * 79, "en", "web"),
            (1, "x" * 15, "en", "books"),
            (2, "abc", "en", None),
        ]
    )
    rates = compute_sampling_rates(docs, {"web": 1, None: 3, "absent": 5}, epochs=2)
    assert collect_sorted(rates) == [
        (None, 4, 0.75, 37.5),
        ("books", 16, 0, 0),
        ("web", 80, 0.25, 0.625),
    ]
    assert (
        collect_sorted(compute_sampling_rates(docs, temperature=1), "rate")
        == [(pytest.approx(1),)] * 3
    )


def test_mixture_matches_target_weights(skewed):
    mixed = mix_sources(skewed, {"web": 2, "books": 3, None: 5}, size=F.lit(1))
    counts = dict(collect_sorted(mixed.groupBy("source").count()))
    assert counts == pytest.approx(
        {"web": 4_000, "books": 6_000, None: 10_000}, rel=0.05
    )


@pytest.mark.parametrize("rate", [0.3, 4.0, 2_000.0])
def test_copy_counts_match_inverse_poisson_cdf(skewed, frame, rate):
    docs = skewed.where("doc_id < 200 AND source = 'web'")
    expected = {}
    for doc_id, row_hash in docs.select(
        "doc_id", F.xxhash64(F.lit(7), "doc_id", "text")
    ).collect():
        remaining = (row_hash % 2**64 >> 11) / 2**53
        copies = -1
        while remaining >= 0:
            copies += 1
            remaining -= math.exp(
                copies * math.log(rate) - rate - math.lgamma(copies + 1)
            )
        expected[doc_id] = copies
    mixed = replicate(docs, frame("source string, rate double", ("web", rate)), seed=7)
    expected_rows = [
        (doc_id, copy)
        for doc_id in sorted(expected)
        for copy in range(expected[doc_id])
    ]
    assert collect_sorted(mixed, "doc_id", "copy") == expected_rows


def test_order_is_shuffled_and_independent_of_partitioning(skewed):
    def collect_mixed_ids(docs, **options):
        return [row.doc_id for row in mix_sources(docs, **options).collect()]

    doc_ids = collect_mixed_ids(skewed)
    assert doc_ids == collect_mixed_ids(skewed.repartition(5))
    assert doc_ids != collect_mixed_ids(skewed, seed=1)
    assert sum(left < right for left, right in zip(doc_ids, doc_ids[1:])) / len(
        doc_ids
    ) == pytest.approx(0.5, abs=0.02)
    assert sum(left == right for left, right in zip(doc_ids, doc_ids[1:])) < 10


def test_query_replicates_whole_rows_without_python_udfs(spark, small_dir):
    docs = queries.read(spark, small_dir)
    mixed = queries.mixed_corpus(spark, small_dir)
    assert mixed.select(docs.columns).subtract(docs).isEmpty()
    assert mixed.count() == pytest.approx(docs.count(), rel=0.1)
    assert not any(
        node in physical_plan(mixed) for node in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("epochs", [20, 260])
def test_edge_case_rows(odd_docs, epochs):
    mixed = mix_sources(
        odd_docs.withColumn("COPY", F.lit("old")), epochs=epochs, temperature=1
    )
    assert mixed.columns == [*odd_docs.columns, "copy", "shuffle_key"]
    copies = Counter(tuple(row[:-2]) for row in mixed.collect())
    assert set(copies) == {(*row, *CLASHING_NAMES) for row in edge_case_documents()}


def test_empty_input_and_empty_or_negative_weights(documents):
    assert mix_sources(documents([])).isEmpty()
    assert mix_sources(documents(["a"]), {}).isEmpty()
    with pytest.raises(ValueError, match="Weights"):
        mix_sources(documents(["a"]), {"web": -1})
