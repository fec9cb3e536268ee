import re
from itertools import combinations

import numpy as np
import pytest

from ratingloom.llm import near_dedup, queries, set_sketch
from ratingloom.llm.components import find_component_roots
from ratingloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from ratingloom.llm.shingles import NearDuplicateMatcher
from tests.llm.corpus import (
    replace_random_words,
    edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import collect_sorted


def shingles(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force(rows, threshold_pct):
    shingle_sets = [(row[0], shingles(row[1])) for row in rows]
    components = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(
        [item for item in shingle_sets if item[0] is not None and item[1]], 2
    ):
        overlap = len(left & right)
        if (
            100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
            and components[left_id] is not components[right_id]
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (
            doc_id,
            len(shingle_set),
            min(components[doc_id]),
            min(components[doc_id]) == doc_id,
        )
        for doc_id, shingle_set in shingle_sets
    ]
    return sorted(expected, key=str)


def found(df):
    return sorted(collect_sorted(df), key=str)


def test_query_matches_brute_force(spark, small_dir):
    rows = queries.read(spark, small_dir).collect()
    assert found(queries.document_duplicates(spark, small_dir)) == brute_force(rows, 85)


@pytest.mark.parametrize("block_places", [1_000, 256, 12])
def test_dense_cluster_components_are_exact_across_tile_sizes(documents, block_places):
    base = generate_text("crowd", 200)
    texts = [replace_random_words(base, 8 - i % 9, i) for i in range(120)] + [
        generate_text(seed, 200) for seed in range(40)
    ]
    # Each of these documents matches only one outlying member of the cluster.
    texts += [replace_random_words(texts[i], 3, -i - 1) for i in range(0, 120, 9)]
    # These documents match only the unmodified template, which is appended last.
    texts += [
        f"{generate_text('template', 170)} {generate_text(-seed, 30)}"
        for seed in range(100, 180)
    ] + [generate_text("template", 170)]
    docs = documents(texts)
    assert found(find_near_duplicates(docs, block_places=block_places)) == brute_force(
        docs.collect(), 80
    )


def test_avoids_all_pairs_comparison_for_near_duplicates_and_templated_pages(
    documents, monkeypatch
):
    template = generate_text("template", 170)
    original = generate_text("original", 200)
    texts = [f"{template} {generate_text(seed, 30)}" for seed in range(600)]
    texts += [replace_random_words(original, 1, seed) for seed in range(600)]
    link_tiles = near_dedup._link_tiles
    row_counts = []

    def link_tiles_spy(df, matcher):
        row_counts.append(df.count())
        return link_tiles(df, matcher)

    monkeypatch.setattr(near_dedup, "_link_tiles", link_tiles_spy)
    components = collect_sorted(
        find_near_duplicates(documents(texts)), "doc_id", "component_id"
    )
    assert components == [(doc_id, min(doc_id, 600)) for doc_id in range(1_200)]
    assert row_counts[1] == 0


def test_clustering_is_transitive_and_threshold_is_inclusive(documents):
    words = split_words(generate_text("chain", 400))
    chain = [" ".join(words[start : start + 104]) for start in range(100, 260, 8)]
    # Nested sets of 20, 17 and 14 shingles: consecutive Jaccard similarities are 0.85 and 0.82.
    nested = [" ".join(words[:size]) for size in (24, 21, 18)]
    result = collect_sorted(
        find_near_duplicates(documents(nested + chain), NearDuplicateMatcher(0.85)),
        "doc_id",
        "component_id",
    )
    assert [component for _, component in result] == [0, 0, 2] + [3] * len(chain)


def test_exact_duplicate_rows_are_compared_once(documents, monkeypatch):
    text = generate_text(1, 200)
    row_counts = []
    link_tiles = near_dedup._link_tiles

    def link_tiles_spy(df, matcher):
        row_counts.append(df.count())
        return link_tiles(df, matcher)

    monkeypatch.setattr(near_dedup, "_link_tiles", link_tiles_spy)
    docs = documents(
        [replace_random_words(text, 1, 0), *[(1, text, "en", "web")] * 2_000]
    )
    group_counts = (
        find_near_duplicates(docs).groupBy("doc_id", "component_id", "kept").count()
    )
    assert collect_sorted(group_counts) == [(0, 0, True, 1), (1, 0, False, 2_000)]
    assert row_counts == [2]


def test_edge_case_rows(odd_docs):
    assert found(find_near_duplicates(odd_docs)) == brute_force(
        edge_case_documents(), 80
    )
    deduped = drop_near_duplicates(odd_docs)
    assert deduped.columns == odd_docs.columns
    ids = [doc_id for (doc_id,) in collect_sorted(deduped, "doc_id")]
    assert ids == [None, None, -(2**63), 1, 2, 3, 4, 6, 7, 8, 9, 2**63 - 1]


def test_empty_input(documents):
    assert find_near_duplicates(documents([])).isEmpty()
    assert drop_near_duplicates(documents([])).isEmpty()


def test_connected_components_are_independent_of_partitioning(frame):
    nodes = np.random.default_rng(0).permutation(300).tolist()
    edges = frame("node long, root long", *zip(nodes, nodes[2:]))
    expected = sorted(
        (node, min(component))
        for component in (nodes[::2], nodes[1::2])
        for node in component
        if node != min(component)
    )
    assert (
        collect_sorted(find_component_roots(edges))
        == collect_sorted(find_component_roots(edges, links_per_task=40))
        == expected
    )


def sketches(*sets):
    return set_sketch.sketch_sets(
        np.concatenate(sets), np.array([len(elements) for elements in sets])
    )


@pytest.mark.parametrize("size", [2, 50, 100_000])
def test_sketches_are_mergeable_and_independent_of_batching(size):
    elements = np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
    first, second = sketches(elements[: size // 2], elements[size // 3 :])
    assert np.array_equal(
        set_sketch.merge_sketches(first, second), sketches(elements)[0]
    )


def test_joint_estimate_is_accurate_and_maximizes_likelihood():
    hashes = np.random.default_rng(1).integers(
        2**64, size=(200, 1_000), dtype=np.uint64
    )
    sets = [*hashes[:, :900], *hashes[:, 300:]]
    sizes = np.array([len(elements) for elements in sets])
    likelihood = set_sketch.JointLikelihood(
        sketches(*sets), sizes, np.arange(200), np.arange(200, 400)
    )
    estimate = likelihood.estimate()
    assert estimate.mean() == pytest.approx(0.6, abs=0.01)
    assert estimate.std() < 0.04
    assert (
        likelihood.at(estimate)
        > np.maximum(likelihood.at(estimate - 0.01), likelihood.at(estimate + 0.01))
    ).all()
    assert likelihood.may_reach(0.6, 1e-5).all()
    assert not likelihood.may_reach(0.77, 1e-5).any()
