import math
from collections import Counter

import pytest

from ratingloom.llm import backoff, queries
from ratingloom.llm.backoff import BackoffModel, score_corpus
from tests.llm.corpus import edge_case_documents, generate_text, split_words
from tests.support import physical_plan, collect_sorted


def lower_words(text):
    return split_words("".join(character.lower() for character in text or ""))


def ngram_counts(text, order):
    words = lower_words(text)
    ends = range(1, len(words) + 1)
    return Counter(
        tuple(words[end - size : end])
        for end in ends
        for size in range(min(order, end) + 1)
    )


def brute_force(rows, corpus, order, leave_out):
    totals, expected = Counter(), []
    for row in corpus:
        totals.update(ngram_counts(row[1], order))
    for doc_id, text, *_ in rows:
        held_out = ngram_counts(text if leave_out else "", order)
        words = lower_words(text)
        score = 0.0
        n_backoffs = 0
        n_unknown = 0
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(0, end - order) : end])
            while ngram and totals[ngram] == held_out[ngram]:
                ngram, n_backoffs = ngram[1:], n_backoffs + 1
            n_unknown += not ngram
            count = totals[ngram] - held_out[ngram] if ngram else 1
            context_count = totals[ngram[:-1]] - held_out[ngram[:-1]]
            score += math.log10(count / max(1, context_count))
        expected.append(
            (
                doc_id,
                len(words),
                n_backoffs,
                n_unknown,
                pytest.approx(score + n_backoffs * math.log10(0.4)),
            )
        )
    return sorted(expected, key=lambda row: str(row[:2]))


def found(scores):
    return sorted(
        collect_sorted(scores.drop("perplexity")), key=lambda row: str(row[:2])
    )


def test_score_matches_hand_computed_value(documents):
    model = BackoffModel.fit(documents(["a b c", "a b d", "b c"]))
    (row,) = model.score(documents(["A b c d z"])).collect()
    expected = 2 / 8 * 2 / 2 * 1 / 2 * (0.4**2 * 1 / 8) * (0.4**3 / 8)
    assert tuple(row) == (
        0,
        5,
        5,
        1,
        pytest.approx(math.log10(expected)),
        pytest.approx(expected ** (-1 / 5)),
    )


def test_query_matches_brute_force(spark, tiny_dir):
    rows = queries.read(spark, tiny_dir).collect()
    scores = queries.backoff_scores(spark, tiny_dir)
    assert found(scores) == brute_force(rows, rows, 3, leave_out=True)
    scores.collect()
    assert "ReusedExchange" in physical_plan(scores)
    assert "Broadcast" not in physical_plan(scores)


@pytest.mark.parametrize("order", [1, 2, 5])
def test_scores_are_independent_of_chunking_and_sharding(documents, order):
    docs = documents([generate_text(seed, 90, "a b") for seed in range(40)])
    rows = docs.collect()
    assert found(score_corpus(docs, order, chunk_bytes=500)) == brute_force(
        rows, rows, order, leave_out=True
    )


def test_saved_model_scores_larger_corpus(spark, documents, tmp_path):
    corpus, docs = (
        documents([generate_text(seed, 90, "a b c") for seed in seeds])
        for seeds in (range(5), range(3, 40))
    )
    BackoffModel.fit(corpus, chunk_bytes=500).save(str(tmp_path / "model"))
    scores = BackoffModel.load(spark, str(tmp_path / "model")).score(
        docs, chunk_bytes=500
    )
    assert found(scores) == brute_force(
        docs.collect(), corpus.collect(), 3, leave_out=False
    )


@pytest.mark.parametrize("doc_id", [500, None])
def test_duplicate_rows_do_not_skew_chunks(documents, doc_id):
    duplicate_row = (doc_id, generate_text(0, 30), "en", "web")
    rows = [(i, generate_text(i, 30), "en", "web") for i in range(20)] + [
        duplicate_row
    ] * 400
    docs = documents(rows)
    chunk_sizes = [
        size
        for _, size in backoff._DocumentChunks(docs, 4_000).groups.count().collect()
    ]
    assert sum(chunk_sizes) == 420 and max(chunk_sizes) < 60
    assert found(score_corpus(docs, chunk_bytes=4_000)) == brute_force(
        rows, rows, 3, leave_out=True
    )


def test_edge_case_rows(odd_docs):
    scores = score_corpus(odd_docs)
    assert found(scores) == brute_force(
        edge_case_documents(), edge_case_documents(), 3, leave_out=True
    )
    assert collect_sorted(scores.filter("perplexity IS NULL"), "doc_id") == [
        (None,),
        (1,),
        (2,),
        (3,),
    ]


def test_empty_input_and_empty_model(documents):
    assert score_corpus(documents([])).isEmpty()
    assert collect_sorted(
        BackoffModel.fit(documents([])).score(documents(["a b"])), "n_unknown"
    ) == [(2,)]
