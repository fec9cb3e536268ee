import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingloom.llm import queries
from ratingloom.llm.language_id import LanguageFilters
from tests.llm.corpus import generate_text
from tests.support import collect_sorted


def synthetic_language_documents(count, docs_per_language, first_seed=0, words=60):
    rng = np.random.default_rng(0)
    letters = rng.choice(list("abcdefghijklmnopäöжя"), (count, 10, 2))
    syllables = [" ".join(map("".join, pairs)) for pairs in letters]
    seeds = range(first_seed, first_seed + count * docs_per_language)
    return [
        (
            seed,
            generate_text(seed, words, syllables[seed % count]),
            f"l{seed % count}",
            "web",
        )
        for seed in seeds
    ]


def test_held_out_accuracy(spark, small_dir):
    predictions = (
        queries.document_languages(spark, small_dir)
        .join(queries.read(spark, small_dir), "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert len(held_out) == pytest.approx(len(predictions) / 5, rel=0.2)
    assert (held_out.lang == held_out.lang_pred).mean() > 0.98
    assert predictions.score.between(0, 1).all()


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    relabelled = F.expr("if(crc32(string(doc_id)) % 5 = 0, 'xx', lang)")
    queries.read(spark, tiny_dir).withColumn("lang", relabelled).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = collect_sorted(queries.document_languages(spark, str(tmp_path)))
    assert predictions == collect_sorted(queries.document_languages(spark, tiny_dir))


def test_saved_filters_support_more_than_eight_languages(spark, documents, tmp_path):
    LanguageFilters.fit(documents(synthetic_language_documents(19, 10))).save(
        spark, str(tmp_path / "filters.json")
    )
    filters = LanguageFilters.load(spark, str(tmp_path / "filters.json"))
    assert (
        filters.identify(documents(synthetic_language_documents(19, 3, 1_900, words=8)))
        .where("lang <> lang_pred")
        .isEmpty()
    )


def test_corrects_for_false_positives_in_overloaded_filters(documents):
    filters = LanguageFilters.fit(
        documents(synthetic_language_documents(3, 20)), max_bytes=1_024
    )
    assert filters.false_positive_rates().min() > 0.3
    assert (
        filters.identify(documents(synthetic_language_documents(3, 5, 300)))
        .where("lang <> lang_pred")
        .isEmpty()
    )
    # N-grams rarely repeat with an alphabet this large, so false positives are independent and average out.
    (unknown_lang_row,) = filters.identify(
        documents([generate_text(0, 20_000, " ".join(map(chr, range(0x4E00, 0x9000))))])
    ).collect()
    assert unknown_lang_row.score < 0.03


def test_edge_case_rows(odd_docs):
    predictions = LanguageFilters.fit(odd_docs).identify(
        odd_docs.withColumn("score", F.lit("old"))
    )
    assert predictions.columns == [*odd_docs.columns, "score", "lang_pred"]
    assert collect_sorted(predictions.drop("score", "lang_pred")) == collect_sorted(
        odd_docs
    )
    assert collect_sorted(
        predictions.where("lang_pred = 'und'"), "doc_id", "score"
    ) == [(None, 0), (1, 0), (2, 0), (3, 0)]


def test_texts_with_no_letters_or_only_unseen_letters(documents):
    filters = LanguageFilters.fit(
        documents([(0, "aaa aa aaa", "often", None), (1, "bb", "seldom", None)])
    )
    predictions = filters.identify(documents(["12 + ½ 😀", "Q", "BB!"]))
    assert collect_sorted(predictions, "doc_id", "lang_pred") == [
        (0, "und"),
        (1, "often"),
        (2, "seldom"),
    ]


def test_empty_training_set(documents):
    filters = LanguageFilters.fit(documents([]))
    assert filters.identify(documents([])).isEmpty()
    assert collect_sorted(
        filters.identify(documents(["text"])), "lang_pred", "score"
    ) == [("und", 0)]
