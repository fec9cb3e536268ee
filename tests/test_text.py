"""Tests for TF-IDF, embeddings and the text models built on them."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from ratingloom.errors import DataError, MissingInputError
from ratingloom.models import text_models
from ratingloom.operators import tfidf
from ratingloom.operators.embeddings import (
    EmbeddingStore,
    ModelEncoder,
    TokenTableEncoder,
    masked_mean,
)
from ratingloom.operators.joins import PartitionLayout
from ratingloom.plans.book_data import BookData
from ratingloom.queries import text
from ratingloom.sources.store import VersionStore
from tests.support import run_reference_sql, collect_sorted

TEXT_SCHEMA = "book_id bigint, description string"


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def corpus(frame):
    return frame(
        TEXT_SCHEMA, (1, "aa bb zz"), (2, "AA bb, bb zz"), (3, "cc zz"), (4, "aa x zz")
    )


def tfidf_matrix(data_dir):
    book_ids = sorted(run_reference_sql("longest_descriptions", data_dir).book_id)
    weights = run_reference_sql("tfidf_weights", data_dir).pivot(
        index="book_id", columns="term_index", values="weight"
    )
    return weights.reindex(book_ids).fillna(0)


def length_encoder(name: str = "length", refuse: tuple = ()) -> ModelEncoder:
    """Return a stub encoder that emits ``[len(text), 1]`` plus a masked token and raises on texts in ``refuse``."""

    def encode_batch(texts):
        if set(texts) & set(refuse):
            raise RuntimeError("This text must not be encoded.")
        return np.array([[[len(text), 1], [99, 99]] for text in texts]), np.array(
            [[1, 0]] * len(texts)
        )

    return ModelEncoder(name, 2, lambda: encode_batch, batch_size=2)


def test_tfidf_weights_match_hand_computed_values(corpus):
    vocabulary = tfidf.fit_vocabulary(corpus)
    assert [term.term for term in vocabulary.terms] == ["aa", "aa bb", "bb", "bb zz"]
    assert [term.idf for term in vocabulary.terms] == pytest.approx(
        [1.223144, 1.510826, 1.510826, 1.510826]
    )
    vectors = dict(vocabulary.transform(corpus).select("book_id", "tfidf").collect())
    assert vectors[2].toArray() == pytest.approx(
        [0.313816, 0.387625, 0.775250, 0.387625], abs=1e-6
    )
    assert list(vectors[3].toArray()) == [0, 0, 0, 0] and list(
        vectors[4].toArray()
    ) == [1, 0, 0, 0]


def test_empty_vocabulary_raises_data_error(frame):
    with pytest.raises(DataError, match="vocabulary is empty"):
        tfidf.fit_vocabulary(frame(TEXT_SCHEMA, (1, "aa"), (2, None)))


def test_vocabulary_is_refitted_only_when_texts_or_settings_change(
    spark, corpus, tmp_path
):
    vocabulary = tfidf.load_or_fit_vocabulary(corpus, tmp_path)
    assert tfidf.load_or_fit_vocabulary(corpus.repartition(3), tmp_path) == vocabulary
    assert len(VersionStore(spark, tmp_path).completed()) == 1
    assert (
        len(
            tfidf.load_or_fit_vocabulary(
                corpus, tmp_path, tfidf.TfidfSettings(max_terms=2)
            )
        )
        == 2
    )
    assert (
        tfidf.load_or_fit_vocabulary(corpus.replace("cc zz", "bb"), tmp_path)
        != vocabulary
    )


def test_masked_mean_ignores_masked_tokens():
    vectors = np.array([[[1, 2], [3, 4], [np.nan, 9]]] * 2)
    assert masked_mean(vectors, np.array([[1, 1, 0], [0, 0, 0]])).tolist() == [
        [2, 3],
        [0, 0],
    ]


def test_token_table_embeddings_match_with_and_without_broadcast(spark, odd_dir):
    data = BookData(spark, odd_dir)
    regular_tokens_df = data["token_vectors"].where("token NOT LIKE '[%'")
    broadcast_vectors, joined_vectors = (
        dict(
            TokenTableEncoder(regular_tokens_df, broadcast_bytes=limit)
            .encode(data.texts)
            .collect()
        )
        for limit in (2**20, 0)
    )
    assert [0, 0, 0, 0] in broadcast_vectors.values()
    assert joined_vectors == {
        book_id: pytest.approx(vector) for book_id, vector in broadcast_vectors.items()
    }


def test_store_encodes_only_new_and_changed_texts(spark, frame, tmp_path):
    EmbeddingStore(spark, tmp_path, length_encoder()).refresh(
        frame(TEXT_SCHEMA, (1, "kept"), (2, "old"), (3, None))
    )
    texts_df = frame(TEXT_SCHEMA, (1, "kept"), (2, "revised"), (3, ""), (4, "fresh"))
    updated_df = EmbeddingStore(
        spark, tmp_path, length_encoder(refuse=("kept", ""))
    ).refresh(texts_df)
    assert collect_sorted(updated_df) == [
        (1, "reused", [4, 1]),
        (2, "changed", [7, 1]),
        (3, "reused", [0, 1]),
        (4, "new", [5, 1]),
    ]
    rerun_df = EmbeddingStore(
        spark, tmp_path, length_encoder(refuse=("kept", "", "revised", "fresh"))
    ).refresh(texts_df)
    assert set(collect_sorted(rerun_df, "outcome")) == {("reused",)}
    other_encoder_df = EmbeddingStore(
        spark, tmp_path, length_encoder("another/encoder")
    ).refresh(texts_df)
    assert set(collect_sorted(other_encoder_df, "outcome")) == {("new",)}


def test_failed_refresh_preserves_stored_embeddings(spark, frame, tmp_path):
    store = EmbeddingStore(spark, tmp_path, length_encoder(refuse=("poison",)))
    store.refresh(frame(TEXT_SCHEMA, (1, "kept")))
    with pytest.raises(Exception, match="must not be encoded"):
        store.refresh(frame(TEXT_SCHEMA, (1, "changed"), (2, "poison")))
    assert collect_sorted(store.read()) == [(1, [4, 1])]


def test_pca_maximizes_explained_variance(spark, folder, tmp_path):
    matrix = tfidf_matrix(folder)
    actual = text.reduce_text_vectors(spark, folder, str(tmp_path)).toPandas()
    actual = actual.pivot(index="book_id", columns="component_no", values="coordinate")
    assert list(actual.index) == list(matrix.index) and list(actual.columns) == list(
        range(1, 17)
    )
    assert actual.mean().abs().max() < 1e-9
    np.testing.assert_allclose(
        np.cov(actual.T),
        np.diag(np.linalg.eigvalsh(np.cov(matrix.T))[::-1][:16]),
        atol=1e-9,
    )
    new_book_df = spark.createDataFrame([(Vectors.dense(matrix.iloc[0]),)], ["tfidf"])
    saved_model = text_models.TextProjection(spark, tmp_path / "projection")
    assert saved_model.transform(new_book_df).first().coordinates == pytest.approx(
        list(actual.iloc[0])
    )


def test_clusters_have_low_inertia_and_model_is_saved(
    spark, folder, small_dir, tmp_path
):
    vectors = run_reference_sql("description_embeddings", folder).pivot(
        index="book_id", columns="dim_index", values="component"
    )
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0).dropna()
    with pytest.raises(MissingInputError):
        text_models.EmbeddingClusters(spark, tmp_path / "themes")
    actual = (
        text.cluster_books(spark, folder, str(tmp_path))
        .toPandas()
        .set_index("book_id")
        .sort_index()
    )
    assert (
        list(actual.index) == list(unit_vectors.index)
        and actual.cluster_id.between(0, 19).all()
    )
    squared_distances = np.square(
        unit_vectors - unit_vectors.groupby(actual.cluster_id).transform("mean")
    ).sum(axis=1)
    np.testing.assert_allclose(actual.distance_sq, squared_distances, atol=1e-9)
    if folder == small_dir:
        assert (
            squared_distances.sum()
            <= np.square(unit_vectors - unit_vectors.mean()).to_numpy().sum() / 2
        )
    new_book_df = spark.createDataFrame(
        [(unit_vectors.iloc[0].tolist(),)], "direction array<double>"
    )
    saved_model = text_models.EmbeddingClusters(spark, tmp_path / "themes")
    assert (
        saved_model.assign(new_book_df).first().cluster_id == actual.cluster_id.iloc[0]
    )


def test_text_model_matches_closed_form_ridge_solution(spark, folder):
    matrix = tfidf_matrix(folder)
    mean_ratings = (
        run_reference_sql("canonical_ratings", folder)
        .groupby("book_id")
        .rating.mean()
        .reindex(matrix.index)
    )
    x_centred = (matrix - matrix[mean_ratings.notna()].mean()).to_numpy()
    x_train = x_centred[mean_ratings.notna()]
    coefficients = np.linalg.solve(
        x_train.T @ x_train + np.eye(x_train.shape[1]),
        x_train.T @ mean_ratings.dropna(),
    )
    actual = text.text_rating_model(spark, folder).toPandas().sort_values("book_id")
    np.testing.assert_allclose(actual.mean_rating, mean_ratings)
    np.testing.assert_allclose(
        actual.prediction, mean_ratings.mean() + x_centred @ coefficients, atol=1e-6
    )


def test_text_model_requires_at_least_one_rated_book(corpus):
    books_df = tfidf.fit_vocabulary(corpus).transform(corpus)
    predictions_df = text_models.predict_from_text(
        books_df.selectExpr("*", "IF(book_id = 1, 7D, NULL) AS mean_rating")
    )
    assert [row.prediction for row in predictions_df.collect()] == pytest.approx(
        [7] * 4
    )
    with pytest.raises(DataError, match="No described book"):
        text_models.predict_from_text(
            books_df.selectExpr("*", "double(NULL) AS mean_rating")
        )
