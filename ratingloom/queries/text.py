"""Text features and models built from book descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.functions import vectors
from ratingloom.models import text_models
from ratingloom.operators import affinity, temporal, tfidf, vector_search
from ratingloom.operators.embeddings import EmbeddingStore, Encoder
from ratingloom.plans.book_data import BookData
from ratingloom.runtime import run_concurrently, materialize, work_folder


def _vocabulary(data: BookData, workdir: str | None) -> tfidf.Vocabulary:
    return tfidf.load_or_fit_vocabulary(
        data.corpus, work_folder(data.spark, workdir, "vocabulary")
    )


def _encoded(data: BookData) -> DataFrame:
    texts_df, encoder = run_concurrently(
        data.spark, lambda: data.texts, lambda: data.encoder
    )
    return encoder.encode(texts_df)


def semi_join_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus used to fit the vocabulary: descriptions of books with at least one read."""
    return BookData(spark, data_dir).corpus


def tfidf_vocabulary(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Return the training corpus's vocabulary of 500 unigrams and bigrams, saved and reused while still valid."""
    return _vocabulary(BookData(spark, data_dir), workdir).to_frame(spark)


def tfidf_weights(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Return each book's L2-normalized TF-IDF vector, with one row per term present."""
    data = BookData(spark, data_dir)
    return tfidf.term_weights(_vocabulary(data, workdir).transform(data.texts))


def description_embeddings(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Compute and store description embeddings (from the token table by default); return one row per dimension."""
    data = BookData(spark, data_dir)
    texts_df, encoder = run_concurrently(
        spark, lambda: data.texts, lambda: encoder or data.encoder
    )
    embeddings_df = EmbeddingStore(
        spark, work_folder(spark, workdir, "embeddings"), encoder
    ).refresh(texts_df)
    return embeddings_df.select(
        "book_id", F.posexplode("embedding").alias("dim_index", "component")
    )


def refresh_embedding_cache(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Seed the embedding store with data from before the latest month, refresh it, and report each book's outcome."""
    data = BookData(spark, data_dir)
    (historical_df, _), encoder, texts_df = run_concurrently(
        spark,
        lambda: temporal.split_off_latest_month(data["book_descriptions"]),
        lambda: data.encoder,
        lambda: data.texts,
    )
    store = EmbeddingStore(spark, work_folder(spark, workdir, "embeddings"), encoder)
    store.refresh(data.longest_of(historical_df))
    summary_cols = [
        vectors.norm("embedding").alias("embedding_norm"),
        F.get("embedding", 0).alias("first_component"),
    ]
    return store.refresh(texts_df).select("book_id", "outcome", *summary_cols)


def approx_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each book's ten approximate nearest neighbours by embedding, as proxy history for cold-start books."""
    return vector_search.nearest_books(_encoded(BookData(spark, data_dir)))


def nearest_rated_book(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """For each test pair, return the user's most similar rated book by TF-IDF, along with its rating."""
    data = BookData(spark, data_dir)
    vocabulary = _vocabulary(data, workdir)
    idf = [term.idf for term in vocabulary.terms]
    return affinity.nearest_rated_books(
        data.targets, data.ratings, vocabulary.transform(data.texts), idf=idf
    )


def user_text_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each test pair, compute the embedding similarity between the book and the books the user liked."""
    data = BookData(spark, data_dir)
    embeddings_df = materialize(_encoded(data), "embeddings")
    return affinity.taste_affinity(
        data.targets, data.ratings, embeddings_df, data.encoder.width
    )


def reduce_text_vectors(
    spark: SparkSession, data_dir: str, workdir: str | None = None, components: int = 16
) -> DataFrame:
    """Project each book's TF-IDF vector onto the top components, saving the projection for new books."""
    data = BookData(spark, data_dir)
    workdir = work_folder(spark, workdir)
    vocabulary = _vocabulary(data, workdir)
    tfidf_df = materialize(
        vocabulary.transform(data.texts).select("book_id", "tfidf"), "tfidf"
    )
    projection = text_models.TextProjection.fit(
        tfidf_df, f"{workdir}/projection", min(components, len(vocabulary))
    )
    projected_df = projection.transform(tfidf_df).select(
        "book_id", F.posexplode_outer("coordinates")
    )
    return projected_df.selectExpr(
        "book_id", "pos + 1 AS component_no", "col AS coordinate"
    )


def cluster_books(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Group books into 20 clusters by embedding, saving the centroids for new books."""
    data = BookData(spark, data_dir)
    normalized_df = materialize(
        text_models.normalize_embeddings(_encoded(data)), "directions"
    ).dropna()
    if normalized_df.isEmpty():
        return normalized_df.selectExpr(
            "book_id", "0 AS cluster_id", "0D AS distance_sq"
        )
    model = text_models.EmbeddingClusters.fit(
        normalized_df, work_folder(spark, workdir, "themes")
    )
    clustered_df = text_models.with_cluster_distance(
        model.assign(normalized_df), data.encoder.width
    )
    return clustered_df.select("book_id", "cluster_id", "distance_sq")


def text_rating_model(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Predict each book's mean rating from its description alone, as a fallback for unrated books."""
    data = BookData(spark, data_dir)
    tfidf_df = (
        _vocabulary(data, workdir).transform(data.texts).select("book_id", "tfidf")
    )
    mean_ratings_df = (
        data.history()
        .stats["book"]
        .selectExpr("book_id", "book_mean_rating AS mean_rating")
    )
    books_df = materialize(
        tfidf_df.join(mean_ratings_df, "book_id", "left"), "rated-texts"
    )
    return text_models.predict_from_text(books_df).select(
        "book_id", "mean_rating", "prediction"
    )
