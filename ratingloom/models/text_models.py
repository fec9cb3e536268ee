"""Models over book text vectors: PCA, k-means clustering and ridge regression on ratings."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA, PCAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.domain import SEED
from ratingloom.errors import DataError
from ratingloom.functions import vectors
from ratingloom.operators.joins import lookup_join
from ratingloom.runtime import run_concurrently
from ratingloom.sources.store import VersionStore


class TextProjection:
    """A saved PCA model and mean vector, fitted on ``tfidf`` vectors."""

    def __init__(self, spark: SparkSession, path):
        version_dir = VersionStore(spark, path, "text projection").latest()
        self._directions = PCAModel.load(f"{version_dir}/directions")
        self._mean = np.array((version_dir / "mean.json").read_json())

    @classmethod
    def fit(cls, books: DataFrame, path, num_components: int) -> TextProjection:
        pca_model, (mean,) = run_concurrently(
            books.sparkSession,
            lambda: PCA(k=num_components, inputCol="tfidf", outputCol="_projected").fit(
                books
            ),
            lambda: books.agg(Summarizer.mean(F.col("tfidf"))).first(),
        )
        with VersionStore(books.sparkSession, path).new() as version_dir:
            pca_model.save(f"{version_dir}/directions")
            (version_dir / "mean.json").write_json(mean.toArray().tolist())
        return cls(books.sparkSession, path)

    def transform(self, books: DataFrame) -> DataFrame:
        """Add the PCA ``coordinates``. The mean is subtracted after projecting to keep the input vectors sparse."""
        projected_mean = F.lit((self._mean @ self._directions.pc.toArray()).tolist())
        centred = F.zip_with(
            vector_to_array("_projected"),
            projected_mean,
            lambda value, mean: value - mean,
        )
        return (
            self._directions.transform(books)
            .withColumn("coordinates", centred)
            .drop("_projected")
        )


def normalize_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return each book's L2-normalized embedding as ``direction``, or null for a zero vector."""
    return embeddings.select("book_id", vectors.unit("embedding").alias("direction"))


class EmbeddingClusters:
    """A saved k-means model, fitted on normalized book embeddings."""

    def __init__(self, spark: SparkSession, path):
        self._model = KMeansModel.load(
            f"{VersionStore(spark, path, 'set of themes').latest()}/centres"
        )

    @classmethod
    def fit(
        cls, books: DataFrame, path, count: int = 20, seed: int = SEED
    ) -> EmbeddingClusters:
        if books.isEmpty():
            raise DataError("No book has an embedding to cluster.")
        model = KMeans(k=count, seed=seed, predictionCol="cluster_id").fit(
            cls._with_features(books)
        )
        with VersionStore(books.sparkSession, path).new() as version_dir:
            model.save(f"{version_dir}/centres")
        return cls(books.sparkSession, path)

    @staticmethod
    def _with_features(books: DataFrame) -> DataFrame:
        return books.withColumn("features", array_to_vector("direction"))

    def assign(self, books: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of the nearest centroid."""
        return self._model.transform(self._with_features(books)).drop("features")


def with_cluster_distance(assignments: DataFrame, width: int) -> DataFrame:
    """Add ``distance_sq``, the squared distance of each book from the mean of the books in its cluster."""
    centroids = assignments.groupBy("cluster_id").agg(
        vectors.mean_vector("direction", width).alias("centre")
    )
    distance = vectors.squared_distance("direction", "centre")
    return (
        lookup_join(assignments, centroids, "cluster_id")
        .withColumn("distance_sq", distance)
        .drop("centre")
    )


def predict_from_text(books: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Add ``prediction`` from a ridge regression of ``mean_rating`` on ``tfidf``, fitted on the rated books."""
    rated = books.filter("mean_rating IS NOT NULL")
    num_rated, mean, stddev = rated.selectExpr(
        "count(*)", "avg(mean_rating)", "stddev_pop(mean_rating)"
    ).first()
    if not num_rated:
        raise DataError("No described book has a rating to learn from.")
    if stddev < 1e-6:
        return books.withColumn("prediction", F.lit(mean))
    # Rescale the penalty: MLlib averages the squared errors and divides regParam by the label's standard deviation.
    ridge = LinearRegression(
        featuresCol="tfidf",
        labelCol="mean_rating",
        regParam=penalty * stddev / num_rated,
        standardization=False,
    )
    return ridge.fit(rated).transform(books)
