"""A multiple-instance quality classifier that learns attention over passages from document-level labels."""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingloom.domain import SEED
from ratingloom.llm.attention import GatedAttention
from ratingloom.llm.frames import (
    validate_and_configure,
    nest_columns,
    map_text_batches,
    unnest_columns,
)
from ratingloom.llm.passages import NUM_FEATURES, extract_passage_features
from ratingloom.llm.words import offsets
from ratingloom.operators.joins import semi_join
from ratingloom.runtime import materialize
from ratingloom.sources.files import SharedPath


def _build_bags(passage_words: int, texts: pa.Array) -> pa.ListArray:
    features, bag_sizes = extract_passage_features(texts, passage_words)
    return pa.ListArray.from_arrays(offsets(bag_sizes) * NUM_FEATURES, features.ravel())


def _score_texts(
    network: GatedAttention, passage_words: int, texts: pa.Array
) -> pa.StructArray:
    features, bag_sizes = extract_passage_features(texts, passage_words)
    activations = network.forward(features, bag_sizes)
    key_passages = [
        int(activations.attention[start:end].argmax())
        for start, end in pairwise(offsets(bag_sizes))
    ]
    return pa.StructArray.from_arrays(
        [activations.scores, bag_sizes, key_passages],
        ["score", "n_passages", "key_passage"],
    )


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    passage_words: int,
    max_documents: int,
    max_passages: int,
    seed: int,
) -> pa.Table:
    """Collect ``label`` and ``bag`` for a seeded sample limited by ``max_documents`` and ``max_passages``."""
    texts = docs.select("doc_id", "text")
    hashed_labels = semi_join(labels, texts, "doc_id").withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id")
    )
    sampled_docs = texts.join(
        F.broadcast(hashed_labels.orderBy("draw").limit(max_documents)), "doc_id"
    )
    bags = sampled_docs.select(
        "draw",
        "label",
        map_text_batches(partial(_build_bags, passage_words), "array<float>").alias(
            "bag"
        ),
    )
    bags = materialize(
        bags.withColumns(
            {"passages": F.size("bag") / NUM_FEATURES, "tie": F.xxhash64("bag")}
        ),
        "bags",
    )

    bag_sizes = (
        bags.groupBy("draw")
        .agg(F.sum("passages").alias("passages"))
        .filter(F.col("passages") <= max_passages)
    )
    running_totals = bag_sizes.withColumn(
        "so_far", F.sum("passages").over(Window.orderBy("draw"))
    )
    within_budget = F.broadcast(running_totals.filter(F.col("so_far") <= max_passages))
    return (
        bags.join(within_budget, "draw", "left_semi")
        .toArrow()
        .sort_by([("draw", "ascending"), ("tie", "ascending")])
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A gated-attention network over passages of at most ``passage_words`` words."""

    network: GatedAttention
    passage_words: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        *,
        passage_words: int = 64,
        max_documents: int = 8_000,
        max_passages: int = 100_000,
        steps: int = 500,
        seed: int = SEED,
    ) -> Self:
        """Train on document texts to predict the binary ``label_col`` column of ``labels``, joined on ``doc_id``.

        The network is fitted on a seeded sample of whole documents, limited by ``max_documents`` and
        ``max_passages``. Labels other than 0 and 1 are ignored, as are null or unmatched ids.
        Multiple labels for a document are averaged. If there are no labels, every score is 0.5.
        """
        validate_and_configure(docs, "doc_id", "text")
        validate_and_configure(labels, "doc_id", label_col)
        labels = labels.select(
            "doc_id", F.col(label_col).cast("double").alias("label")
        ).filter("label IN (0, 1)")
        labels = labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
        sample = _sample_training_data(
            docs, labels, passage_words, max_documents, max_passages, seed
        )
        instances = pc.list_flatten(sample["bag"]).to_numpy().reshape(-1, NUM_FEATURES)
        bag_sizes = sample["passages"].to_numpy().astype(np.int64)
        return cls(
            GatedAttention.fit(
                instances, bag_sizes, sample["label"].to_numpy(), steps, seed
            ),
            passage_words,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, ``n_passages`` and ``key_passage``, replacing existing columns with those names.

        ``score`` is the probability of label 1 and ``key_passage`` is the zero-based index of the passage with the
        highest attention. Every row is scored from its full text alone; null or blank text is one empty passage.
        """
        validate_and_configure(docs, "text")
        score_batch = partial(_score_texts, self.network, self.passage_words)
        scored = nest_columns(
            docs,
            verdict=map_text_batches(
                score_batch, "score double, n_passages long, key_passage long"
            ),
        )
        return unnest_columns(
            scored,
            **{
                name: F.col("verdict")[name]
                for name in ("score", "n_passages", "key_passage")
            },
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        arrays = {
            **self.network.weights,
            "centre": self.network.centre,
            "scale": self.network.scale,
        }
        json_arrays = {name: values.tolist() for name, values in arrays.items()}
        SharedPath(spark, path).write_json(
            {"passage_words": self.passage_words, "arrays": json_arrays}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        model_state = SharedPath(spark, path).read_json()
        arrays = {
            name: np.array(values) for name, values in model_state["arrays"].items()
        }
        centre = arrays.pop("centre")
        scale = arrays.pop("scale")
        return cls(GatedAttention(arrays, centre, scale), model_state["passage_words"])
