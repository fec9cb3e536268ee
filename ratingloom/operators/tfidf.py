"""TF-IDF: fit a vocabulary on descriptions and transform documents into sparse unit vectors."""

from __future__ import annotations

import json
import logging
import math
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingloom.errors import DataError
from ratingloom.functions.text import tokens, word_ngrams
from ratingloom.runtime import create_report_df
from ratingloom.sources.files import SharedPath
from ratingloom.sources.store import VersionStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TfidfSettings:
    """Vocabulary size, document frequency limits and n-gram range.

    Keeps the ``max_terms`` most frequent terms found in at least ``min_docs`` documents and at most
    ``max_doc_share`` of the corpus. A term is an n-gram of ``min_words`` to ``max_words`` words.
    """

    max_terms: int = 500
    min_docs: int = 2
    max_doc_share: float = 0.95
    max_words: int = 2
    min_words: int = 1

    def __post_init__(self):
        if not 1 <= self.min_words <= self.max_words:
            raise ValueError(
                f"Terms cannot have from {self.min_words} to {self.max_words} words."
            )


class Term(NamedTuple):
    term: str
    doc_count: int
    total_count: int
    idf: float


def _with_terms(documents: DataFrame, max_words: int, min_words: int = 1) -> DataFrame:
    ngrams = [
        word_ngrams("_words", n) if n > 1 else "_words"
        for n in range(min_words, max_words + 1)
    ]
    tokenized_df = documents.withColumn("_words", tokens("description"))
    return tokenized_df.withColumn("_terms", F.concat(*ngrams)).drop(
        "_words", "description"
    )


def _vector_from_json(json_col: Column) -> Column:
    """Parse an MLlib vector from a JSON object's ``vector`` key; no other built-in function creates sparse vectors."""
    return F.from_json(json_col, StructType().add("vector", VectorUDT()))["vector"]


def sparse_zeros(num_features: int) -> Column:
    """Return an all-zero sparse MLlib vector."""
    return _vector_from_json(
        F.lit(
            json.dumps(
                {
                    "vector": {
                        "type": 0,
                        "size": num_features,
                        "indices": [],
                        "values": [],
                    }
                }
            )
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """The fitted terms in code-point order; a term's position is its feature index."""

    terms: tuple[Term, ...]

    def __len__(self) -> int:
        return len(self.terms)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(index, *term) for index, term in enumerate(self.terms)]
        return create_report_df(
            spark,
            rows,
            "term_index int, term string, doc_count bigint, total_count bigint, idf double",
        )

    def transform(self, documents: DataFrame) -> DataFrame:
        """Replace ``description`` with the sparse vectors ``term_counts`` and ``tfidf``, without a shuffle."""
        ngrams = [term.term for term in self.terms]
        stages = [
            CountVectorizerModel.from_vocabulary(
                ngrams, inputCol="_terms", outputCol="term_counts"
            ),
            ElementwiseProduct(
                scalingVec=[term.idf for term in self.terms],
                inputCol="term_counts",
                outputCol="_raw",
            ),
            Normalizer(p=2.0, inputCol="_raw", outputCol="tfidf"),
        ]
        max_words = max(ngram.count(" ") for ngram in ngrams) + 1
        vectors = PipelineModel(stages).transform(_with_terms(documents, max_words))
        return vectors.drop("_terms", "_raw").withMetadata("term_counts", {})

    def zero_vector(self) -> Column:
        """Return the ``tfidf`` value for a book with no description."""
        return sparse_zeros(len(self))

    def save(self, directory: SharedPath) -> None:
        (directory / "vocabulary.json").write_json(
            [term._asdict() for term in self.terms]
        )

    @classmethod
    def load(cls, directory: SharedPath) -> Vocabulary:
        return cls(
            tuple(
                Term(**entry) for entry in (directory / "vocabulary.json").read_json()
            )
        )


def fit_vocabulary(
    corpus: DataFrame,
    settings: TfidfSettings = TfidfSettings(),
    num_docs: int | None = None,
) -> Vocabulary:
    """Fit a vocabulary on the ``description`` column; ``num_docs`` is the row count, if already known.

    Ties in total count are broken lexicographically, and the inverse document frequency is smoothed.
    """
    num_docs = corpus.count() if num_docs is None else num_docs
    # Emit each document's terms, then its distinct terms, so one aggregation gives both total and document counts.
    exploded_terms = F.posexplode(F.concat("_terms", F.array_distinct("_terms"))).alias(
        "place", "term"
    )
    top_terms = (
        _with_terms(corpus, settings.max_words, settings.min_words)
        .withColumn("length", F.size("_terms"))
        .select("length", exploded_terms)
        .groupBy("term")
        .agg(
            F.expr("count_if(place >= length) AS doc_count"),
            F.expr("count_if(place < length) AS total_count"),
        )
        .filter(
            F.col("doc_count").between(
                settings.min_docs, settings.max_doc_share * num_docs
            )
        )
        .orderBy(F.desc("total_count"), "term")
        .take(settings.max_terms)
    )
    if not top_terms:
        raise DataError(
            f"The vocabulary is empty: no term of the {num_docs} text(s) meets {settings}."
        )
    terms = [
        Term(term, doc_count, total, math.log((1 + num_docs) / (1 + doc_count)) + 1)
        for term, doc_count, total in top_terms
    ]
    return Vocabulary(tuple(sorted(terms)))


def load_or_fit_vocabulary(
    corpus: DataFrame, path, settings: TfidfSettings = TfidfSettings()
) -> Vocabulary:
    """Load the vocabulary cached at ``path`` if its corpus and settings match; otherwise fit and save a new one."""
    text_hash = F.xxhash64(F.coalesce("description", F.lit(""))).cast("decimal(38, 0)")
    num_docs, checksum = corpus.agg(F.count("*"), F.sum(text_hash)).first()
    fingerprint = {
        "texts": num_docs,
        "checksum": str(checksum),
        "settings": asdict(settings),
    }

    versions = VersionStore(corpus.sparkSession, path)
    for version_dir in reversed(versions.completed()):
        if (version_dir / "origin.json").read_json() == fingerprint:
            log.info("Reusing the vocabulary at %s.", version_dir)
            return Vocabulary.load(version_dir)
    vocabulary = fit_vocabulary(corpus, settings, num_docs)
    with versions.new() as version_dir:
        vocabulary.save(version_dir)
        (version_dir / "origin.json").write_json(fingerprint)
    log.info("Fitted %d terms on %d texts.", len(vocabulary), num_docs)
    return vocabulary


def term_weights(vectors: DataFrame) -> DataFrame:
    """Convert the output of ``Vocabulary.transform`` to long format: one row per book and term it contains."""
    counts = F.unwrap_udt("term_counts")
    weights = F.unwrap_udt("tfidf")
    arrays_df = vectors.select(
        "book_id",
        counts["indices"].alias("term_index"),
        counts["values"].alias("n"),
        weights["values"].alias("weight"),
    )
    # Use inline_outer so that Spark does not recompute the vectors to filter out empty ones.
    exploded_df = arrays_df.select(
        "book_id", F.inline_outer(F.arrays_zip("term_index", "n", "weight"))
    )
    return exploded_df.filter("n > 0").selectExpr(
        "book_id", "term_index", "CAST(n AS bigint) AS term_count", "weight"
    )
