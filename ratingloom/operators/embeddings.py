"""Text embeddings: encoders that run on the executors, and a store that caches their output."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.functions import vectors
from ratingloom.functions.text import tokens
from ratingloom.operators.arrays import from_matrix, to_matrix
from ratingloom.operators.joins import lookup_join
from ratingloom.runtime import repartition_if_small
from ratingloom.sources.store import Table

# Maximum sequence length in tokens, and the special tokens that start and end a sequence.
MAX_TOKENS = 512
START_TOKEN = "[CLS]"
END_TOKEN = "[SEP]"

# Takes texts; returns token vectors of shape (texts, tokens, width) and a mask of shape (texts, tokens).
TokenModel = Callable[[Sequence[str]], tuple[np.ndarray, np.ndarray]]


class Encoder(Protocol):
    """Encodes descriptions as vectors. ``name`` is a cache key and must change whenever the vectors would."""

    name: str
    width: int

    def encode(self, texts: DataFrame) -> DataFrame:
        """Replace ``description`` with ``embedding``. Expects one row per ``book_id``; nulls are treated as empty."""


def masked_mean(token_vectors: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Mean-pool each text's token vectors over the positions where ``mask`` is set; return zeros if there are none."""
    totals = np.stack(
        [
            sequence[row_mask != 0].sum(axis=0, dtype=float)
            for sequence, row_mask in zip(token_vectors, mask)
        ]
    )
    return totals / np.count_nonzero(mask, axis=1).clip(min=1)[:, None]


@dataclass(frozen=True)
class ModelEncoder:
    """Batch inference with masked mean pooling, for any model that returns a vector per token.

    ``load`` is called once per task, on the executor. Texts of similar length are batched together
    to reduce padding.
    """

    name: str
    width: int
    load: Callable[[], TokenModel]
    batch_size: int = 8

    def encode(self, texts: DataFrame) -> DataFrame:
        load_model = self.load
        width = self.width
        batch_size = self.batch_size

        @F.arrow_udf("array<double>")
        def embed(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = load_model()
            for chunk in chunks:
                length_order = np.argsort(
                    pc.binary_length(chunk).to_numpy(), kind="stable"
                )
                pooled = np.empty((len(chunk), width))
                for start in range(0, len(chunk), batch_size):
                    batch_indices = length_order[start : start + batch_size]
                    pooled[batch_indices] = masked_mean(
                        *model(chunk.take(batch_indices).to_pylist())
                    )
                yield from_matrix(pooled)

        return texts.withColumn(
            "embedding", embed(F.coalesce("description", F.lit("")))
        ).drop("description")


class TokenTableEncoder:
    """Encodes a text by mean-pooling its token vectors from a lookup table of ``token`` and ``embedding``.

    Out-of-vocabulary tokens are masked out, but still count towards ``max_tokens``. A table of up
    to ``broadcast_bytes`` is broadcast to the executors; a larger one is joined to the tokens instead.
    """

    def __init__(
        self,
        token_vectors: DataFrame,
        max_tokens: int = MAX_TOKENS,
        broadcast_bytes: int = 128 * 2**20,
    ):
        vocab_size, width, token_bytes, checksum = token_vectors.selectExpr(
            "count(*)",
            "coalesce(max(size(embedding)), 0)",
            "coalesce(sum(octet_length(token)), 0)",
            "hex(bit_xor(xxhash64(token, to_json(embedding))))",
        ).first()
        self.name = f"token-table-{max_tokens}-{checksum}"
        self.width = width
        self._max_tokens = max_tokens
        self._fits_broadcast = vocab_size * width * 8 + token_bytes <= broadcast_bytes
        padded = F.zip_with(
            "embedding",
            vectors.zeros(width),
            lambda value, zero: F.nanvl(F.coalesce(value, zero), zero),
        )
        self._table = token_vectors.select("token", padded.alias("vector"))

    def encode(self, texts: DataFrame) -> DataFrame:
        truncated_tokens = F.slice(tokens("description"), 1, self._max_tokens - 2)
        input_tokens = F.concat(
            F.lit([START_TOKEN]), truncated_tokens, F.lit([END_TOKEN])
        )
        sequences = texts.withColumn("tokens", input_tokens).drop("description")
        return (
            self._pool_in_place(sequences)
            if self._fits_broadcast
            else self._pool_by_join(sequences)
        )

    def _pool_in_place(self, sequences: DataFrame) -> DataFrame:
        table = self._table.toArrow()
        vectors_by_dim = np.ascontiguousarray(to_matrix(table["vector"]).T)
        broadcast_table = sequences.sparkSession.sparkContext.broadcast(
            (table["token"].combine_chunks(), vectors_by_dim)
        )

        @F.arrow_udf("array<double>")
        def pool(token_lists: pa.Array) -> pa.Array:
            vocab, dimensions = broadcast_table.value
            token_ids = pc.index_in(token_lists.flatten(), vocab)
            row_indices = (
                pc.list_parent_indices(token_lists)
                .filter(token_ids.is_valid())
                .to_numpy()
            )
            token_ids = token_ids.drop_null().to_numpy().astype(np.intp)
            totals = np.empty((len(token_lists), len(dimensions)))
            for dim, values in enumerate(dimensions):
                totals[:, dim] = np.bincount(
                    row_indices, values[token_ids], len(token_lists)
                )
            return from_matrix(
                totals
                / np.bincount(row_indices, minlength=len(token_lists)).clip(min=1)[
                    :, None
                ]
            )

        return sequences.withColumn("embedding", pool("tokens")).drop("tokens")

    def _pool_by_join(self, sequences: DataFrame) -> DataFrame:
        exploded_tokens = sequences.select(
            "book_id", F.explode("tokens").alias("token")
        )
        matched_tokens = lookup_join(exploded_tokens, self._table, "token", "inner")
        pooled = matched_tokens.groupBy("book_id").agg(
            vectors.mean_vector("vector", self.width).alias("embedding")
        )
        joined = sequences.drop("tokens").join(pooled, "book_id", "left")
        return joined.withColumn(
            "embedding", F.coalesce("embedding", vectors.zeros(self.width))
        )


class EmbeddingStore:
    """Persistent embedding cache keyed by book. Every encoder has its own table, so their vectors are never mixed."""

    def __init__(self, spark: SparkSession, path, encoder: Encoder):
        self._encoder = encoder
        self._table = Table(
            spark,
            f"{path}/{encoder.width}-{quote(encoder.name, safe='')}",
            keys=["book_id"],
        )

    def read(self) -> DataFrame:
        return self._table.read().select("book_id", "embedding")

    def refresh(self, texts: DataFrame) -> DataFrame:
        """Encode new or changed texts and upsert their embeddings.

        Returns the stored ``embedding`` of every book in ``texts``, with its ``outcome``: ``new``,
        ``changed`` or ``reused``.
        """
        current = texts.selectExpr(
            "book_id",
            "description",
            "unhex(sha2(coalesce(description, ''), 256)) AS text_hash",
        )
        if not self._table.exists():
            stored = self._table.replace(
                self._encoder.encode(repartition_if_small(current, "book_id"))
            )
            return stored.select("book_id", F.lit("new").alias("outcome"), "embedding")

        stored_hashes = self._table.read().selectExpr(
            "book_id", "text_hash AS stored_hash"
        )
        outcome = "IF(stored_hash IS NULL, 'new', IF(stored_hash = text_hash, 'reused', 'changed'))"
        compared = current.join(stored_hashes, "book_id", "left").withColumn(
            "outcome", F.expr(outcome)
        )
        stale = compared.filter("outcome <> 'reused'").select(current.columns)
        if not stale.isEmpty():
            self._table.upsert(
                self._encoder.encode(repartition_if_small(stale, "book_id"))
            )
        return (
            self.read()
            .join(compared, "book_id")
            .select("book_id", "outcome", "embedding")
        )
