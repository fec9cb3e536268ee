"""Stupid-backoff language-model scores (Brants et al., 2007) from hash-partitioned n-gram count tables.

Scoring uses two joins, and no part of the model is broadcast or collected:

    documents -- explode --> n-grams by shard -- join counts on shard --> matches -- join on chunk --> sums

Documents are partitioned into chunks of a few megabytes. N-gram counts are pre-aggregated per chunk before the
shuffle, so even the most frequent word sends only one entry per chunk to its shard. The entries for each
(chunk, shard) pair are shuffled as one row of compressed columns, using under four bytes per entry.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from ratingloom.llm.draws import crowded_draws, rehash_skewed_draws
from ratingloom.llm.frames import (
    validate_and_configure,
    realias_columns,
    text_bytes,
    sanitize_text,
)
from ratingloom.llm.words import Words, count_occurrences, runs, sum_by_key
from ratingloom.sources.files import SharedPath

CHUNK_BYTES = 2**22

# A key is a shard id followed by this many hash bits. A shard holds about two million n-grams
# regardless of corpus size, so about two lookups per million collide with another n-gram.
_HASH_BITS = 40
_NGRAM_SCHEMA = "shard int, chunk int, keys binary, counts binary"
_MATCH_SCHEMA = "chunk int, shard int, counts binary"
_SCORE_SCHEMA = (
    "doc_id long, n_words long, n_backoffs long, n_unknown long, log10_score double"
)


def _pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers one byte plane at a time, so that small values compress well."""
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=8 * len(values))
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        8, -1
    )
    return np.stack(list(planes), axis=1).view("<u8").ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(packed: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(_unpack(packed))


class KeySpace(NamedTuple):
    """Hashing scheme that assigns n-grams of up to ``order`` lowercased words to ``shards``.

    Key 0 is reserved for the empty n-gram, whose count is the total number of words.
    """

    order: int
    shards: int

    def keys(self, words: Words, length: int) -> np.ndarray:
        """Return the keys of all n-grams of the given length, in text order."""
        hashes = words.windows(length)[words.after >= length - 1]
        return hashes % np.uint64((self.shards << _HASH_BITS) - 1) + np.uint64(1)

    def tally(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-gram keys in ascending order, and their counts."""
        all_keys = [
            np.zeros(1, np.uint64),
            *(self.keys(words, length) for length in range(1, self.order + 1)),
        ]
        keys, counts = np.unique(np.concatenate(all_keys), return_counts=True)
        counts[0] = len(words.ids)
        return keys, counts


def _words(chunk: pa.Table) -> Words:
    return Words(pc.utf8_lower(chunk["text"].combine_chunks()))


def _count_chunk_ngrams(space: KeySpace, chunk: pa.Table) -> pa.Table:
    """Count the n-grams in a chunk and return one row of packed keys and counts per target shard."""
    keys, counts = space.tally(_words(chunk))
    shard_ids = (keys >> _HASH_BITS).astype(np.int32)
    shard_slices = list(runs(shard_ids))
    return pa.table(
        {
            "shard": shard_ids[[shard_slice.start for shard_slice in shard_slices]],
            "chunk": pa.repeat(chunk["chunk"][0], len(shard_slices)),
            "keys": [_pack_keys(keys[shard_slice]) for shard_slice in shard_slices],
            "counts": [_pack(counts[shard_slice]) for shard_slice in shard_slices],
        }
    )


def _build_count_table(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's keys in ascending order, ending with a sentinel, and their summed counts."""
    keys = map(_unpack_keys, shard["keys"])
    counts = map(_unpack, shard["counts"])
    sentinel = np.array([[np.iinfo(np.uint64).max], [0]], np.uint64)
    return sum_by_key(
        np.concatenate([*keys, sentinel[0]]), np.concatenate([*counts, sentinel[1]])
    )


def _sum_shard(shard: pa.Table) -> pa.Table:
    keys, counts = _build_count_table(shard)
    packed_columns = [[_pack_keys(keys[:-1])], [_pack(counts[:-1])]]
    return pa.table(
        [shard["shard"][:1], shard["chunk"][:1], *packed_columns], shard.column_names
    )


def _lookup_counts(shard: pa.Table, ngrams: pa.Table) -> pa.Table:
    """Sort-merge left join each chunk's n-grams to a shard's counts, preserving order. Unmatched n-grams get 0."""
    keys, counts = _build_count_table(shard)
    matched_counts = []
    for lookup_keys in map(_unpack_keys, ngrams["keys"]):
        indices = np.searchsorted(keys, lookup_keys)
        matched_counts.append(_pack(counts[indices] * (keys[indices] == lookup_keys)))
    return ngrams.select(["chunk", "shard"]).append_column(
        "counts", pa.array(matched_counts, pa.binary())
    )


def _score(
    space: KeySpace,
    discount: float,
    leave_out: bool,
    chunk: pa.Table,
    matches: pa.Table,
) -> pa.Table:
    """Score each word in a chunk from the matched n-gram counts, and sum the scores per document."""
    words = _words(chunk)
    chunk_keys, _ = space.tally(words)
    counts = np.concatenate(
        [_unpack(packed) for packed in matches.sort_by("shard")["counts"]]
    ).view(np.int64)

    # Initialise each word as unknown, then update it with the relative frequency of each longer n-gram ending in it.
    context_counts = counts[0] - leave_out * words.counts[words.text_of]
    frequency = 1 / np.maximum(context_counts, 1)
    match_lengths = np.zeros(len(context_counts), np.int8)
    for length in range(1, space.order + 1):
        keys = space.keys(words, length)
        end_mask = words.before >= length - 1
        sort_indices = np.argsort(keys)
        totals = np.empty(len(keys), np.int64)
        totals[sort_indices] = counts[np.searchsorted(chunk_keys, keys[sort_indices])]
        ngram_counts = np.zeros(len(context_counts), np.int64)
        ngram_counts[end_mask] = (
            totals - count_occurrences(keys, words.text_of[end_mask])
            if leave_out
            else totals
        )
        has_match = (ngram_counts > 0) & (context_counts > 0)
        np.divide(ngram_counts, context_counts, out=frequency, where=has_match)
        match_lengths[has_match] = length
        context_counts = np.roll(ngram_counts, 1)

    backoffs = np.minimum(words.before + 1, space.order) - match_lengths
    scores = np.bincount(
        words.text_of, np.log10(frequency) + backoffs * math.log10(discount), len(chunk)
    )
    columns = [
        chunk["doc_id"],
        words.counts,
        words.total(backoffs),
        words.total(match_lengths == 0),
        scores.astype(float),
    ]
    return pa.table(
        columns, ["doc_id", "n_words", "n_backoffs", "n_unknown", "log10_score"]
    )


def _group_round_robin(df: DataFrame, group_col: str, count: int) -> GroupedData:
    """Group by an id column in ``[0, count)``, assigning groups to partitions round-robin instead of by hash."""
    num_partitions = min(
        count, 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(num_partitions, group_col).groupBy(group_col)


class _DocumentChunks:
    """Documents hash-partitioned into chunks of about ``chunk_bytes``; ``needed`` is the minimum chunk count."""

    def __init__(self, docs: DataFrame, chunk_bytes: int):
        validate_and_configure(docs, "doc_id", "text")
        self.needed = math.ceil(
            (docs.agg(F.sum(text_bytes() + 16)).first()[0] or 1) / chunk_bytes
        )
        self.count = max(self.needed, docs.sparkSession.sparkContext.defaultParallelism)
        hashed_df = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("draw"))
        if not (skewed_keys_df := crowded_draws(hashed_df)).isEmpty():
            hashed_df = rehash_skewed_draws(hashed_df, skewed_keys_df, "text")
        chunk_id = (
            F.pmod(F.xxhash64("draw", "text"), F.lit(self.count))
            .cast("int")
            .alias("chunk")
        )
        self.groups = _group_round_robin(
            hashed_df.select(chunk_id, F.col("doc_id").cast("long"), sanitize_text()),
            "chunk",
            self.count,
        )

    def key_space(self, order: int) -> KeySpace:
        if order < 1:
            raise ValueError(f"An n-gram has at least one word, not {order}.")
        return KeySpace(
            order, min(math.ceil(self.needed * order / 4), 2 ** (64 - _HASH_BITS))
        )

    def ngrams(self, space: KeySpace) -> DataFrame:
        return self.groups.applyInArrow(
            lambda chunk: _count_chunk_ngrams(space, chunk), _NGRAM_SCHEMA
        )

    def scores(
        self, matches_df: DataFrame, space: KeySpace, discount: float, leave_out: bool
    ) -> DataFrame:
        cogrouped = self.groups.cogroup(
            _group_round_robin(matches_df, "chunk", self.count)
        )
        scores_df = cogrouped.applyInArrow(
            lambda chunk, matches: _score(space, discount, leave_out, chunk, matches),
            _SCORE_SCHEMA,
        )
        return scores_df.withColumn(
            "perplexity", F.expr("pow(10, try_divide(-log10_score, n_words))")
        )


def _join_ngram_counts(
    counts_df: DataFrame, ngrams: DataFrame, join_key: str, count: int
) -> DataFrame:
    cogrouped = _group_round_robin(counts_df, join_key, count).cogroup(
        _group_round_robin(realias_columns(ngrams), join_key, count)
    )
    return cogrouped.applyInArrow(_lookup_counts, _MATCH_SCHEMA)


@dataclass(frozen=True)
class BackoffModel:
    """Unpruned n-gram counts for a corpus, stored as partial counts to be summed within each ``shard``."""

    counts: DataFrame
    space: KeySpace

    @classmethod
    def fit(
        cls, corpus: DataFrame, order: int = 3, chunk_bytes: int = CHUNK_BYTES
    ) -> Self:
        """Count the n-grams of up to ``order`` words across all documents in ``corpus``."""
        chunks = _DocumentChunks(corpus, chunk_bytes)
        space = chunks.key_space(order)
        return cls(chunks.ngrams(space), space)

    def save(self, path: str) -> None:
        """Write the model to a new directory, aggregated to one row per shard."""
        self.counts.groupBy("shard").applyInArrow(
            _sum_shard, _NGRAM_SCHEMA
        ).write.parquet(f"{path}/counts")
        SharedPath(self.counts.sparkSession, f"{path}/key_space.json").write_json(
            self.space._asdict()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        space = KeySpace(**SharedPath(spark, f"{path}/key_space.json").read_json())
        return cls(spark.read.parquet(f"{path}/counts"), space)

    def score(
        self, docs: DataFrame, discount: float = 0.4, chunk_bytes: int = CHUNK_BYTES
    ) -> DataFrame:
        """Score documents outside the training corpus. See ``score_corpus`` for the output schema."""
        chunks = _DocumentChunks(docs, chunk_bytes)
        # If the input is larger than the training corpus, replicate the shards so that none gets too many lookups.
        num_replicas = math.ceil(
            chunks.key_space(self.space.order).shards / self.space.shards
        )
        first_replica = F.col("shard") * num_replicas
        counts_df = self.counts.withColumn(
            "replica",
            F.explode(F.sequence(first_replica, first_replica + num_replicas - 1)),
        )
        ngrams = chunks.ngrams(self.space).withColumn(
            "replica", first_replica + F.col("chunk") % num_replicas
        )
        matches_df = _join_ngram_counts(
            counts_df, ngrams, "replica", self.space.shards * num_replicas
        )
        return chunks.scores(matches_df, self.space, discount, leave_out=False)


def score_corpus(
    docs: DataFrame,
    order: int = 3,
    discount: float = 0.4,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Score each full document using the n-gram counts of all other documents (leave-one-out).

    A lowercased word's score is the relative frequency of the longest known n-gram ending in it, multiplied by
    ``discount`` for each context word dropped. An unknown word backs off once more, to the reciprocal of the
    corpus word count. A row's own counts are excluded; otherwise no word would ever back off.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_backoffs``, ``n_unknown``, the summed
    ``log10_score`` and ``perplexity`` (computed from unnormalised scores). Null or blank text scores 0
    and has null perplexity. Ids may be null or duplicated; duplicate rows count as separate documents. Other
    columns are ignored, and empty input returns no rows.
    """
    chunks = _DocumentChunks(docs, chunk_bytes)
    space = chunks.key_space(order)
    ngrams = chunks.ngrams(space)
    return chunks.scores(
        _join_ngram_counts(ngrams, ngrams, "shard", space.shards),
        space,
        discount,
        leave_out=True,
    )
