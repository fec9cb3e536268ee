"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and are stored
together with one bit per language in each slot, so the bitwise AND of an n-gram's slots gives all
languages that contain it. The predicted language is the one matching the most n-grams in the text, after
correcting for its filter's false positive rate.
"""

import base64
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingloom.errors import DataError
from ratingloom.llm.frames import (
    validate_and_configure,
    nest_columns,
    map_text_batches,
    unnest_columns,
    sanitize_text,
)
from ratingloom.llm.words import (
    HASH_MULTIPLIER,
    code_points,
    map_characters,
    mix64,
    iter_batch_slices,
    sum_by_key,
)
from ratingloom.runtime import materialize, create_report_df
from ratingloom.sources.files import SharedPath

UNDETERMINED = "und"
MAX_LANGUAGES = 4_096

_NUM_HASHES = 3
_SLOTS_PER_NGRAM = 12
_BATCH_BYTES = 2**18
_NGRAM_CHUNK_SIZE = 2**19
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _iter_ngram_hashes(
    texts: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, hashes) in bounded chunks for all n-grams that contain a letter.

    Letters are lowercased and every other character maps to the same blank value.
    """
    padding = " " * max(orders)
    padded = [padding + (text or "") for text in texts.to_pylist()]
    text_ids = np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )
    char_codes = code_points([*padded, padding])
    letters = map_characters(
        char_codes,
        lambda char: ord(char.lower()[0]) if char.isalpha() else 0,
        np.uint32,
    )
    for start in range(0, len(text_ids), _NGRAM_CHUNK_SIZE):
        chunk_text_ids = text_ids[start : start + _NGRAM_CHUNK_SIZE]
        rolling_hash = np.zeros(len(chunk_text_ids), np.uint64)
        for order in range(1, max(orders) + 1):
            rolling_hash += letters[start + order - 1 :][: len(chunk_text_ids)]
            rolling_hash *= HASH_MULTIPLIER
            if order in orders:
                has_letter = rolling_hash != 0
                yield chunk_text_ids[has_letter], mix64(
                    rolling_hash[has_letter] + np.uint64(order)
                )


def _hash_to_slots(ngrams: np.ndarray, slot_bits: int) -> Iterator[np.ndarray]:
    """Yield the n-grams' slot indices for each hash function."""
    for _ in range(_NUM_HASHES):
        ngrams = ngrams * HASH_MULTIPLIER
        yield (ngrams >> (64 - slot_bits)).view(np.int64)


def _count_ngrams(
    orders: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            hash_chunks = (
                hashes
                for batch_slice in iter_batch_slices(texts)
                for _, hashes in _iter_ngram_hashes(texts[batch_slice], orders)
            )
            partial_counts = [
                np.unique(hashes, return_counts=True) for hashes in hash_chunks
            ]
            ngrams, counts = sum_by_key(*map(np.concatenate, zip(*partial_counts)))
            columns = {
                "lang": pa.repeat(lang, len(ngrams)),
                "ngram": ngrams.view(np.int64),
                "count": counts,
            }
            yield pa.record_batch(columns)


def _build_bit_masks(
    slot_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the 64-bit word indices and masks that insert each n-gram into the filter for language ``number``."""
    for batch in batches:
        plane, bit = np.divmod(batch["number"].to_numpy(), 8)
        for slots in _hash_to_slots(
            batch["ngram"].to_numpy().view(np.uint64), slot_bits
        ):
            word, byte = np.divmod((plane << slot_bits) + slots, 8)
            yield pa.record_batch(
                {"word": word, "mask": np.int64(1) << (8 * byte + bit)}
            )


def _build_filters(
    lang_ngrams: DataFrame, n_languages: int, max_bytes: int
) -> np.ndarray:
    n_planes = math.ceil(n_languages / 8)
    max_ngrams = (
        lang_ngrams.groupBy("number").count().agg(F.max("count")).first()[0] or 1
    )
    target_bits = math.ceil(math.log2(max_ngrams * _SLOTS_PER_NGRAM))
    slot_bits = max(3, min(target_bits, int(math.log2(max_bytes / n_planes))))
    masks = lang_ngrams.mapInArrow(
        partial(_build_bit_masks, slot_bits), "word long, mask long"
    )
    merged_masks = masks.groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    words = np.zeros((n_planes << slot_bits) // 8, "<i8")
    words[merged_masks["word"].to_numpy()] = merged_masks["mask"].to_numpy()
    return words.view(np.uint8).reshape(n_planes, -1)


def _count_filter_hits(
    filters: np.ndarray, orders: Sequence[int], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total n-gram count and its filter hit count per language bit."""
    totals = np.zeros(len(texts))
    hits = np.zeros((len(texts), len(filters), 8))
    for text_ids, hashes in _iter_ngram_hashes(texts, orders):
        totals += np.bincount(text_ids, minlength=len(texts))
        slots = list(_hash_to_slots(hashes, int(math.log2(filters.shape[1]))))
        for plane_idx, plane in enumerate(filters):
            masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
            mask_counts = np.bincount(
                text_ids * 256 + masks, minlength=256 * len(texts)
            ).reshape(-1, 256)
            hits[:, plane_idx] += mask_counts @ _BITS_OF_BYTE
    return totals, hits.reshape(len(texts), -1)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom ``filters`` for ``languages``, most common first. Language ``n`` is bit ``n % 8`` in row ``n // 8``."""

    languages: tuple[str, ...]
    filters: np.ndarray
    orders: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        orders: Sequence[int] = (2, 4),
        *,
        min_frequency: float = 1e-7,
        min_ratio: float = 0.25,
        max_bytes: int = 2**26,
    ) -> Self:
        """Fit the filters on the full ``text`` of every row with a non-null ``lang``.

        An n-gram is added to a language if its relative frequency there is at least ``min_frequency`` and at least
        ``min_ratio`` times its highest frequency in any language. Otherwise, quotations and boilerplate would add
        every n-gram to every language as the corpus grows. The filters are capped at ``max_bytes``; at the cap
        they still hold all their n-grams but have a higher false positive rate.
        """
        validate_and_configure(docs, "text", "lang")
        labelled = docs.select(F.col("lang").cast("string"), sanitize_text()).dropna()
        counts = labelled.mapInArrow(
            partial(_count_ngrams, orders), "lang string, ngram long, count long"
        )
        counts = materialize(
            counts.groupBy("ngram", "lang").agg(F.sum("count").alias("count")), "ngrams"
        )
        totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
        totals = totals.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
        if len(totals) > MAX_LANGUAGES:
            raise DataError(
                f"The column lang has more than {MAX_LANGUAGES} values, so it does not name languages."
            )
        if not totals:
            return cls((UNDETERMINED,), np.zeros((1, 8), np.uint8), tuple(orders))

        indexed_totals = [(lang_idx, *row) for lang_idx, row in enumerate(totals)]
        ngram_stats = counts.join(
            create_report_df(
                docs.sparkSession,
                indexed_totals,
                "number long, lang string, total long",
            ),
            "lang",
        )
        frequency = F.col("count") / F.col("total")
        threshold = F.greatest(
            F.lit(min_frequency),
            min_ratio * F.max(frequency).over(Window.partitionBy("ngram")),
        )
        lang_ngrams = (
            ngram_stats.withColumn("belongs", frequency >= threshold)
            .filter("belongs")
            .select("number", "ngram")
        )
        filters = _build_filters(
            materialize(lang_ngrams, "members"), len(totals), max_bytes
        )
        return cls(tuple(row.lang for row in totals), filters, tuple(orders))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the filters to a new JSON file."""
        planes = [base64.b64encode(plane).decode() for plane in self.filters]
        SharedPath(spark, path).write_json(
            {"languages": self.languages, "orders": self.orders, "planes": planes}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        saved = SharedPath(spark, path).read_json()
        filters = np.array(
            [
                np.frombuffer(base64.b64decode(plane), np.uint8)
                for plane in saved["planes"]
            ]
        )
        return cls(tuple(saved["languages"]), filters, tuple(saved["orders"]))

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's Bloom filter."""
        set_bits = np.concatenate(
            [
                np.bincount(plane, minlength=256) @ _BITS_OF_BYTE
                for plane in self.filters
            ]
        )
        return (set_bits[: len(self.languages)] / self.filters.shape[1]) ** _NUM_HASHES

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred`` and ``score`` on every row, based only on its full text.

        ``score`` estimates the fraction of the text's n-grams in the language, corrected for false positives.
        Ties go to the more common language. Texts that are null or have no letters get ``und`` with score 0,
        as do all texts if there was no training data.
        """
        validate_and_configure(docs, "text")
        filters_bc = docs.sparkSession.sparkContext.broadcast(self.filters)
        labels = np.array(self.languages, object)
        orders = self.orders
        fp_rates = self.false_positive_rates()

        def predict(texts: pa.Array) -> pa.StructArray:
            totals, hits = _count_filter_hits(filters_bc.value, orders, texts)
            hit_rates = hits[:, : len(labels)] / np.maximum(totals, 1)[:, None]
            scores = np.clip(
                (hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1
            )
            best_lang = np.where(
                totals > 0, labels[scores.argmax(axis=1)], UNDETERMINED
            )
            return pa.StructArray.from_arrays(
                [pa.array(best_lang, pa.string()), scores.max(axis=1)],
                ["lang", "score"],
            )

        predictions = nest_columns(
            docs,
            verdict=map_text_batches(
                predict, "lang string, score double", _BATCH_BYTES
            ),
        )
        return unnest_columns(
            predictions, lang_pred=F.col("verdict.lang"), score=F.col("verdict.score")
        )
