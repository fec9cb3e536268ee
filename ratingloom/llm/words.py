"""Flat-array representation of the words in a text batch, with hashing and counting helpers. Runs on executors."""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 2**21
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Per-row overhead added to the text size, so batches of empty texts are also bounded.
_ROW_BYTES = 256


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal values."""
    return (
        slice(start, end)
        for start, end in pairwise([*run_starts(values).tolist(), len(values)])
    )


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each segment's start offset, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def weights(texts: pa.Array) -> np.ndarray:
    """Return each text's size in bytes for batching, including per-row overhead."""
    return pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES


def iter_batch_slices(
    texts: pa.Array, target_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each exceeding ``target_bytes`` by at most its last text."""
    return runs(offsets(weights(texts))[:-1] // target_bytes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of the values for each key."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(values[order], starts)


def count_occurrences(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the frequency of each hash within its group."""
    keys = hashes + mix64(group_ids.astype(np.uint64))
    order = np.argsort(keys)
    run_lengths = np.diff(run_starts(keys[order]), append=len(keys))
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.repeat(run_lengths, run_lengths)
    return counts


class Words:
    """The words of a batch of texts, flattened in text order. Null texts have no words.

    ``ids`` holds each word's index in ``vocabulary``, and ``text_of`` holds the index of its text.
    ``counts`` holds the word count of each text.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        flat_words = word_lists.flatten()
        is_word = pc.binary_length(flat_words).to_numpy() > 0
        encoded = flat_words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()[is_word]
        self.text_of = pc.list_parent_indices(word_lists).to_numpy()[is_word]
        self.counts = np.bincount(self.text_of, minlength=len(texts))

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes[self.ids]

    @cached_property
    def before(self) -> np.ndarray:
        """The number of words preceding each word in its text."""
        return np.arange(len(self.ids)) - np.repeat(
            offsets(self.counts)[:-1], self.counts
        )

    @cached_property
    def after(self) -> np.ndarray:
        """The number of words following each word in its text."""
        return np.repeat(self.counts - 1, self.counts) - self.before

    def windows(self, width: int) -> np.ndarray:
        """Hash the ``width``-word n-gram starting at each word, truncated at the end of its text."""
        ngram_hashes = self.hashes.copy()
        for shift in range(1, width):
            ngram_hashes *= HASH_MULTIPLIER
            ngram_hashes[:-shift] += self.hashes[shift:] * (
                self.after[:-shift] >= shift
            )
        return mix64(ngram_hashes)

    def repeated(self, width: int) -> np.ndarray:
        """Flag the words covered by a ``width``-word n-gram that occurs more than once in the same text."""
        is_repeat_start = (self.after >= width - 1) & (
            count_occurrences(self.windows(width), self.text_of) > 1
        )
        is_covered = is_repeat_start.copy()
        for shift in range(1, width):
            is_covered[shift:] |= is_repeat_start[:-shift]
        return is_covered

    def total(self, per_word_counts: np.ndarray) -> np.ndarray:
        """Sum per-word counts for each text."""
        return np.diff(offsets(per_word_counts)[offsets(self.counts)])


def code_points(texts: list[str]) -> np.ndarray:
    """Return the Unicode code points of the concatenated texts."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")


def map_characters(char_codes: np.ndarray, func, dtype) -> np.ndarray:
    """Apply a per-character function to code points, calling it once per distinct character."""
    lookup_table = np.bincount(char_codes)
    distinct_codes = np.flatnonzero(lookup_table)
    lookup_table[distinct_codes] = [func(chr(code)) for code in distinct_codes]
    return lookup_table.astype(dtype)[char_codes]
