"""Split texts into passages and extract a fixed-width feature vector for each. Runs on executors."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratingloom.llm.words import (
    Words,
    code_points,
    map_characters,
    count_occurrences,
    offsets,
)

_CHARACTER_TESTS = (
    str.islower,
    str.isupper,
    str.isalpha,
    str.isdigit,
    lambda character: character == ".",
    lambda character: character in ",;:",
    lambda character: character in "!?",
    lambda character: character in "'\"()-",
    lambda character: character in string.punctuation,
    lambda character: True,
)
_MAX_WORD_LENGTH = 16
_WORD_BUCKETS = 64

NUM_FEATURES = len(_CHARACTER_TESTS) + 4 + _MAX_WORD_LENGTH + _WORD_BUCKETS


def _character_class(character: str) -> int:
    return next(
        index
        for index, predicate in enumerate(_CHARACTER_TESTS)
        if predicate(character)
    )


def _class_counts(vocabulary: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Return character counts with one row per character class and one column per vocabulary term."""
    classes = map_characters(
        code_points(vocabulary.to_numpy(zero_copy_only=False).tolist()),
        _character_class,
        np.int64,
    )
    flat_indices = classes * len(lengths) + np.repeat(np.arange(len(lengths)), lengths)
    return np.bincount(
        flat_indices, minlength=len(_CHARACTER_TESTS) * len(lengths)
    ).reshape(len(_CHARACTER_TESTS), -1)


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with ``NUM_FEATURES`` values per passage, and the passage count of each text.

    Each text is split into the fewest passages of roughly equal length with at most ``passage_words`` words;
    a text with no words yields one all-zero passage. Features are the square roots of per-word frequencies
    of character classes, three kinds of repetition, word lengths and hashed words.
    """
    words = Words(texts)
    passage_counts = np.maximum(1, -(-words.counts // passage_words))
    local_passage_ids = (
        words.before * passage_counts[words.text_of] // words.counts[words.text_of]
    )
    passage_ids = offsets(passage_counts)[words.text_of] + local_passage_ids
    num_passages = passage_counts.sum()
    passage_sizes = np.bincount(passage_ids, minlength=num_passages)
    passage_offsets = offsets(passage_sizes)

    def sum_by_passage(per_word: np.ndarray) -> np.ndarray:
        return np.diff(offsets(per_word)[passage_offsets])

    def build_histogram(term_bins: np.ndarray, num_bins: int) -> np.ndarray:
        return np.bincount(
            passage_ids * num_bins + term_bins[words.ids],
            minlength=num_passages * num_bins,
        ).reshape(-1, num_bins)

    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    counts = [
        *(
            sum_by_passage(per_term[words.ids])
            for per_term in _class_counts(words.vocabulary, lengths)
        ),
        sum_by_passage((words.ids == np.roll(words.ids, 1)) & (words.before > 0)),
        sum_by_passage(count_occurrences(words.hashes, passage_ids) > 1),
        sum_by_passage(words.repeated(3)),
        passage_sizes**2 / passage_words,
        build_histogram(np.minimum(lengths, _MAX_WORD_LENGTH) - 1, _MAX_WORD_LENGTH),
        build_histogram(
            (words.vocabulary_hashes % _WORD_BUCKETS).view(np.int64), _WORD_BUCKETS
        ),
    ]
    return (
        np.sqrt(np.column_stack(counts) / np.maximum(passage_sizes, 1)[:, None]).astype(
            np.float32
        ),
        passage_counts,
    )
