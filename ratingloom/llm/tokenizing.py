"""Text tokenization with a Hugging Face tokenizer and a per-word cache. Runs on executors."""

import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ratingloom.llm.words import Words, offsets
from ratingloom.operators.arrays import concatenated_ranges

TOKEN_DTYPE = np.dtype("<u4")

_PROBE_TEXT = " It's 12 o'clock,  and\tall\r\n\nis well . ́É ΟΣ 世界\x0b\x0c! "


class TextEncoder:
    """Encodes texts with the tokenizer serialized in the JSON string ``definition``, adding no special tokens.

    If the tokenizer splits on whitespace and discards it, a text's token ids are those of its words, concatenated.
    In that case results are cached per word, up to ``memory_ids`` token ids, which avoids most of the work.
    Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str, memory_ids: int = 2**23):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory_ids = memory_ids
        self._by_word = np.array_equal(
            self._ask([_PROBE_TEXT])[0], self._ask(_PROBE_TEXT.split())[0]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as packed ``TOKEN_DTYPE`` bytes. Null texts produce no tokens."""
        token_ids, counts = (
            self._from_words(Words(texts))
            if self._by_word
            else self._ask(texts.fill_null("").to_pylist())
        )
        return [
            token_ids[start:end].tobytes()
            for start, end in pairwise(offsets(counts).tolist())
        ]

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(encoded), TOKEN_DTYPE), np.fromiter(
            map(len, encoded), np.int64
        )

    def _forget(self) -> None:
        # Cached word hashes are sorted and end with a sentinel. Each maps to the offset and length of its token ids.
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._starts, self._sizes = np.zeros(1, np.int32), np.zeros(1, np.int32)
        self._ids = np.empty(0, TOKEN_DTYPE)

    def _from_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) > self._memory_ids:
            self._forget()
        order = np.argsort(words.vocabulary_hashes)
        hashes = words.vocabulary_hashes[order]
        cache_indices = np.searchsorted(self._hashes, hashes)
        is_miss = self._hashes[cache_indices] != hashes
        starts = np.empty(len(order), np.int32)
        sizes = np.empty(len(order), np.int32)
        starts[order], sizes[order] = (
            self._starts[cache_indices],
            self._sizes[cache_indices],
        )

        misses = order[is_miss]
        token_ids, sizes[misses] = self._ask(
            words.vocabulary.take(misses).to_numpy(zero_copy_only=False).tolist()
        )
        starts[misses] = len(self._ids) + offsets(sizes[misses])[:-1]
        self._ids = np.concatenate([self._ids, token_ids])
        self._hashes = np.insert(self._hashes, cache_indices[is_miss], hashes[is_miss])
        self._starts = np.insert(self._starts, cache_indices[is_miss], starts[misses])
        self._sizes = np.insert(self._sizes, cache_indices[is_miss], sizes[misses])

        sizes = sizes[words.ids]
        return self._ids[concatenated_ranges(starts[words.ids], sizes)], words.total(
            sizes
        )
