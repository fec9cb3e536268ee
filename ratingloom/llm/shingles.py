"""Word shingling and near-duplicate matching within bounded groups of texts. Runs on executors."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ratingloom.llm import set_sketch
from ratingloom.llm.components import find_local_components
from ratingloom.llm.words import (
    BATCH_BYTES,
    Words,
    offsets,
    run_starts,
    runs,
    iter_batch_slices,
    weights,
)
from ratingloom.operators.arrays import concatenated_ranges, from_matrix

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, content binary, bands array<long>"
LINK_SCHEMA = "node long, root long"
OWNER_SCHEMA = "part long, shingles array<long>, owners array<long>"

_PAIRS_PER_BATCH = 2**16
_COMMON_SHINGLES = 2**11
_SHARED = -1


class ShingleSets:
    """The distinct shingles of each text as sorted 64-bit hashes, concatenated in text order.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle of all its words.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = Words(pc.ascii_lower(texts))
        is_start = (words.after >= width - 1) | (words.before == 0)
        hashes = words.windows(width)[is_start]
        text_ids = words.text_of[is_start]
        for text_slice in runs(text_ids):
            hashes[text_slice].sort()
        is_first = np.zeros(len(hashes), bool)
        is_first[run_starts(hashes)] = is_first[run_starts(text_ids)] = True
        self.hashes = hashes[is_first]
        self.sizes = np.bincount(text_ids[is_first], minlength=len(texts))

    def digests(self) -> list[bytes]:
        """Return a 128-bit hash of each set."""
        bounds = pairwise(offsets(self.sizes).tolist())
        return [xxhash.xxh3_128_digest(self.hashes[start:end]) for start, end in bounds]


class OverlapCounter:
    """Computes intersection sizes between shingle sets.

    The most frequent shingles, which make up most of a near duplicate, are stored in one bitmap per set.
    The rest are stored as lists of ids, omitting shingles that occur in only one set.
    """

    def __init__(self, sets: ShingleSets):
        _, shingle_ids, counts = np.unique(
            sets.hashes, return_inverse=True, return_counts=True
        )
        shared_ids = np.flatnonzero(counts > 1)
        ranks = np.full(len(counts), -1)
        ranks[shared_ids[np.argsort(-counts[shared_ids])]] = np.arange(len(shared_ids))
        ranks = ranks[shingle_ids]
        set_ids = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
        is_sparse = ranks >= _COMMON_SHINGLES
        is_frequent = (ranks >= 0) & (ranks < _COMMON_SHINGLES)

        membership = np.zeros((len(sets.sizes), _COMMON_SHINGLES), bool)
        membership[set_ids[is_frequent], ranks[is_frequent]] = True
        self._bits = np.packbits(membership, axis=1).view(np.uint64)
        self._listed = ranks[is_sparse]
        self._sizes = np.bincount(set_ids[is_sparse], minlength=len(sets.sizes))
        self._offsets = offsets(self._sizes)
        self._marks = np.full(len(shared_ids), -1)

    def count(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Count the shingles that set ``set_id`` shares with each set in ``other_ids``."""
        self._marks[self._listed[self._offsets[set_id] : self._offsets[set_id + 1]]] = (
            set_id
        )
        is_shared = (
            self._marks[
                self._listed[
                    concatenated_ranges(
                        self._offsets[other_ids], self._sizes[other_ids]
                    )
                ]
            ]
            == set_id
        )
        bitmap_overlap = np.bitwise_count(
            self._bits[set_id] & self._bits[other_ids]
        ).sum(axis=1, dtype=np.int64)
        return bitmap_overlap + np.diff(
            offsets(is_shared)[offsets(self._sizes[other_ids])]
        )


@dataclass(frozen=True)
class NearDuplicateMatcher:
    """Matches texts whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``similarity``.

    For a pair exactly at the threshold, LSH banding and the sketch estimate each have a false negative
    rate of at most ``miss_rate``. The rate drops sharply for more similar pairs.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5

    def __post_init__(self):
        if not (
            0 < self.similarity <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                f"The similarity and miss rate must lie between 0 and 1, and shingles have words: {self}."
            )

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute a signature (``SIGNATURE_SCHEMA``) for each row of ``doc_id`` and ``text``."""
        band_width = set_sketch.band_width(self.similarity, self.miss_rate)
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], BATCH_BYTES // 4):
                sets = ShingleSets(batch["text"][batch_slice], self.shingle_words)
                bands = set_sketch.band_keys(
                    set_sketch.sketch_sets(sets.hashes, sets.sizes), band_width
                )
                columns = [
                    batch["doc_id"][batch_slice],
                    sets.sizes,
                    sets.digests(),
                    from_matrix(bands),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "n_shingles", "content", "bands"]
                )

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare texts within each tile and yield a minimal set of edges connecting the labels of similar texts.

        Input rows have ``tile``, ``side``, ``label`` and ``text`` and must be sorted by ``tile``. Side 0 is
        compared with itself and side 1 with side 2. Texts with the same label are already connected.
        """
        for batch in _rebatch_by_tile(batches):
            labels = batch["label"].to_numpy()
            sets = ShingleSets(batch["text"], self.shingle_words)
            pairs = _tile_pairs(batch["tile"].to_numpy(), batch["side"].to_numpy())
            left, right = self._plausible_pairs(sets, pairs, labels)
            nodes, roots = find_local_components(
                labels, self._confirm(sets, left, right, labels)
            )
            yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)

    def list_owners(
        self, num_partitions: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Convert rows of ``member`` and ``text`` to hash-partitioned lists of distinct shingles and their owners."""
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                sets = ShingleSets(batch["text"][batch_slice], self.shingle_words)
                members = np.repeat(batch["member"][batch_slice].to_numpy(), sets.sizes)
                shingles, owners = _find_unique_owners(
                    sets.hashes.view(np.int64), members
                )
                partition_ids = (shingles >> 32) * num_partitions >> 32
                bounds = np.append(run_starts(partition_ids), len(partition_ids))
                list_arrays = [
                    pa.ListArray.from_arrays(bounds, column)
                    for column in (shingles, owners)
                ]
                yield pa.record_batch(
                    [partition_ids[bounds[:-1]], *list_arrays],
                    ["part", "shingles", "owners"],
                )

    def _plausible_pairs(
        self, sets: ShingleSets, pairs: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        registers = set_sketch.sketch_sets(sets.hashes, sets.sizes)
        candidates = [pairs[:, :0]]
        for start in range(0, pairs.shape[1], _PAIRS_PER_BATCH):
            batch = pairs[:, start : start + _PAIRS_PER_BATCH]
            min_sizes = sets.sizes[batch].min(axis=0)
            max_sizes = sets.sizes[batch].max(axis=0)
            batch = batch[
                :,
                (labels[batch[0]] != labels[batch[1]])
                & (min_sizes > 0)
                & self._reaches(min_sizes, max_sizes),
            ]
            likelihood = set_sketch.JointLikelihood(registers, sets.sizes, *batch)
            candidates.append(
                batch[:, likelihood.may_reach(self.similarity, self.miss_rate)]
            )
        return np.concatenate(candidates, axis=1)

    def _confirm(
        self, sets: ShingleSets, left: np.ndarray, right: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Merge the labels of pairs that pass an exact Jaccard check, skipping pairs that are already connected."""
        labels = labels.copy()
        overlap_counter = OverlapCounter(sets)
        for pair_slice in runs(left):
            set_id = left[pair_slice.start]
            other_ids = right[pair_slice]
            other_ids = other_ids[labels[other_ids] != labels[set_id]]
            if len(other_ids):
                overlap = overlap_counter.count(set_id, other_ids)
                matched_ids = other_ids[
                    self._reaches(
                        overlap, sets.sizes[set_id] + sets.sizes[other_ids] - overlap
                    )
                ]
                for label in np.unique(labels[matched_ids]):
                    labels[labels == label] = labels[set_id]
        return labels

    def _reaches(self, part: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Check whether ``part / total`` meets the similarity threshold, using integer arithmetic so ties pass."""
        threshold = Fraction(self.similarity).limit_denominator(10**6)
        return part * threshold.denominator >= total * threshold.numerator


def _find_unique_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and their owners, with ``_SHARED`` for those that occur more than once."""
    distinct, first_indices, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    return distinct, np.where(counts == 1, owners[first_indices], _SHARED)


def count_own_shingles(part: pa.Table) -> pa.Table:
    """Count the shingles unique to each ``member`` in one partition of ``NearDuplicateMatcher.list_owners`` output."""
    _, owners = _find_unique_owners(
        *(pc.list_flatten(part[name]).to_numpy() for name in ("shingles", "owners"))
    )
    return pa.table(
        list(np.unique(owners[owners != _SHARED], return_counts=True)),
        ["member", "own"],
    )


def _tile_pairs(tiles: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Return the row index pairs to compare, as an array of shape (2, n)."""
    pairs = []
    for tile_slice in runs(tiles):
        side = sides[tile_slice]
        pair_mask = np.outer(side == 1, side == 2) | np.triu(
            np.outer(side == 0, side == 0), 1
        )
        pairs.append(np.array(np.nonzero(pair_mask), np.int32) + tile_slice.start)
    return np.concatenate(pairs, axis=1)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``tile`` so that no tile spans multiple batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        starts = run_starts(combined["tile"].to_numpy())
        chunk_ids = offsets(weights(combined["text"]))[starts] // (BATCH_BYTES // 4)
        chunks = [
            combined[span]
            for span in runs(
                np.repeat(chunk_ids, np.diff(starts, append=len(combined)))
            )
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending
