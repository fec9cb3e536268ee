"""Inverted multi-index (Babenko and Lempitsky, 2012) over unit vectors.

Each half of a vector has its own codebook, and a cell is a pair of codewords, so two codebooks of
k codewords index k * k cells with only 2 * k distance computations.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

_KMEANS_PASSES = 12
_DISTANCES_PER_BLOCK = 2**20


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector losslessly by a power of two so that squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def directions(vectors: np.ndarray) -> np.ndarray:
    """Normalize the vectors to unit length."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pairwise_cosine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the cosine similarity matrix between ``left`` and ``right`` in double precision."""
    left = rescale_vectors(left)
    right = rescale_vectors(right)
    return (
        left
        @ right.T
        / np.sqrt(np.outer(np.square(left).sum(axis=1), np.square(right).sum(axis=1)))
    )


def _codeword_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Compute squared distances to the codewords, omitting the constant term for each point."""
    return np.square(codebook).sum(axis=1) - 2 * points @ codebook.T


def _split_into_blocks(points: np.ndarray, n_codewords: int) -> list[np.ndarray]:
    return np.array_split(points, 1 + len(points) * n_codewords // _DISTANCES_PER_BLOCK)


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    codebook = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_KMEANS_PASSES):
        labels = np.concatenate(
            [
                _codeword_distances(block, codebook).argmin(axis=1)
                for block in _split_into_blocks(points, k)
            ]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(labels, minlength=k)[:, None]
        np.add.at(sums, labels, points)
        codebook = np.where(counts > 0, sums / np.maximum(counts, 1), codebook)
    return codebook


def is_candidate_pair(left_cells: np.ndarray, right_cells: np.ndarray) -> np.ndarray:
    """Given the probed cells of each pair of vectors, return whether either probes the other's home cell."""
    return (left_cells == right_cells[..., :1]).any(axis=-1) | (
        right_cells == left_cells[..., :1]
    ).any(axis=-1)


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index with two codebooks of equal size."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_codewords: int, rng: np.random.Generator
    ) -> Self:
        """Fit a separate k-means codebook on each half of the normalized sample vectors."""
        halves = np.array_split(directions(sample), 2, axis=1)
        return cls(
            tuple(_kmeans(half, min(n_codewords, len(sample)), rng) for half in halves)
        )

    @property
    def codewords(self) -> int:
        return len(self.codebooks[0])

    def nearest_cells(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the ``count`` nearest cells for each vector, starting with its home cell."""
        blocks = _split_into_blocks(directions(vectors), self.codewords)
        return np.concatenate(
            [np.column_stack(list(self._traverse(block, count))) for block in blocks]
        )

    def _traverse(self, points: np.ndarray, count: int) -> Iterator[np.ndarray]:
        """Yield cells in order of distance using the multi-sequence algorithm, vectorized over all points.

        With each half's codewords sorted by distance, cell distance increases along both the rows and columns
        of the grid. The next nearest cell is therefore the first unvisited cell of some row.
        """
        distances = [
            _codeword_distances(half, codebook)
            for half, codebook in zip(np.array_split(points, 2, axis=1), self.codebooks)
        ]
        row_codes, col_codes = (
            np.argsort(half, axis=1, kind="stable")[:, :count] for half in distances
        )
        row_dists = np.take_along_axis(distances[0], row_codes, axis=1)
        col_dists = np.take_along_axis(distances[1], col_codes, axis=1)
        col_dists = np.pad(col_dists, [(0, 0), (0, 1)], constant_values=np.inf)
        point_idx = np.arange(len(points))
        next_col = np.zeros(row_dists.shape, np.int64)
        frontier = row_dists + col_dists[:, :1]
        for _ in range(min(count, self.codewords**2)):
            row = frontier.argmin(axis=1)
            col = next_col[point_idx, row]
            yield row_codes[point_idx, row] * self.codewords + col_codes[point_idx, col]
            next_col[point_idx, row] += 1
            frontier[point_idx, row] = (
                row_dists[point_idx, row] + col_dists[point_idx, col + 1]
            )
