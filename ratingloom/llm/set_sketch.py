"""SetSketch (Ertl, 2021): mergeable like HyperLogLog and locality-sensitive like MinHash. Runs on executors.

Each set element generates an exponentially distributed value for each register. A register stores the
minimum, quantized on a geometric scale.
"""

import math

import numpy as np

from ratingloom.llm.words import HASH_MULTIPLIER, mix64

NUM_REGISTERS = 256

# The paper's parameters for two-byte registers: the quantization base and the exponential rate.
_BASE = 1.001
_RATE = 20.0
_POINTS_PER_BATCH = 2**15
_PAIRS_PER_BATCH = 2**10


def sketch_sets(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set. ``elements`` holds the concatenated 64-bit hashes of all sets.

    Each element's samples are generated in ascending order with exponential spacings and assigned to
    random registers. An element is pruned once its samples exceed every register minimum of its set,
    which for a large set happens after the first sample.
    """
    minima = np.full((len(sizes), NUM_REGISTERS), np.inf)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    latest = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        steps = min(max(1, _POINTS_PER_BATCH // len(elements)), NUM_REGISTERS)
        bits = mix64(
            elements
            + np.arange(num_drawn + 1, num_drawn + steps + 1, dtype=np.uint64)[:, None]
            * HASH_MULTIPLIER
        )
        samples = np.log(((bits >> 11).view(np.int64) + 1) * 2.0**-53) / (
            -_RATE * NUM_REGISTERS
        )
        for step_samples in samples:
            step_samples += latest
            latest = step_samples
        register_indices = set_ids * NUM_REGISTERS + (bits & (NUM_REGISTERS - 1)).view(
            np.int64
        )
        np.minimum.at(minima.reshape(-1), register_indices.ravel(), samples.ravel())
        active = np.flatnonzero(latest < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        latest = latest[active]
        num_drawn = num_drawn + steps
    with np.errstate(divide="ignore"):
        return np.clip(
            np.floor(1 - np.log(minima) / math.log(_BASE)), 0, 2**16 - 1
        ).astype(np.uint16)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate at ``similarity`` is at most ``miss_rate``."""
    widths = range(1, NUM_REGISTERS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - similarity**width) ** (NUM_REGISTERS // width) <= miss_rate
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return each sketch's LSH keys: a signed 64-bit hash of every band's index and register values."""
    num_bands = NUM_REGISTERS // width
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * HASH_MULTIPLIER
    for row in range(width):
        keys = mix64(keys + registers[:, row : num_bands * width : width])
    return keys.view(np.int64)


class JointLikelihood:
    """Likelihood of the Jaccard similarity of set pairs, given their registers and known cardinalities.

    Each left register is greater than, less than or equal to its right counterpart. The three counts
    are multinomial, with probabilities determined by the similarity and the cardinalities.
    """

    def __init__(
        self,
        registers: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ):
        self._differing = np.empty((2, len(left)))
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            batch_slice = slice(start, start + _PAIRS_PER_BATCH)
            left_registers = registers[left[batch_slice]]
            right_registers = registers[right[batch_slice]]
            for side, is_greater in enumerate(
                [left_registers > right_registers, right_registers > left_registers]
            ):
                self._differing[side, batch_slice] = np.bitwise_count(
                    is_greater.view(np.uint64)
                ).sum(axis=1)
        self._equal = NUM_REGISTERS - self._differing.sum(axis=0)
        self._shares = np.stack([sizes[left], sizes[right]]) / (
            sizes[left] + sizes[right]
        )

    def at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return each pair's log-likelihood at the given similarity."""
        exclusive_fractions = self._shares - self._shares[::-1] * similarity
        p_greater = np.maximum(
            -np.log1p(exclusive_fractions * (1 / _BASE - 1)) / math.log(_BASE), 1e-300
        )
        p_equal = np.maximum(1 - p_greater.sum(axis=0), 1e-300)
        return (self._differing * np.log(p_greater)).sum(axis=0) + self._equal * np.log(
            p_equal
        )

    def estimate(self) -> np.ndarray:
        """Return each pair's maximum likelihood similarity, using the paper's closed form for a base close to 1."""
        terms = self._shares**2 * (self._equal + self._differing[::-1])
        product = self._shares.prod(axis=0)
        root = np.sqrt(
            (terms[0] - terms[1]) ** 2 + 4 * self._differing.prod(axis=0) * product**2
        )
        return (terms.sum(axis=0) - root) / (2 * NUM_REGISTERS * product)

    def may_reach(self, similarity: float, miss_rate: float) -> np.ndarray:
        """Flag pairs whose estimate meets ``similarity`` or has a likelihood ratio to it of at most ``1 / miss_rate``."""
        estimate = self.estimate()
        return (estimate >= similarity) | (
            self.at(estimate) - self.at(similarity) <= -math.log(miss_rate)
        )
