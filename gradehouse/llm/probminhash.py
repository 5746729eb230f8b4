"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash (Ertl, 2020)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradehouse.llm import arrays
from gradehouse.llm.arrays import GOLDEN_GAMMA, TokenizedBatch

_REGISTER_BITS = 20
_TIME_BITS = 64 - _REGISTER_BITS

WeightedSet = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class WeightedShingleSets:
    """The distinct shingle hashes of each text in ascending order, weighted by frequency."""

    shingles: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, batch: pa.Array, shingle_size: int) -> WeightedShingleSets:
        """Build shingles of ``shingle_size`` words from ASCII-lowercased texts.

        Shorter texts, including empty ones, are padded to a single shingle.
        """
        words = TokenizedBatch(pc.ascii_lower(batch))
        padded_offsets = arrays.counts_to_offsets(
            np.maximum(words.counts, shingle_size)
        )
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[arrays.concat_ranges(padded_offsets[:-1], words.counts)] = (
            words.hashes()
        )
        counts = np.diff(padded_offsets) - shingle_size + 1
        starts = arrays.concat_ranges(padded_offsets[:-1], counts)
        shingles = arrays.mix(
            arrays.rolling_hashes(padded_hashes, shingle_size)[starts]
        )

        offsets = arrays.counts_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        breaks = shingles[1:] != shingles[:-1]
        breaks[offsets[1:-1] - 1] = True
        run_starts, weights = arrays.runs_from_breaks(breaks, len(shingles))
        return cls(shingles[run_starts], weights, np.searchsorted(run_starts, offsets))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> WeightedSet:
        text_slice = slice(self.bounds[index], self.bounds[index + 1])
        return self.shingles[text_slice], self.weights[text_slice]

    def holders(self) -> np.ndarray:
        """Return the index of the text that each shingle belongs to."""
        return np.arange(len(self)).repeat(np.diff(self.bounds))

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.bounds[:-1])


def compute_signatures(
    shingle_sets: WeightedShingleSets, num_registers: int
) -> np.ndarray:
    """Compute one signature per set. Registers match with probability :func:`probability_jaccard`.

    Each shingle seeds a Poisson process whose rate is its weight. Every arrival is assigned to a
    random register, which keeps the shingle with the earliest arrival. A shingle stops sampling
    once its time exceeds the maximum over its set's registers, so n shingles and m registers need
    about n + m log m arrivals rather than n * m.
    """
    min_times = np.full(len(shingle_sets) * num_registers, np.inf)
    signatures = np.zeros(len(shingle_sets) * num_registers, np.uint64)
    shingles, rates, set_indices = (
        shingle_sets.shingles,
        shingle_sets.weights.astype(float),
        shingle_sets.holders(),
    )
    last_times, num_draws = np.zeros(len(shingles)), 0
    while len(shingles):
        # Shingles in small sets need many arrivals each, so draw more on each iteration.
        draw_indices = np.arange(
            num_draws, num_draws + 1 + num_draws // 3, dtype=np.uint64
        )
        num_draws += len(draw_indices)
        bits = arrays.mix((draw_indices[:, None] + 1) * GOLDEN_GAMMA + shingles)
        uniform = ((bits >> _REGISTER_BITS).view(np.int64) + 0.5) * 0.5**_TIME_BITS
        times = -np.log(uniform) / rates
        for arrivals in times:
            arrivals += last_times
            last_times = arrivals
        register_indices = (bits & (1 << _REGISTER_BITS) - 1).view(
            np.int64
        ) * num_registers >> _REGISTER_BITS
        slots = (set_indices * num_registers + register_indices).ravel()

        np.minimum.at(min_times, slots, times.ravel())
        min_indices = np.flatnonzero(min_times[slots] == times.ravel())
        signatures[slots[min_indices]] = shingles[min_indices % len(shingles)]

        stop_times = min_times.reshape(-1, num_registers).max(axis=1)
        active = np.flatnonzero(last_times < stop_times[set_indices])
        shingles, rates, set_indices, last_times = (
            state[active] for state in (shingles, rates, set_indices, last_times)
        )
    return signatures.reshape(-1, num_registers)


def compute_band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one LSH hash per signature and band, seeded by band so bands do not share buckets."""
    hashes = np.arange(num_bands, dtype=np.uint64)
    for register in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        hashes = arrays.mix(hashes * GOLDEN_GAMMA + register)
    return hashes


def probability_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Return the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i).

    This equals the Jaccard index when no shingle repeats (Moulton and Jiang, 2018).
    """
    (left_shingles, left_weights), (right_shingles, right_weights) = left, right
    right_indices = np.minimum(
        right_shingles.searchsorted(left_shingles), len(right_shingles) - 1
    )
    is_shared = right_shingles[right_indices] == left_shingles
    x = left_weights[is_shared]
    y = right_weights[right_indices[is_shared]]
    # After sorting by x / y, the maximum is the y term for j < i and the x term for j >= i.
    order = (x / y).argsort()
    x, y = x[order], y[order]
    x_terms = left_weights.sum() - x.cumsum() + x
    y_terms = right_weights.sum() - y.sum() + y.cumsum() - y
    return float((1 / (x_terms / x + y_terms / y)).sum())
