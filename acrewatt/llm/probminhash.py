"""Weighted shingle sets, their probability Jaccard similarity, and signatures that estimate it.

The similarity is defined in Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of
probability distributions" (2018). It equals the standard Jaccard index when no shingle repeats. The
signatures follow Ertl, "ProbMinHash" (2020), using the interleaved variant of its first algorithm.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from acrewatt.llm.shingles import splitmix64, shingle_hashes

# The text index and shingle hash are packed into one 64-bit key, so a single sort groups by both.
_SHINGLE_BITS = np.uint64(44)

# How many of an arrival's 64 random bits select its slot. The rest determine its waiting time.
_SLOT_BITS = np.uint64(24)


@dataclass(frozen=True)
class WeightedSets:
    """The distinct shingles of several texts in flat arrays. Within a text, hashes are sorted and weights sum to 1."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.offsets[text], self.offsets[text + 1])
        return self.hashes[span], self.weights[span]


def weighted_shingles(texts: pa.Array, width: int) -> WeightedSets:
    """Build shingle sets weighted by 1 + ln(count), so repetition matters but one line cannot dominate a text."""
    hashes, text_idx = shingle_hashes(texts, width)
    mask = (np.uint64(1) << _SHINGLE_BITS) - np.uint64(1)
    keys, counts = np.unique(
        text_idx.astype(np.uint64) << _SHINGLE_BITS | hashes & mask, return_counts=True
    )
    text_idx = (keys >> _SHINGLE_BITS).astype(np.int64)
    weights = 1 + np.log(counts)
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    return WeightedSets(
        keys & mask, weights / np.bincount(text_idx, weights)[text_idx], offsets
    )


def compute_signatures(sets: WeightedSets, num_slots: int) -> np.ndarray:
    """Return `num_slots` shingle hashes per text. Two rows match in a slot with probability equal to their similarity.

    Each shingle seeds a Poisson process whose rate is its weight, and each arrival is assigned a random
    slot. A slot keeps the shingle that arrives first. Sampling stops for a shingle once its arrival time
    exceeds the maximum over its text's slots, so a long text costs about one draw per shingle.
    """
    min_times = np.full(len(sets) * num_slots, np.inf)
    signatures = np.zeros(len(sets) * num_slots, np.uint64)
    text_idx = np.repeat(np.arange(len(sets)), np.diff(sets.offsets))
    hashes = sets.hashes
    rates = sets.weights
    elapsed = np.zeros(len(text_idx))
    num_draws = 0
    while len(hashes):
        draw_idx = np.arange(num_draws, num_draws + max(1, num_draws // 3))
        waits, slot_idx = draw_arrivals(hashes, draw_idx[:, None], num_slots)
        cumulative_waits = elapsed + np.cumsum(waits, axis=0)
        times = (cumulative_waits / rates).ravel()
        flat_idx = (text_idx * num_slots + slot_idx).ravel()
        np.minimum.at(min_times, flat_idx, times)
        min_idx = np.flatnonzero(times == min_times[flat_idx])
        signatures[flat_idx[min_idx]] = hashes[min_idx % len(hashes)]

        active = np.flatnonzero(
            cumulative_waits[-1] / rates
            < min_times.reshape(-1, num_slots).max(axis=1)[text_idx]
        )
        text_idx = text_idx[active]
        hashes = hashes[active]
        rates = rates[active]
        elapsed = cumulative_waits[-1, active]
        num_draws += len(draw_idx)
    return signatures.reshape(-1, num_slots)


def draw_arrivals(
    hashes: np.ndarray, draw_idx: np.ndarray, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit-rate exponential waiting time and the slot for arrival `draw_idx` of each shingle."""
    bits = splitmix64(hashes, draw_idx)
    uniform = ((bits >> _SLOT_BITS).view(np.int64) + 0.5) * 2.0 ** (
        int(_SLOT_BITS) - 64
    )
    slot_idx = (bits & ((np.uint64(1) << _SLOT_BITS) - np.uint64(1))) * np.uint64(
        num_slots
    ) >> _SLOT_BITS
    return -np.log(uniform), slot_idx.view(np.int64)


def band_keys(sets: WeightedSets, bands: int, rows: int) -> np.ndarray:
    """Return `bands` LSH keys per text. Each key hashes its band index and `rows` signature slots."""
    num_slots = bands * rows
    return (
        splitmix64(compute_signatures(sets, num_slots), np.arange(num_slots))
        .reshape(-1, bands, rows)
        .sum(axis=2)
        .view(np.int64)
    )


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact similarity of two sets: the sum over shared shingles i of 1 / sum_j max(x_j/x_i, y_j/y_i).

    After sorting by x/y, the maximum comes from y for shingles up to i and from x for the rest.
    """
    _, left_idx, right_idx = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    x, y = left[1][left_idx], right[1][right_idx]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )


def similarity_upper_bound(
    left_overlap: np.ndarray, right_overlap: np.ndarray
) -> np.ndarray:
    """Return an upper bound on similarity, given the fraction of each set's weight in shared shingles."""
    product = left_overlap * right_overlap
    return product / np.maximum(
        left_overlap + right_overlap - product, np.finfo(float).tiny
    )
