"""Bags (multisets) of word shingles and their BagMinHash signatures (Ertl, 2018).

A shingle's weight is its frequency, so the discrete weight levels are 1, 2, 3 and so on. Each
(shingle, level) pair has a Poisson process whose points are assigned to random slots. A signature
stores the minimum arrival time per slot over all levels up to each shingle's weight. The
probability that two signatures match in a slot is exactly the bags' weighted Jaccard similarity.

The processes form a hierarchy. One process represents a range of levels at their combined rate,
and is split in half only while its first point is early enough to affect the signature.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feedlake.llm.arrays import (
    GOLDEN_RATIO_64,
    mix,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    split_words,
)

# Arbitrary odd constants that decorrelate the random draws used for different purposes.
_SIDE_SALT = np.uint64(0xA0761D6478BD642F)
_SIBLING_SALT = np.uint64(0xE7037ED1A0B428DB)
_MAX_POINTS = 1 << 16


class ShingleBags(NamedTuple):
    """Hashed `shingles` for a batch of texts, sorted within each text, and the count per text."""

    shingles: np.ndarray
    sizes: np.ndarray

    def firsts(self) -> np.ndarray:
        """Return the index of the first occurrence of each distinct shingle in each bag."""
        is_first = np.ones(len(self.shingles), bool)
        np.not_equal(self.shingles[1:], self.shingles[:-1], out=is_first[1:])
        is_first[lengths_to_offsets(self.sizes)[:-1]] = True
        return np.flatnonzero(is_first)

    def numbered(self) -> np.ndarray:
        """Salt shingles by occurrence index so set intersection equals multiset intersection."""
        occurrence_idx = concat_ranges(
            0, np.diff(self.firsts(), append=len(self.shingles))
        )
        return self.shingles + occurrence_idx.view(np.uint64) * GOLDEN_RATIO_64

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two 64-bit checksums per bag for detecting identical bags."""
        starts = lengths_to_offsets(self.sizes)[:-1]
        return np.add.reduceat(self.shingles, starts), np.add.reduceat(
            mix(~self.shingles), starts
        )


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Hash each text's word shingles. A shorter text, even an empty one, yields one shingle."""
    words = split_words(texts)
    starts = lengths_to_offsets(words.counts + shingle_size)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[offset : offset + len(hashes)]
    sizes = np.maximum(words.counts - shingle_size + 1, 1)
    shingles = mix(hashes[concat_ranges(starts[:-1], sizes)] + GOLDEN_RATIO_64)
    for bag in np.split(shingles, lengths_to_offsets(sizes)[1:-1]):
        bag.sort()
    return ShingleBags(shingles, sizes)


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Return one signature row per bag, holding the minimum arrival time in each slot."""
    first_idx = bags.firsts()
    bag_ids = segment_ids(bags.sizes)[first_idx]
    weights = np.diff(first_idx, append=len(bags.shingles))
    signatures = np.full((len(bags.sizes), num_slots), np.inf)
    # Sampling stops at a time horizon. The few bags left with an empty slot retry with a later one.
    horizon = num_slots * (np.log(num_slots) + 2.5) / bags.sizes
    while len(bag_ids):
        leaves = _split_to_levels(
            _init_root_processes(bag_ids, bags.shingles[first_idx], weights), horizon
        )
        _record_points(leaves, horizon, signatures)
        retry = (signatures.max(axis=1) > horizon)[bag_ids]
        bag_ids = bag_ids[retry]
        first_idx = first_idx[retry]
        weights = weights[retry]
        horizon = 1.5 * horizon
    return signatures


class _Processes(NamedTuple):
    """Poisson processes over the weight levels in (`low`, `high`], each at its first point."""

    bag: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    high: np.ndarray
    time: np.ndarray
    state: np.ndarray

    def where(self, condition: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(condition)
        return _Processes(*(field[indices] for field in self))


def _concatenate(parts: list[_Processes]) -> _Processes:
    return _Processes(*map(np.concatenate, zip(*parts, strict=True)))


def _sample_exponential(state: np.ndarray) -> np.ndarray:
    return -np.log(((state >> 24).view(np.int64) + 0.5) * 2.0**-40)


def _init_root_processes(
    bag_ids: np.ndarray, shingles: np.ndarray, weights: np.ndarray
) -> _Processes:
    """Create root processes for levels 1, 2, 3-4, 5-8 and so on, up to each shingle's weight."""
    root_counts = np.frexp(weights - 1)[1] + 1
    shingle_idx = segment_ids(root_counts)
    high = 1 << concat_ranges(0, root_counts)
    state = mix(shingles[shingle_idx] + mix(high.view(np.uint64)))
    low = high >> 1
    time = _sample_exponential(state) / (high - low)
    return _Processes(
        bag_ids[shingle_idx], weights[shingle_idx], low, high, time, state
    )


def _split_to_levels(processes: _Processes, horizon: np.ndarray) -> _Processes:
    """Bisect processes down to single levels, pruning those past the horizon or above their weight.

    Each half inherits the parent's point with equal probability. Its sibling gets a later point.
    """
    leaves = []
    while len(processes.bag):
        is_relevant = (processes.time <= horizon[processes.bag]) & (
            processes.low < processes.weight
        )
        is_leaf = processes.high - processes.low == 1
        leaves.append(processes.where(is_relevant & is_leaf))
        parent = processes.where(is_relevant & ~is_leaf)
        half = (parent.high - parent.low) >> 1
        shift = half * (mix(parent.state ^ _SIDE_SALT) & 1).view(np.int64)
        sibling_state = mix(parent.state ^ _SIBLING_SALT)
        low = parent.low + shift
        child = parent._replace(low=low, high=low + half, state=mix(parent.state))
        sibling = parent._replace(
            low=parent.high - shift - half,
            high=parent.high - shift,
            time=parent.time + _sample_exponential(sibling_state) / half,
            state=sibling_state,
        )
        processes = _concatenate([child, sibling])
    return _concatenate(leaves)


def _record_points(
    leaves: _Processes, horizon: np.ndarray, signatures: np.ndarray
) -> None:
    """Sample leaf processes until they pass their horizon, updating `signatures` in place.

    When few processes remain, several points are drawn per iteration.
    """
    num_slots = signatures.shape[1]
    row_offsets, limit, state = (
        leaves.bag * num_slots,
        horizon[leaves.bag],
        leaves.state,
    )
    times, draws, num_drawn = leaves.time[None], state[None], 1
    while len(row_offsets):
        slot = ((draws & 0xFFFFFF).view(np.int64) * num_slots) >> 24
        np.minimum.at(signatures.ravel(), (row_offsets + slot).ravel(), times.ravel())
        active_idx = np.flatnonzero(times[-1] <= limit)
        row_offsets, limit, state, last_time = (
            x[active_idx] for x in (row_offsets, limit, state, times[-1])
        )
        count = max(min(num_drawn // 2, _MAX_POINTS // max(len(row_offsets), 1)), 1)
        draws = mix(
            state
            + np.arange(num_drawn, num_drawn + count, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
        )
        times = _sample_exponential(draws)
        times[0] += last_time
        for i in range(1, count):
            times[i] += times[i - 1]
        num_drawn += count
