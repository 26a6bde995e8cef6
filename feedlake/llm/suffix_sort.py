"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for the suffixes of one bucket.

Multikey quicksort sorts the suffixes to a shallow depth. Groups still tied at that depth share a
long prefix, which quicksort would rescan at every partition step. They go into blind tries instead,
where each suffix is compared with just one other, regardless of prefix length. Groups too large for
a trie stay in quicksort until they are small enough. Each step is vectorized across all groups.
"""

from typing import NamedTuple

import numpy as np

from feedlake.llm.arrays import (
    PREFIX_BYTE_MASKS,
    sliding_uint64_view,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)

SHALLOW_BYTES = 16
TRIE_SUFFIXES = 24


class _SuffixGroups(NamedTuple):
    """Unsorted segments of `suffixes`, each with a size, base rank and common prefix length."""

    suffixes: np.ndarray
    sizes: np.ndarray
    ranks: np.ndarray
    depths: np.ndarray


def suffix_ranks(
    data: np.ndarray,
    starts: np.ndarray,
    limit: int,
    shallow: int = SHALLOW_BYTES,
    trie_size: int = TRIE_SUFFIXES,
) -> np.ndarray:
    """Rank the suffixes at `starts` by their first `limit` bytes, giving the inverse suffix array.

    Suffixes that are equal up to `limit` share a rank, so ranks may have gaps. `data` must extend
    at least seven bytes past each suffix's limit.
    """
    ranks = np.zeros(len(starts), np.int64)
    if len(starts) > 1:
        deep_groups = _quicksort(data, starts, limit, shallow, trie_size, ranks)
        if len(deep_groups.sizes):
            depths = np.arange(deep_groups.depths.min(), limit, 8)
            tails = _sort_keys(data, starts[deep_groups.suffixes, None], depths, limit)
            ranks[deep_groups.suffixes] += _BlindTries(
                tails, deep_groups.sizes
            ).places()
    return ranks


def _sort_keys(
    data: np.ndarray, starts: np.ndarray, depths: np.ndarray | int, limit: int
) -> np.ndarray:
    """Return the eight bytes at `depths` of each suffix as uint64 keys that sort bytewise."""
    limit_masks = PREFIX_BYTE_MASKS[np.minimum(limit - depths, 8)]
    return (sliding_uint64_view(data)[starts + depths] & limit_masks).byteswap()


def _quicksort(
    data: np.ndarray,
    starts: np.ndarray,
    limit: int,
    shallow: int,
    trie_size: int,
    ranks: np.ndarray,
) -> _SuffixGroups:
    """Set `ranks` to the base rank of each suffix's group and return the groups left for tries."""
    rng = np.random.default_rng(0)
    zero = np.zeros(1, np.int64)
    suffixes = np.arange(len(starts))
    sizes = zero + len(starts)
    base_ranks = zero
    depths = zero
    keys = _sort_keys(data, starts, 0, limit)
    deep = []
    while len(sizes):
        offsets = lengths_to_offsets(sizes)[:-1]
        pivot = np.repeat(
            keys[offsets + (sizes * rng.random()).astype(np.int64)], sizes
        )
        masks = [keys < pivot, keys > pivot, keys == pivot]
        n_lt, n_gt = (
            np.add.reduceat(mask, offsets, dtype=np.int64) for mask in masks[:2]
        )
        order = np.concatenate([np.flatnonzero(mask) for mask in masks])
        base_ranks = np.concatenate(
            [base_ranks, base_ranks + sizes - n_gt, base_ranks + n_lt]
        )
        depths = np.concatenate([depths, depths, depths + 8])
        sizes = np.concatenate([n_lt, n_gt, sizes - n_lt - n_gt])
        offsets = lengths_to_offsets(sizes)[:-1]

        is_tied = (sizes > 1) & (depths < limit)
        is_deep = is_tied & (depths >= shallow) & (sizes <= trie_size)
        done = np.flatnonzero(~is_tied | is_deep)
        active = np.flatnonzero(is_tied & ~is_deep)
        done_ids = suffixes[order[concat_ranges(offsets[done], sizes[done])]]
        ranks[done_ids] = np.repeat(base_ranks[done], sizes[done])
        deep_ids = done_ids[np.repeat(is_deep[done], sizes[done])]
        deep.append(
            _SuffixGroups(
                deep_ids, sizes[is_deep], base_ranks[is_deep], depths[is_deep]
            )
        )

        # Partitions equal to their pivot come last and advance to their next eight bytes.
        advanced = active[active >= 2 * len(n_lt)]
        new_depths = np.repeat(depths[advanced], sizes[advanced])
        order = order[concat_ranges(offsets[active], sizes[active])]
        suffixes, keys = suffixes[order], keys[order]
        stale_start = len(keys) - len(new_depths)
        keys[stale_start:] = _sort_keys(
            data, starts[suffixes[stale_start:]], new_depths, limit
        )
        sizes = sizes[active]
        base_ranks = base_ranks[active]
        depths = depths[active]
    return _SuffixGroups(*map(np.concatenate, zip(*deep, strict=True)))


class _BlindTries:
    """One compacted binary trie per group of strings, each a row of 64-bit words in `tails`.

    A node stores only the bit position at which its subtrees diverge, not their shared prefix.
    Inserting string i creates node i; a negative link `~i` points to the leaf of string i.
    """

    def __init__(self, tails: np.ndarray, sizes: np.ndarray):
        self.tails, self.sizes = tails, sizes
        count = len(tails)
        offsets = lengths_to_offsets(sizes)[:-1]
        self.bit = np.zeros(count, np.int64)
        self.leaves = np.zeros(count, np.int64)
        # Two child links per node, followed by one root link per group.
        self.links = np.concatenate([np.zeros(2 * count, np.int64), ~offsets])
        self.roots = 2 * count + np.arange(len(sizes))
        for member in range(1, sizes.max()):
            groups = np.flatnonzero(sizes > member)
            self._insert(offsets[groups] + member, self.roots[groups])

    def places(self) -> np.ndarray:
        """Return the 0-based dense rank of each string within its group."""
        ranks = np.zeros(len(self.tails), np.int64)
        strings = np.arange(len(ranks))
        nodes = self.links[self.roots[segment_ids(self.sizes)]]
        while len(strings):
            strings = strings[nodes >= 0]
            nodes = nodes[nodes >= 0]
            branch = self._turn(strings, self.bit[nodes])
            ranks[strings] += branch * self._leaves_below(self.links[2 * nodes])
            nodes = self.links[2 * nodes + branch]
        return ranks

    def _insert(self, strings: np.ndarray, roots: np.ndarray) -> None:
        no_limit = np.full(len(strings), np.iinfo(np.int64).max)
        closest = ~self.links[self._descend(strings, roots, no_limit, grow=0)]
        diff = self.tails[strings] ^ self.tails[closest]
        word_idx = (diff != 0).argmax(axis=1)
        diff = diff[np.arange(len(word_idx)), word_idx]
        is_new = diff != 0
        strings = strings[is_new]
        roots = roots[is_new]
        diff = diff[is_new]
        for shift in (1, 2, 4, 8, 16, 32):
            diff |= diff >> shift
        crit_bits = 64 * word_idx[is_new] + 64 - np.bitwise_count(diff)

        link = self._descend(strings, roots, crit_bits, grow=1)
        branch = self._turn(strings, crit_bits)
        subtree = self.links[link]
        self.bit[strings], self.leaves[strings] = (
            crit_bits,
            self._leaves_below(subtree) + 1,
        )
        self.links[2 * strings + branch] = ~strings
        self.links[2 * strings + 1 - branch] = subtree
        self.links[link] = strings

    def _descend(
        self, strings: np.ndarray, roots: np.ndarray, stop_bits: np.ndarray, grow: int
    ) -> np.ndarray:
        """Return the link to the first leaf, or node at or past `stop_bits`, on each search path."""
        links = roots.copy()
        active = np.arange(len(strings))
        while len(active):
            nodes = self.links[links[active]]
            can_descend = (nodes >= 0) & (self.bit[nodes] < stop_bits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            self.leaves[nodes] += grow
            links[active] = 2 * nodes + self._turn(strings[active], self.bit[nodes])
        return links

    def _turn(self, strings: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (self.tails[strings, bits >> 6].view(np.int64) >> (63 - (bits & 63))) & 1

    def _leaves_below(self, links: np.ndarray) -> np.ndarray:
        return np.where(links >= 0, self.leaves[links], 1)
