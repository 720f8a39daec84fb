"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across buckets.

Multikey quicksort orders suffixes by their first few bytes, which resolves most of them. Groups
still tied tend to share long prefixes and go into blind tries, where a suffix is compared in full
only with the leaf that its branching bits lead to. Each iteration advances all groups by one step.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from freshet.llm.arrays import sizes_to_offsets
from freshet.llm.words import sliding_uint64

SHALLOW_BYTES = 16

_COMPARISON_BATCH_SIZE = 1 << 19
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def rank_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's rank, ordered by bucket and then by its first `depth` bytes.

    Tied suffixes share their minimum rank. `buckets` must be small integers, and every suffix must
    be at least `depth` bytes long.
    """
    ranks = sizes_to_offsets(np.bincount(buckets))[buckets]
    shuffled = np.random.default_rng(0).permutation(len(starts))
    shallow_depth = min(SHALLOW_BYTES, depth - depth % 8)
    if shallow_depth:
        _multikey_quicksort(
            sliding_uint64(data, ">"), starts, ranks, shuffled, buckets, shallow_depth
        )
    tied = shuffled[np.bincount(ranks)[ranks[shuffled]] > 1]
    if len(tied):
        groups = np.cumsum(np.bincount(ranks[tied]) > 0)[ranks[tied]] - 1
        ranks[tied] += _BlindTries(data, starts[tied], groups, depth).ranks()
    return ranks


def _multikey_quicksort(
    keys: np.ndarray,
    starts: np.ndarray,
    ranks: np.ndarray,
    active: np.ndarray,
    buckets: np.ndarray,
    max_depth: int,
) -> None:
    """Refine `ranks` in place up to `max_depth` bytes, comparing eight bytes at a time.

    A group's last `active` suffix is its pivot. The group is partitioned into keys less than, equal
    to and greater than the pivot, and only the equal partition advances to the next eight bytes.
    """
    group = buckets[active]
    depths = np.zeros(buckets.max(initial=0) + 1, np.int64)
    while len(active):
        key = keys[starts[active] + depths[group]].astype(np.uint64)
        pivots = np.empty(len(depths), np.uint64)
        pivots[group] = key
        pivot = pivots[group]
        partition = 3 * group + (key >= pivot) + (key > pivot)
        sizes = np.bincount(partition, minlength=3 * len(depths))
        offsets = sizes_to_offsets(sizes)
        ranks[active] += offsets[partition] - offsets[3 * group]
        depths = np.repeat(depths, 3)
        depths[1::3] += 8
        unresolved = (sizes > 1) & (depths < max_depth)
        remaining = np.flatnonzero(unresolved[partition])
        active = active[remaining]
        depths = depths[unresolved]
        group = np.cumsum(unresolved)[partition[remaining]] - 1


class _BlindTries:
    """A binary Patricia trie per group of suffixes. Nodes store only their branching bit position.

    With n suffixes, node i < n is the leaf of suffix i, and node n + i is the branch created by
    inserting it. That branch's children are in slots 2i and 2i + 1. Roots start at slot 2n.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
    ):
        self._data = data
        self._starts = starts
        self._count = len(starts)
        self._end = 8 * depth
        self._prefixes = sliding_window_view(data, depth)
        self._bits = np.full(2 * self._count, self._end)
        self._slots = np.zeros(2 * self._count + groups.max() + 1, np.int64)
        self._leaves = np.arange(self._count)
        self._slots[2 * self._count + groups] = self._leaves
        self._insert(self._leaves.copy(), 2 * self._count + groups)

    def _insert(self, suffix: np.ndarray, slot: np.ndarray) -> None:
        """Insert all suffixes, one per slot per iteration. Equal suffixes share a leaf."""
        crit_bit = self._compare_blindly(suffix, slot)
        while len(pending := np.flatnonzero(crit_bit < self._end)):
            suffix = suffix[pending]
            crit_bit = crit_bit[pending]
            slot = self._descend(suffix, slot[pending], crit_bit)

            # If another suffix has since branched at the same bit, its subtree has a closer leaf.
            stale = self._bits[self._slots[slot]] == crit_bit
            crit_bit[stale] = self._compare_blindly(suffix[stale], slot[stale])

            ready = np.flatnonzero(~stale)
            ready = ready[np.unique(slot[ready], return_index=True)[1]]
            new_leaf = suffix[ready]
            side = self._bit(suffix[ready], crit_bit[ready])
            self._bits[self._count + new_leaf] = crit_bit[ready]
            self._slots[2 * new_leaf + side] = self._leaves[new_leaf] = new_leaf
            self._slots[2 * new_leaf + 1 - side] = self._slots[slot[ready]]
            self._slots[slot[ready]] = self._count + new_leaf
            crit_bit[ready] = self._end

    def _bit(self, suffix: np.ndarray, position: np.ndarray) -> np.ndarray:
        return (
            self._data[self._starts[suffix] + (position >> 3)] >> 7 - (position & 7) & 1
        )

    def _descend(
        self, suffix: np.ndarray, slot: np.ndarray, stop_bit: np.ndarray
    ) -> np.ndarray:
        """Return the slot each suffix reaches by following the branches before `stop_bit`."""
        slot, active = slot.copy(), np.arange(len(slot))
        while len(active):
            node = self._slots[slot[active]]
            can_descend = self._bits[node] < stop_bit[active]
            active = active[can_descend]
            node = node[can_descend]
            slot[active] = 2 * (node - self._count) + self._bit(
                suffix[active], self._bits[node]
            )
        return slot

    def _compare_blindly(self, suffix: np.ndarray, slot: np.ndarray) -> np.ndarray:
        """Return the first bit where each suffix differs from the leaf it reaches, or `_end`."""
        crit_bit = np.full(len(suffix), self._end)
        leaf = self._leaves[suffix] = self._slots[self._descend(suffix, slot, crit_bit)]
        to_compare = np.flatnonzero(leaf != suffix)
        for batch in np.array_split(
            to_compare, 1 + len(to_compare) * self._end // 8 // _COMPARISON_BATCH_SIZE
        ):
            diffs = self._prefixes[self._starts[suffix[batch]]]
            diffs ^= self._prefixes[self._starts[leaf[batch]]]
            byte_idx = diffs.astype(bool).argmax(axis=1)
            first_diff = diffs[np.arange(len(batch)), byte_idx]
            crit_bit[batch] = np.where(
                first_diff, 8 * byte_idx + _LEADING_ZEROS[first_diff], self._end
            )
        return crit_bit

    def ranks(self) -> np.ndarray:
        """Return, for each suffix, the number of smaller suffixes in its group."""
        levels, nodes = [], self._slots[2 * self._count :]
        while len(branches := nodes[nodes >= self._count]):
            slot = 2 * (branches - self._count)
            levels.append((branches, self._slots[slot], self._slots[slot + 1]))
            nodes = np.concatenate(levels[-1][1:])
        sizes = np.bincount(self._leaves, minlength=2 * self._count)
        for branches, left, right in reversed(levels):
            sizes[branches] = sizes[left] + sizes[right]
        offsets = np.zeros_like(sizes)
        for branches, left, right in levels:
            offsets[left], offsets[right] = (
                offsets[branches],
                offsets[branches] + sizes[left],
            )
        return offsets[self._leaves]
