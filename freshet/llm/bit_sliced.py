"""A bit-sliced index over one block of integer vectors (Rinfret, O'Neil and O'Neil, 2001).

A numeric column is stored as bit slices: bitmap `s` holds bit `s` of every row, 64 rows per word.
Slice arrays are indexed by slice on the first axis, least significant first, and by word on the
last. All arithmetic uses AND, OR and XOR on whole bitmaps.
"""

from collections.abc import Iterator

import numpy as np

from freshet.llm.arrays import sizes_to_offsets

# Queries are scored in batches, sized so that one slice of their sums has about this many words.
_WORDS_PER_STEP = 1024


def to_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    packed = np.packbits(np.pad(bits, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


def add_slices(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced numbers with a ripple-carry adder. The result has one extra slice."""
    if len(left) < len(right):
        left, right = right, left
    total = np.empty((len(left) + 1, *left.shape[1:]), np.uint64)
    carry = total[-1]
    carry[...] = 0
    for bit_pos, bits in enumerate(left):
        half_sum = bits ^ right[bit_pos] if bit_pos < len(right) else bits
        np.bitwise_xor(half_sum, carry, out=total[bit_pos])
        carry &= half_sum
        if bit_pos < len(right):
            carry |= bits & right[bit_pos]
    return total


def top_k_rows(
    sums: np.ndarray, allowed: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` allowed rows with the largest sums per query, as (query, row) pairs.

    Slices are scanned from the most significant down, tracking rows `confirmed` in the top k and
    rows still `tied` for the remaining slots. Rows tied after the last slice have equal sums, and
    ties are broken by lowest row index.
    """
    confirmed, tied = np.zeros_like(allowed), allowed
    for bits in sums[::-1]:
        candidates = confirmed | (tied & bits)
        exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
        confirmed = np.where(exceeds_k, confirmed, candidates)
        tied = tied & np.where(exceeds_k, bits, ~bits)
    (confirmed_query, confirmed_row), (tied_query, tied_row) = _find_set_bits(
        confirmed
    ), _find_set_bits(tied)
    remaining_slots = k - np.bincount(confirmed_query, minlength=len(confirmed))
    tie_offsets = sizes_to_offsets(np.bincount(tied_query, minlength=len(confirmed)))
    selected = (
        np.arange(len(tied_query)) - tie_offsets[tied_query]
        < remaining_slots[tied_query]
    )
    return np.append(confirmed_query, tied_query[selected]), np.append(
        confirmed_row, tied_row[selected]
    )


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bitmap, word = np.nonzero(bitmaps)
    bits = np.flatnonzero(
        np.unpackbits(bitmaps[bitmap, word].view(np.uint8), bitorder="little")
    )
    return bitmap[bits // 64], 64 * word[bits // 64] + bits % 64


class SlicedBlock:
    """Rows sorted by `ids`, stored as bit `slices` of each attribute minus its minimum, `floor`."""

    def __init__(self, ids: np.ndarray, floor: np.ndarray, slices: np.ndarray):
        self.ids, self.floor = ids, floor
        self.slices = slices.reshape(-1, len(floor), -(-len(ids) // 64))

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "SlicedBlock":
        order = np.argsort(ids, kind="stable")
        floor = vectors.min(axis=0)
        deltas = (vectors[order] - floor).T
        bit_positions = range(max(int(deltas.max()).bit_length(), 1))
        slices = [
            to_bitmaps((deltas >> bit_pos & 1).astype(bool))
            for bit_pos in bit_positions
        ]
        return cls(ids[order], floor, np.stack(slices))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query ids, row ids and inner products for this block's top `k` rows per query."""
        zeros = np.zeros_like(self.slices[:, :1])
        addends = np.concatenate([self.slices, ~self.slices, zeros], axis=1)
        step = max(_WORDS_PER_STEP // self.slices.shape[-1], 1)
        for start in range(0, len(queries), step):
            batch_ids = query_ids[start : start + step]
            weights = queries[start : start + step]
            sums = _weighted_sums(addends, weights)
            allowed = to_bitmaps((self.ids != batch_ids[:, None]) | (not skip_own))
            query_idx, row_idx = top_k_rows(sums, allowed, k)
            bits = sums[:, query_idx, row_idx // 64].view(np.int64) >> row_idx % 64 & 1
            yield batch_ids[query_idx], self.ids[row_idx], self._scores(
                bits, weights, query_idx
            )

    def _scores(
        self, bits: np.ndarray, weights: np.ndarray, query_idx: np.ndarray
    ) -> np.ndarray:
        """Decode sums from `bits` and add each query's constant, using arbitrary-precision ints."""
        weights = weights.astype(object)
        max_delta = (1 << len(self.slices)) - 1
        constants = (
            weights @ self.floor + np.minimum(weights, 0).sum(axis=1) * max_delta
        )
        scores = 2 ** np.arange(len(bits), dtype=object) @ bits + constants[query_idx]
        return scores.clip(-(2**63), 2**63 - 1).astype(np.int64)


def _weighted_sums(addends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute all query-row inner products by shift-and-add, up to a per-query constant.

    `addends` holds the attributes, then their complements for negative weights, then zero.
    """
    num_dims = weights.shape[1]
    addend_idx = np.arange(num_dims) + num_dims * (weights < 0)
    zero = np.zeros((1, len(weights), addends.shape[-1]), np.uint64)
    sums = zero
    for bit_pos in reversed(range(int(np.abs(weights).max()).bit_length())):
        is_set = (np.abs(weights) >> bit_pos & 1).astype(bool)
        max_terms = is_set.sum(axis=1).max(initial=1)
        term_idx = np.sort(np.where(is_set, addend_idx, 2 * num_dims), axis=1)[
            :, :max_terms
        ]
        sums = add_slices(
            np.concatenate([zero, sums]), _tree_sum(addends.take(term_idx.T, axis=1))
        )
        while len(sums) > 1 and not sums[-1].any():
            sums = sums[:-1]
    return sums


def _tree_sum(terms: np.ndarray) -> np.ndarray:
    """Sum bit-sliced numbers along the second axis by pairwise tree reduction."""
    half, remainder = divmod(terms.shape[1], 2)
    if not half:
        return terms[:, 0]
    total = _tree_sum(add_slices(terms[:, :half], terms[:, half : 2 * half]))
    return add_slices(total, terms[:, -1]) if remainder else total
