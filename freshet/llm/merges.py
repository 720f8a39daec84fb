"""Check which pairs of pieces can be adjacent in a BPE encoding.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair, re-encoded on its
own, yields the same two pieces. A text's encoding is the unique segmentation with this property.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa

_NO_MERGE_RANK = np.inf
_NO_SYMBOL = 0


class MergeOrder:
    """The sequence of merges that builds each piece from its characters, lowest rank first.

    Each piece has one step per merge plus a terminal step. A step records the current first and
    last symbols and the rank of the next merge. `reachable` holds the ids of the pieces whose
    characters merge into a single symbol.
    """

    def __init__(
        self, piece_ids: Mapping[str, int], ranks: Mapping[str, float], ids: int
    ):
        symbols = {
            text: i
            for i, text in enumerate(sorted({*piece_ids, *"".join(piece_ids)}), 1)
        }
        # Step 0 is a sentinel that never merges, used for byte pieces and start of text (index -1).
        steps = [(_NO_SYMBOL, _NO_SYMBOL, _NO_MERGE_RANK)]
        self._first_step = np.zeros(ids + 1, np.int64)
        self.reachable = set()
        for text, piece_id in piece_ids.items():
            self._first_step[piece_id], parts, rank = len(steps), list(text), None
            while rank != _NO_MERGE_RANK:
                pair_ranks = [
                    ranks.get(left + right, _NO_MERGE_RANK)
                    for left, right in pairwise(parts)
                ]
                rank = min(pair_ranks, default=_NO_MERGE_RANK)
                steps.append((symbols[parts[0]], symbols[parts[-1]], rank))
                if rank != _NO_MERGE_RANK:
                    merge_pos = pair_ranks.index(rank)
                    parts[merge_pos] += parts.pop(merge_pos + 1)
            if len(parts) == 1:
                self.reachable.add(piece_id)
        self._heads, self._tails, self._next_ranks = map(
            np.array, zip(*steps, strict=True)
        )

        merge_ranks = {np.iinfo(np.int64).max: _NO_MERGE_RANK}
        for text in piece_ids:
            for split in range(1, len(text)):
                if text[:split] in symbols and text[split:] in symbols:
                    merge_ranks[symbols[text[:split]] << 32 | symbols[text[split:]]] = (
                        ranks[text]
                    )
        self._joins, self._join_ranks = map(
            np.array, zip(*sorted(merge_ranks.items()), strict=True)
        )

    def can_adjoin(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the piece pairs for which BPE applies no merge across the boundary.

        Replays the merge steps of both pieces in rank order. Ties go to the leftmost merge.
        """
        pairs = pa.array(
            self._first_step[left] << 32 | self._first_step[right]
        ).dictionary_encode()
        left, right = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
        is_valid = np.ones(len(left), bool)
        active = np.arange(len(left))
        while len(active):
            merge_key = self._tails[left] << 32 | self._heads[right]
            idx = np.searchsorted(self._joins, merge_key)
            boundary_rank = np.where(
                self._joins[idx] == merge_key, self._join_ranks[idx], _NO_MERGE_RANK
            )
            left_rank = self._next_ranks[left]
            right_rank = self._next_ranks[right]
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            is_valid[active[crosses_boundary]] = False
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            pending = np.flatnonzero(
                ~crosses_boundary
                & (np.minimum(left_rank, right_rank) != _NO_MERGE_RANK)
            )
            active = active[pending]
            left = left[pending]
            right = right[pending]
        return is_valid[pairs.indices.to_numpy()]
