"""Weighted shingle sets, their probability Jaccard similarity, and ProbMinHash (Ertl, 2020).

The probability Jaccard similarity of x and y is the sum, over their shared shingles i, of
1 / sum_j max(x_j / x_i, y_j / y_i). Without repeated shingles it equals the Jaccard similarity.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from freshet.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    ngram_hashes,
    mix64,
    sizes_to_group_ids,
    concat_ranges,
    run_bounds,
)
from freshet.llm.words import Words

_ARRIVALS_PER_STEP = 1 << 14
_CELLS_PER_PRODUCT = 1 << 21


class ShingleSets:
    """Sorted shingle `hashes` and their frequencies for each text in a batch.

    A shingle is `size` consecutive lowercased words. A shorter text has a single shingle of all its
    words, so null, empty and blank texts match only each other.
    """

    def __init__(self, batch: pa.Array, size: int):
        words = Words.between_spaces(pc.utf8_lower(batch))
        counts = np.maximum(words.counts - size + 1, 1)
        offsets = sizes_to_offsets(counts + size - 1)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        hashes = mix64(ngram_hashes(padded, size)[concat_ranges(offsets[:-1], counts)])
        for text_hashes in np.split(hashes, sizes_to_offsets(counts)[1:-1]):
            text_hashes.sort()
        text_idx = sizes_to_group_ids(counts)
        runs = run_bounds(text_idx, hashes)
        self.hashes = hashes[runs[:-1]]
        self.weights = np.diff(runs)
        self.texts = text_idx[runs[:-1]]
        self.totals = counts
        self.bounds = np.searchsorted(runs, sizes_to_offsets(counts))

    def signatures(self, num_registers: int) -> np.ndarray:
        """Compute ProbMinHash signatures, one row per text.

        Two texts collide in a register with probability equal to their similarity. Each shingle
        drives a Poisson process seeded by its hash, with its weight as the rate. Each arrival is
        assigned to a random register, which keeps the earliest shingle. A shingle is pruned once
        its arrival time exceeds that of every register for its text, which in a long text
        typically happens after the first arrival.
        """
        min_times = np.full(len(self.totals) * num_registers, np.inf)
        signatures = np.zeros(len(min_times), np.uint64)
        active = np.arange(len(self.hashes))
        last_times = np.zeros(len(self.hashes))
        num_drawn = 0
        while len(active):
            hashes = self.hashes[active]
            text_idx = self.texts[active]
            num_arrivals = min(max(_ARRIVALS_PER_STEP // len(active), 1), num_registers)
            seed_offsets = (
                np.arange(num_drawn + 1, num_drawn + num_arrivals + 1, dtype=np.uint64)
                * GOLDEN_RATIO_64
            )
            random_bits = mix64(seed_offsets[:, None] + hashes).view(np.uint32)
            times = -np.log((random_bits[:, ::2] + 0.5) / 2**32) / self.weights[active]
            times = last_times + (times.cumsum(axis=0) if num_arrivals > 1 else times)
            register_idx = (
                text_idx * num_registers
                + (random_bits[:, 1::2] * np.int64(num_registers) >> 32)
            ).ravel()
            np.minimum.at(min_times, register_idx, times.ravel())
            min_idx = np.flatnonzero(min_times[register_idx] == times.ravel())
            signatures[register_idx[min_idx]] = hashes[min_idx % len(active)]
            pending = np.flatnonzero(
                times[-1] < min_times.reshape(-1, num_registers).max(axis=1)[text_idx]
            )
            active = active[pending]
            last_times = times[-1][pending]
            num_drawn = num_drawn + num_arrivals
        return signatures.reshape(-1, num_registers)

    def similarity(self, left: int, right: int) -> float:
        """Return the exact probability Jaccard similarity of the texts at `left` and `right`."""
        left_span, right_span = (slice(*self.bounds[i : i + 2]) for i in (left, right))
        positions = np.searchsorted(
            self.hashes[right_span][:-1], self.hashes[left_span]
        )
        is_shared = self.hashes[right_span][positions] == self.hashes[left_span]
        x = self.weights[left_span][is_shared]
        y = self.weights[right_span][positions[is_shared]]
        order = np.argsort(x / y)
        x, y = x[order], y[order]

        # After sorting by x / y, the max is the y term up to shingle i and the x term after it.
        y_terms = (self.totals[right] - y.sum() + y.cumsum()) / y
        return float((1 / (y_terms + (self.totals[left] - x.cumsum()) / x)).sum())

    def similarity_ceilings(self, start: int, stop: int) -> np.ndarray:
        """Compute pairwise similarity upper bounds for a range of texts using a matrix product.

        If shared shingles account for fractions a and b of the two texts' weights, the bound is
        1 / (1/a + 1/b - 1). It is exact when no shingle repeats.
        """
        span = slice(self.bounds[start], self.bounds[stop])
        num_texts = stop - start
        order = np.argsort(self.hashes[span]) + span.start
        doc_freqs = np.diff(run_bounds(self.hashes[order]))
        order = order[np.repeat(doc_freqs > 1, doc_freqs)]
        doc_freqs = doc_freqs[doc_freqs > 1]
        bounds = sizes_to_offsets(doc_freqs)
        block_size = max(_CELLS_PER_PRODUCT // num_texts, 1)
        overlap = np.zeros((num_texts, num_texts))
        for block_start in range(0, len(doc_freqs), block_size):
            block_freqs = doc_freqs[block_start : block_start + block_size]
            entries = order[
                bounds[block_start] : bounds[block_start + len(block_freqs)]
            ]
            weights = np.zeros((num_texts, len(block_freqs)), np.float32)
            weights[self.texts[entries] - start, sizes_to_group_ids(block_freqs)] = (
                self.weights[entries]
            )
            overlap += weights @ np.sign(weights).T
        overlap /= self.totals[start:stop, None]
        overlap_product = overlap * overlap.T
        return overlap_product / np.maximum(
            overlap + overlap.T - overlap_product, 1e-12
        )
