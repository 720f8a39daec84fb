"""Vectorised word tokenisation and hashing over a contiguous buffer of UTF-8 text."""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from freshet.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    ngram_hashes,
    mix64,
    chunk_slices,
    concat_ranges,
)

# Tasks process text in chunks of about this size to limit memory usage.
CHUNK_BYTES = 1 << 19

_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def text_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most `max_bytes`; a longer text gets its own."""
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `text_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the eight bytes starting at each offset as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


class Words:
    """Tokenised texts: byte `starts` and `sizes` of each word in order, and `counts` per text."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        counts: np.ndarray,
    ):
        self.data = data
        self.starts = starts
        self.sizes = sizes
        self.counts = counts
        self._eight = sliding_uint64(data)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenise on ASCII whitespace."""
        data, bounds = text_bytes(texts)
        return cls._runs(data, bounds, (data != 32) & (data - np.uint8(9) > 4))

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Tokenise into lowercase runs of letters and combining marks."""
        data, bounds = text_bytes(pc.utf8_lower(texts))
        return cls._runs(data, bounds, _letter_byte_mask(data))

    @classmethod
    def _runs(
        cls, data: np.ndarray, bounds: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[bounds] = False
        starts = np.flatnonzero(word_mask > continues_word[:-1])
        sizes = np.flatnonzero(word_mask > continues_word[1:]) + 1 - starts
        return cls(data, starts, sizes, np.diff(np.searchsorted(starts, bounds)))

    def packed(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Pack `sizes` bytes (at most eight) from each start offset into a uint64."""
        return self._eight[starts] & _BYTE_MASKS[np.minimum(sizes, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        hashes = (
            self.packed(self.starts, self.sizes)
            + self.sizes.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(self.sizes > 8)
        if len(long_words):
            num_tail_blocks = (self.sizes[long_words] - 1) // 8
            word_idx = np.repeat(long_words, num_tail_blocks)
            offsets = 8 * concat_ranges(1, num_tail_blocks)
            tail = self.packed(
                self.starts[word_idx] + offsets, self.sizes[word_idx] - offsets
            )
            tail = mix64(tail + offsets.view(np.uint64) * GOLDEN_RATIO_64)
            hashes[long_words] += np.add.reduceat(
                tail, sizes_to_offsets(num_tail_blocks)[:-1]
            )
        return mix64(hashes)

    def window_hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes of the `size`-word n-grams within each text, and their count per text."""
        counts = np.maximum(self.counts - size + 1, 0)
        ngram_starts = concat_ranges(sizes_to_offsets(self.counts)[:-1], counts)
        return mix64(ngram_hashes(self.hashes(), size)[ngram_starts]), counts

    def strings(self) -> pa.Array:
        word_bytes = self.data[concat_ranges(self.starts, self.sizes)]
        return to_binary(word_bytes, sizes_to_offsets(self.sizes)).cast(pa.string())


def _letter_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in lowercase UTF-8 that belong to a letter or combining mark."""
    mask = data - np.uint8(ord("a")) < 26
    non_ascii = np.flatnonzero(data >= 0x80)
    if len(non_ascii):
        codepoints = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        is_letter = np.zeros(codepoints.max() + 1, bool)
        for codepoint in np.flatnonzero(np.bincount(codepoints)):
            is_letter[codepoint] = unicodedata.category(chr(codepoint))[0] in "LM"
        mask[non_ascii] = np.repeat(
            is_letter[codepoints], 2 + (codepoints >= 0x800) + (codepoints >= 0x10000)
        )
    return mask
