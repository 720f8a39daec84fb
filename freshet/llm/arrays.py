"""NumPy and Arrow helpers for the ragged data that tasks work on."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_features(values: np.ndarray, kind: int, bits: int) -> np.ndarray:
    """Hash features of one `kind` into a table of `2 ** bits` slots."""
    salt = np.uint64(kind * int(GOLDEN_RATIO_64) % 2**64)
    return (mix64(values + salt) >> np.uint64(64 - bits)).view(np.int64)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A polynomial hash of every `size` consecutive `hashes`, built by doubling what it covers."""
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        combined = hashes[:-step] * np.uint64(pow(int(GOLDEN_RATIO_64), step, 2**64))
        combined += hashes[step:]
        hashes, covered = combined, covered + step
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where groups of these sizes start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """The group of each item, for groups of these sizes laid end to end."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start up to `start + size`, end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, followed by the number of items."""
    opens = np.ones(len(keys[0]) + 1, bool)
    opens[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(opens)


def split_evenly(sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut each group evenly into parts of at most `most` items; an empty group has one part.

    Returns the number of parts per group and the size of every part.
    """
    counts = np.maximum(-(-sizes // most), 1)
    size = np.repeat(sizes, counts)
    count = np.repeat(counts, counts)
    return counts, size // count + (concat_ranges(0, counts) < size % count)


def chunk_slices(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive items whose sizes add up to at most `most`; a larger item comes alone."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(bounds, bounds[start] + most, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def to_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def from_lists(lists: pa.ListArray | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists end to end, and the size of each list. Null lists are empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), sizes


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Re-cut batches that are sorted by `key`, so that no group is divided between two."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group = run_bounds(batch[key].to_numpy())[-2]
        if last_group or held and held[-1][key][0] != batch[key][0]:
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
    if held:
        yield pa.concat_batches(held)
