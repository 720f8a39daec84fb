"""Remove all repeated byte strings of a given length from the corpus using suffix arrays.

The suffix array is built in buckets. Suffixes are partitioned by anchor (minimizer), the smallest
n-gram hash within their first `length` bytes, so suffixes with that prefix in common always share a
bucket. Adjacent suffixes usually have the same anchor and are shuffled as a single excerpt.

1. Shuffle only the anchors. A suffix whose anchor is unique can't be repeated.
2. Extract the remaining candidate suffixes as excerpts, then deduplicate and count the excerpts.
3. Run a deep-shallow sort on each bucket. A suffix with no equal neighbour is a false positive.
4. Repartition oversized buckets using longer n-grams, up to the full `length` bytes.

Hashes are used only for partitioning. Everything removed is verified byte by byte.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.arrays import (
    sizes_to_offsets,
    split_evenly,
    ngram_hashes,
    mix64,
    sizes_to_group_ids,
    chunk_slices,
    concat_ranges,
    run_bounds,
)
from freshet.llm.corpus import (
    Materializer,
    map_groups,
    map_chunks,
    prevent_broadcast,
    stored,
    temporary_store,
    text_or_empty,
    texts,
)
from freshet.llm.suffix_sort import rank_suffixes
from freshet.llm.words import text_bytes
from freshet.operators.grouping import summarize
from freshet.operators.skew import lookup_join, null_safe_join

BUCKET_EXCERPTS = 1024

_TILE_BYTES = 1 << 15
_SUFFIX_BATCH_SIZE = 1 << 16
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))

# Texts are keyed by id and content hash, to distinguish rows with duplicate or null ids.
_TEXT_KEY = ["doc_id", "variant"]
_RUNS_SCHEMA = "doc_id long, variant int, start int, stop int"
_EXCERPTS_SCHEMA = (
    "doc_id long, variant int, start int, anchor long, copies long, text binary"
)


def find_repeats(
    docs: DataFrame, length: int = 400, max_bucket_size: int = BUCKET_EXCERPTS
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, repeated `spans` and remaining bytes (`kept`) for each input row.

    A span is a maximal range [`start`, `stop`) of UTF-8 bytes covered by substrings of `length`
    bytes that also occur elsewhere, in the same text or another. All occurrences count, including
    the first. Null texts are treated as empty, texts shorter than `length` have no spans, and
    duplicate rows match each other. Texts are never truncated, other columns are ignored, and empty
    input produces empty output. Buckets with more than `max_bucket_size` excerpts are split, which
    does not affect the result.
    """
    docs_with_spans = _with_spans(texts(docs), length, max_bucket_size)
    num_bytes = F.octet_length("row.text").cast("long").alias("n_bytes")
    return docs_with_spans.select(
        "doc_id", num_bytes, "spans", _remove_spans(False).alias("kept")
    )


def remove_repeats(
    docs: DataFrame, length: int = 400, max_bucket_size: int = BUCKET_EXCERPTS
) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, extended to character boundaries.

    All rows, other columns and null texts are preserved.
    """
    docs_with_spans = _with_spans(docs, length, max_bucket_size)
    deduplicated_row = F.col("row").withField(
        "text", _remove_spans(True).cast("string")
    )
    return docs_with_spans.select(deduplicated_row.alias("row")).select("row.*")


def _with_spans(docs: DataFrame, length: int, max_bucket_size: int) -> DataFrame:
    """Return each input row as a `row` struct, along with its repeated `spans`."""
    if length < 1:
        raise ValueError(f"a repeat has at least one byte, not {length}")
    key_cols = [F.col("doc_id").cast("long"), F.hash(text_or_empty()).alias("variant")]
    corpus = docs.select(*key_cols, text_or_empty().cast("binary").alias("text"))
    with temporary_store(docs.sparkSession) as materialize:
        candidates = materialize(_find_candidate_runs(corpus, length, materialize))
        false_positives = _find_false_positive_runs(
            corpus, candidates, length, max_bucket_size, materialize
        )
        spans = prevent_broadcast(
            stored(_build_repeated_spans(candidates, false_positives, length))
        )
    joined = null_safe_join(
        docs.select(*key_cols, F.struct("*").alias("row")), spans, _TEXT_KEY, "left"
    )
    return joined.withColumn("spans", F.coalesce("spans", F.array()))


def _anchor_window_sizes(length: int) -> list[int]:
    """Return the anchor window size, in n-grams, for the first pass and each subsequent split."""
    window_sizes = [length * 3 // 5 + 1]
    while window_sizes[-1] > 1:
        window_sizes.append(-(-window_sizes[-1] // 8))
    return window_sizes


def _find_candidate_runs(
    corpus: DataFrame, length: int, materialize: Materializer
) -> DataFrame:
    """Return each text's `runs` of suffixes whose anchor occurs more than once in the corpus."""

    def compute_anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        row_idx, start, stop, anchor, occurrences = _anchored_runs(
            batch["text"], length, _anchor_window_sizes(length)[0]
        )
        return _build_keyed_batch(
            batch,
            row_idx,
            start,
            stop=stop.astype(np.int32),
            anchor=anchor,
            seen=occurrences,
        )

    runs = materialize(
        map_chunks(corpus, compute_anchors, f"{_RUNS_SCHEMA}, anchor long, seen long")
    )
    anchor_counts = summarize(runs, ["anchor"], "sum(seen) AS seen")
    repeated_anchors = materialize(anchor_counts.where("seen > 1").select("anchor"))
    salt_cols = [*_TEXT_KEY, "start"]
    runs = lookup_join(
        runs, repeated_anchors, ["anchor"], spread_by=salt_cols, at_most=runs.count()
    )
    return summarize(
        runs, _TEXT_KEY, "collect_set(struct(start, stop, anchor)) AS runs"
    )


def _find_false_positive_runs(
    corpus: DataFrame,
    candidates: DataFrame,
    length: int,
    max_bucket_size: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the runs of candidate suffixes that exact comparison shows to be unique."""

    def build_excerpts(batch: pa.RecordBatch) -> pa.RecordBatch:
        row_idx = batch["runs"].value_parent_indices().to_numpy()
        start, stop, anchor = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        text = _extract_excerpts(batch["text"], row_idx, start, stop + length - 1)
        return _build_keyed_batch(
            batch, row_idx, start, anchor=anchor, copies=np.ones_like(anchor), text=text
        )

    def split_excerpts(window_size: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        row_idx, start, stop, anchor, _ = _anchored_runs(
            batch["text"], length, window_size
        )
        text = _extract_excerpts(batch["text"], row_idx, start, stop + length - 1)
        start += batch["start"].to_numpy()[row_idx]
        return _build_keyed_batch(
            batch,
            row_idx,
            start,
            anchor=anchor,
            copies=batch["copies"].take(row_idx),
            text=text,
        )

    def verify_buckets(excerpts: DataFrame) -> DataFrame:
        return materialize(
            map_groups(
                excerpts, "anchor", partial(_find_unique_runs, length), _RUNS_SCHEMA
            )
        )

    def split_and_verify(excerpts: DataFrame, window_sizes: list[int]) -> DataFrame:
        # min() is safe here: an excerpt's location is only used if it occurs exactly once.
        location_exprs = (f"min({name}) AS {name}" for name in (*_TEXT_KEY, "start"))
        excerpts = materialize(
            summarize(
                excerpts, ["anchor", "text"], "sum(copies) AS copies", *location_exprs
            )
        )
        bucket_flags = summarize(
            excerpts, ["anchor"], f"count(*) > {max_bucket_size} AS crowded"
        )
        oversized = materialize(bucket_flags.where("crowded"))
        if not (window_sizes and (num_oversized := oversized.count())):
            return verify_buckets(excerpts)
        size_bounds = {"at_most": excerpts.count(), "lookup_at_most": num_oversized}
        flagged = lookup_join(
            excerpts, oversized, ["anchor"], "left", spread_by=["text"], **size_bounds
        )
        split_fn = partial(split_excerpts, window_sizes[0])
        rebucketed = map_chunks(
            flagged.where("crowded"), split_fn, _EXCERPTS_SCHEMA, _TILE_BYTES
        )
        return verify_buckets(flagged.where("crowded IS NULL")).union(
            split_and_verify(rebucketed, window_sizes[1:])
        )

    candidate_docs = null_safe_join(corpus, prevent_broadcast(candidates), _TEXT_KEY)
    return split_and_verify(
        map_chunks(candidate_docs, build_excerpts, _EXCERPTS_SCHEMA),
        _anchor_window_sizes(length)[1:],
    )


def _build_repeated_spans(
    candidates: DataFrame, false_positives: DataFrame, length: int
) -> DataFrame:
    """Return each text's merged byte spans covered by candidate suffixes, excluding false positives.

    False-positive runs lie inside candidate runs. A repeated run therefore starts where a candidate
    starts or a false positive stops, and the n-th start pairs with the n-th stop.
    """
    endpoints = candidates.selectExpr(*_TEXT_KEY, "inline(runs)").drop("anchor")
    endpoints = endpoints.union(false_positives.select(*_TEXT_KEY, "stop", "start"))
    intervals_expr = (
        "zip_with(sort_array(collect_list(start)), sort_array(collect_list(stop)),"
        f" (start, stop) -> named_struct('start', start, 'stop', stop + {length - 1}))"
    )
    non_empty_expr = f"filter({intervals_expr}, c -> c.stop - c.start >= {length})"
    intervals = summarize(endpoints, _TEXT_KEY, f"{non_empty_expr} AS covers")
    starts_expr = (
        "filter(covers, (c, n) -> coalesce(get(covers, n - 1).stop < c.start, true))"
    )
    stops_expr = (
        "filter(covers, (c, n) -> coalesce(c.stop < get(covers, n + 1).start, true))"
    )
    span_expr = "named_struct('start', first.start, 'stop', last.stop)"
    merge_expr = f"zip_with({starts_expr}, {stops_expr}, (first, last) -> {span_expr})"
    return intervals.selectExpr(*_TEXT_KEY, f"{merge_expr} AS spans")


def _remove_spans(align_to_chars: bool) -> Column:
    def remove_from_text(text: bytes, spans: list[dict]) -> bytes:
        segments, last_stop = [], 0
        for span in spans:
            start, stop = span["start"], span["stop"]
            while align_to_chars and start and text[start] >> 6 == 0b10:
                start -= 1
            while align_to_chars and stop < len(text) and text[stop] >> 6 == 0b10:
                stop += 1
            segments.append(text[last_stop:start])
            last_stop = stop
        return b"".join([*segments, text[last_stop:]])

    def remove_from_batch(batch: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(batch.to_pylist(), spans.to_pylist(), strict=True)
        return pa.array(
            [text and remove_from_text(text, spans) for text, spans in pairs],
            pa.binary(),
        )

    original_text = F.col("row.text").cast("binary")
    text_with_repeats = F.when(F.size("spans") > 0, original_text)
    # Mark as nondeterministic so a downstream text filter doesn't rerun it in a second Python worker.
    remove_udf = F.arrow_udf(remove_from_batch, "binary").asNondeterministic()
    return F.coalesce(remove_udf(text_with_repeats, F.col("spans")), original_text)


def _build_keyed_batch(
    batch: pa.RecordBatch, row_idx: np.ndarray, start: np.ndarray, **columns
) -> pa.RecordBatch:
    key_cols = {name: batch[name].take(row_idx) for name in _TEXT_KEY}
    return pa.record_batch({**key_cols, "start": start.astype(np.int32), **columns})


def _extract_excerpts(
    batch: pa.Array, row_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> pa.Array:
    data, bounds = text_bytes(batch)
    spans = zip(
        (bounds[row_idx] + start).tolist(),
        (bounds[row_idx] + stop).tolist(),
        strict=True,
    )
    buffer = data.tobytes()
    return pa.array([buffer[begin:end] for begin, end in spans], pa.binary())


def _anchored_runs(batch: pa.Array, length: int, window_size: int) -> np.ndarray:
    """Find runs of at most `window_size` consecutive suffixes that share an anchor.

    Returns a 5 x N array: text index, start and stop offsets within that text, anchor, and the
    anchor's local occurrence count.
    """
    data, bounds = text_bytes(batch)
    runs = [np.zeros((5, 0), np.int64)]
    for chunk in chunk_slices(np.diff(bounds), _TILE_BYTES):
        text_bounds = bounds[chunk.start : chunk.stop + 1]
        for tile_start in range(
            text_bounds[0], text_bounds[-1] - length + 1, _TILE_BYTES
        ):
            tile = data[
                tile_start : min(tile_start + _TILE_BYTES + length - 1, text_bounds[-1])
            ]
            runs.append(_tile_runs(tile, text_bounds - tile_start, length, window_size))
            runs[-1][0] += chunk.start
    return np.concatenate(runs, axis=1)


def _tile_runs(
    tile: np.ndarray, text_bounds: np.ndarray, length: int, window_size: int
) -> np.ndarray:
    hashes = ngram_hashes(_BYTE_HASHES.take(tile), length - window_size + 1).view(
        np.int64
    )
    anchors, width = hashes, 1
    while step := min(width, window_size - width):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width = width + step
    split_points = np.append(text_bounds, text_bounds - length + 1).clip(
        0, len(anchors)
    )
    _, run_sizes = split_evenly(
        np.diff(np.union1d(run_bounds(anchors), split_points)), window_size
    )
    run_starts = sizes_to_offsets(run_sizes)[:-1]
    row_idx = np.searchsorted(text_bounds, run_starts, "right") - 1

    # Periodic text can repeat within a single run, in which case its anchor occurs more than once.
    nearby_hashes = sliding_window_view(
        np.append(hashes, np.zeros(window_size, np.int64)), 2 * window_size - 1
    )[run_starts]
    occurrences = (nearby_hashes == anchors[run_starts, None]).sum(
        axis=1, dtype=np.int32
    )
    start = run_starts - text_bounds[row_idx]
    runs = np.stack(
        [row_idx, start, start + run_sizes, anchors[run_starts], occurrences]
    )
    return runs[:, run_starts + length <= text_bounds[row_idx + 1]]


def _find_unique_runs(length: int, buckets: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of complete buckets and yield runs whose first `length` bytes are unique."""
    bounds = run_bounds(buckets["anchor"].to_numpy())
    has_singleton = np.minimum.reduceat(buckets["copies"].to_numpy(), bounds[:-1]) == 1
    buckets = buckets.filter(np.repeat(has_singleton, np.diff(bounds)))
    bucket_sizes = np.diff(bounds)[has_singleton]
    bounds = sizes_to_offsets(bucket_sizes)
    suffix_counts = np.diff(text_bytes(buckets["text"])[1]) - length + 1
    for chunk in chunk_slices(
        np.diff(sizes_to_offsets(suffix_counts)[bounds]), _SUFFIX_BATCH_SIZE
    ):
        excerpt_slice = slice(bounds[chunk.start], bounds[chunk.stop])
        batch = buckets[excerpt_slice]
        counts = suffix_counts[excerpt_slice]
        data, offsets = text_bytes(batch["text"])
        row_idx = sizes_to_group_ids(counts)
        suffix_offsets = concat_ranges(0, counts)
        ranks = rank_suffixes(
            data,
            offsets[row_idx] + suffix_offsets,
            sizes_to_group_ids(bucket_sizes[chunk])[row_idx],
            length,
        )
        is_unique = np.bincount(ranks, batch["copies"].to_numpy()[row_idx])[ranks] == 1
        run_offsets = run_bounds(row_idx, is_unique)
        run_starts = run_offsets[:-1][is_unique[run_offsets[:-1]]]
        run_sizes = np.diff(run_offsets)[is_unique[run_offsets[:-1]]]
        start = (
            batch["start"].to_numpy()[row_idx[run_starts]] + suffix_offsets[run_starts]
        )
        yield _build_keyed_batch(
            batch, row_idx[run_starts], start, stop=(start + run_sizes).astype(np.int32)
        )
