"""Deduplicate word sequences against earlier documents using relative Lempel-Ziv parsing.

Every document also serves as a reference: it is split into overlapping blocks, each indexed by the
hashes of all its windows. The index gives each document its candidate blocks from earlier ones.
The document is then factorised greedily against those blocks, word by word (Kuruppu et al., 2010).
Factors at least one window long become its duplicate spans.

Each window links only to its earliest block, so even a passage shared by a third of the corpus
needs just one reference per document rather than one per occurrence.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.llm.arrays import concat_ranges, run_bounds
from freshet.llm.corpus import (
    Materializer,
    map_groups,
    map_chunks,
    prevent_broadcast,
    stored,
    temporary_store,
    texts,
)
from freshet.llm.words import Words, to_binary
from freshet.operators.grouping import summarize
from freshet.operators.skew import lookup_join

# Number of windows per reference block.
BLOCK_WINDOWS = 64

# Target bytes of text per index shard, independent of corpus size.
SHARD_TEXT_BYTES = 1 << 22

_CHUNK_BYTES = 1 << 22

_POSTINGS_SCHEMA = "shard long, base long, hashes binary, ids binary, blocks binary"
_FACTOR_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "stop": pa.int32(),
        "source_id": pa.int64(),
        "source_start": pa.int32(),
    }
)
_SPAN_TYPE = pa.struct({"start": pa.int32(), "stop": pa.int32()})
_FACTORISED_SCHEMA = (
    "doc_id long, n_words long,"
    " factors array<struct<start: int, stop: int, source_id: long, source_start: int>>,"
    " spans array<struct<start: int, stop: int>>, kept binary"
)


class Block(NamedTuple):
    """A block of `words` from document `source_id`, beginning at word offset `start`."""

    source_id: int
    start: int
    words: list[bytes]


class Factor(NamedTuple):
    """A word range [`start`, `stop`) that matches document `source_id` at offset `source_start`."""

    start: int
    stop: int
    source_id: int
    source_start: int


def find_copied_spans(
    docs: DataFrame, window: int = 13, shard_text_bytes: int = SHARD_TEXT_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_words`, `factors`, their merged `spans` and `kept` for each input row.

    Words are split on ASCII whitespace. The spans cover exactly the sequences of `window` words
    that also occur in a document with a smaller id; `kept` is the remaining words, joined by
    spaces. Null texts have no words. Rows with the same id are not matched against each other, and
    rows with a null id are neither deduplicated nor used as references. Texts are never truncated,
    other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError(f"a window has at least one word, not {window}")
    corpus = texts(docs).withColumn("text", F.col("text").cast("binary"))
    with temporary_store(docs.sparkSession) as materialize:
        docs_with_id = corpus.where("doc_id IS NOT NULL")
        candidates = materialize(
            _find_candidate_blocks(docs_with_id, window, shard_text_bytes)
        )
        references = stored(
            _fetch_reference_blocks(docs_with_id, candidates, window, materialize)
        )
    docs_with_references = corpus.join(prevent_broadcast(references), "doc_id", "left")
    parsed = map_chunks(
        docs_with_references, partial(_factorise_batch, window), _FACTORISED_SCHEMA
    )
    return parsed.withColumn("kept", F.col("kept").cast("string"))


def factorise(
    words: list[bytes], reference: Sequence[Block], window: int
) -> list[Factor]:
    """Greedily parse `words` into factors of at least `window` words, omitting literals.

    A plain greedy parse misses a match that starts inside one factor and ends past it. Windows that
    cross a factor's end are therefore also tried, so factors may overlap by less than one window.
    """
    seed_index = defaultdict(list)
    for block in reference:
        for offset, seed in enumerate(_windows(block.words, window)):
            seed_index[seed].append((block, offset))

    def extend_match(start: int, block: Block, offset: int) -> Factor:
        length = window
        max_length = min(len(words) - start, len(block.words) - offset)
        while (
            length < max_length
            and words[start + length] == block.words[offset + length]
        ):
            length += 1
        return Factor(start, start + length, block.source_id, block.start + offset)

    factors, last_stop = [], 0
    for start, seed in enumerate(_windows(words, window)):
        if start + window > last_stop and seed in seed_index:
            matches = (extend_match(start, *location) for location in seed_index[seed])
            factors.append(max(matches, key=lambda factor: factor.stop))
            last_stop = factors[-1].stop
    return factors


def _windows(words: list[bytes], size: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[shift:] for shift in range(size)), strict=False)


def _factorise_batch(window: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    word_counts = []
    factors = []
    spans = []
    deduplicated_texts = []
    for text, blocks in zip(
        rows["text"].to_pylist(), rows["blocks"].to_pylist(), strict=True
    ):
        words = text.split()
        reference = [
            Block(b["source_id"], b["start"], b["words"].split()) for b in blocks or ()
        ]
        word_counts.append(len(words))
        factors.append(factorise(words, reference, window) if reference else [])
        spans.append(_merge_spans(factors[-1]))
        for start, stop in reversed(spans[-1]):
            del words[start:stop]
        deduplicated_texts.append(b" ".join(words))
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "n_words": word_counts,
            "factors": pa.array(factors, pa.list_(_FACTOR_TYPE)),
            "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
            "kept": deduplicated_texts,
        }
    )


def _merge_spans(factors: list[Factor]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, stop, *_ in factors:
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, stop))
    return spans


def _find_candidate_blocks(
    corpus: DataFrame, window: int, shard_text_bytes: int
) -> DataFrame:
    """Return the earlier (`source_id`, `block`) pairs to factorise each `doc_id` against."""
    total_bytes = corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shuffle_partitions = int(
        corpus.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_shards = max(total_bytes // shard_text_bytes, shuffle_partitions)
    # Postings depend on which texts share a chunk, so sort to keep task retries deterministic.
    sorted_corpus = corpus.sortWithinPartitions("doc_id", "text")
    postings = map_chunks(
        sorted_corpus,
        partial(_build_postings, window, num_shards),
        _POSTINGS_SCHEMA,
        _CHUNK_BYTES,
    )
    candidates = map_groups(
        postings, "shard", _match_postings, "doc_id long, source_id long, block long"
    )
    return candidates.distinct()


def _find_first_occurrences(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of repeated hashes and, for each, the index of its lowest-id occurrence."""
    order = np.argsort(hashes)
    counts = np.diff(run_bounds(hashes[order]))
    repeated_idx = order[np.repeat(counts > 1, counts)]
    repeated_idx = repeated_idx[
        np.lexsort((doc_ids[repeated_idx], hashes[repeated_idx]))
    ]
    bounds = run_bounds(hashes[repeated_idx])
    return repeated_idx, np.repeat(repeated_idx[bounds[:-1]], np.diff(bounds))


def _build_postings(window: int, shards: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Pack the hash, document id and block number of each window into one row per shard.

    If a window occurs in several documents of the batch, only the earliest goes to the hash's
    primary shard. The rest go to a salted shard with a copy of the earliest, to reduce hot-key skew.
    """
    hashes, counts = Words.between_spaces(rows["text"]).window_hashes(window)
    doc_ids = np.repeat(rows["doc_id"].to_numpy(), counts)
    repeated_idx, first_idx = _find_first_occurrences(hashes, doc_ids)
    is_later = doc_ids[repeated_idx] > doc_ids[first_idx]
    unsalted_idx = np.delete(
        np.arange(len(hashes)), repeated_idx[repeated_idx != first_idx]
    )
    posting_idx = np.concatenate(
        [unsalted_idx, repeated_idx[is_later], np.unique(first_idx[is_later])]
    )
    shard_ids = hashes[posting_idx]
    shard_ids[len(unsalted_idx) :] += hashes.sum()
    shard_ids = _downcast(shard_ids % np.uint64(shards))
    order = np.argsort(shard_ids, kind="stable")
    posting_idx, bounds = posting_idx[order], run_bounds(shard_ids[order])

    def pack_by_shard(values: np.ndarray) -> pa.Array:
        return to_binary(values[posting_idx], bounds * values.itemsize)

    base = rows["doc_id"].to_numpy().min()
    return pa.record_batch(
        {
            "shard": shard_ids[order[bounds[:-1]]].astype(np.int64),
            "base": np.full(len(bounds) - 1, base),
            "hashes": pack_by_shard(hashes),
            "ids": pack_by_shard(_downcast((doc_ids - base).view(np.uint64))),
            "blocks": pack_by_shard(
                _downcast(concat_ranges(0, counts) // BLOCK_WINDOWS)
            ),
        }
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _unpack_postings(base: int, hashes: bytes, ids: bytes, blocks: bytes) -> np.ndarray:
    count = len(hashes) // 8
    columns = [
        np.frombuffer(data, f"<u{len(data) // count}") for data in (hashes, ids, blocks)
    ]
    postings = np.stack(columns, dtype=np.int64, casting="unsafe")
    postings[1] += base
    return postings


def _match_postings(shards: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start, stop in pairwise(run_bounds(shards["shard"].to_numpy())):
        postings = shards[start:stop].drop_columns("shard").to_pylist()
        hashes, doc_ids, blocks = np.concatenate(
            [_unpack_postings(**row) for row in postings], axis=1
        )
        repeated_idx, first_idx = _find_first_occurrences(hashes, doc_ids)
        candidates = dict(
            doc_id=doc_ids[repeated_idx],
            source_id=doc_ids[first_idx],
            block=blocks[first_idx],
        )
        yield pa.record_batch(candidates).filter(
            candidates["doc_id"] > candidates["source_id"]
        )


def _fetch_reference_blocks(
    corpus: DataFrame, candidates: DataFrame, window: int, materialize: Materializer
) -> DataFrame:
    """Collect each `doc_id`'s candidate `blocks` with their words (at most two blocks per window)."""

    def extract_blocks(rows: pa.RecordBatch) -> pa.RecordBatch:
        excerpts = []
        for text, block_ids in zip(
            rows["text"].to_pylist(), rows["wanted"].to_pylist(), strict=True
        ):
            words = text.split()
            starts = (block_id * BLOCK_WINDOWS for block_id in block_ids)
            excerpts += [
                b" ".join(words[start : start + BLOCK_WINDOWS + window - 1])
                for start in starts
            ]
        source_ids = rows["doc_id"].take(rows["wanted"].value_parent_indices())
        columns = [source_ids, rows["wanted"].flatten(), excerpts]
        return pa.record_batch(columns, ["source_id", "block", "words"])

    required_blocks = summarize(
        candidates, ["source_id AS doc_id"], "collect_set(block) AS wanted"
    )
    sources = corpus.join(prevent_broadcast(required_blocks), "doc_id")
    join_keys = ["source_id", "block"]
    blocks = materialize(
        map_chunks(sources, extract_blocks, "source_id long, block long, words binary")
    )
    joined = lookup_join(
        candidates, blocks, join_keys, spread_by=["doc_id"], at_most=candidates.count()
    )
    block_expr = f"struct(source_id, block * {BLOCK_WINDOWS} AS start, words)"
    return summarize(
        joined, ["doc_id"], f"sort_array(collect_list({block_expr})) AS blocks"
    )
