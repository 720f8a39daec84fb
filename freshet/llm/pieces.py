"""SentencePiece encoding and decoding with single-pass Viterbi segmentation.

An Aho-Corasick automaton built from the vocabulary scans the text once. At each byte, its output
links list the pieces that end there, and each one relaxes the best score for that position.

This matches SentencePiece's unigram segmentation. BPE scores are ranks and are not additive, so for
BPE all pieces get the same score and only transitions consistent with the merge order are allowed
(see `freshet.llm.merges`). The only remaining path is the BPE encoding.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from freshet.llm.arrays import sizes_to_offsets, from_lists, chunk_slices, to_lists
from freshet.llm.automaton import NO_MATCH, AhoCorasickAutomaton
from freshet.llm.corpus import map_chunks, apply_text_udf, texts
from freshet.llm.merges import MergeOrder
from freshet.llm.words import text_bytes, to_binary

# SentencePiece's whitespace marker, unknown-token text and penalty for unknown characters.
SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0

_CHUNK_BYTES = 1 << 21

# Spans up to this length are segmented as a vectorised batch, and longer ones individually.
_LOCKSTEP_BYTES = 128


class PieceModel:
    """A tokenizer built from `piece_bytes`, indexed by id, and the `scores` of matchable pieces.

    `byte_ids` are the 256 byte fallback ids, used for out-of-vocabulary characters. If
    `leading_space` is set, a space is prepended to each text before encoding. If `merging` is set,
    the scores are treated as BPE merge priorities.
    """

    def __init__(
        self,
        piece_bytes: Sequence[bytes],
        scores: dict[int, float],
        byte_ids: Sequence[int],
        leading_space: bool = True,
        merging: bool = False,
    ):
        self._merges = None
        if merging:
            piece_ids = {piece_bytes[piece].decode(): piece for piece in scores}
            ranks = {text: -scores[piece] for text, piece in piece_ids.items()}
            self._merges = MergeOrder(piece_ids, ranks, len(piece_bytes))
            scores = dict.fromkeys(self._merges.reachable, 0.0)

        self._spellings = pa.array([*piece_bytes, _UNKNOWN_TEXT.encode()], pa.binary())
        self._sizes = np.array([len(data) for data in piece_bytes])
        self._byte_ids = np.array(byte_ids)
        self._lead = " " * leading_space
        self._automaton = AhoCorasickAutomaton(
            {piece_bytes[piece]: piece for piece in scores}
        )

        # An unknown character is penalised once, at its first byte.
        self._scores = np.zeros(len(piece_bytes))
        self._scores[list(scores)] = list(scores.values())
        lead_byte_ids = self._byte_ids[np.arange(256) >> 6 != 0b10]
        self._scores[lead_byte_ids] = min(scores.values(), default=0) - _UNKNOWN_PENALTY

        self._never_joined = np.ones((256, 256), bool)
        for pair in {
            pair
            for piece in scores
            for pair in zip(piece_bytes[piece], piece_bytes[piece][1:])
        }:
            self._never_joined[pair] = False

    def encode(self, batch: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Empty texts produce an empty list.

        A byte pair that occurs in no piece is always a token boundary. Texts are split into spans
        at these boundaries, and each distinct span is segmented once.
        """
        prefixed = pc.binary_replace_slice(batch, 0, 0, self._lead)
        data, bounds = text_bytes(pc.if_else(pc.equal(batch, ""), batch, prefixed))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[bounds] = True
        span_bounds = np.flatnonzero(is_boundary)
        spans = to_binary(data, span_bounds).dictionary_encode()
        encoded = self._segment(*text_bytes(spans.dictionary)).take(spans.indices)
        offsets = encoded.offsets.take(np.searchsorted(span_bounds, bounds))
        return pa.ListArray.from_arrays(offsets, encoded.values)

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text.

        Control ids and null lists decode to an empty string. Null and unknown ids decode to the
        unknown-token text, and invalid UTF-8 byte sequences to the replacement character.
        """
        ids, sizes = from_lists(encoded)
        unknown_id = len(self._sizes)
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        data, bounds = text_bytes(self._spellings.take(ids))
        raw_texts = to_binary(data, bounds[sizes_to_offsets(sizes)]).to_pylist()
        decoded = [
            text.decode(errors="replace").removeprefix(self._lead) for text in raw_texts
        ]
        return pa.array(decoded, pa.string())

    def _segment(self, data: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
        """Return the best-scoring token ids for each span. Ties go to the longer final piece."""
        sizes = np.diff(bounds)
        output_ids = np.full(len(data), NO_MATCH, np.int32)
        longest_first = np.argsort(-sizes)
        num_long = np.count_nonzero(sizes > _LOCKSTEP_BYTES)
        for span_idx in longest_first[:num_long]:
            span = slice(bounds[span_idx], bounds[span_idx + 1])
            self._segment_alone(data[span].tobytes(), output_ids[span])
        short_idx = longest_first[num_long:]
        self._segment_together(data, bounds[short_idx], sizes[short_idx], output_ids)
        ends = np.flatnonzero(output_ids != NO_MATCH)
        return to_lists(output_ids[ends], np.diff(np.searchsorted(ends, bounds)))

    def _segment_together(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        output_ids: np.ndarray,
    ) -> None:
        """Run Viterbi on a batch of spans, writing each piece to `output_ids` at its last byte.

        `sizes` must be sorted in descending order.
        """
        automaton = self._automaton
        offsets = sizes_to_offsets(sizes + 1)
        best_scores = np.zeros(offsets[-1])
        last_piece = np.full(offsets[-1], NO_MATCH)
        states = np.zeros(len(sizes), np.int64)
        for byte_idx in range(sizes.max(initial=0)):
            num_active = np.count_nonzero(sizes > byte_idx)
            symbols = data[starts[:num_active] + byte_idx]
            pos = offsets[:num_active] + byte_idx + 1
            states = automaton.step(states[:num_active], symbols)
            last_piece[pos] = self._byte_ids[symbols]
            best_scores[pos] = best_scores[pos - 1] + self._scores[last_piece[pos]]
            piece = automaton.longest[states]
            while len(matched := np.flatnonzero(piece != NO_MATCH)):
                piece, pos = piece[matched], pos[matched]
                prev_pos = pos - self._sizes[piece]
                score = best_scores[prev_pos] + self._scores[piece]
                improved = np.flatnonzero(score > best_scores[pos])
                if self._merges:
                    improved = improved[
                        self._merges.can_adjoin(
                            last_piece[prev_pos[improved]], piece[improved]
                        )
                    ]
                best_scores[pos[improved]], last_piece[pos[improved]] = (
                    score[improved],
                    piece[improved],
                )
                piece = automaton.shorter[piece]

        span_idx, remaining = np.arange(len(sizes)), sizes
        while len(span_idx):
            piece = last_piece[offsets[span_idx] + remaining]
            output_ids[starts[span_idx] + remaining - 1] = piece
            remaining = remaining - self._sizes[piece]
            span_idx = span_idx[remaining > 0]
            remaining = remaining[remaining > 0]

    def _segment_alone(self, text: bytes, output_ids: np.ndarray) -> None:
        """Run scalar Viterbi on one long span, where array operations would be mostly overhead."""
        automaton = self._automaton
        tables = (
            automaton.longest,
            automaton.shorter,
            self._sizes,
            self._scores,
            self._byte_ids,
        )
        longest, shorter, sizes, scores, byte_ids = map(memoryview, tables)

        @cache
        def is_valid_pair(left: int, right: int) -> bool:
            return not self._merges or self._merges.can_adjoin([left], [right])[0]

        best_scores, last_piece = [0.0], [NO_MATCH]
        for symbol, state in zip(text, automaton.walk(text), strict=True):
            best_piece = byte_ids[symbol]
            piece = longest[state]
            max_score = best_scores[-1] + scores[best_piece]
            while piece != NO_MATCH:
                score = best_scores[-sizes[piece]] + scores[piece]
                if score > max_score and is_valid_pair(
                    last_piece[-sizes[piece]], piece
                ):
                    max_score, best_piece = score, piece
                piece = shorter[piece]
            best_scores.append(max_score)
            last_piece.append(best_piece)
        remaining = len(text)
        while remaining:
            output_ids[remaining - 1] = last_piece[remaining]
            remaining -= sizes[last_piece[remaining]]


def load_piece_model(path: str, merging: bool | None = None) -> PieceModel:
    """Load the vocabulary from a SentencePiece model file readable by the submitting machine.

    The model must be lossless, with byte fallback enabled and no Unicode normalisation. If
    `merging` is None, the model is treated as BPE when all its scores are integers.
    """
    processor = SentencePieceProcessor(model_file=path)
    probe = "Ａ  b\t"
    normalised = processor.normalize(probe).replace(SPACE_MARK, " ")
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if normalised not in (probe, f" {probe}") or not all(
        map(processor.is_byte, byte_ids)
    ):
        raise ValueError(f"{path} normalises text or has no byte fallback")

    piece_bytes, scores = [b""] * len(processor), {}
    for piece in range(len(processor)):
        if processor.is_byte(piece):
            piece_bytes[piece] = bytes([byte_ids.index(piece)])
        elif processor.is_unknown(piece):
            piece_bytes[piece] = _UNKNOWN_TEXT.encode()
        elif not (processor.is_control(piece) or processor.is_unused(piece)):
            piece_bytes[piece] = (
                processor.id_to_piece(piece).replace(SPACE_MARK, " ").encode()
            )
            scores[piece] = processor.get_score(piece)
    if merging is None:
        merging = all(score.is_integer() for score in scores.values())
    return PieceModel(piece_bytes, scores, byte_ids, normalised != probe, merging)


def encode(model: PieceModel) -> Column:
    """Encode `text` as token ids without truncation. Null and empty texts produce empty arrays."""
    return apply_text_udf(model.encode, "array<int>", _CHUNK_BYTES)


def decode(model: PieceModel, token_ids: Column | str) -> Column:
    """Decode a column of token ids to text. See `PieceModel.decode`."""

    def decode_batch(batch: pa.Array) -> pa.Array:
        sizes = batch.value_lengths().fill_null(0).to_numpy()
        chunks = chunk_slices(sizes, _CHUNK_BYTES)
        return pa.concat_arrays([model.decode(batch[chunk]) for chunk in chunks])

    return F.arrow_udf(decode_batch, "string")(token_ids)


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each row of `docs` and check that its token ids decode back to the text.

    Returns `doc_id`, `token_ids`, `n_tokens` and `round_trip`, with no shuffle or deduplication.
    Null texts are treated as empty. A literal `SPACE_MARK` uses byte fallback, so it round-trips
    too. Long texts are not truncated, other columns are ignored, and empty input produces empty
    output.
    """

    def encode_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        ids = model.encode(rows["text"])
        round_trip_ok = pc.equal(model.decode(ids), rows["text"])
        names = ["doc_id", "token_ids", "n_tokens", "round_trip"]
        return pa.record_batch(
            [rows["doc_id"], ids, ids.value_lengths(), round_trip_ok], names
        )

    schema = "doc_id long, token_ids array<int>, n_tokens int, round_trip boolean"
    utf8_docs = texts(docs).withColumn("text", F.make_valid_utf8("text"))
    return map_chunks(utf8_docs, encode_batch, schema, _CHUNK_BYTES)
