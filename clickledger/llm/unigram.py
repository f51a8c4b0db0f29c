"""SentencePiece encoding and decoding under the unigram model (Kudo, 2018).

A double-array trie finds all matching pieces at each position, and Viterbi selects the
segmentation with the highest total log score. Out-of-vocabulary characters use byte fallback,
with one token per byte. Texts are not normalized, so encoding is lossless.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from clickledger.llm.arrays import (
    split_by_weight,
    concat_ranges,
    find_run_offsets,
    to_offsets,
)
from clickledger.llm.batches import (
    TEXT_BATCH_BYTES,
    Batches,
    Columns,
    from_string_buffers,
    list_lengths,
    map_batches,
    map_text_batches,
    to_string_buffers,
)
from clickledger.llm.corpus import sanitized_text
from clickledger.llm.double_array import DoubleArrayTrie, build_trie
from clickledger.llm.word_cache import Tokens, WordCache, cache_per_worker
from clickledger.llm.words import SPACE

# SentencePiece conventions: the space marker, the decoded text of an unknown token, and the
# penalty subtracted from the lowest piece score for an unknown character.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
FALLBACK_PENALTY = 10.0

_FALLBACK_ID = -1


def _find_viterbi_path(
    size: int, start: np.ndarray, end: np.ndarray, score: np.ndarray
) -> np.ndarray:
    """Return the edge indices of the highest-scoring path from 0 to ``size``, in order.

    Every path visits the cut points (positions that no edge spans), so the segments between them
    are solved together in vectorized steps. Ties go to the path with the longer last edge.
    """
    span_deltas = np.bincount(start + 1, minlength=size + 1) - np.bincount(
        end, minlength=size + 1
    )
    is_cut = np.cumsum(span_deltas) == 0
    cuts = np.flatnonzero(is_cut)
    depth = start - cuts[np.cumsum(is_cut)[start] - 1]
    order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")

    best_score = np.full(size + 1, -np.inf)
    last_edge = np.zeros(size + 1, np.int64)
    for run_start, run_end in pairwise(find_run_offsets(depth[order])):
        edges = order[run_start:run_end]
        path_scores = (
            score[edges] + best_score[start[edges]] if run_start else score[edges]
        )
        is_better = path_scores > best_score[end[edges]]
        targets = end[edges[is_better]]
        best_score[targets], last_edge[targets] = (
            path_scores[is_better],
            edges[is_better],
        )

    on_path = np.zeros(size + 1, bool)
    positions = cuts[1:]
    while len(positions):
        on_path[positions] = True
        positions = start[last_edge[positions]]
        positions = positions[~is_cut[positions]]
    return last_edge[on_path]


@dataclass(frozen=True)
class UnigramModel:
    """A unigram tokenizer: a piece trie, plus log ``scores`` and decoded bytes indexed by id.

    The last score is used for byte fallback, and the last surface for out-of-range ids.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    leading_space: bool

    def split(self, words: pa.Array) -> Tokens:
        """Return the highest-scoring token ids for each word. Words must be non-empty."""
        data, offsets = to_string_buffers(words)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        word_ends = np.repeat(offsets[1:], np.diff(offsets))[char_offsets[:-1]]
        start, end, piece = self.trie.matches(data, char_offsets[:-1], word_ends)

        unknown_ends = np.zeros(len(data), np.int64)
        unknown_ends[char_offsets[:-1]] = char_offsets[1:]
        unknown_ends[start[unknown_ends[start] == end]] = 0
        unknown_starts = np.flatnonzero(unknown_ends)
        start = np.append(start, unknown_starts)
        end = np.append(end, unknown_ends[unknown_starts])
        piece = np.append(piece, np.full(len(unknown_starts), _FALLBACK_ID))

        path = _find_viterbi_path(len(data), start, end, self.scores[piece])
        counts = np.where(piece[path] == _FALLBACK_ID, end[path] - start[path], 1)
        token_starts = concat_ranges(start[path], counts)
        ids = np.repeat(piece[path], counts)
        ids = np.where(ids == _FALLBACK_ID, self.byte_ids[data[token_starts]], ids)
        return ids.astype(np.uint32), np.searchsorted(token_starts, offsets)

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes texts as token ids, caching the result for each word."""
        cache = WordCache(self.split)

        def encode(texts: pa.Array) -> pa.ListArray:
            data, offsets = to_string_buffers(texts)
            if self.leading_space:
                is_non_empty = np.diff(offsets) > 0
                data = np.insert(data, offsets[:-1][is_non_empty], SPACE)
                offsets = offsets + to_offsets(is_non_empty)
            # Pieces only contain leading spaces, so words can be tokenized independently.
            is_space = data == SPACE
            is_start = np.zeros(len(data) + 1, bool)
            is_start[1:-1] = is_space[1:] > is_space[:-1]
            is_start[offsets] = True
            starts = np.flatnonzero(is_start)
            ids, id_offsets = cache.tokens(data, starts)
            list_offsets = id_offsets[np.searchsorted(starts, offsets)]
            return pa.ListArray.from_arrays(
                list_offsets, ids.view(np.int32), mask=texts.is_null()
            )

        return encode

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.surfaces) - 1
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, offsets = to_string_buffers(self.surfaces.take(ids))
        joined = from_string_buffers(
            data, offsets[to_offsets(list_lengths(id_lists))]
        ).to_pylist()
        prefix = b" " * self.leading_space
        texts = [text.removeprefix(prefix).decode(errors="replace") for text in joined]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)


def load_model(path: str) -> UnigramModel:
    """Read the pieces of a SentencePiece model with byte fallback.

    A unigram model brings its own log scores. A BPE model holds merge ranks instead, which become
    log probabilities by Zipf's law. Its ids then decode as usual, but a text may be split
    differently than by the merges.
    """
    processor = SentencePieceProcessor(model_file=str(path))
    surfaces, pieces, byte_ids = [], {}, {}
    for piece_id, name in enumerate(processor.id_to_piece(list(range(len(processor))))):
        if processor.is_byte(piece_id):
            surface = bytes([int(name[1:-1], 16)])
            byte_ids[surface[0]] = piece_id
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            surface = UNKNOWN_TEXT.encode() * processor.is_unknown(piece_id)
        else:
            surface = name.replace(SPACE_MARKER, " ").encode()
            if not processor.is_unused(piece_id):
                pieces[surface] = piece_id
        surfaces.append(surface)
    if len(byte_ids) < 256 or any(b" " in piece.lstrip(b" ") for piece in pieces):
        raise ValueError(
            "The model needs byte fallback, and spaces only at the start of pieces"
        )

    normal_ids = np.array(list(pieces.values()))
    scores = np.array(
        [processor.get_score(piece_id) for piece_id in range(len(processor))]
    )
    if (scores == scores.round()).all():
        weights = 1 / np.arange(1, len(normal_ids) + 1)
        ranked_ids = normal_ids[np.argsort(-scores[normal_ids], kind="stable")]
        scores[ranked_ids] = np.log(weights / weights.sum()).astype(np.float32)
    return UnigramModel(
        build_trie(pieces),
        np.append(scores, scores[normal_ids].min() - FALLBACK_PENALTY),
        pa.array([*surfaces, UNKNOWN_TEXT.encode()], pa.large_binary()),
        np.array([byte_ids[byte] for byte in range(256)]),
        processor.normalize("a").startswith(SPACE_MARKER),
    )


def encode_pieces(
    docs: DataFrame, model: UnigramModel, verify: bool = False
) -> DataFrame:
    """Tokenize each full text without a shuffle, returning ``doc_id``, ``token_ids``, ``n_tokens``.

    With ``verify``, ``round_trip`` indicates whether decoding the tokens reproduces the text.
    Null text yields null ``token_ids`` and empty text an empty array; both count as zero tokens.
    A literal space marker is encoded with byte fallback so that it doesn't decode to a space.
    Document ids may be null or duplicated.
    """
    get_encoder = cache_per_worker(docs.sparkSession, model.encoder)

    def encode(batch: pa.RecordBatch) -> Columns:
        ids = get_encoder()(batch["text"])
        checks = (
            [pc.equal(model.decode(ids), batch["text"]).fill_null(True)]
            if verify
            else []
        )
        return batch["doc_id"], ids, list_lengths(ids), *checks

    schema = (
        "doc_id long, token_ids array<int>, n_tokens long"
        + ", round_trip boolean" * verify
    )
    return map_text_batches(docs.select("doc_id", sanitized_text()), encode, schema)


def decode_pieces(encoded_df: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    A null array yields null text. Control tokens are skipped; unknown, null or out-of-range ids
    decode to ``UNKNOWN_TEXT``; and invalid UTF-8 decodes to the replacement character.
    """

    def decode(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for chunk in split_by_weight(
                list_lengths(batch["token_ids"]), TEXT_BATCH_BYTES
            ):
                yield batch["doc_id"][chunk], model.decode(batch["token_ids"][chunk])

    tokens_df = encoded_df.select("doc_id", "token_ids")
    return map_batches(tokens_df, decode, "doc_id long, text string")
