import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from clickledger.llm.double_array import build_trie
from clickledger.llm.queries import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from clickledger.llm.unigram import decode_pieces, encode_pieces, load_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    collect_tuples,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

# Piece types in a SentencePiece model file.
NORMAL, UNKNOWN, BYTE = 1, 2, 6


def write_unigram_model(path, scores, byte_fallback=True):
    """Write a unigram model protobuf with text normalization disabled."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece, score, piece_type):
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    fields = [
        encode_piece("<unk>", 0, UNKNOWN),
        *(encode_piece(*entry, NORMAL) for entry in scores.items()),
    ]
    fields += [
        encode_piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)
    ]
    fields += [
        encode_field(2, b"\x98\x02" + bytes([byte_fallback])),
        encode_field(3, b"\x20\x00"),
    ]
    path.write_bytes(b"".join(fields))
    return str(path)


@pytest.fixture(scope="module")
def model():
    return load_model(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def encode(model):
    return model.encoder()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


_BYTES = st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=9).map(bytes)


@settings(deadline=None)
@given(st.lists(_BYTES, unique=True), _BYTES)
def test_trie_finds_every_key_at_every_position(keys, text):
    trie = build_trie({key: n for n, key in enumerate(keys)})
    size = len(text)
    matches = trie.matches(
        np.frombuffer(text, np.uint8), np.arange(size), np.full(size, size)
    )
    spans = [
        (start, end)
        for start in range(size)
        for end in range(start + 1, size + 1)
        if text[start:end] in keys
    ]
    assert sorted(zip(*matches)) == [
        (start, end, keys.index(text[start:end])) for start, end in spans
    ]


def test_unigram_token_ids_match_sentencepiece(tmp_path):
    rng = random.Random(0)
    stems = ["".join(rng.choices("abcé日", k=rng.randint(1, 4))) for _ in range(200)]
    pieces = [
        "▁",
        "▁▁",
        *("▁" * rng.randrange(2) + stem for stem in stems if stem != "日"),
    ]
    # Multiples of 1/8 sum without rounding error, so exact ties occur and tie-breaking must match.
    path = write_unigram_model(
        tmp_path / "m", {piece: -rng.randint(8, 40) / 8 for piece in pieces}
    )
    texts = [
        "".join(rng.choices("aabbccé日  \n🙂", k=size % 90)) for size in range(900)
    ]
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    assert load_model(path).encoder()(pa.array(texts)).to_pylist() == expected


@settings(deadline=None)
@given(texts=st.lists(st.text() | st.text(" ▁\nthe<s>")))
def test_text_round_trips_through_model_and_sentencepiece_decoders(
    model, encode, library, texts
):
    ids = encode(pa.array(texts, pa.string()))
    assert (
        model.decode(ids).to_pylist()
        == texts
        == [library.decode(text_ids) for text_ids in ids.tolist()]
    )


def test_common_words_are_single_pieces_and_rare_characters_use_byte_fallback(
    encode, library
):
    (ids,) = encode(pa.array(["the international\n𓀀"])).to_pylist()
    assert library.id_to_piece(ids[:4]) == [
        "▁the",
        "▁international",
        "<0x0A>",
        "<0xF0>",
    ]


def test_invalid_ids_decode_to_placeholders(model):
    ids = pa.array([[1, 2], [272, 0], [272, None], [272, 99_999], [3 + 0xFF], None])
    assert model.decode(ids).to_pylist() == [
        "",
        "the ⁇ ",
        "the ⁇ ",
        "the ⁇ ",
        "\ufffd",
        None,
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_documents_round_trip(spark, model, rows):
    encoded_df = encode_pieces(documents(spark, rows), model, verify=True)
    for ids, n_tokens, round_trip_ok in collect_tuples(
        encoded_df, "token_ids", "n_tokens", "round_trip"
    ):
        assert round_trip_ok and n_tokens == len(ids or [])
    assert_same_rows(
        decode_pieces(add_conflicting_columns(encoded_df), model).collect(), rows
    )


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="byte fallback"):
        load_model(
            write_unigram_model(tmp_path / "m", {"a": -1.5}, byte_fallback=False)
        )
