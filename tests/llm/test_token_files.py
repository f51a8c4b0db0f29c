import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickledger.llm.addressable_codes import (
    AddressableCodes,
    choose_chunk_widths,
    encode,
)
from clickledger.llm.queries import WORD_TOKENIZER_FILE, resolve_tokenizer_path
from clickledger.llm.token_files import (
    TokenFile,
    read_manifest,
    read_token_files,
    build_text_encoder,
    lookup_tokens,
    write_token_files,
)
from clickledger.session import session_settings
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, values

BYTE_TOKENIZER = "byte_bpe_50k.json"
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@settings(deadline=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_codes_round_trip_with_sequential_and_random_access(numbers):
    codes = AddressableCodes(encode(np.array(numbers, np.uint32)))
    assert codes.decode().tolist() == numbers
    assert codes.take(np.arange(len(numbers))[::-1]).tolist() == numbers[::-1]


def test_skewed_values_use_multiple_levels_and_compress_well():
    rng = np.random.default_rng(0)
    numbers = np.minimum(rng.zipf(1.5, 50_000), 2**32 - 1).astype(np.uint32)
    encoded = encode(numbers)
    positions = rng.integers(50_000, size=5000)
    assert len(choose_chunk_widths(numbers)) > 2 and encoded.nbytes < numbers.nbytes / 5
    assert (AddressableCodes(encoded).take(positions) == numbers[positions]).all()
    with pytest.raises(IndexError):
        AddressableCodes(encoded).take([50_000])


@pytest.mark.parametrize(
    "name, by_word", [(WORD_TOKENIZER_FILE, True), (BYTE_TOKENIZER, False)]
)
def test_files_store_token_ids_in_document_order(spark, tmp_path, name, by_word):
    rows = EDGE_CASE_ROWS + [(n * 7 % 101, generate_text(n, n)) for n in range(101)]
    path = f"{tmp_path}/a b"
    with session_settings(spark, NO_PARTITION_COALESCING):
        write_token_files(
            documents(spark, rows), path, resolve_tokenizer_path(name), 2, by_word, 1000
        )
    stored_rows = read_token_files(spark, path).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert_same_rows(((row.doc_id, row.tokens) for row in stored_rows), expected)
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*non_null_ids, None, None]
    lengths = [row.n_tokens for row in stored_rows]
    assert [row.start for row in stored_rows] == np.cumsum([0, *lengths[:-1]]).tolist()

    all_tokens = [token for row in stored_rows for token in row.tokens]
    positions_df = spark.range(-997, len(all_tokens) + 2000, 997).toDF("position")
    assert (
        values(lookup_tokens(positions_df, path)) == list(enumerate(all_tokens))[::997]
    )
    manifest_rows = read_manifest(spark, path).orderBy("start").collect()
    assert len(manifest_rows) > 3
    assert (
        TokenFile(f"{path}/{manifest_rows[0].file}").document(0).tolist()
        == stored_rows[0].tokens
    )


def test_reads_only_committed_files_and_refuses_to_overwrite(spark, tmp_path):
    # Simulate a truncated file left behind by a failed task.
    (tmp_path / "tokens-000000.dac").write_bytes(b"cut")
    write_args = (
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        2,
    )
    write_token_files(*write_args)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(*write_args)


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Tokenizer.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    ).to_str()
    return [build_text_encoder(tokenizer_json, by_word) for by_word in (False, True)]


@settings(deadline=None)
@given(texts=st.lists(st.none() | st.text() | st.text(" \n~'sΣ\u0301\xa0"), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    full_text_result, per_word_result = (
        encoder(pa.array(texts, pa.string())) for encoder in encoders
    )
    assert all(map(np.array_equal, full_text_result, per_word_result))


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        build_text_encoder(
            Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER)).to_str(),
            by_word=True,
        )
