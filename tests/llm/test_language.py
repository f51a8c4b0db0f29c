from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickledger.llm.language import (
    LanguageModel,
    build_codewords,
    drop_unidentified,
    train_language_model,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, collect_tuples

# Alphabets of four synthetic languages.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnoé", "dd": "абвгдежз"}
LANGUAGES = list(ALPHABETS)


def generate_language_text(seed, num_words=40):
    return generate_text(seed, num_words, ALPHABETS[LANGUAGES[seed % 4]])


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [(n, generate_language_text(n)) for n in range(200)] + EDGE_CASE_ROWS
    )
    label = F.get(F.lit(LANGUAGES), (F.col("doc_id") % 4).cast("int"))
    return train_language_model(docs, F.when(F.col("doc_id").between(0, 903), label))


@pytest.mark.parametrize("count", [2, 3, 4, 6, 7, 20])
def test_codewords_have_large_hamming_distance_and_no_constant_bits(count):
    codewords = build_codewords(count)
    assert (
        min((a != b).sum() for a, b in combinations(codewords, 2))
        > codewords.shape[1] / 2
    )
    assert (np.abs(codewords.sum(axis=0)) < count).all()


def test_decoding_corrects_single_bit_errors_and_ignores_zero_weight_bits():
    codewords = build_codewords(4)
    uniform_model = LanguageModel(
        tuple(LANGUAGES), codewords, np.empty(0), np.full((4, 7), 1 / 7)
    )
    assert (
        uniform_model.decode(5 * codewords[2] * (1 - 2 * np.eye(7))).argmax(axis=1) == 2
    ).all()
    flipped_bits = np.flatnonzero(codewords[2] != codewords[3])[:3]
    margins = 5 * codewords[[2]]
    bit_weights = np.full((4, 7), 1 / 4)
    margins[:, flipped_bits], bit_weights[:, flipped_bits] = (
        -margins[:, flipped_bits],
        0,
    )
    weighted_model = LanguageModel(
        tuple(LANGUAGES), codewords, np.empty(0), bit_weights
    )
    assert (
        uniform_model.decode(margins).argmax(),
        weighted_model.decode(margins).argmax(),
    ) == (3, 2)


def test_identifies_language_of_unseen_texts(model):
    predictions = model.verdicts(
        pa.array(generate_language_text(n, 10) for n in range(1000, 1200))
    )
    assert predictions.field("lang_pred").to_pylist() == LANGUAGES * 50
    assert not any(predictions.field("rejected").to_pylist())


def test_long_text_is_classified_without_truncation(model):
    text = f"{generate_language_text(0, 5000)} {generate_language_text(1, 130_000)}"
    assert model.verdicts(pa.array([text])).field("lang_pred").to_pylist() == ["bb"]


def test_mixed_language_text_is_ambiguous_near_decision_boundary(model):
    mixed_texts = pa.array(
        f"{generate_language_text(0, n)} {generate_language_text(3, 400 - n)}"
        for n in range(401)
    )
    ambiguous_indices = np.flatnonzero(
        model.verdicts(mixed_texts).field("ambiguous").to_pylist()
    )
    assert (
        len(ambiguous_indices)
        and 80 < ambiguous_indices.min()
        and ambiguous_indices.max() < 320
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ½ 🙂"),
        (None, generate_language_text(3)),
        (4, generate_language_text(0)),
        (4, generate_language_text(0)),
    ]
    docs = documents(spark, rows)
    predictions_df = docs.select(
        "doc_id", model.identify(F.col("text")).alias("is")
    ).filter("doc_id < 4")
    assert collect_tuples(predictions_df, "is.*") == [("und", 0.0, False, True)] * 3
    identified_df = drop_unidentified(docs, model)
    assert identified_df.columns == docs.columns and identified_df.count() == 3


@pytest.mark.parametrize("rows, language", [([], "und"), ([(1, "only this")], "xx")])
def test_prediction_is_unambiguous_with_fewer_than_two_languages(spark, rows, language):
    trivial_model = train_language_model(documents(spark, rows), F.lit("xx"))
    (prediction,) = trivial_model.verdicts(pa.array(["words"])).to_pylist()
    assert (prediction["lang_pred"], prediction["rejected"]) == (language, False)
