"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and one binary classifier over character n-grams predicts each bit.
Loss-weighted decoding (Escalera et al., 2008) picks the nearest codeword, weighting each bit by its
training accuracy for that language. A text is ambiguous when the top two scores are too close.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.batches import apply_text_udf, rebatch_by_text_size
from clickledger.llm.corpus import assign_sample_buckets, collect_training_sample
from clickledger.llm.learning import optimize_with_adam, softmax
from clickledger.llm.words import split_normalized_words

UNDETERMINED = "und"
SAMPLE_ROWS = 2_000
SAMPLE_BYTES = 2**24

# Minimum gap between the top two language scores for a prediction to be unambiguous.
MIN_MARGIN = 0.1

NGRAM_SIZES = range(2, 5)
NGRAM_HASH_BITS = 12

# Up to this many languages, use an exhaustive code with one bit per binary split.
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
_EXCERPT_WORDS = 12
_REGULARIZATION = 0.01
_TRAINING_STEPS = 60
_LEARNING_RATE = 0.3

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, ambiguous boolean, rejected boolean"
)


def build_codewords(num_languages: int) -> np.ndarray:
    """Return one +1/-1 codeword row per language. Any two differ in over half of their bits."""
    rows = np.arange(num_languages)
    if num_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        rows = 2**rows // 2
    splits = np.arange(1, 2 ** int(rows.max()).bit_length())
    return np.where(np.bitwise_count(rows[:, None] & splits) % 2, -1, 1).astype(
        np.float32
    )


def _extract_features(texts: pa.Array, hash_bits: int) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed n-gram frequencies."""
    features = np.empty((len(texts), 2**hash_bits), np.float32)
    offset = 0
    for batch in rebatch_by_text_size([pa.record_batch({"text": texts})]):
        text_idx, ngram_hashes = split_normalized_words(batch["text"]).subwords(
            NGRAM_SIZES, hash_bits
        )
        rows = features[offset : (offset := offset + len(batch))]
        rows[:] = np.bincount(
            text_idx << hash_bits | ngram_hashes, minlength=rows.size
        ).reshape(rows.shape)
    features /= np.maximum(features.sum(axis=1, keepdims=True), 1)
    return np.sqrt(features, out=features)


@dataclass(frozen=True)
class LanguageModel:
    """Language labels, their codewords, per-bit classifiers and decoding weights (``trust``)."""

    languages: tuple[str, ...]
    code: np.ndarray
    classifiers: np.ndarray
    trust: np.ndarray

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Convert per-bit classifier logits to language scores that sum to 1 for each text."""
        losses = sum(
            np.logaddexp(0, -sign * logits) @ (self.trust * (self.code == sign)).T
            for sign in (1, -1)
        )
        # Two codewords differ in half their bits, so twice the gap in loss is a mean log-odds.
        return softmax(-2 * losses)

    def verdicts(
        self, texts: pa.Array, min_margin: float = MIN_MARGIN
    ) -> pa.StructArray:
        """Predict languages for a batch of texts. See ``identify`` for the output fields."""
        hash_bits = len(self.classifiers).bit_length() - 1
        scores = self.decode(
            _extract_features(texts, hash_bits).astype(float) @ self.classifiers
        )
        second_score, top_score = np.sort(np.pad(scores, ((0, 0), (1, 0))), axis=1)[
            :, -2:
        ].T
        has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        has_letters = has_letters.to_numpy(zero_copy_only=False)
        predictions = pa.array(self.languages).take(scores.argmax(axis=1))
        is_ambiguous = has_letters & (top_score - second_score < min_margin)
        columns = {
            "lang_pred": pc.if_else(has_letters, predictions, UNDETERMINED),
            "score": top_score * has_letters,
            "ambiguous": is_ambiguous,
            "rejected": is_ambiguous | ~has_letters,
        }
        return pa.record_batch(columns).to_struct_array()

    def identify(self, text: Column, min_margin: float = MIN_MARGIN) -> Column:
        """Return a struct column of ``lang_pred``, ``score``, ``ambiguous`` and ``rejected``.

        Texts are not truncated. A text that is null or has no letters is labeled ``und`` with
        score 0 and rejected. An ambiguous text is also rejected, but still reports its top-scoring
        language; exact ties are broken alphabetically.
        """
        return apply_text_udf(
            lambda texts: self.verdicts(texts, min_margin), text, _PREDICTION_SCHEMA
        )


def _sample_excerpts(texts: pa.Array) -> pa.Array:
    """Sample a short random excerpt from each text to calibrate confidence on short inputs."""
    rng, excerpts = np.random.default_rng(0), []
    for words in (text.as_py().split(" ") for text in texts):
        start = rng.integers(len(words))
        excerpts.append(
            " ".join(words[start : start + rng.integers(_EXCERPT_WORDS) + 1])
        )
    return pa.array(excerpts, texts.type)


def _fit(sample: pa.Table, hash_bits: int) -> LanguageModel:
    if not len(sample):
        return LanguageModel(
            (UNDETERMINED,),
            build_codewords(1),
            np.zeros((2**hash_bits, 0)),
            build_codewords(1),
        )
    texts = sample["text"].combine_chunks()
    languages, labels = np.unique(
        np.tile(sample["label"].to_numpy(), 2), return_inverse=True
    )
    features = _extract_features(
        pa.concat_arrays([texts, _sample_excerpts(texts)]), hash_bits
    )
    codewords = build_codewords(len(languages))
    targets = codewords[labels]
    sample_weights = (1 / np.bincount(labels)[labels, None]).astype(np.float32)
    classifiers = np.zeros((2**hash_bits, codewords.shape[1]), np.float32)

    def compute_gradients() -> list[np.ndarray]:
        errors = (
            (np.tanh(features @ classifiers / 2) - targets)
            * sample_weights
            / (2 * len(languages))
        )
        return [(errors.T @ features).T + _REGULARIZATION / len(labels) * classifiers]

    optimize_with_adam(
        [classifiers], compute_gradients, _TRAINING_STEPS, _LEARNING_RATE
    )
    accuracy = np.full(codewords.shape, 1e-9)
    np.add.at(
        accuracy, labels, (targets * (features @ classifiers) > 0) * sample_weights
    )
    bit_weights = accuracy / accuracy.sum(axis=1, keepdims=True)
    return LanguageModel(tuple(languages), codewords, classifiers, bit_weights)


def train_language_model(
    docs: DataFrame,
    language: Column,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    hash_bits: int = NGRAM_HASH_BITS,
) -> LanguageModel:
    """Train a language identification model on the documents with a non-null ``language``.

    The training sample has at most ``sample_rows`` untruncated texts and ``sample_bytes`` in total,
    split equally across languages; increase these and ``hash_bits`` for dozens of languages. Null
    and empty texts are ignored, and duplicate texts count once. With a single training language,
    every text containing a letter gets that language, and with none it gets ``und``; predictions
    are never ambiguous in either case.
    """
    labeled_docs = assign_sample_buckets(docs, language.cast("string").alias("label"))
    return _fit(
        collect_training_sample(docs, labeled_docs, sample_rows, sample_bytes),
        hash_bits,
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop rows whose text has no letters or an ambiguous language, preserving all columns."""
    return docs.filter(~model.identify(F.col("text"), min_margin)["rejected"])
