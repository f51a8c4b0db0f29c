"""Toxicity scoring with a bag-of-subwords classifier (Joulin et al., "Bag of Tricks for Efficient
Text Classification", 2017).

A word vector is the sum of the word's embedding and its character n-gram embeddings. A text vector
is the average of its word vectors and is classified by a linear softmax layer, trained jointly with
the embeddings. An unseen misspelling shares most n-grams with the correctly spelled word, so it
gets a similar vector.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.arrays import to_run_indices
from clickledger.llm.batches import apply_text_udf, rebatch_by_text_size
from clickledger.llm.corpus import assign_sample_buckets, collect_training_sample
from clickledger.llm.learning import optimize_with_adam, softmax
from clickledger.llm.words import WordBatch, split_normalized_words

SAMPLE_ROWS = 20_000
SAMPLE_BYTES = 2**24

NGRAM_SIZES = range(3, 6)
NGRAM_HASH_BITS = 22
EMBEDDING_DIM = 8

# Feature selection threshold: the likelihood-ratio statistic at p = 0.025. Only n-grams above it
# get an embedding. The rest are treated as zero to avoid overfitting on small samples.
MIN_SIGNIFICANCE_STATISTIC = 5.02

# Smoothing term added to each text's word count when averaging, to limit any one word's influence.
NEUTRAL_WORDS = 30

# Weight of an empty, non-toxic training example that keeps unfamiliar text from scoring as toxic.
_EMPTY_WEIGHT = 0.1

# Averages are scaled per 100 words to keep the gradients and the L2 penalty on a similar scale.
_PER_WORDS = 100
_REGULARIZATION = 0.3
_TRAINING_STEPS = 150
_LEARNING_RATE = 0.03


@dataclass(frozen=True)
class _NgramBags:
    """Sparse COO matrix of the weight (``share``) of each ``gram`` in each ``text`` average."""

    text: np.ndarray
    gram: np.ndarray
    share: np.ndarray

    def average(self, ngram_values: np.ndarray, num_texts: int) -> np.ndarray:
        return self._sum(ngram_values, self.gram, self.text, num_texts)

    def spread(self, text_values: np.ndarray, num_ngrams: int) -> np.ndarray:
        return self._sum(text_values, self.text, self.gram, num_ngrams)

    def _sum(
        self,
        values: np.ndarray,
        source_idx: np.ndarray,
        target_idx: np.ndarray,
        size: int,
    ) -> np.ndarray:
        sums = [
            np.bincount(target_idx, column[source_idx] * self.share, size)
            for column in values.T
        ]
        return np.stack(sums, axis=1)


def _hash_ngrams(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every character n-gram and whole word."""
    text_idx, ngram_hashes = words.subwords(NGRAM_SIZES, NGRAM_HASH_BITS)
    word_hashes = (words.hashes() >> (64 - NGRAM_HASH_BITS)).view(np.int64)
    return np.append(text_idx, to_run_indices(words.counts)), np.append(
        ngram_hashes, word_hashes
    )


def _count_distinct_ngrams(
    text_idx: np.ndarray, ngram_hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    pairs, counts = np.unique(
        text_idx << NGRAM_HASH_BITS | ngram_hashes, return_counts=True
    )
    return pairs >> NGRAM_HASH_BITS, pairs & (2**NGRAM_HASH_BITS - 1), counts


def _build_ngram_bags(texts: pa.Array, vocab: np.ndarray) -> _NgramBags:
    in_vocab = np.zeros(2**NGRAM_HASH_BITS, bool)
    in_vocab[vocab] = True
    parts, row_offset = [], 0
    for batch in rebatch_by_text_size([pa.record_batch({"text": texts})]):
        words = split_normalized_words(batch["text"])
        text_idx, ngram_hashes = _hash_ngrams(words)
        known_idx = np.flatnonzero(in_vocab[ngram_hashes])
        text_idx, ngram_hashes, counts = _count_distinct_ngrams(
            text_idx[known_idx], ngram_hashes[known_idx]
        )
        weights = _PER_WORDS * counts / (words.counts[text_idx] + NEUTRAL_WORDS)
        parts.append(
            (row_offset + text_idx, np.searchsorted(vocab, ngram_hashes), weights)
        )
        row_offset += len(batch)
    return _NgramBags(*map(np.concatenate, zip(*parts)))


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier holding sorted n-gram hashes, their embeddings and a softmax layer."""

    grams: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_vectors = _build_ngram_bags(texts, self.grams).average(
            self.embeddings, len(texts)
        )
        return softmax(text_vectors @ self.output + self.bias)[:, 1]

    def score(self, text: Column) -> Column:
        """Apply ``probabilities`` to a column of full texts, without a shuffle.

        Null and empty texts get the same score as any text with no in-vocabulary n-grams.
        """
        return apply_text_udf(
            lambda texts: pa.array(self.probabilities(texts)), text, "double"
        )


def _select_significant_ngrams(sample: pa.Table) -> np.ndarray:
    """Select n-grams whose document frequency differs significantly between classes (G-test)."""
    doc_freqs = np.zeros((2, 2**NGRAM_HASH_BITS), np.int32)
    for batch in rebatch_by_text_size(sample.to_batches()):
        text_idx, ngram_hashes, _ = _count_distinct_ngrams(
            *_hash_ngrams(split_normalized_words(batch["text"]))
        )
        labels = batch["label"].to_numpy().astype(np.int64)[text_idx]
        np.add.at(
            doc_freqs.ravel(), labels << NGRAM_HASH_BITS | ngram_hashes, np.int32(1)
        )
    candidates = np.flatnonzero(doc_freqs.any(axis=0))
    observed = doc_freqs[:, candidates]
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(
        observed.sum(), 1
    )
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    return candidates[
        2 * (observed * np.log(ratios)).sum(axis=0) > MIN_SIGNIFICANCE_STATISTIC
    ]


def _fit(sample: pa.Table) -> ToxicityModel:
    labels = sample["label"].to_numpy()
    sample_weights = sample["weight"].to_numpy()
    vocab = _select_significant_ngrams(sample)
    embeddings = np.zeros((len(vocab), EMBEDDING_DIM))
    output_weights = np.random.default_rng(0).normal(
        0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, 2)
    )
    bias = np.log(np.bincount(labels, sample_weights, 2) + [0.9, 0.1])
    if len(vocab):
        bags = _build_ngram_bags(sample["text"].combine_chunks(), vocab)
        targets = np.eye(2)[labels]
        l2_penalty = _REGULARIZATION / len(labels)

        def compute_gradients() -> tuple[np.ndarray, ...]:
            logits = bags.average(embeddings @ output_weights, len(labels)) + bias
            errors = (
                (softmax(logits) - targets)
                * sample_weights[:, None]
                / sample_weights.sum()
            )
            ngram_errors = bags.spread(errors, len(vocab))
            return (
                ngram_errors @ output_weights.T + l2_penalty * embeddings,
                embeddings.T @ ngram_errors + l2_penalty * output_weights,
                errors.sum(axis=0) + _EMPTY_WEIGHT * (softmax(bias[None])[0] - [1, 0]),
            )

        optimize_with_adam(
            [embeddings, output_weights, bias],
            compute_gradients,
            _TRAINING_STEPS,
            _LEARNING_RATE,
        )
    return ToxicityModel(vocab, embeddings, output_weights, bias)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label (0 or 1) in ``labels``.

    The training sample is capped at ``sample_rows`` full texts and ``sample_bytes`` in total, with
    half of each limit per class, and the model is calibrated to the true class proportions. Null
    ids, labels and texts are ignored, identical texts count once, and a document with conflicting
    labels is treated as toxic. If only one class is present, every text gets that class's score.
    With no training data, every text scores 0.1.
    """
    label = F.max((F.col("toxic").cast("int") != 0).cast("int")).alias("label")
    labelled = assign_sample_buckets(docs).join(
        labels.groupBy("doc_id").agg(label), "doc_id"
    )
    return _fit(collect_training_sample(docs, labelled, sample_rows, sample_bytes))
