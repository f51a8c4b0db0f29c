import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickledger.llm.arrays import RangeHashes
from clickledger.llm.batches import to_string_buffers, whole_groups
from clickledger.llm.corpus import assign_sample_buckets, collect_training_sample
from clickledger.llm.word_cache import WordCache
from clickledger.llm.words import split_normalized_words, split_words
from tests.llm.support import documents, generate_text


@settings(deadline=None)
@given(st.lists(st.none() | st.text(" \t\n\v\f\r\x1c\x85\xa0aBé🙂\0"), min_size=1))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    indices = np.arange(len(words))
    assert [word.decode() for word in words.phrases(indices, indices + 1)] == sum(
        expected, []
    )
    assert words.counts.tolist() == list(map(len, expected))


def test_range_hash_is_position_independent():
    hashes = RangeHashes(np.frombuffer(b"abcXabcabd", np.uint8))
    first, second, other = hashes.of(np.array([0, 4, 7]), np.array([3, 7, 10]))
    assert first == second != other


def test_subwords_are_character_ngrams_within_word_boundaries():
    text_indices, ngrams = split_normalized_words(
        pa.array(["Éa, b", None, "éa"])
    ).subwords(range(3, 5), 40)
    assert np.bincount(text_indices).tolist() == [4, 0, 3]
    assert set(ngrams[text_indices == 2]) < set(ngrams[text_indices == 0])


def test_rebatching_never_splits_a_group():
    batches = [
        pa.record_batch({"k": keys}) for keys in ([1, 2], [2, 2], [2, 3, 3], [3])
    ]
    assert [batch["k"].to_pylist() for batch in whole_groups(batches, "k")] == [
        [1],
        [2] * 4,
        [3] * 3,
    ]


def test_word_cache_encodes_each_word_once_until_full():
    cache_misses = []

    def encode_as_bytes(words):
        cache_misses.extend(words.to_pylist())
        data, offsets = to_string_buffers(words)
        return data.astype(np.uint32), offsets

    words = split_words(pa.array(["to be or not to be"]))
    for max_bytes, expected_misses in ((10_000, 4), (50, 12)):
        cache, cache_misses[:] = WordCache(encode_as_bytes, max_bytes), []
        for _ in range(3):
            ids, offsets = cache.tokens(words.data, words.starts)
            assert (ids == words.data).all() and (offsets == words.starts).all()
        assert len(cache_misses) == expected_misses


def test_training_sample_is_bounded_deterministic_and_weighted(spark):
    docs = documents(
        spark,
        [(n, generate_text(n, 20)) for n in range(3000)] + [(3001, "x" * 100_000)],
    )
    labelled_df = assign_sample_buckets(
        docs, (F.col("doc_id") % 100 == 0).alias("label")
    )
    sample = collect_training_sample(docs, labelled_df, max_rows=200, max_bytes=20_000)
    assert sample == collect_training_sample(
        docs, labelled_df.repartition(7), 200, 20_000
    )
    assert (
        100 < len(sample) <= 200 and sum(map(len, sample["text"].to_pylist())) <= 20_000
    )
    weight_totals = (
        sample.group_by("label").aggregate([("weight", "sum")]).sort_by("label")
    )
    assert weight_totals["weight_sum"].to_numpy().round().tolist() == [2971, 30]
