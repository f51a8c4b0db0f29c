import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickledger.llm import substring_dedup
from clickledger.llm.batches import whole_groups
from clickledger.llm.substring_dedup import PassageAutomaton, dedup_substrings
from clickledger.llm.words import split_words
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, values


def words_of(text):
    return (text or "").encode().split()


def dedup_by_brute_force(rows, window):
    words_by_doc = [words_of(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        removed_indices = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        yield doc_id, [
            word for i, word in enumerate(words) if i not in removed_indices
        ], len(words), len(removed_indices)


def assert_equals_brute_force(spark, rows, window, **options):
    deduped_rows = dedup_substrings(documents(spark, rows), window, **options).collect()
    actual = (
        (row.doc_id, words_of(row.text), row.n_words, row.n_removed)
        for row in deduped_rows
    )
    assert_same_rows(actual, dedup_by_brute_force(rows, window))


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 20_000, "anchor_variants": 3}])
def test_overlapping_excerpts_match_brute_force(spark, no_broadcast, options):
    rng = random.Random(0)
    source_words = generate_text(0, 600).split()

    def sample_excerpt():
        start = rng.randrange(550)
        return " ".join(source_words[start : start + rng.choice([20, 34, 35, 36, 60])])

    rows = [
        (
            n,
            f"{generate_text(n, n % 40)} {sample_excerpt()}\n{generate_text(-n - 99, 9)}",
        )
        for n in range(1, 70)
    ]
    rows += [
        (100, "la " * 35),
        (101, "na " * 36),
        (102, f"{generate_text(102, 20)} " * 3),
    ]
    assert_equals_brute_force(spark, rows + EDGE_CASE_ROWS, 35, **options)


@pytest.mark.parametrize("window", [1, 7, 13])
def test_random_repeats_with_short_windows_match_brute_force(spark, window):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices(["a", "A"], k=n)) + f" {n}") for n in range(80)]
    assert_equals_brute_force(spark, rows, window, shard_bytes=500)


def test_heavily_duplicated_rows_match_brute_force(spark, no_broadcast):
    duplicate_rows = (
        [(None, generate_text(1, 50))] * 200
        + [(2, generate_text(2, 34))] * 200
        + [(3, generate_text(3, 40))] * 3
    )
    distinct_rows = [
        (4, f"{generate_text(4, 9)} {generate_text(1, 45)} {generate_text(5, 9)}"),
        (5, generate_text(6, 80)),
    ]
    assert_equals_brute_force(
        spark,
        duplicate_rows + distinct_rows + [(None, None)] * 99,
        35,
        shard_bytes=4000,
    )


@pytest.mark.parametrize("text", [generate_text(1, 50), None], ids=["passage", "null"])
def test_identical_rows_do_not_cause_partition_skew(spark, monkeypatch, text):
    def size_checked_groups(batches, key):
        for batch in whole_groups(batches, key):
            if max(Counter(batch["variant"].to_pylist()).values()) > 2:
                raise MemoryError("A task holds more copies of a passage than it needs")
            yield batch

    monkeypatch.setattr(substring_dedup, "whole_groups", size_checked_groups)
    deduped_df = dedup_substrings(
        documents(spark, [(None, text)] * 900), shard_bytes=4000
    )
    partition_counts = (
        deduped_df.groupBy(F.spark_partition_id(), "n_removed").count().collect()
    )
    assert {row.n_removed for row in partition_counts} == {len(words_of(text))}
    assert (
        sum(row["count"] for row in partition_counts)
        == 900
        > 2 * max(row["count"] for row in partition_counts)
    )


def test_preserves_whitespace_and_reports_removed_spans(spark):
    docs = documents(
        spark, [(1, " keep\n\nx y\tz  end\n"), (2, "x y z"), (3, None), (4, "x  y")]
    )
    assert values(dedup_substrings(docs, window=3)) == [
        (1, " keep\n\nend\n", 5, 3, [(1, 4)]),
        (2, "", 3, 3, [(0, 3)]),
        (3, None, 0, 0, []),
        (4, "x  y", 2, 0, []),
    ]


def test_automaton_symbol_collisions_do_not_cause_false_matches():
    automaton = PassageAutomaton()
    automaton.add(pa.array(["see page 7"]))
    matches = automaton.locate(
        split_words(pa.array(f"see page {n}" for n in range(1000)))
    )
    assert {n: spans for n, spans in enumerate(matches) if spans} == {7: [(0, 3)]}


def test_empty_input_returns_no_rows(spark):
    assert dedup_substrings(documents(spark, [])).count() == 0
