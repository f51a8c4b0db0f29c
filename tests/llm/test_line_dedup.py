import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from clickledger.llm import line_dedup
from clickledger.llm.line_dedup import dedup_lines, drop_duplicate_lines, line_chunks
from clickledger.session import session_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_lines,
    get_physical_plan,
    get_shuffle_row_counts,
    collect_tuples,
)
from tests.support import assert_same_rows

FOOTER = generate_lines(0, 30)


def get_chunks_by_doc(docs, min_lines=2):
    """Map each document ID to its chunks, each given as a list of lines."""
    rows = docs.select(
        "doc_id", "text", line_chunks(F.col("text"), min_lines)
    ).collect()
    lines = {doc_id: text.split("\n") for doc_id, text, _ in rows}
    return {
        doc_id: [lines[doc_id][chunk.start : chunk.end] for chunk in chunks]
        for doc_id, _, chunks in sorted(rows)
    }


def dedup_by_brute_force(docs, min_lines=2):
    first_occurrence_ends = {}
    for doc_id, text in sorted(collect_tuples(docs, "doc_id", "text")):
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        boundaries = [0, *non_blank_indices[1:], len(lines)]
        for start in range(len(non_blank_indices) - min_lines + 1):
            chunk = tuple(
                lines[i] for i in non_blank_indices[start : start + min_lines]
            )
            if first_occurrence_ends.setdefault(chunk, (doc_id, start + min_lines)) <= (
                doc_id,
                start,
            ):
                removed_indices.update(
                    range(boundaries[start], boundaries[start + min_lines])
                )
        remaining_lines = (
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, "\n".join(remaining_lines), len(lines), len(removed_indices)


@pytest.mark.parametrize("min_lines", [2, 3])
def test_chunks_cover_text_and_are_shift_invariant(spark, min_lines):
    rows = [(n, f"{generate_lines(n, n)}\n{FOOTER}") for n in range(1, 9)]
    chunks = get_chunks_by_doc(documents(spark, [(0, FOOTER), *rows]), min_lines)
    for n, text in rows:
        lines = text.split("\n")
        assert chunks[n] == [
            lines[i : i + min_lines] for i in range(len(lines) - min_lines + 1)
        ]
        assert chunks[0] and chunks[n][n:] == chunks[0]


@pytest.mark.parametrize("min_lines", [2, 3])
def test_removes_duplicates_of_at_least_min_lines_at_any_offset(spark, min_lines):
    rows, expected = [(0, FOOTER)], [(0, FOOTER, 0)]
    for n, (size, start) in enumerate(product(range(1, 7), range(25)), 1):
        before = generate_lines(n, n % 4).splitlines()
        after = generate_lines(n + 500, n % 3).splitlines()
        text = "\n".join(before + FOOTER.split("\n")[start : start + size] + after)
        rows.append((n, text))
        expected.append(
            (n, "\n".join(before + after), size) if size >= min_lines else (n, text, 0)
        )
    deduped_df = dedup_lines(documents(spark, rows), min_lines)
    assert_same_rows(
        collect_tuples(deduped_df, "doc_id", "text", "n_removed"), expected
    )


@pytest.mark.parametrize("gap", ["\n\n", "\n \t\r\n\n"])
def test_detects_duplicates_across_blank_lines(spark, gap):
    texts = [generate_lines(n, 20).replace("\n", gap) for n in range(1, 11)]
    first, second, third, *_ = texts[0].split(gap)
    unchanged_rows = list(
        enumerate([*texts, gap.join(["above", first, "below"]), gap, gap])
    )
    duplicate_rows = enumerate(
        [*texts, f"{gap}{texts[0]}{gap}", generate_lines(1, 20)], 100
    )
    partial_duplicate_row = (200, gap.join(["before", second, third, "after"]))
    deduped_df = drop_duplicate_lines(
        documents(spark, [*unchanged_rows, *duplicate_rows, partial_duplicate_row])
    )
    assert_same_rows(
        collect_tuples(deduped_df, "doc_id", "text"),
        [*unchanged_rows, (200, f"before{gap}after")],
    )


@pytest.mark.parametrize("min_lines", [2, 3])
def test_collapses_repeated_line_to_first_chunk(spark, min_lines):
    def make_text(seed, repeats):
        return "\n".join(
            [f"top {seed}", *[generate_lines(seed, 1)] * repeats, f"end {seed}"]
        )

    long_runs = [2 * min_lines, 100, 101, 5000]
    short_runs = range(1, 2 * min_lines)
    deduped_df = dedup_lines(
        documents(spark, [(n, make_text(n, n)) for n in [*long_runs, *short_runs]]),
        min_lines,
    )
    expected = [(n, make_text(n, min_lines), n + 2, n - min_lines) for n in long_runs]
    assert_same_rows(
        deduped_df.collect(),
        expected + [(n, make_text(n, n), n + 2, 0) for n in short_runs],
    )


def test_removes_skewed_and_intra_document_duplicates(spark, no_broadcast):
    rows = [(n, f"{generate_lines(n, n % 7 + 1)}\n{FOOTER}") for n in range(1, 350)]
    rows += [
        (400, f"{generate_lines(400, 20)}\n" * 3),
        (401, "x\n\n" * 50),
        (402, "\n" * 9),
    ]
    docs = documents(
        spark,
        [*rows, (403, generate_lines(403, 20_000)), (404, generate_lines(403, 19_000))],
    )
    deduped_df = dedup_lines(docs)
    expected = list(dedup_by_brute_force(docs))
    assert_same_rows(deduped_df.collect(), expected)
    assert expected[0][3] == 0 and min(row[3] for row in expected[1:350]) > 20
    assert not re.search(
        "Python|InArrow|NestedLoop|Cartesian", get_physical_plan(deduped_df)
    )


@pytest.mark.parametrize("copies", [1, 40])
def test_hash_collisions_do_not_affect_result(spark, monkeypatch, copies):
    duplicate_ids = range(3, 3 + copies)
    docs = documents(
        spark,
        [
            (1, generate_lines(1, 12)),
            (2, FOOTER),
            *((n, FOOTER) for n in duplicate_ids),
        ],
    )

    def colliding_line_chunks(*args):
        return F.transform(
            line_chunks(*args), lambda chunk: chunk.withField("digest", F.lit(0))
        )

    monkeypatch.setattr(line_dedup, "line_chunks", colliding_line_chunks)
    removed_counts = sorted(collect_tuples(dedup_lines(docs), "doc_id", "n_removed"))
    assert removed_counts == [(1, 0), (2, 0), *((n, 30) for n in duplicate_ids)]


def test_preserves_edge_case_rows_and_drops_fully_duplicated_documents(spark):
    unchanged_rows = [
        *EDGE_CASE_ROWS,
        (5, FOOTER),
        (5, FOOTER),
        (7, "one line"),
        (8, "one line"),
    ]
    docs = documents(spark, [*unchanged_rows, (6, FOOTER), (None, FOOTER)])
    assert_same_rows(
        collect_tuples(dedup_lines(docs), "doc_id", "text"),
        [*unchanged_rows, (6, ""), (None, "")],
    )
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(collect_tuples(deduped_df, "doc_id", "text"), unchanged_rows)


def test_corpus_is_shuffled_once(spark, tmp_path):
    documents(spark, [(1, FOOTER), (2, FOOTER)]).write.parquet(f"{tmp_path}/docs")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_physical_plan(
            drop_duplicate_lines(spark.read.parquet(f"{tmp_path}/docs"))
        )
    assert "ReusedExchange" in plan and plan.count("FileScan parquet [doc_id") == 1


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).count() == 0


def test_identical_rows_are_merged_before_chunk_comparison(spark):
    text = generate_lines(1, 12)
    deduped_df = dedup_lines(documents(spark, [(1, text)] + [(None, text)] * 600))
    assert Counter(map(tuple, deduped_df.collect())) == {
        (1, text, 12, 0): 1,
        (None, "", 12, 12): 600,
    }
    assert max(get_shuffle_row_counts(deduped_df, "bytes")) < 100
