"""Tests for the jobs and the corpus pipeline on sample, edge-case and empty tables."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from clickledger.llm import queries
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_named_sql,
    collect_tuples,
    add_conflicting_columns,
)
from tests.llm.test_line_dedup import dedup_by_brute_force
from tests.llm.test_simhash import cluster_by_brute_force
from tests.support import assert_same_rows, read_input_rows, get_sample_dir, values

QUERIES_WITH_SQL = [
    "nearest_embeddings",
    "url_verdicts",
    "deduplicated_passages",
    "contaminated_documents",
]


def load_sample_texts(scale):
    rows = read_input_rows(get_sample_dir(scale), "documents")
    return sorted((row["doc_id"], row["text"]) for row in rows)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def write_table(data_dir, name, rows):
    schema = pq.read_schema(f"{get_sample_dir('sf0.001')}/{name}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_job_matches_reference_sql(spark, name):
    data_dir = get_sample_dir("sf0.01")
    assert_matches_named_sql(getattr(queries, name)(spark, data_dir), name, data_dir)


def test_ignores_null_and_non_finite_embeddings(spark, tmp_path):
    vectors = [
        [1, -0.001],
        [0.5, 1],
        None,
        [1, None],
        [float("nan"), 1],
        [1, float("-inf")],
    ]
    rows = [{"vec_id": 50 * n, "embedding": vector} for n, vector in enumerate(vectors)]
    neighbors_df = queries.nearest_embeddings(
        spark, write_table(tmp_path, "embeddings", rows)
    )
    assert values(neighbors_df) == [
        (0, 1, 50, 256 * 128 - 256),
        (50, 1, 0, 256 * 128 - 256),
    ]


def test_simhash_groups_match_brute_force(spark):
    groups = cluster_by_brute_force(load_sample_texts("sf0.01"))
    expected = [
        (doc_id, f"{simhash:016x}", group_id) for doc_id, simhash, group_id in groups
    ]
    assert values(queries.simhash_groups(spark, get_sample_dir("sf0.01"))) == expected


def test_deduplicated_lines_match_brute_force(spark):
    data_dir = get_sample_dir("sf0.01")
    expected = dedup_by_brute_force(queries.read_table(spark, data_dir, "documents"))
    assert_same_rows(queries.deduplicated_lines(spark, data_dir).collect(), expected)


def test_token_index_matches_reference_tokenizer(spark):
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    )
    expected, start = [], 0
    for doc_id, text in load_sample_texts("sf0.001"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        values(queries.token_file_index(spark, get_sample_dir("sf0.001"))) == expected
    )


def test_detects_toxicity_in_held_out_documents(spark):
    data_dir = get_sample_dir("sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(data_dir, "labels")
    }
    scored_rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored_rows)
    held_out_rows = [row for row in scored_rows if row.held_out]
    false_positive_rate, recall = (
        np.mean(
            [
                row.predicted
                for row in held_out_rows
                if true_labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert false_positive_rate < 0.02 and recall > 0.9


def test_language_id_is_accurate_with_held_out_labels_masked(spark, tmp_path):
    rows = read_input_rows(get_sample_dir("sf0.01"), "documents")
    true_languages = {row["doc_id"]: row["lang"] for row in rows}
    masked_rows = [
        row | {"lang": "xx"} if is_held_out(row["doc_id"]) else row for row in rows
    ]
    predictions = queries.document_languages(
        spark, write_table(tmp_path, "documents", masked_rows)
    ).collect()
    assert (
        np.mean(
            [
                row.lang_pred == true_languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
    assert np.mean([row.rejected for row in predictions]) < 0.01


def test_each_filter_stage_removes_its_injected_document(spark, tmp_path):
    data_dir = get_sample_dir("sf0.001")
    rows = read_input_rows(data_dir, "documents")
    long_text = max((row["text"] for row in rows), key=len)
    injected_by_stage = {
        "language_id": (1001, "12345 67890"),
        "line_dedup": (1002, long_text),
        "simhash_near_dedup": (1003, long_text.replace("\n", " ")),
        "benchmark_decontamination": (
            1004,
            read_input_rows(data_dir, "benchmark")[0]["text"],
        ),
    }
    rows += [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*injected_by_stage.values(), *EDGE_CASE_ROWS]
    ]
    write_table(tmp_path, "documents", rows)
    docs = add_conflicting_columns(
        queries.read_table(spark, str(tmp_path), "documents")
    )
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        filtered_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert filtered_df.dtypes == docs.dtypes
        assert injected_by_stage[name][:1] in set(collect_tuples(docs, "doc_id")) - set(
            collect_tuples(filtered_df, "doc_id")
        )
        docs = filtered_df
    assert docs.count() > 170 and docs.filter("n_chars != length(text)").count() == 0
    encoded_rows = collect_tuples(
        tokenize(spark, docs, data_dir), "doc_id", "round_trip"
    )
    assert_same_rows(
        encoded_rows, [(doc_id, True) for (doc_id,) in collect_tuples(docs, "doc_id")]
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    write_table(tmp_path, "benchmark", [])
    assert (
        corpus_pipeline.run(spark, write_table(tmp_path, "documents", [])).count() == 0
    )
