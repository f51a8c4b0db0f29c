"""Spark helpers shared by the corpus operators: document keys, checkpoints and training samples."""

from collections import defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from clickledger.session import session_settings
from clickledger.sources.folders import create_scratch_folder, scratch_scope

KEY_TYPE = "struct<id: long, digest: long>"
MAX_LABELS = 512

# Replaces a null doc_id in keys and sorts after every real id.
_NULL_ID_SENTINEL = 2**63 - 1

# Rows are sampled by hash bucket. Bucket sizes decrease geometrically, so some buckets are small
# at any corpus size.
_SAMPLE_BUCKETS_PER_OCTAVE = 16
_SAMPLE_HASH_BITS = 48
_SAMPLE_BUCKET_TYPES = {"lot": pa.int64(), "weight": pa.float64()}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def document_key() -> Column:
    """Build a sortable (id, text hash) key that identifies documents despite null or duplicate ids.

    Only rows with the same id and the same text share a key.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return F.struct(doc_id, F.xxhash64("text")).cast(KEY_TYPE)


def doc_id_from_key(key_col: str) -> Column:
    """Extract the ``doc_id`` from a document key column."""
    return F.nullif(F.col(key_col)["id"], F.lit(_NULL_ID_SENTINEL))


def sanitized_text() -> Column:
    """Return ``text`` with invalid UTF-8 bytes replaced by the Unicode replacement character."""
    return F.make_valid_utf8("text").alias("text")


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select each document's ``key`` and ``text``."""
    return docs_df.select(document_key().alias("key"), "text")


def select_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Select each document's ``key``, nesting its columns in a ``row`` struct to avoid name collisions."""
    return docs_df.select(document_key().alias("key"), F.struct("*").alias("row"))


def shuffle_hash_join(docs_df: DataFrame, results_df: DataFrame, how: str) -> DataFrame:
    """Join documents on ``key`` with narrow result rows that cover a fixed fraction of the corpus.

    The results grow with the corpus, so they are never broadcast. A shuffle hash join with the
    results as the build side avoids sorting the texts.
    """
    return docs_df.join(results_df.hint("shuffle_hash"), "key", how)


def checkpoint(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage, read it back and clean up its shuffle files."""
    return checkpoint_with_cleanup(df.sparkSession, lambda: df)


def checkpoint_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``build_df``, then delete any intermediate checkpoints it created."""
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    with scratch_scope():
        df = build_df()
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def assign_sample_buckets(docs_df: DataFrame, *columns: Column) -> DataFrame:
    """Return the key, byte ``size`` and sample bucket (``lot``) of each non-empty document, without its text."""
    sample_hash = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**_SAMPLE_HASH_BITS)) + 1
    bucket = F.floor(F.log2(sample_hash) * _SAMPLE_BUCKETS_PER_OCTAVE)
    size = F.octet_length("text")
    non_empty_df = docs_df.where(F.col("text") != "")
    metadata_cols = (
        document_key().alias("key"),
        size.alias("size"),
        bucket.alias("lot"),
    )
    return non_empty_df.select("doc_id", *metadata_cols, *columns)


def collect_training_sample(
    docs_df: DataFrame, labelled_df: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a stratified sample of whole texts, splitting the row and byte budgets evenly by label.

    ``labelled_df`` is the output of ``assign_sample_buckets`` with a ``label`` column; null labels
    are excluded. Returns distinct ``text`` and ``label`` rows in a deterministic order, with a
    ``weight`` that restores the original label distribution. The sample depends only on the rows,
    not on their partitioning.
    """
    candidates_df = labelled_df.where(F.col("label").isNotNull())
    bucket_stats_df = candidates_df.groupBy("label", "lot").agg(
        F.count("*"), F.sum("size")
    )
    buckets_by_label = defaultdict(list)
    for label, *stats in bucket_stats_df.take(
        MAX_LABELS * (_SAMPLE_HASH_BITS * _SAMPLE_BUCKETS_PER_OCTAVE + 1) + 1
    ):
        buckets_by_label[label].append(stats)
    if len(buckets_by_label) > MAX_LABELS:
        raise ValueError(f"A classifier can learn at most {MAX_LABELS} labels")

    bucket_weights = []
    for label, buckets in buckets_by_label.items():
        selected = _select_buckets_within_budget(
            sorted(buckets),
            max_rows // len(buckets_by_label),
            max_bytes // len(buckets_by_label),
        )
        total_rows = sum(count for _, count, _ in buckets)
        bucket_weights += [
            (label, bucket, total_rows / sum(selected.values())) for bucket in selected
        ]
    schema = pa.schema(
        {
            "label": to_arrow_type(candidates_df.schema["label"].dataType),
            **_SAMPLE_BUCKET_TYPES,
        }
    )
    weights_table = pa.table(
        list(map(list, zip(*bucket_weights))) or [[], [], []], schema=schema
    )
    weights_df = F.broadcast(candidates_df.sparkSession.createDataFrame(weights_table))
    # Broadcast the sampled keys (at most max_rows) to avoid shuffling the texts.
    sampled_keys_df = (
        candidates_df.join(weights_df, ["label", "lot"])
        .select("key", "label", "weight")
        .distinct()
    )
    matched_df = select_keyed_texts(docs_df).join(F.broadcast(sampled_keys_df), "key")
    sample_df = matched_df.select(sanitized_text(), "label", "weight").distinct()
    return sample_df.toArrow().sort_by([("text", "ascending"), ("label", "ascending")])


def _select_buckets_within_budget(
    buckets: list[list[int]], max_rows: int, max_bytes: int
) -> dict[int, int]:
    """Greedily select buckets within the row and byte budgets, returning the row count of each."""
    selected = {}
    for bucket, count, size in buckets:
        if count <= max_rows and size <= max_bytes:
            selected[bucket], max_rows, max_bytes = (
                count,
                max_rows - count,
                max_bytes - size,
            )
    return selected
