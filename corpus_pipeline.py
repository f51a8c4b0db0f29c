"""Training data pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages except the last preserve the document columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.corpus import checkpoint_with_cleanup
from clickledger.llm.decontamination import drop_contaminated
from clickledger.llm.language import drop_unidentified
from clickledger.llm.line_dedup import drop_duplicate_lines
from clickledger.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    fit_language_model_on_train_split,
    read_table,
    resolve_tokenizer_path,
)
from clickledger.llm.simhash import drop_near_duplicates
from clickledger.llm.unigram import encode_pieces, load_model


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or whose language is ambiguous."""
    return drop_unidentified(docs, fit_language_model_on_train_split(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and drop documents left empty."""
    deduplicated_df = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash cluster (3-word shingles, linked at Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token IDs and verify that it round-trips."""
    return encode_pieces(
        docs, load_model(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)), verify=True
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each to shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
