"""Spark jobs that run each corpus operator on a data directory with production settings.

The directory contains these Parquet tables: ``documents`` (doc_id, text, lang),
``labels`` (doc_id, toxic), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url) and
``benchmark`` (item_id, text).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.decontamination import find_contamination
from clickledger.llm.inner_products import find_top_inner_products
from clickledger.llm.language import LanguageModel, train_language_model
from clickledger.llm.line_dedup import dedup_lines
from clickledger.llm.simhash import find_near_duplicate_groups
from clickledger.llm.substring_dedup import dedup_substrings
from clickledger.llm.token_files import read_token_files, write_token_files
from clickledger.llm.toxicity import train_toxicity_model
from clickledger.llm.unigram import encode_pieces, load_model
from clickledger.llm.url_filter import ALLOW, BLOCK, classify_urls
from clickledger.sources.folders import create_scratch_folder

TOXICITY_THRESHOLD = 0.3

# Embeddings are quantized to integers in steps of 1/256, and every 50th one is used as a query.
EMBEDDING_QUANTIZATION_STEPS = 256
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2

# Each URL rule is a (host, path, verdict) tuple.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a data directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, defaulting to ``TOKENIZER_DIR``."""
    if not (folder := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(folder, name)


def is_held_out() -> Column:
    """Flag the 25% of documents held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def fit_language_model_on_train_split(docs: DataFrame) -> LanguageModel:
    """Train a model to predict ``lang``, excluding held-out documents."""
    return train_language_model(docs.filter(~is_held_out()), F.col("lang"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    score = model.score(F.col("text"))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by quantized inner product."""

    def quantize(component: Column) -> Column:
        return F.when(
            ~F.isnan(component),
            F.floor(component.cast("double") * EMBEDDING_QUANTIZATION_STEPS),
        )

    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.transform("embedding", quantize).alias("vector")
    )
    queries = vectors.filter(F.col("id") % QUERY_STRIDE == 0)
    neighbours = find_top_inner_products(
        queries, vectors, NUM_NEIGHBOURS, skip_own_id=True
    )
    return neighbours.withColumnRenamed("item_id", "vec_id")


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    tokens_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to token files, then read back each one's offset, length and checksum.

    Without ``tokens_dir``, files go to a scratch directory that lasts until the application ends.
    """
    path = tokens_dir or create_scratch_folder(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    write_token_files(docs, path, tokenizer_path, EOS_TOKEN_ID, by_word=True)
    tokenized = read_token_files(spark, path, as_bytes=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matched rule and verdict. Unmatched pages are allowed."""
    fields = (F.lit(field) for rule in URL_RULES for field in rule)
    rules = spark.tvf.stack(F.lit(len(URL_RULES)), *fields).toDF(
        "host", "path", "verdict"
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    prediction = fit_language_model_on_train_split(docs).identify(F.col("text"))
    classified = docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("verdict")
    )
    return classified.select("doc_id", "held_out", "verdict.*")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that appear earlier in the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate passages and hash the remaining text."""
    deduplicated = dedup_substrings(read_table(spark, data_dir, "documents"))
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    digest = F.sha2(F.trim(normalized_text), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    model = load_model(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir))
    return encode_pieces(read_table(spark, data_dir, "documents"), model, verify=True)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which ones."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)
