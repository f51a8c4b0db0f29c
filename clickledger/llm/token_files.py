"""Store a corpus as binary files of token ids with random access to any token.

A directory contains ``*.dac`` files and a Parquet ``manifest`` with each file's ``start`` offset in
the global token sequence. Tasks write to unique file names and Spark commits the manifest last, so
output from failed or duplicate task attempts is never read. The file layout is little-endian::

    "TOKDAC01", the document count n (int64), n ids (int64), n + 1 token offsets (int64),
    n flags (uint32) that are 1 where the id is null, and the tokens as ``addressable_codes``
"""

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from urllib.parse import urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickledger.llm.addressable_codes import WORD_DTYPE, AddressableCodes, encode
from clickledger.llm.arrays import split_by_weight, find_run_offsets, to_offsets
from clickledger.llm.batches import (
    Batches,
    Columns,
    from_string_buffers,
    map_batches,
    rebatch_by_text_size,
)
from clickledger.llm.corpus import checkpoint, get_shuffle_partitions, sanitized_text
from clickledger.llm.word_cache import Tokens, WordCache, cache_per_worker
from clickledger.llm.words import split_words
from clickledger.sources.folders import Folder

MAGIC_BYTES = b"TOKDAC01"
TOKENS_PER_FILE = 2**22

_MANIFEST_SCHEMA = "file string, start long, n_tokens long, n_documents long"
_TOKENS_PER_BATCH = 2**19
_WORDS_PER_CALL = 256
_WORD_DELIMITER = "~"
_WHITESPACE_PROBE_TEXT = " One  two\tthree,\n\nfour's 5 \r\n"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(uri).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(
        uri.replace("s3a:", "s3:", 1) if scheme == "s3a" else uri
    )


class TokenFile:
    """Reader for a file's ``doc_ids``, ``offsets`` and ``codes``. Local files are memory-mapped."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_filesystem(uri)
        with filesystem.open_input_file(path) as source:
            content = np.frombuffer(source.read_buffer(), np.uint8)
        if content[:8].tobytes() != MAGIC_BYTES:
            raise ValueError(f"{uri} is not a token file")
        num_docs = int(content[8:16].view("<i8")[0])
        section_ends = np.cumsum([8 * num_docs, 8 * num_docs + 8, 4 * num_docs])
        ids, offsets, null_flags, encoded_tokens = np.split(content[16:], section_ends)
        self.doc_ids = pa.array(ids.view("<i8"), mask=null_flags.view(WORD_DTYPE) == 1)
        self.offsets = offsets.view("<i8")
        self.codes = AddressableCodes(encoded_tokens.view(WORD_DTYPE))

    def document(self, index: int) -> np.ndarray:
        """Return the tokens of the document at ``index`` in this file."""
        return self.codes.take(np.arange(self.offsets[index], self.offsets[index + 1]))


def _write_file(
    uri: str, doc_ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray
) -> None:
    index = np.concatenate([[len(lengths)], doc_ids.fill_null(0), to_offsets(lengths)])
    null_flags = doc_ids.is_null().to_numpy(zero_copy_only=False)
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(path) as sink:
        for section in (
            MAGIC_BYTES,
            index.astype("<i8"),
            null_flags.astype(WORD_DTYPE),
            encode(tokens),
        ):
            sink.write(section)


def _encode_words(words: pa.Array, ids_of: Callable[[str], np.ndarray]) -> Tokens:
    """Encode space-terminated words as token ids.

    Words are batched into one tokenizer call, with a delimiter after each. If the delimiters cannot
    be distinguished from the words' own tokens, that batch is encoded one word at a time.
    """
    delimiter_ids = ids_of(_WORD_DELIMITER)
    ids = []
    lengths = []
    for start in range(0, len(words), _WORDS_PER_CALL):
        chunk = words[start : start + _WORDS_PER_CALL].cast(pa.string()).to_pylist()
        delimited_ids = ids_of(f"{_WORD_DELIMITER} ".join(chunk) + _WORD_DELIMITER)
        word_ends = (
            np.flatnonzero(delimited_ids == delimiter_ids)
            if len(delimiter_ids) == 1
            else []
        )
        if len(word_ends) == len(chunk):
            ids.append(np.delete(delimited_ids, word_ends))
            lengths.append(np.diff(word_ends, prepend=-1) - 1)
        else:
            ids += (ids_per_word := list(map(ids_of, chunk)))
            lengths.append(list(map(len, ids_per_word)))
    return np.concatenate(ids), to_offsets(np.concatenate(lengths))


def build_text_encoder(
    tokenizer_json: str, by_word: bool
) -> Callable[[pa.Array], Tokens]:
    """Build a function that encodes texts as token ids, given a tokenizer's JSON definition."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    # Disable tokenizer parallelism because Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def tokenize(text: str) -> np.ndarray:
        (encoded,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, np.uint32)

    def encode_full_texts(texts: pa.Array) -> Tokens:
        ids = [tokenize(text or "") for text in texts.to_pylist()]
        return np.concatenate(ids), to_offsets(list(map(len, ids)))

    if not by_word:
        return encode_full_texts
    cache = WordCache(partial(_encode_words, ids_of=tokenize))

    def encode_by_word(texts: pa.Array) -> Tokens:
        words = split_words(texts)
        ids, offsets = cache.tokens(words.data, words.starts)
        return ids, offsets[words.first]

    probe = pa.array([_WHITESPACE_PROBE_TEXT])
    if not np.array_equal(encode_by_word(probe)[0], encode_full_texts(probe)[0]):
        raise ValueError("by_word needs a tokenizer that drops white space")
    return encode_by_word


def _pack_documents_into_files(
    batches: Batches,
    encoder: Callable[[pa.Array], Tokens],
    eos_id: int,
    tokens_per_file: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, document lengths and tokens for each output file."""
    buffer = []

    def flush() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, lengths, tokens = zip(*buffer)
        buffer.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(lengths),
            np.concatenate(tokens),
        )

    for batch in rebatch_by_text_size(batches):
        ids, offsets = encoder(batch["text"])
        buffer.append(
            (batch["doc_id"], np.diff(offsets) + 1, np.insert(ids, offsets[1:], eos_id))
        )
        if sum(len(tokens) for *_, tokens in buffer) >= tokens_per_file:
            yield flush()
    if buffer:
        yield flush()


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    by_word: bool = False,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize full texts, append ``eos_id`` to each, and write them in ``doc_id`` order.

    ``path`` must be accessible to the executors through PyArrow and must not contain a manifest.
    ``by_word`` tokenizes each distinct word once, which is several times faster and gives the same
    ids if the tokenizer splits on whitespace and discards it. A file is closed once it reaches
    ``tokens_per_file`` tokens; documents never span files.

    A null or empty text is written as just the EOS token. All rows are written, including
    duplicates. Ties on id are ordered by a hash of the text, and null ids sort last. Empty input
    gives an empty manifest.
    """
    spark = docs.sparkSession
    base_uri = Folder(spark, path).uri()
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    if Folder(spark, f"{base_uri}/manifest").exists():
        raise FileExistsError(f"{path} already holds token files")
    get_encoder = cache_per_worker(
        spark, lambda: build_text_encoder(tokenizer_json, by_word)
    )

    def write_partition(batches: Batches) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for doc_ids, lengths, tokens in _pack_documents_into_files(
            batches, get_encoder(), eos_id, tokens_per_file
        ):
            filename = f"tokens-{partition_id:06}-{token_offset:012}-{uuid4().hex}.dac"
            _write_file(f"{base_uri}/{filename}", doc_ids, lengths, tokens)
            yield [filename], [token_offset], [len(tokens)], [len(lengths)], [
                partition_id
            ]
            token_offset += len(tokens)

    # The input partition id is only a salt that spreads otherwise identical rows across partitions.
    sort_keys = [F.asc_nulls_last("doc_id"), "digest", "origin"]
    rows = docs.select(F.col("doc_id").cast("long"), sanitized_text()).withColumns(
        {"digest": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_docs = rows.orderBy(*sort_keys).select("doc_id", "text")
    written_files = checkpoint(
        map_batches(sorted_docs, write_partition, f"{_MANIFEST_SCHEMA}, part int")
    )

    token_counts = (
        written_files.groupBy("part").sum("n_tokens").toArrow().sort_by("part")
    )
    partition_offsets = pa.table(
        {
            "part": token_counts["part"],
            "before": to_offsets(token_counts[1].to_numpy())[:-1],
        }
    )
    files_with_offsets = written_files.join(
        spark.createDataFrame(partition_offsets), "part"
    )
    manifest = files_with_offsets.withColumn(
        "start", F.col("start") + F.col("before")
    ).drop("part", "before")
    manifest.orderBy("start").write.parquet(f"{base_uri}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest: each ``file`` with its ``start``, ``n_tokens`` and ``n_documents``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``tokens``, including EOS.

    ``tokens`` is an array or, with ``as_bytes``, packed little-endian unsigned 32-bit integers.
    """
    base_uri = Folder(spark, path).uri()

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            file = TokenFile(f"{base_uri}/{entry['file']}")
            ids = file.codes.decode()
            lengths = np.diff(file.offsets)
            starts = entry["start"] + file.offsets[:-1]
            if as_bytes:
                tokens = from_string_buffers(ids.view(np.uint8), 4 * file.offsets)
            else:
                tokens = pa.ListArray.from_arrays(file.offsets, ids.view(np.int32))
            for chunk in split_by_weight(lengths, _TOKENS_PER_BATCH):
                yield file.doc_ids[chunk], starts[chunk], lengths[chunk], tokens[chunk]

    manifest = read_manifest(spark, path)
    tokens_type = "binary" if as_bytes else "array<int>"
    schema = f"doc_id long, start long, n_tokens long, tokens {tokens_type}"
    return map_batches(
        manifest.repartition(get_shuffle_partitions(manifest), "file"),
        read_partition,
        schema,
    )


def lookup_tokens(positions: DataFrame, path: str) -> DataFrame:
    """Return the ``token`` at each distinct global ``position``, skipping any out of range."""
    spark = positions.sparkSession
    base_uri = Folder(spark, path).uri()

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            starts = batch["start"].to_numpy()
            batch_positions = batch["position"].to_numpy()
            runs = find_run_offsets(starts)
            for first_row, file_positions in zip(
                runs, np.split(batch_positions, runs[1:-1])
            ):
                file = TokenFile(f"{base_uri}/{batch['file'][first_row]}")
                yield file_positions, file.codes.take(
                    file_positions - starts[first_row]
                )

    range_bins = f"sequence(start DIV {TOKENS_PER_FILE}, (start + n_tokens) DIV {TOKENS_PER_FILE})"
    files = read_manifest(spark, path).withColumn(
        "stretch", F.explode(F.expr(range_bins))
    )
    distinct_positions = positions.select(F.col("position").cast("long")).distinct()
    matched = (
        distinct_positions.withColumn(
            "stretch", F.expr(f"position DIV {TOKENS_PER_FILE}")
        )
        .join(files, "stretch")
        .filter("position >= start AND position < start + n_tokens")
    )
    return map_batches(
        matched.orderBy("position"), read_partition, "position long, token long"
    )
