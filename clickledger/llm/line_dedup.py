"""Deduplication of repeated line sequences using only DataFrame operations.

A multi-line chunk starts at every non-blank line, so chunks overlap and a passage yields the same
chunks regardless of its context. Chunks are first counted by hash, which avoids shuffling text.
Only those with a repeated hash are then compared byte for byte, and all but the first occurrence
are removed. Removed ranges therefore align exactly with the boundaries of the duplicate passage.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.llm.corpus import (
    checkpoint,
    shuffle_hash_join,
    select_keyed_rows,
    select_keyed_texts,
)
from clickledger.operators.joins import join_lookup

MIN_LINES = 2

# To limit skew, a chunk whose copy count n exceeds this is salted into sqrt(n) groups. Copies are
# compared within each group, and then the groups' first copies are compared with each other.
_MAX_UNSPLIT_COPIES = 64


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if nested lambdas reuse it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _slice_lines(lines: Column, start: Column, end: Column) -> Column:
    return F.slice(lines, start + 1, end - start)


def _is_non_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r")) != ""


def _slice_non_blank_lines(lines: Column, start: Column, end: Column) -> Column:
    return F.filter(_slice_lines(lines, start, end), _is_non_blank)


def line_chunks(text: Column, min_lines: int = MIN_LINES) -> Column:
    """Return ``start``, ``end`` and ``digest`` for each window of ``min_lines`` non-blank lines.

    Blank lines attach to the preceding line, or to the first non-blank line at the start of a text,
    and are excluded from the digest.
    """
    if min_lines < 2:
        raise ValueError("A chunk has at least two lines")

    def build_chunks(lines: Column) -> Column:
        def make_chunk(start: Column, end: Column) -> Column:
            digest = F.xxhash64(_slice_non_blank_lines(lines, start, end))
            return F.struct(
                start.alias("start"), end.alias("end"), digest.alias("digest")
            )

        def slide_window(bounds: Column) -> Column:
            ends = F.slice(bounds, min_lines + 1, F.size(bounds))
            return F.transform(
                ends,
                lambda end, i: make_chunk(F.when(i > 0, bounds[i]).otherwise(0), end),
            )

        non_blank_indices = F.transform(
            lines, lambda line, i: F.when(_is_non_blank(line), i)
        )
        return _let(
            F.array_append(F.array_compact(non_blank_indices), F.size(lines)),
            slide_window,
        )

    return _let(_split_lines(text), build_chunks)


def _find_candidate_chunks(texts: DataFrame, min_lines: int) -> DataFrame:
    """Return the ``chunks`` with a repeated digest, for each document that has any."""
    chunks = checkpoint(
        texts.select("key", F.inline(line_chunks(F.col("text"), min_lines)))
    )
    num_salts = F.when(
        F.col("count") > _MAX_UNSPLIT_COPIES, F.ceil(F.sqrt("count"))
    ).alias("pieces")
    counts = chunks.groupBy("digest").count()
    repeated_digests = checkpoint(
        counts.filter("count > 1").select("digest", num_salts)
    )
    salt = F.pmod(F.xxhash64("key", "start"), "pieces")
    chunk = F.struct("start", "end", "digest", salt.alias("piece"))
    candidates = join_lookup(chunks, repeated_digests, ["digest"], "inner")
    return checkpoint(
        candidates.groupBy("key").agg(F.collect_set(chunk).alias("chunks"))
    )


def _find_removal_ranges(candidates: DataFrame) -> DataFrame:
    """Return the sorted, disjoint ``removed`` line ranges for each document that has any."""

    def attach_chunk_bytes(lines: Column) -> Column:
        def with_bytes(chunk: Column) -> Column:
            chunk_lines = _slice_non_blank_lines(lines, chunk.start, chunk.end)
            return chunk.withField("bytes", F.array_join(chunk_lines, "\n"))

        return F.transform("chunks", with_bytes)

    def is_later_occurrence(*partition_cols: str) -> Column:
        """Check whether a chunk starts after its first occurrence ends, leaving that one intact."""
        window = Window.partitionBy(*partition_cols).orderBy("key", "start")
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        first_end = F.first(F.struct("key", F.col("end").alias("line"))).over(
            running_window
        )
        return F.struct("key", F.col("start").alias("line")) >= first_end

    def trim_overlaps(spans: Column) -> Column:
        def trim_span(span: Column, i: Column) -> Column:
            return span.withField("end", F.least(span.end, F.get(spans, i + 1).start))

        return F.transform(spans, trim_span)

    exploded = candidates.select(
        "key", F.inline(_let(_split_lines(F.col("row.text")), attach_chunk_bytes))
    )
    # Rows with the same id and text get the same salts, so deduplicate them before the shuffle.
    chunks = exploded.distinct()
    flagged = chunks.withColumn("goes", is_later_occurrence("digest", "piece", "bytes"))
    is_duplicate = F.col("goes")
    # Confirmed duplicates drop their bytes and are partitioned by document in the second pass.
    second_pass_keys = {
        "bytes": F.when(~is_duplicate, F.col("bytes")),
        "owner": F.when(is_duplicate, F.xxhash64("key")),
    }
    second_pass = flagged.filter(is_duplicate | F.col("piece").isNotNull()).withColumns(
        second_pass_keys
    )
    duplicates = second_pass.withColumn(
        "goes", is_duplicate | is_later_occurrence("owner", "bytes")
    ).filter(is_duplicate)
    removed = _let(F.sort_array(F.collect_set(F.struct("start", "end"))), trim_overlaps)
    return duplicates.groupBy("key").agg(removed.alias("removed"))


def _with_removal_ranges(docs: DataFrame, min_lines: int) -> DataFrame:
    """Return each input ``row`` with its ``removed`` line ranges, or null if there are none."""
    rows = select_keyed_rows(docs)

    # The lambda blocks column pruning, so both joins reuse the same shuffle of the corpus.
    def join_to_rows(right: DataFrame, how: str) -> DataFrame:
        unpruned_row = _let(F.col("row"), lambda row: row)
        return shuffle_hash_join(rows, right, how).withColumn("row", unpruned_row)

    return join_to_rows(
        _find_removal_ranges(
            join_to_rows(
                _find_candidate_chunks(select_keyed_texts(docs), min_lines), "inner"
            )
        ),
        "left",
    )


def _remove_line_ranges(text: Column) -> Column:
    removed = F.col("removed")

    def join_remaining_lines(lines: Column) -> Column:
        starts = F.array_prepend(removed.end, 0)
        ends = F.array_append(removed.start, F.size(lines))
        segments = F.zip_with(
            starts, ends, lambda start, end: _slice_lines(lines, start, end)
        )
        return F.array_join(F.flatten(segments), "\n")

    return F.when(removed.isNull(), text).otherwise(
        _let(_split_lines(text), join_remaining_lines)
    )


def dedup_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``n_removed``.

    Lines are split on line feeds. Among identical chunks, the first occurrence in the document with
    the smallest id is kept and those that don't overlap it are removed, so a long run of one line
    shrinks to ``min_lines`` lines. A chunk has ``min_lines`` non-blank lines, so a single common
    line is never removed on its own. Blank lines are not compared; they are kept or removed with
    the preceding line, or with the following line at the start of a text.

    A null text stays null and has zero lines; a text with every line removed becomes empty. Null
    ids sort last, ties on id are broken by a hash of the text, and rows with the same id and text
    count as one document. Empty input produces an empty result.
    """
    n_removed = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return _with_removal_ranges(docs.select("doc_id", "text"), min_lines).select(
        "row.doc_id",
        _remove_line_ranges(F.col("row.text")).alias("text"),
        F.coalesce(F.array_size(_split_lines(F.col("row.text"))), F.lit(0)).alias(
            "n_lines"
        ),
        F.coalesce(n_removed, F.lit(0)).alias("n_removed"),
    )


def drop_duplicate_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Deduplicate lines as in ``dedup_lines``, keep all columns and drop rows that become blank."""
    row = F.col("row").withField("text", _remove_line_ranges(F.col("row.text")))
    deduplicated = _with_removal_ranges(docs, min_lines).withColumn("row", row)
    return deduplicated.filter(
        F.col("removed").isNull() | F.col("row.text").rlike(r"\S")
    ).select("row.*")
