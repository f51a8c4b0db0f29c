"""Data quality checks on export files: malformed lines, corrupt downloads and duplicate files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.functions.fields import read_date, read_integer
from clickledger.functions.measures import total
from clickledger.operators.grouping import deduplicate_by_key
from clickledger.operators.joins import join_lookup
from clickledger.operators.ordering import with_running_totals
from clickledger.sources.folders import materialize
from clickledger.sources.inputs import Inputs
from clickledger.sources.layouts import (
    TOTAL_LABEL,
    field,
    has_all_fields,
    field_positions,
    with_fields,
)
from clickledger.sources.warehouse import LAYOUT_PARTITION, QUARANTINE, Warehouse

# Reports whose account blocks end in a Total line, and the first field of a block's header.
REPORTS_WITH_TOTALS = ("google_adgroup", "google_campaign", "google_slot", "google_geo")
BLOCK_HEADERS = ("Day", "Month")

# Files are partitioned into sections of this many lines so no single task processes a whole file.
SECTION_LINES = 2_000

_RECONCILED_METRICS = ("clicks", "cost_micros")


def quarantine_report_lines(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed lines from all exports, partitioned by report, with the error reason."""
    quarantine_table = Warehouse(spark, warehouse_dir).table(
        "quarantine_sweep", QUARANTINE, *LAYOUT_PARTITION
    )
    quarantine_table.overwrite(Inputs(spark, data_dir).exports().faults())
    return quarantine_table.read()


def _classify_block_lines(lines: DataFrame) -> DataFrame:
    """Classify lines as ``header``, ``data`` or ``stated`` totals, keeping file and line number."""
    metrics = [
        read_integer(field(F.get(field_positions(name), 0))).alias(name)
        for name in _RECONCILED_METRICS
    ]
    is_data = F.col("is_whole") & read_date(field(0)).isNotNull()
    is_total = F.col("is_whole") & (field(0) == TOTAL_LABEL)
    return (
        with_fields(lines.filter(F.col("report").isin(*REPORTS_WITH_TOTALS)))
        .select("*", has_all_fields().alias("is_whole"), *metrics)
        .select(
            "file_id",
            "line_no",
            F.when(field(0).isin(*BLOCK_HEADERS), F.struct("line_no", "report")).alias(
                "header"
            ),
            F.when(is_data, F.struct(*_RECONCILED_METRICS)).alias("data"),
            F.when(is_total, F.struct("line_no", *_RECONCILED_METRICS)).alias("stated"),
        )
    )


def check_block_totals(
    lines: DataFrame, section_lines: int = SECTION_LINES
) -> DataFrame:
    """Compare the sums of each account block with its first Total line.

    Headers are forward-filled and lines are aggregated by header within each section. Lines before
    a section's first header are assigned to the last header of the preceding sections.
    """
    section_keys = ["file_id", "section"]
    section_window = Window.partitionBy(*section_keys).orderBy("line_no")
    partial_sums = materialize(
        _classify_block_lines(lines)
        .withColumn("section", F.floor(F.col("line_no") / section_lines))
        .withColumn("header", F.max("header").over(section_window))
        .groupBy(*section_keys, "header")
        .agg(
            F.count("data").alias("data_lines"),
            *(total(f"data.{name}").alias(name) for name in _RECONCILED_METRICS),
            F.min("stated").alias("stated"),
        )
    )
    preceding_window = Window.partitionBy("file_id").orderBy("section")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    open_blocks = partial_sums.groupBy(*section_keys).agg(
        F.max(F.max("header")).over(preceding_window).alias("open")
    )
    blocks = (
        partial_sums.join(open_blocks, section_keys)
        .withColumn("header", F.coalesce("header", "open"))
        .filter(F.col("header").isNotNull())
        .groupBy(
            "file_id", F.col("header.line_no").alias("header_line_no"), "header.report"
        )
        .agg(
            *(F.sum(name).alias(name) for name in ("data_lines", *_RECONCILED_METRICS)),
            F.min("stated").alias("stated"),
        )
    )
    status = (
        F.when(F.col("stated").isNull(), "no_total")
        .when(
            F.expr("stated.clicks = clicks AND stated.cost_micros = cost_micros"),
            "match",
        )
        .otherwise("mismatch")
    )
    stated_totals = {
        f"stated_{name}": F.col(f"stated.{name}") for name in _RECONCILED_METRICS
    }
    return blocks.withColumns({**stated_totals, "status": status}).drop("stated")


def reconcile_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find truncated or corrupt downloads by checking each account block against its Total line."""
    return check_block_totals(
        Inputs(spark, data_dir).exports().numbered_lines(REPORTS_WITH_TOTALS)
    )


def _find_candidate_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return files that share an order-independent checksum, without shuffling the raw lines."""
    fingerprint_keys = ["report", "n_lines", "checksum"]
    partial_checksums = lines.groupBy("file_id", "report", "exported_at").agg(
        F.min("line_no").alias("first_line"),
        F.count("*").alias("n_lines"),
        F.sum(F.hash("line")).alias("checksum"),
    )
    files = materialize(
        partial_checksums.groupBy("file_id").agg(
            *(
                F.min_by(name, "first_line").alias(name)
                for name in ("report", "exported_at")
            ),
            *(F.sum(name).alias(name) for name in ("n_lines", "checksum")),
        )
    )
    duplicate_fingerprints = (
        files.groupBy(*fingerprint_keys).count().filter("count > 1")
    )
    return join_lookup(files, duplicate_fingerprints, fingerprint_keys, "semi")


def _compute_content_digests(lines: DataFrame, section_lines: int) -> DataFrame:
    """Compute a 240-bit ``digest`` per file from the SHA-256 of each line and its position."""
    section = F.floor(F.col("line_no") / section_lines)
    indexed_lines = with_running_totals(
        lines, ["file_id"], "line_no", section, place=F.lit(1)
    )
    line_hashes = indexed_lines.select(
        "file_id", F.sha2(F.concat_ws(":", "place", "line"), 256).alias("hash")
    )
    hash_chunks = (
        F.conv(F.substring("hash", 1 + 15 * i, 15), 16, 10) for i in range(4)
    )
    digest = F.array(*(F.bit_xor(chunk.cast("long")) for chunk in hash_chunks))
    return line_hashes.groupBy("file_id").agg(digest.alias("digest"))


def find_duplicate_files(
    lines: DataFrame, section_lines: int = SECTION_LINES
) -> DataFrame:
    """Return exact duplicate files within each report, each with the id of the earliest copy."""
    candidates = _find_candidate_duplicate_files(lines)
    candidate_lines = join_lookup(lines, candidates, ["file_id"], "semi")
    files = materialize(
        candidates.join(
            _compute_content_digests(candidate_lines, section_lines), "file_id"
        )
    )
    content_keys = ["report", "digest"]
    originals = deduplicate_by_key(files, content_keys, ["exported_at", "file_id"])
    originals = originals.select(
        *content_keys, F.col("file_id").alias("original_file_id")
    )
    duplicates = join_lookup(files, originals, content_keys, "inner").filter(
        "file_id != original_file_id"
    )
    return duplicates.select(
        "file_id", "report", "exported_at", "original_file_id", "n_lines"
    )


def find_repeated_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate export files before an append double-counts them."""
    return find_duplicate_files(Inputs(spark, data_dir).exports().numbered_lines())
