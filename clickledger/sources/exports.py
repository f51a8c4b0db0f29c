"""Sources of exported reports: a folder of CSV files or a table of raw CSV lines."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from clickledger.functions.periods import ALL_TIME, Period
from clickledger.operators.joins import join_lookup
from clickledger.operators.validation import mask_valid_lines, find_invalid_lines
from clickledger.schemas import REPORT_LINES
from clickledger.sources.folders import materialize

# Names of the reports to read; None selects all reports.
ReportFilter = Collection[str] | None

_FOLDER_COLUMNS = "report string, exported_at string"
_LISTING_COLUMNS = (
    "path string, modificationTime timestamp, length long, content binary"
)
_TIME_FORMAT = "yyyy-MM-dd'T'HH-mm-ss"


def _filter_exports(
    df: DataFrame, reports: ReportFilter, export_period: Period
) -> DataFrame:
    df = df.filter(export_period.has_time("exported_at"))
    return df if reports is None else df.filter(F.col("report").isin(*reports))


def _file_identity_columns() -> list[Column]:
    """Return the columns that identify a file, independent of the landing folder's mount point."""
    return [
        F.xxhash64("report", "exported_at", "_metadata.file_name").alias("file_id"),
        F.col("report"),
        F.to_timestamp_ntz("exported_at", F.lit(_TIME_FORMAT)).alias("exported_at"),
    ]


@dataclass(frozen=True)
class ExportTable:
    """Exports stored in a table with one row per CSV line."""

    rows: DataFrame

    def files(self, reports: ReportFilter) -> DataFrame:
        """Return one row per file of the selected reports."""
        grouped_by_file = self.lines(reports).groupBy("file_id", "report")
        return grouped_by_file.agg(F.min("exported_at").alias("exported_at"))

    def lines(
        self, reports: ReportFilter = None, export_period: Period = ALL_TIME
    ) -> DataFrame:
        """Return the raw lines for the selected reports and export period."""
        return self.numbered_lines(reports, export_period).drop("line_no")

    def numbered_lines(
        self, reports: ReportFilter = None, export_period: Period = ALL_TIME
    ) -> DataFrame:
        """Return ``lines`` with a ``line_no`` column."""
        return _filter_exports(self.rows, reports, export_period)

    def faults(
        self, reports: ReportFilter = None, export_period: Period = ALL_TIME
    ) -> DataFrame:
        """Return the numbered lines flagged by ``find_invalid_lines``."""
        return find_invalid_lines(self.numbered_lines(reports, export_period))


@dataclass(frozen=True)
class ExportFolder:
    """CSV files as downloaded: ``report=<layout>/exported_at=2018-03-31T13-05-00/<any>.csv``.

    Only those exported in the ``known`` period are read.
    """

    spark: SparkSession
    path: str
    known: Period = ALL_TIME

    def files(self, reports: ReportFilter) -> DataFrame:
        """Return one row per file of the selected reports, without opening any files."""
        reader = self.spark.read.schema(f"{_LISTING_COLUMNS}, {_FOLDER_COLUMNS}")
        listing_df = reader.load(self.path, "binaryFile")
        return _filter_exports(
            listing_df.select(*_file_identity_columns()), reports, self.known
        )

    def lines(
        self, reports: ReportFilter = None, export_period: Period = ALL_TIME
    ) -> DataFrame:
        """Return the raw lines for the selected reports and export period, pruning other files."""
        return _filter_exports(
            _filter_exports(self._text(self.spark.read), None, self.known),
            reports,
            export_period,
        )

    def numbered_lines(
        self, reports: ReportFilter = None, export_period: Period = ALL_TIME
    ) -> DataFrame:
        """Return ``lines`` with a ``line_no`` column."""
        return self._numbered(self.lines(reports, export_period))

    def faults(
        self, reports: ReportFilter = None, export_period: Period = ALL_TIME
    ) -> DataFrame:
        """Return the numbered lines flagged by ``find_invalid_lines``.

        Valid lines are masked first so that their text is not materialized.
        """
        return find_invalid_lines(
            self._numbered(mask_valid_lines(self.lines(reports, export_period)))
        )

    @staticmethod
    def _numbered(lines_df: DataFrame) -> DataFrame:
        """Assign per-file line numbers. The input must contain every line of each file.

        A large file is read in several splits. Lines are numbered within each split, then offset
        by the line counts of the preceding splits. Split boundaries depend on the cluster size at
        read time, so the lines are materialized to read the files only once.
        """
        row_id = F.monotonically_increasing_id()
        indexed_df = materialize(lines_df.withColumn("seen", row_id))
        split_keys = ["file_id", "file_block_start"]
        cumulative_window = Window.partitionBy("file_id").orderBy("file_block_start")
        offsets_df = (
            indexed_df.groupBy(*split_keys)
            .agg(F.count("*").alias("n_lines"), F.max("seen").alias("last_seen"))
            .select(
                *split_keys,
                (F.sum("n_lines").over(cumulative_window) - F.col("last_seen")).alias(
                    "shift"
                ),
            )
        )
        numbered_df = join_lookup(indexed_df, offsets_df, split_keys).withColumn(
            "line_no", F.expr("seen + shift")
        )
        return numbered_df.select(*REPORT_LINES.names)

    def stream(self, reader: DataStreamReader) -> DataFrame:
        """Stream the lines of all files as they arrive."""
        return self._text(reader)

    def _text(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        text_df = reader.schema(f"line string, {_FOLDER_COLUMNS}").text(self.path)
        return text_df.select(
            *_file_identity_columns(), "line", "_metadata.file_block_start"
        )


Exports = ExportFolder | ExportTable
