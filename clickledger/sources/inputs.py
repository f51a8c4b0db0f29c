"""Read-only access to the input tables in a data folder."""

import json
import re
from collections import defaultdict
from collections.abc import Mapping
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.periods import ALL_TIME, Period
from clickledger.schemas import INPUT_SCHEMAS, conform_schema, empty_dataframe
from clickledger.settings import CURRENT_RULES, BusinessRules
from clickledger.sources.database import Database
from clickledger.sources.exports import ExportFolder, Exports, ExportTable
from clickledger.sources.folders import Folder
from clickledger.sources.formats import CSV_WITH_HEADER, PARQUET, FileFormat

SOURCES_FILE = "sources.json"

_FORMATS = {"parquet": PARQUET, "csv": CSV_WITH_HEADER}
_EXPORTS_KEY = "exports"
_ARRIVAL_TIME_COLUMNS = ("loaded_at", "exported_at")

# Per-file checkpoint: a fingerprint (size and modification time) and an arrival-date watermark.
Receipts = Mapping[str, list[str]]


class Inputs:
    """A folder with one ``<table>.parquet`` or ``<table>.csv`` (file or folder) per input table.

    The folder's ``sources.json`` may map an input to a Spark catalog or JDBC table instead::

        {"touches": {"table": "web.touches"},
         "fx_rates": {"url": "jdbc:...", "table": "rates", "split_by": "from_currency_id"}}

    A JDBC entry may also specify a ``jar`` for Spark to add to the session and distribute to the
    executors, such as a read-only Derby database for ``jdbc:derby:classpath:<name>``. Spark
    requires a path without spaces or other characters that need URL encoding.

    ``rules`` are the business rules for interpreting the inputs. If ``known_until`` is set, loads
    and exports that arrived after that date are excluded.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        rules: BusinessRules = CURRENT_RULES,
        known_until: date | None = None,
    ):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.rules = rules
        self._known = Period(last=known_until)

    @cached_property
    def _names(self) -> list[str]:
        return Folder(self.spark, self.data_dir).names()

    @cached_property
    def _elsewhere(self) -> dict[str, dict]:
        if SOURCES_FILE not in self._names:
            return {}
        return json.loads(Folder(self.spark, self.data_dir).read_text(SOURCES_FILE))

    def has(self, table: str) -> bool:
        """Return whether the table is in the folder or configured in ``sources.json``."""
        return table in self._elsewhere or any(
            f"{table}.{suffix}" in self._names for suffix in _FORMATS
        )

    def locate(self, table: str) -> tuple[str, FileFormat]:
        """Return the path and format of a table's files."""
        for suffix, file_format in _FORMATS.items():
            if f"{table}.{suffix}" in self._names:
                return f"{self.data_dir}/{table}.{suffix}", file_format
        raise FileNotFoundError(
            f"{self.data_dir} has neither {table}.parquet nor {table}.csv"
        )

    def read(self, table: str) -> DataFrame:
        """Read an input table with its declared schema."""
        if table in self._elsewhere:
            df = self._read_elsewhere(**self._elsewhere[table]).select(
                *INPUT_SCHEMAS[table].names
            )
            return _filter_by_arrival_time(
                conform_schema(df, INPUT_SCHEMAS[table]), self._known
            )
        path, file_format = self.locate(table)
        return _filter_by_arrival_time(
            file_format.read(self.spark, INPUT_SCHEMAS[table], [path]), self._known
        )

    def unread(
        self, table: str, checkpoints: Receipts
    ) -> tuple[list[DataFrame], Receipts]:
        """Read a table incrementally, returning unprocessed loads and updated file checkpoints.

        Files already covered by their checkpoint are not opened. Modified files are reprocessed,
        and catalog or JDBC tables are always read in full.
        """
        if table in self._elsewhere:
            return [self.read(table)], {}
        path, file_format = self.locate(table)
        fingerprints = Folder(self.spark, path).file_stamps()
        watermark = str(self._known.last or date.max)
        files_by_start_date = defaultdict(list)
        for name, fingerprint in fingerprints.items():
            previous_fingerprint, previous_watermark = checkpoints.get(
                name, (None, None)
            )
            if previous_fingerprint != fingerprint:
                files_by_start_date[None].append(name)
            elif previous_watermark < watermark:
                files_by_start_date[
                    date.fromisoformat(previous_watermark) + timedelta(1)
                ].append(name)

        def read_files(start_date: date | None, names: list[str]) -> DataFrame:
            if len(names) == len(fingerprints):
                df = file_format.read(self.spark, INPUT_SCHEMAS[table], [path])
            else:
                escaped_paths = [
                    path + re.sub(r"[][{}*?\\]", r"\\\g<0>", name) for name in names
                ]
                df = file_format.read(
                    self.spark, INPUT_SCHEMAS[table], escaped_paths, basePath=path
                )
            return _filter_by_arrival_time(df, Period(start_date, self._known.last))

        dfs = [read_files(*group) for group in files_by_start_date.items()]
        return dfs, {
            name: [fingerprint, watermark] for name, fingerprint in fingerprints.items()
        }

    def export_folder(self) -> ExportFolder | None:
        """Return the ``exports/`` folder of downloaded CSV files, or None if it is missing."""
        folder = ExportFolder(
            self.spark, f"{self.data_dir}/{_EXPORTS_KEY}", self._known
        )
        return folder if _EXPORTS_KEY in self._names else None

    def exports(self) -> Exports:
        """Return the exports in ``export_folder``, falling back to the ``report_lines`` table."""
        folder = self.export_folder()
        if folder is None:
            return ExportTable(self.read("report_lines"))
        if any(
            name.startswith("report=")
            for name in Folder(self.spark, folder.path).names()
        ):
            return folder
        return ExportTable(empty_dataframe(self.spark, INPUT_SCHEMAS["report_lines"]))

    def _read_elsewhere(
        self,
        table: str,
        url: str | None = None,
        split_by: str | None = None,
        jar: str | None = None,
        **properties: str,
    ) -> DataFrame:
        if url is None:
            return self.spark.table(table)
        if jar is not None:
            self.spark.sql(f'ADD JAR "{jar}"')
        return Database(url, properties).read(self.spark, table, split_by)


def _filter_by_arrival_time(df: DataFrame, period: Period) -> DataFrame:
    time_columns = (
        []
        if period == ALL_TIME
        else [name for name in _ARRIVAL_TIME_COLUMNS if name in df.columns]
    )
    return df.filter(period.has_time(*time_columns)) if time_columns else df
