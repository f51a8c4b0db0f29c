"""Versioned tables with atomic commits, so that a failed job can't corrupt them.

Overwriting plain Parquet deletes the old files first and can't drop a partition that has become
empty. Instead, each write goes to a new folder and is then committed by a small manifest that
lists the active folders::

    adgroup_facts/write=000002-4f1c/day=2018-03-30/part-*.parquet
    adgroup_facts/_published/000002.json

The manifest also records the writing job's progress. Data and progress are therefore committed
together, which makes reruns safe. A table supports only one writer at a time.
"""

import json
import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger.schemas import conform_schema, empty_dataframe
from clickledger.sources.folders import Folder
from clickledger.sources.formats import PARQUET, FileFormat

log = logging.getLogger(__name__)

Progress = Mapping[str, Any]
PartitionFilter = Callable[[str], bool]

_MANIFEST_DIR = "_published"


def partitions_in(values: Collection) -> PartitionFilter:
    """Return a filter matching the given partition values."""
    return {str(value) for value in values}.__contains__


def between(start_date: date, end_date: date) -> PartitionFilter:
    """Return a filter matching partitions from ``start_date`` to ``end_date``, inclusive."""
    return lambda value: start_date.isoformat() <= value <= end_date.isoformat()


def partitions_since(start_date: date) -> PartitionFilter:
    """Return a filter matching partitions on or after ``start_date``."""
    return between(start_date, date.max)


@dataclass(frozen=True)
class Snapshot:
    """One version of a table: its active folders and its writers' progress through their inputs."""

    version: int = 0
    folders: list[str] = field(default_factory=list)
    progress: dict[str, Any] = field(default_factory=dict)


def _published(spark: SparkSession, path: str) -> Snapshot:
    manifest_dir = Folder(spark, f"{path}/{_MANIFEST_DIR}")
    latest_manifest = manifest_dir.last_name("*.json")
    return (
        Snapshot(**json.loads(manifest_dir.read_text(latest_manifest)))
        if latest_manifest
        else Snapshot()
    )


def _parse_version(folder: str) -> int:
    return int(folder.removeprefix("write=").partition("-")[0])


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2]


@dataclass(frozen=True)
class Table:
    """A file-based table with a declared schema, whose readers see only committed writes.

    ``partition`` names the partition column. If it isn't part of the schema, ``partition_from``
    is the SQL expression that derives it. With ``rebalance``, rows are shuffled by partition
    before writing, so that a small partition gets one file and a large one several.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str | None = None
    partition_from: str | None = None
    file_format: FileFormat = PARQUET
    rebalance: bool = True

    def published(self) -> Snapshot:
        """Return the latest committed snapshot."""
        return _published(self.spark, self.path)

    def folders(
        self, partition_filter: PartitionFilter | None = None, after_version: int = 0
    ) -> list[str]:
        """List active folder paths, optionally filtered by partition or write version."""
        return [
            f"{self.path}/{folder}"
            for folder in self.published().folders
            if _parse_version(folder) > after_version
            and (
                partition_filter is None
                or partition_filter(_parse_partition_value(folder))
            )
        ]

    def read(
        self, partition_filter: PartitionFilter | None = None, after_version: int = 0
    ) -> DataFrame:
        """Read matching ``folders`` from the current snapshot, isolated from later writes."""
        folders = self.folders(partition_filter, after_version)
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        reader = self.file_format.reader(self.spark, self.schema).option(
            "basePath", self.path
        )
        return reader.load(folders).select(*self.schema.names)

    def partitions_of(self, df: DataFrame) -> set:
        """Collect the distinct partition values of ``df`` to the driver."""
        values_df = df.selectExpr(self.partition_from or self.partition).distinct()
        return {value for (value,) in values_df.collect()}

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append ``df`` to the table."""
        self.replace(lambda _: False, df, progress)

    def overwrite(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Overwrite the whole table with ``df``, which may itself be read from this table."""
        self.replace(lambda _: True, df, progress)

    def replace(
        self,
        partition_filter: PartitionFilter,
        df: DataFrame,
        progress: Progress | None = None,
    ) -> None:
        """Drop the matching partitions and append ``df`` in one atomic commit."""
        snapshot = self.published()
        retained_folders = [
            folder
            for folder in snapshot.folders
            if not partition_filter(_parse_partition_value(folder))
        ]
        self._publish(
            snapshot, retained_folders + self._write(df, snapshot.version + 1), progress
        )

    def compact(
        self, max_folders: int, merge_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact each partition that is fragmented across more than ``max_folders`` folders.

        An unpartitioned table counts as one partition. ``merge_fn`` may reduce the rows before
        they are rewritten.
        """
        folder_counts = Counter(map(_parse_partition_value, self.published().folders))
        if fragmented_partitions := [
            value for value, count in folder_counts.items() if count > max_folders
        ]:
            df = self.read(partitions_in(fragmented_partitions))
            self.replace(
                partitions_in(fragmented_partitions), merge_fn(df) if merge_fn else df
            )

    def discard_through(self, version: int) -> None:
        """Logically delete the rows of all writes up to and including ``version``."""
        snapshot = self.published()
        retained_folders = [
            folder for folder in snapshot.folders if _parse_version(folder) > version
        ]
        if retained_folders != snapshot.folders:
            self._publish(snapshot, retained_folders, None)

    def _write(self, df: DataFrame, version: int) -> list[str]:
        df = conform_schema(df, self.schema)
        if self.partition_from:
            df = df.withColumn(self.partition, F.expr(self.partition_from))
        if self.partition and self.rebalance:
            df = df.hint("rebalance", self.partition)
        write_dir = f"write={version:09d}-{uuid4().hex[:8]}"
        self.file_format.writer(df).save(
            f"{self.path}/{write_dir}", partitionBy=self.partition
        )
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.partition:
            return [write_dir]
        names = Folder(self.spark, f"{self.path}/{write_dir}").names()
        return [f"{write_dir}/{name}" for name in names if "=" in name]

    def _publish(
        self, previous: Snapshot, folders: list[str], progress: Progress | None
    ) -> None:
        snapshot = Snapshot(
            previous.version + 1, folders, {**previous.progress, **(progress or {})}
        )
        manifest_dir = Folder(self.spark, f"{self.path}/{_MANIFEST_DIR}")
        manifest_dir.create_text(
            f"{snapshot.version:09d}.json", json.dumps(asdict(snapshot), indent=1)
        )
        log.info(
            "Published version %d of %s: %d folders",
            snapshot.version,
            self.path,
            len(folders),
        )


def find_superseded_folders(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield folders of all tables under ``root`` that were replaced or orphaned by a failed write.

    A retention job should delete them only once no reader can still be using them.
    """
    names = Folder(spark, root).names()
    if _MANIFEST_DIR not in names:
        for name in names:
            yield from find_superseded_folders(spark, f"{root}/{name}")
        return
    snapshot = _published(spark, root)
    active_folders = set(snapshot.folders)
    active_write_dirs = {folder.partition("/")[0] for folder in active_folders}
    for write_dir in (
        name
        for name in names
        if "=" in name and _parse_version(name) <= snapshot.version
    ):
        if write_dir not in active_write_dirs:
            yield f"{root}/{write_dir}"
            continue
        for name in Folder(spark, f"{root}/{write_dir}").names():
            if "=" in name and f"{write_dir}/{name}" not in active_folders:
                yield f"{root}/{write_dir}/{name}"
