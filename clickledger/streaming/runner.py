"""Read landing files as streaming sources and run checkpointed, resumable streaming queries."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from clickledger.operators.grouping import sum_by, union_all
from clickledger.operators.joins import join_lookup
from clickledger.schemas import INPUT_SCHEMAS
from clickledger.session import session_settings
from clickledger.sources.folders import Folder, materialize, scratch_scope
from clickledger.sources.formats import CSV_WITH_HEADER
from clickledger.sources.inputs import Inputs
from clickledger.sources.tables import PartitionFilter, Table, partitions_in
from clickledger.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], None]

# Each state store partition writes a file per micro-batch, even if it holds few groups.
SMALL_STATE_PARTITIONS = 8

# Each batch adds a folder to every partition it appends to; compact once this limit is exceeded.
MAX_FOLDERS_PER_PARTITION = 32


@dataclass(frozen=True)
class StreamSourceConfig:
    """Landing directory, batch size and trigger settings for a streaming file source.

    ``landing_dir`` defaults to the data directory and has the same layout. ``every`` is a trigger
    interval such as ``5 minutes``; if unset, the query processes all available data and stops.
    """

    landing_dir: str | None = None
    files_per_batch: int = 1_000
    every: str | None = None


class StreamRunner:
    """Run a job's streaming queries, storing their tables and checkpoints under ``live/<job>``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str | None,
        intake: StreamSourceConfig,
        job: str,
    ):
        self._spark, self._intake = spark, intake
        self._landing = Inputs(spark, intake.landing_dir or data_dir)
        self.warehouse = Warehouse(
            spark, Warehouse(spark, warehouse_dir).path(f"live/{job}")
        )

    def read(self, table: str, csv_dir: str | None = None) -> DataFrame:
        """Stream an input table from the landing directory, or from ``csv_dir`` if given."""
        path, file_format = (
            (csv_dir, CSV_WITH_HEADER) if csv_dir else self._landing.locate(table)
        )
        if not csv_dir and not Folder(self._spark, path).exists():
            # A file source accepts a single file only as a glob, so wrap its name in braces.
            parent_dir, _, file_name = path.rpartition("/")
            path = f"{parent_dir}/{{{file_name}}}"
        return file_format.stream(self._reader(), INPUT_SCHEMAS[table], path)

    def report_lines(self) -> DataFrame:
        """Stream the lines of exported report files as they arrive."""
        folder = self._landing.export_folder()
        return folder.stream(self._reader()) if folder else self.read("report_lines")

    def for_each_batch(self, rows: DataFrame, handler: BatchHandler) -> None:
        """Call ``handler`` on each micro-batch. The last batch may be replayed after a restart."""
        self._run(rows.writeStream.foreachBatch(scratch_scope()(handler)))

    def append_to_log(self, rows: DataFrame, name: str) -> DataFrame:
        """Write a stream to Spark's exactly-once file sink and return the sink's full contents."""
        path = self.warehouse.path(name)
        self._run(rows.writeStream.format("parquet").option("path", path))
        return self._spark.read.schema(rows.schema).parquet(path)

    def upsert(
        self, aggregated_df: DataFrame, table: Table, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert a low-cardinality streaming aggregation into a table by key."""

        @scratch_scope()
        def upsert_batch(updates_df: DataFrame, _: int) -> None:
            updates_df = materialize(updates_df)
            partitions = partitions_in(table.partitions_of(updates_df))
            existing_df = table.read(partitions)
            unchanged_df = join_lookup(
                existing_df, updates_df.select(*keys), keys, "anti", nulls_match=True
            )
            table.replace(partitions, unchanged_df.unionByName(updates_df))

        writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
            upsert_batch
        )
        self._run(writer, {"spark.sql.shuffle.partitions": str(SMALL_STATE_PARTITIONS)})
        return table.read()

    def _reader(self) -> DataStreamReader:
        # With the default maxFileAge, Spark may skip files a week older than the newest one seen.
        options = {
            "maxFilesPerTrigger": self._intake.files_per_batch,
            "maxFileAge": "36500d",
        }
        return self._spark.readStream.options(**options)

    def _run(
        self, writer: DataStreamWriter, settings: Mapping[str, str] | None = None
    ) -> None:
        interval = self._intake.every
        writer = writer.trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        with session_settings(self._spark, settings or {}):
            query = writer.start(checkpointLocation=self.warehouse.path("checkpoint"))
        query.awaitTermination()


def _is_batch_pending(table: Table, batch_id: int) -> bool:
    """Return whether a batch is uncommitted. The table commits the batch ID with its rows."""
    last_batch_id = table.published().progress.get("batch", -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{table.path} is ahead of its stream; has the checkpoint been lost?"
        )
    return batch_id > last_batch_id


def append_batch(
    table: Table,
    batch_id: int,
    rows: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Append a batch idempotently, compacting the table with ``merge_fn`` when needed."""
    if _is_batch_pending(table, batch_id):
        table.append(rows, {"batch": batch_id})
        table.compact(MAX_FOLDERS_PER_PARTITION, merge_fn)


def merge_batch(
    table: Table,
    batch_id: int,
    partitions: PartitionFilter,
    rows: DataFrame | None,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Idempotently overwrite partitions with ``merge_fn`` of their existing and any new rows."""
    if _is_batch_pending(table, batch_id):
        existing_df = table.read(partitions)
        merged_df = merge_fn(
            existing_df if rows is None else union_all([existing_df, rows])
        )
        table.replace(partitions, merged_df, {"batch": batch_id})


def upsert_batch_totals(
    totals_table: Table, batch_id: int, rows: DataFrame, keys: Sequence[str]
) -> None:
    """Add a batch's measures to the running totals per key. Replaying a batch is a no-op."""
    increments_df = materialize(rows)
    partitions = partitions_in(totals_table.partitions_of(increments_df))
    merge_batch(
        totals_table, batch_id, partitions, increments_df, lambda df: sum_by(df, keys)
    )


def union_with_origin(**streams: DataFrame) -> DataFrame:
    """Union streams, tagging rows with ``origin``, so that their tables have a single writer."""
    return union_all(
        df.withColumn("origin", F.lit(name)) for name, df in streams.items()
    )
