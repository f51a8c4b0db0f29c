"""File formats for reading and exporting tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from uuid import uuid4

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType


@dataclass(frozen=True, eq=False)
class FileFormat:
    """A Spark data source with matching read and write options, so that data round-trips."""

    source: str
    options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def reader(self, spark: SparkSession, schema: StructType) -> DataFrameReader:
        options = {**self.options, **self.read_options}
        return spark.read.format(self.source).schema(schema).options(**options)

    def read(
        self, spark: SparkSession, schema: StructType, paths: list[str], **options: str
    ) -> DataFrame:
        """Read externally produced files, which may be large.

        Spark can't split CSV files in ``multiLine`` mode, so it is enabled only when needed. A
        quick parallel scan detects multiline fields by the odd quote count on their first line.
        """
        reader = self.reader(spark, schema).options(**options)
        if "multiLine" in self.read_options:
            quote_count = F.regexp_count("value", F.lit('"'))
            reader.option(
                "multiLine",
                not spark.read.text(paths).filter(quote_count % 2 == 1).isEmpty(),
            )
        return reader.load(paths)

    def stream(
        self, reader: DataStreamReader, schema: StructType, path: str
    ) -> DataFrame:
        return reader.load(
            path, self.source, schema, **self.options, **self.read_options
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.source).options(**self.options)


PARQUET = FileFormat("parquet", {"compression": "zstd"})
TEXT_LINES = FileFormat("text", {"lineSep": "\n"})

# CSV with a header, where null is an empty field and '' is a quoted empty string. Spark reads both
# as null by default, so nullValue is set to a random sentinel that won't occur in the data.
CSV_WITH_HEADER = FileFormat(
    "csv",
    options={
        "header": "true",
        "escape": '"',
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    read_options={
        "nullValue": uuid4().hex,
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
    },
)
GZIPPED_CSV = replace(
    CSV_WITH_HEADER, options={**CSV_WITH_HEADER.options, "compression": "gzip"}
)

# Null marker and escapes for PostgreSQL's COPY text format. Backslashes must be escaped first.
BULK_LOAD_NULL = r"\N"
BULK_LOAD_ESCAPES = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}


def _format_bulk_load_field(column: StructField) -> Column:
    text = F.col(column.name).cast("string")
    if isinstance(column.dataType, StringType):
        for character, escape in BULK_LOAD_ESCAPES.items():
            text = F.replace(text, F.lit(character), F.lit(escape))
    return F.coalesce(text, F.lit(BULK_LOAD_NULL))


def to_bulk_load_lines(df: DataFrame) -> DataFrame:
    """Serialize each row to a tab-separated bulk-load ``line``, keeping '' and null distinct."""
    return df.select(
        F.concat_ws("\t", *map(_format_bulk_load_field, df.schema)).alias("line")
    )
