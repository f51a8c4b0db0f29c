"""JDBC bulk loads and partitioned reads for relational databases."""

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession

from clickledger.sources.folders import materialize


@dataclass(frozen=True)
class Database:
    """A database's JDBC URL, connection ``properties`` and maximum concurrent connections."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an in-memory Derby database, visible only within a local-mode session's JVM."""
        null_log_method = "java.io.OutputStream.nullOutputStream"
        spark._jvm.System.setProperty("derby.stream.error.method", null_log_method)
        return cls(f"jdbc:derby:memory:{uuid4().hex};create=true")

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows atomically, matching columns by name and creating the table if needed.

        Spark commits per task, so a failed job leaves a partial write and a retried task may
        insert duplicates. Rows are therefore written to a staging table unique to this load, then
        copied to the target in a single statement once the row count is verified.
        """
        spark = df.sparkSession
        staging_table = f"{table}_load_{uuid4().hex[:8]}"
        df = materialize(df)
        columns = ", ".join(self._quoted(spark, name) for name in df.columns)
        for name in (table, staging_table):
            self._insert(df.limit(0), name)
        try:
            self._insert(df, staging_table)
            (staged_count,) = self._first_row(
                spark, f"SELECT COUNT(*) AS n FROM {staging_table}"
            )
            if staged_count != (expected_count := df.count()):
                raise RuntimeError(
                    f"{staged_count} rows of {expected_count} arrived for {table}; nothing added"
                )
            self._execute(
                spark,
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}",
            )
        finally:
            self._execute(spark, f"DROP TABLE {staging_table}")

    def read(
        self, spark: SparkSession, table: str, partition_column: str | None = None
    ) -> DataFrame:
        """Read a full table, in parallel ranges if given a numeric or date partition column."""
        reader = self._reader(spark).option("dbtable", table)
        if partition_column is None:
            return reader.load()
        quoted_column = self._quoted(spark, partition_column)
        bounds_query = f"SELECT MIN({quoted_column}) AS low, MAX({quoted_column}) AS high FROM {table}"
        lower, upper = self._first_row(spark, bounds_query)
        if lower is None:
            return reader.load()
        partition_options = {
            "partitionColumn": partition_column,
            "lowerBound": str(lower),
            "upperBound": str(upper),
        }
        return reader.options(
            numPartitions=self.connections, **partition_options
        ).load()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        return spark.read.format("jdbc").options(url=self.url, **options)

    def _first_row(self, spark: SparkSession, query: str) -> Row:
        return self._reader(spark).option("query", query).load().first()

    def _insert(self, df: DataFrame, table: str) -> None:
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        writer.jdbc(self.url, table, mode="append", properties=dict(self.properties))

    def _quoted(self, spark: SparkSession, column: str) -> str:
        dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )
        return dialect.quoteIdentifier(column)

    def _execute(self, spark: SparkSession, statement: str) -> None:
        jdbc_properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, jdbc_properties
        )
        with closing(connection):
            connection.createStatement().executeUpdate(statement)
