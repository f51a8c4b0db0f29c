"""Helpers for building test tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)

from clickledger.schemas import INPUT_SCHEMAS
from clickledger.session import build_session
from clickledger.sources.tables import Table

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# JVM options tuned for thousands of short jobs that write small local files.
_SHORT_JOB_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
    " -XX:MetaspaceSize=512m -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=VFORK"
)


def start_session() -> SparkSession:
    """Start a local session in a time zone whose March DST change must not affect any result."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": _SHORT_JOB_JVM_OPTIONS,
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, or skip if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def _coerce_value(value: object, data_type: DataType) -> object:
    if value is None:
        return None
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(data_type, DateType) and isinstance(value, str):
        return date.fromisoformat(value)
    if isinstance(data_type, TimestampNTZType) and isinstance(value, str):
        return datetime.fromisoformat(value)
    return value


def make_arrow_table(schema: StructType | str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from rows, given a schema or the name of an input table.

    Missing columns are null. Dates and timestamps may be ISO strings.
    """
    schema = INPUT_SCHEMAS[schema] if isinstance(schema, str) else schema
    typed_rows = [
        {name: _coerce_value(row[name], schema[name].dataType) for name in row}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from rows using ``make_arrow_table``."""
    schema = INPUT_SCHEMAS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_inputs(data_path: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given input tables as Parquet and return the data directory.

    Other input tables are created empty unless they already exist.
    """
    data_path.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        path = data_path / f"{name}.parquet"
        if name in tables or not path.exists():
            pq.write_table(make_arrow_table(name, tables.get(name, ())), path)
    return str(data_path)


def append_input_file(
    data_dir: str | Path, table_name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append a Parquet file to an input table stored as a directory."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    )
    pq.write_table(arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of an input table without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@contextmanager
def stopped_at(
    table_name: str, skip: int = 0, published: bool = False
) -> Iterator[None]:
    """Inject a failure into a write to the named table and assert that the job raises it.

    The first ``skip`` writes succeed. The failing write has already written its data files;
    ``published`` controls whether they are committed before the failure.
    """
    original_publish = Table._publish
    write_counter = count()

    def failing_publish(table: Table, *args: object) -> None:
        should_fail = (
            table.path.endswith(f"/{table_name}") and next(write_counter) == skip
        )
        if published or not should_fail:
            original_publish(table, *args)
        if should_fail:
            raise OSError("stopped by the test")

    with patch.object(Table, "_publish", failing_publish), pytest.raises(
        Exception, match="by the test"
    ):
        yield


def _sort_key(row: tuple) -> tuple:
    exact_key = ["float" if isinstance(value, float) else repr(value) for value in row]
    return exact_key, [f"{value:.6e}" for value in row if isinstance(value, float)]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, optionally selecting only ``columns``."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates, within a float tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def _iter_tuples(table: pa.Table) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    actual_schema, expected_schema = (
        [(c.name, str(c.type)) for c in table.schema] for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(_iter_tuples(actual), _iter_tuples(expected))
