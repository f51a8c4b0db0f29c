"""Test helpers and small synthetic corpora."""

import random
from collections.abc import Iterable, Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.statements import load_statement
from tests.support import assert_same_rows

Rows = Iterable[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "label",
    "lot",
    "removed",
    "fingerprint",
    "score",
    "place",
    "a.b",
)


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def generate_lines(seed: int, num_lines: int) -> str:
    """Generate ``num_lines`` distinct lines of random text."""
    return "\n".join(generate_text(seed * 1_000_000 + i, 6) for i in range(num_lines))


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\v\f "),
    (904, "one"),
    (
        905,
        "ÀÉ ß İ 日本語 🙂 a\u00a0b\u2028c ▁ \x00 e\u0301 \u0301x <|endoftext|> it's\r\n",
    ),
    (906, generate_text(906, 60)),
    (906, generate_text(906, 60)),
    (906, generate_text(907, 60)),
    (None, generate_text(908, 60)),
    (None, None),
    (-(2**63), generate_text(909, 5)),
    (910, generate_text(910, 130_000)),
    (911, "z" * 3000),
]


def documents(spark: SparkSession, rows: Rows, id_col: str = "doc_id") -> DataFrame:
    """Build a multi-partition DataFrame of IDs and texts, plus the ``CONFLICTING_COLUMNS``."""
    schema = pa.schema({id_col: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return add_conflicting_columns(spark.createDataFrame(table).repartition(3))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMNS`` to check that operators handle column name collisions."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, with no guaranteed row order."""
    return [tuple(row) for row in df.select(*columns).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(collected_df: DataFrame, column: str) -> list[int]:
    """Return the row count of each shuffle on ``column``, for an already collected DataFrame."""

    def walk(node: object) -> Iterator[int]:
        if node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        if (
            node.nodeName() == "Exchange"
            and f"{column}#" in node.outputPartitioning().toString()
        ):
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for child_index in range(node.children().size()):
            yield from walk(node.children().apply(child_index))

    return list(walk(collected_df._jdf.queryExecution().executedPlan().executedPlan()))


def assert_matches_named_sql(
    result_df: DataFrame, statement_name: str, data_dir: str
) -> None:
    """Assert that the columns and rows match those of the named SQL statement run in DuckDB."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        expected = connection.sql(load_statement(statement_name)).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert_same_rows(
        result_df.collect(), (row.values() for row in expected.to_pylist())
    )
