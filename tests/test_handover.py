import random
from pathlib import Path

import pytest
from clickledger.schemas import AMOUNT, DATE, LONG, TEXT, TIME, schema
from clickledger.session import session_settings
from clickledger.sources.database import Database
from clickledger.sources.formats import CSV_WITH_HEADER, to_bulk_load_lines
from clickledger.sources.inputs import Inputs
from clickledger.sources.tables import Table
from tests.support import assert_same_rows, make_df, values

MIXED_TYPES_SCHEMA = schema(
    first=TEXT, day=DATE, id=LONG, amount=AMOUNT, at=TIME, last=TEXT
)


@pytest.fixture
def awkward(spark):
    """Return a DataFrame of synthetic edge-case strings covering CSV special characters."""
    rng = random.Random(1)
    texts = [None, "", " ", "NA", "null", "\\N", '""', "\r", "\r\n", "#", "x" * 40_000]
    texts += [
        "".join(rng.choices(',"\\\t\r\n a😀', k=rng.randint(1, 6))) for _ in range(300)
    ]
    base_row = dict(
        day="2018-03-11", id=2**63 - 1, amount=-1e-6, at="2018-03-11 02:30:00.000001"
    )
    return make_df(
        spark,
        MIXED_TYPES_SCHEMA,
        [dict(base_row, first=text, last=text) for text in texts] + [{}],
    )


def test_csv_round_trip_is_lossless(spark, tmp_path, awkward):
    table = Table(spark, str(tmp_path), MIXED_TYPES_SCHEMA, file_format=CSV_WITH_HEADER)
    table.overwrite(awkward)
    assert_same_rows(table.read().collect(), awkward.collect())
    for file in Path(table.folders()[0]).glob("*.csv"):
        assert file.read_bytes().startswith(b"first,day,id,amount,at,last\n")


@pytest.mark.parametrize("name, is_split", [('"a, ""b"""', True), ('"a\nb"', False)])
def test_csv_input_is_splittable_unless_it_has_multiline_fields(
    spark, tmp_path, name, is_split
):
    lines = ["customer_id,name,engine", *(f"{n},{name},bing" for n in range(500))]
    (tmp_path / "ad_accounts.csv").write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        accounts_df = Inputs(spark, str(tmp_path)).read("ad_accounts")
        rows = accounts_df.selectExpr("name", "spark_partition_id()").collect()
    assert len(rows) == 500 and len({row.name for row in rows}) == 1
    assert (len(set(rows)) > 1) == is_split


def test_csv_input_header_must_match_schema(spark, tmp_path):
    geo_codes_csv = b"country_id,country_code,iso_3\r\n7,NA,NAM\r\n8,,\r\n"
    (tmp_path / "geo_codes.csv").write_bytes(geo_codes_csv)
    (tmp_path / "fx_rates.csv").write_text("rate,from_currency_id,currency\n1,3,USD\n")
    inputs = Inputs(spark, str(tmp_path))
    assert values(inputs.read("geo_codes")) == [(7, "NA", "NAM"), (8, None, None)]
    with pytest.raises(Exception, match="header does not conform"):
        inputs.read("fx_rates").collect()
    with pytest.raises(FileNotFoundError):
        inputs.read("touches")


def test_bulk_load_lines_distinguish_null_from_empty_and_escape_delimiters(spark):
    rows = [
        dict(first="", day="2018-03-01", amount=-0.5, last=' "a"\t\\N\r\n'),
        dict(amount=0),
    ]
    assert values(to_bulk_load_lines(make_df(spark, MIXED_TYPES_SCHEMA, rows))) == [
        ('\t2018-03-01\t\\N\t-0.500000\t\\N\t "a"\\t\\\\N\\r\\n',),
        ("\\N\t\\N\t\\N\t0.000000\t\\N\t\\N",),
    ]


def test_database_append_matches_columns_by_name_and_is_lossless(spark, awkward):
    database = Database.embedded(spark)
    database.append(awkward, "staging")
    database.append(awkward.select(*reversed(awkward.columns)), "staging")
    assert_same_rows(
        database.read(spark, "staging", "day").collect(), awkward.collect() * 2
    )


def test_failed_database_append_inserts_no_rows(spark):
    database = Database.embedded(spark)
    ids_df = spark.range(100)
    database.append(ids_df.filter("id = 99"), "staging")
    database._execute(spark, 'CREATE UNIQUE INDEX ids ON staging ("id")')
    with pytest.raises(Exception, match="duplicate key"):
        database.append(ids_df, "staging")
    assert values(database.read(spark, "staging", "id")) == [(99,)]


def test_database_append_aborts_on_duplicates_from_task_retry(spark, monkeypatch):
    database = Database.embedded(spark)
    original_insert = Database._insert
    monkeypatch.setattr(
        Database,
        "_insert",
        lambda self, df, table: original_insert(self, df.union(df), table),
    )
    with pytest.raises(RuntimeError, match="6 rows of 3"):
        database.append(spark.range(3), "staging")
    assert database.read(spark, "staging", "id").isEmpty()
