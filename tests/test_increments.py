"""Tests that incremental loads produce the same result as a single full load."""

import pytest

from clickledger.catalog import jobs
from clickledger.schemas import INPUT_SCHEMAS
from clickledger.statements import load_statement
from tests.support import assert_matches_sql, read_input_rows, write_inputs


@pytest.mark.parametrize(
    "name, growing, part_of",
    [
        ("load_adgroup_facts", "adgroup_stage", lambda row: row["impressions"] or 0),
        (
            "replace_trailing_window",
            "quality_stage",
            lambda row: row["loaded_at"].day // 5,
        ),
        ("load_geo_facts", "report_lines", lambda row: row["file_id"]),
        ("compact_elements", "ad_elements", lambda row: row["loaded_at"].day),
    ],
)
def test_incremental_loads_match_full_load(
    spark, no_broadcast, odd_dir, data_path, warehouse_dir, name, growing, part_of
):
    tables = {table: read_input_rows(odd_dir, table) for table in INPUT_SCHEMAS}
    for batch_index in range(3):
        cumulative_rows = [
            row for row in tables[growing] if part_of(row) % 3 <= batch_index
        ]
        data_dir = write_inputs(data_path, **{**tables, growing: cumulative_rows})
        stored_df = jobs()[name](spark, data_dir, warehouse_dir=warehouse_dir)
    assert_matches_sql(stored_df, load_statement(name), odd_dir)
