"""Test that every job with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from clickledger.catalog import jobs
from clickledger.schemas import INPUT_SCHEMAS
from clickledger.statements import load_statement, list_statement_names
from clickledger.streaming.runner import StreamSourceConfig
from tests.support import assert_matches_sql, append_input_file, get_sample_dir

JOBS_WITH_SQL = sorted(list_statement_names() & set(jobs()))


@pytest.fixture(scope="module")
def landing_dir(odd_dir, tmp_path_factory):
    """Split each edge-case table into two files. Rows are shuffled, so every load spans both."""
    directory = tmp_path_factory.mktemp("landing")
    for table in INPUT_SCHEMAS:
        rows = pq.read_table(f"{odd_dir}/{table}.parquet")
        append_input_file(directory, table, rows[: len(rows) // 2])
        append_input_file(directory, table, rows[len(rows) // 2 :])
    return str(directory)


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, landing_dir):
    """Compare each selected job with its SQL and return the completed futures by job name.

    Small jobs spend most of their time waiting, so four run concurrently.
    """

    def compare(name):
        source_config = StreamSourceConfig(landing_dir, files_per_batch=1)
        options = {"intake": source_config} if name.startswith("stream_") else {}
        assert_matches_sql(
            jobs()[name](spark, odd_dir, **options), load_statement(name), odd_dir
        )

    tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    selected_jobs = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(compare, name) for name in selected_jobs}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_tables(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name", ["summary_v2", "campaign_ltv", "ingest_slots", "spend_rollup"]
)
def test_job_matches_sql_on_sample_tables_without_broadcasts(spark, no_broadcast, name):
    data_dir = get_sample_dir("sf0.01")
    assert_matches_sql(jobs()[name](spark, data_dir), load_statement(name), data_dir)
