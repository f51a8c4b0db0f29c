"""Tests that jobs avoid unnecessary shuffles and writes of large tables."""

import gzip
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickledger.functions.periods import ALL_TIME
from clickledger.operators import joins
from clickledger.operators.facts import latest_loads
from clickledger.plans import reports, revisions
from clickledger.plans.feeds import FeedRegistry, get_cleaned_report_table, stage_feeds
from clickledger.plans.views import Views
from clickledger.sources.formats import FileFormat
from clickledger.sources.tables import partitions_in
from clickledger.sources.warehouse import Warehouse
from clickledger.streaming.spend import restate_batch
from tests.support import make_df, values, write_inputs
from tests.test_plans import get_physical_plan
from tests.users import make_element, payers, make_touch


def test_consecutive_runs_join_touches_once_and_resolve_names_per_run(
    spark, data_path, monkeypatch
):
    payment_times = [
        "2018-01-28 12:00",
        "2018-01-29 12:00",
        "2018-03-30 12:00",
        "2018-03-31 12:00",
    ]
    late_element = make_element(loaded_at="2018-03-31")
    data_dir = write_inputs(
        data_path, **payers(*payment_times), ad_elements=[late_element]
    )
    read_calls = []
    snapshots = []
    original_touches = Views.touches

    def run_attribution(views, warehouse, run_date):
        reports.update_touch_attribution(
            views, warehouse, views.read("ad_elements"), run_date
        )
        snapshots.append(
            values(warehouse.attribution_v2.read(), "user_id", "adgroup_name")
        )

    monkeypatch.setattr(revisions, "run_day", run_attribution)
    monkeypatch.setattr(
        Views,
        "touches",
        lambda *args: read_calls.append(args) or original_touches(*args),
    )
    revisions.report_revisions(
        spark, data_dir, run_dates=[date(2018, 3, 30), date(2018, 3, 31)]
    )
    assert snapshots == [[(1, None)], [(1, None), (2, "G")]]
    assert len(read_calls) == 1


@pytest.mark.parametrize("limit, is_broadcast", [(1_000, True), (10, False)])
def test_name_lookup_is_broadcast_only_within_size_limit(
    spark, data_path, no_broadcast, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    elements = [make_element(), make_element(feed="app")]
    data_dir = write_inputs(data_path, **payers("2018-03-25"), ad_elements=elements)
    attributed_df = Views(spark, data_dir).touch_attribution(ALL_TIME)
    assert ("BroadcastHashJoin" in get_physical_plan(attributed_df)) == is_broadcast
    assert values(attributed_df, "user_id", "adgroup_name") == [(0, "G")]


@pytest.mark.parametrize(
    "elements, names",
    [([], [(None,)]), ([make_element(feed="app")], [("C",), (None,)])],
)
def test_app_and_search_touches_with_same_ids_are_deduplicated_only_if_names_match(
    spark, data_path, elements, names
):
    touches = [
        make_touch(0, source="uac", campaign="1"),
        make_touch(0, campaign="1___"),
    ] * 2
    tables = dict(payers("2018-03-25"), touches=touches, ad_elements=elements)
    attributed_df = Views(spark, write_inputs(data_path, **tables)).touch_attribution(
        ALL_TIME
    )
    assert values(attributed_df, "campaign_name") == names


@pytest.fixture
def written(no_broadcast, monkeypatch):
    """Capture the DataFrames written to tables, in write order."""
    written_dfs = []
    original_writer = FileFormat.writer
    monkeypatch.setattr(
        FileFormat,
        "writer",
        lambda self, df: written_dfs.append(df) or original_writer(self, df),
    )
    return written_dfs


def make_staged_df(spark, *loads):
    base_row = dict(day="2018-03-25", engine="google")
    rows = [
        dict(base_row, account=account, loaded_at=f"2018-03-{day}", clicks=day)
        for account, day in loads
    ]
    return make_df(spark, "adgroup_stage", rows)


def test_restate_batch_does_not_shuffle_facts(spark, warehouse_dir, written):
    fact_table = Warehouse(spark, warehouse_dir).adgroup_facts
    restate_batch(fact_table, make_staged_df(spark, ("A", 26), (None, 28)), 0)
    restate_batch(
        fact_table, make_staged_df(spark, ("A", 27), ("A", 27), (None, 27)), 1
    )
    assert values(fact_table.read(), "account", "clicks") == [
        ("A", 27),
        ("A", 27),
        (None, 28),
    ]
    assert "Exchange hashpartitioning" not in get_physical_plan(written[-1])


def test_latest_loads_uses_shuffle_join_above_broadcast_limit(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    latest_df = latest_loads(
        make_staged_df(spark, ("A", 26), ("A", 27), ("A", 27), (None, 26))
    )
    assert "Broadcast" not in get_physical_plan(latest_df)
    assert values(latest_df, "account", "clicks") == [("A", 27), ("A", 27), (None, 26)]


def test_staging_table_and_csv_report_are_compressed(spark, data_path, warehouse_dir):
    file_metadata = dict(file_id=1, report="google_geo", exported_at="2018-03-31")
    line = "2018-03-01,7,A,C,G,1,2,3,1,500000,GBP"
    data_dir = write_inputs(
        data_path,
        report_lines=[
            dict(file_metadata, line_no=n + 1, line=line) for n in range(500)
        ],
        ad_accounts=[dict(customer_id=1, name="A", engine="google")],
    )
    views = Views(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    feed = FeedRegistry(views).geo()
    stage_feeds(views, warehouse, [feed])
    report_table = get_cleaned_report_table(warehouse, feed)
    (csv_file,), (parquet_file,) = (
        Path(t.path).rglob("part-*") for t in (report_table, warehouse.geo_stage)
    )
    assert gzip.decompress(csv_file.read_bytes()).startswith(b"month,country_id,")
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "ZSTD"
    assert values(report_table.read(), "account", "clicks") == [("A", 3)] * 500


def test_summary_and_attribution_are_written_without_rebalance(
    spark, data_path, warehouse_dir, written
):
    views = Views(spark, write_inputs(data_path, **payers("2018-03-25")))
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.adgroup_facts.append(make_staged_df(spark, ("A", 26)))
    warehouse.attribution_v2.append(views.touch_attribution(ALL_TIME))
    reports.restate_main_summary(warehouse, partitions_in(["2018-03-25"]))
    assert values(warehouse.summary_v2.read(), "clicks", "new_users") == [
        (0, 1),
        (26, 0),
    ]
    assert not any("REBALANCE" in get_physical_plan(df) for df in written)
