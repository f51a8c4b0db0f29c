"""Test the operators, scans and shuffles in the physical query plans."""

import re
from datetime import date

import pytest

from clickledger.catalog import jobs
from clickledger.functions.periods import Period
from clickledger.operators.summaries import main_summary
from clickledger.plans import reports
from clickledger.session import session_settings
from clickledger.sources.warehouse import Warehouse
from tests.support import write_inputs
from tests.users import payers

FORCE_BLOOM_FILTER = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"
}


def get_physical_plan(df):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def find_table_scans(plan, table):
    scans = [
        line for line in plan.splitlines() if "FileScan" in line and f"/{table}" in line
    ]
    assert scans
    return scans


@pytest.mark.parametrize(
    "name",
    [
        "preview_summary",
        "account_period_spend",
        "names_at_payment",
        "shapley_attribution",
    ],
)
def test_no_python_udfs_or_cartesian_joins(spark, odd_dir, name):
    plan = get_physical_plan(jobs()[name](spark, odd_dir))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


def test_filters_and_column_pruning_are_pushed_down_to_scans(spark, odd_dir):
    plan = get_physical_plan(reports.preview_summary(spark, odd_dir))
    for table in ("adgroup_stage", "slot_stage", "quality_stage"):
        assert all(
            "GreaterThanOrEqual(day,2018-01-31)" in scan
            for scan in find_table_scans(plan, table)
        )
    (touches_scan,) = find_table_scans(plan, "touches")
    assert "EqualTo(medium,cpc)" in touches_scan and "touched_at" not in touches_scan
    assert all(
        "url_first_visit" not in scan for scan in find_table_scans(plan, "first_visits")
    )


def test_touches_are_scanned_once_and_bloom_filtered_before_shuffle(
    spark, odd_dir, no_broadcast
):
    with session_settings(spark, FORCE_BLOOM_FILTER):
        lines = get_physical_plan(reports.preview_summary(spark, odd_dir)).splitlines()
    assert len(find_table_scans("\n".join(lines), "touches")) == 1
    assert any("might_contain" in line and "= cpc" in line for line in lines)


def test_staging_is_not_scanned_for_runtime_filters(spark, odd_dir, no_broadcast):
    with session_settings(spark, FORCE_BLOOM_FILTER):
        assert "might_contain" not in get_physical_plan(
            reports.campaign_spend(spark, odd_dir)
        )


def test_journey_paths_apply_window_group_limit_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(jobs()["journey_paths"](spark, odd_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_fact_tables_are_partition_pruned_and_aggregated_with_one_shuffle_each(
    spark, data_path, warehouse_dir, no_broadcast
):
    row = dict(day="2018-03-25", engine="google", loaded_at="2018-03-26")
    staging_tables = dict(
        adgroup_stage=[row], quality_stage=[row], slot_stage=[dict(row, slot="Top")]
    )
    data_dir = write_inputs(data_path, **staging_tables, **payers("2018-03-25"))
    reports.summary_v2(spark, data_dir, warehouse_dir=warehouse_dir)

    warehouse = Warehouse(spark, warehouse_dir)
    tables = (
        warehouse.adgroup_facts,
        warehouse.attribution_v2,
        warehouse.quality_facts,
        warehouse.slot_facts,
    )
    assert (
        get_physical_plan(main_summary(*(table.read() for table in tables))).count(
            "Exchange"
        )
        == 4
    )
    recent_df = warehouse.adgroup_facts.read().where(
        Period(first=date(2018, 3, 20)).has_day()
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*>= 2018-03-20", get_physical_plan(recent_df)
    )
