import os
from decimal import Decimal

import pytest

from clickledger.operators.facts import convert_currency
from clickledger.plans import loading
from clickledger.sources.warehouse import Warehouse
from tests.support import make_df, append_input_file, stopped_at, values, write_inputs


def make_staged_row(day, load_day, account="A", **overrides):
    times = dict(day=f"2018-03-{day:02}", loaded_at=f"2018-03-{load_day:02} 06:00")
    return dict(times, engine="google", account=account, **overrides)


def rates(*usd_rates):
    return [dict(from_currency_id=3, rate=rate) for rate in usd_rates]


def test_only_usd_costs_are_converted(spark):
    rows = [
        dict(cost=10.000001, currency=currency)
        for currency in ("USD", "usd", "EUR", None)
    ]

    def convert_costs(*usd_rates):
        stage_df = make_df(spark, "adgroup_stage", rows)
        fx_df = make_df(spark, "fx_rates", rates(*usd_rates))
        return [row.cost_gbp for row in convert_currency(stage_df, fx_df).collect()]

    unchanged = [Decimal("10.000001")] * 3
    assert convert_costs(0.5) == [Decimal("5.000001"), *unchanged]
    assert convert_costs() == [None, *unchanged]
    with pytest.raises(Exception, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        convert_costs(0.5, 0.6)


@pytest.fixture
def load(spark, data_path, warehouse_dir):
    def run(rows, rate=1):
        usd_rows = [dict(row, currency="USD") for row in rows]
        data_dir = write_inputs(data_path, adgroup_stage=usd_rows, fx_rates=rates(rate))
        facts_df = loading.load_adgroup_facts(
            spark, data_dir, warehouse_dir=warehouse_dir
        )
        return [
            (day.day, *rest)
            for day, *rest in values(facts_df, "day", "account", "cost_gbp")
        ]

    return run


def test_load_overwrites_only_matching_slices(load):
    first = [
        make_staged_row(1, 2, cost=1),
        make_staged_row(1, 2, cost=1),
        make_staged_row(1, 2, None, cost=2),
    ]
    assert load(first) == [(1, "A", 1), (1, "A", 1), (1, None, 2)]
    second = [make_staged_row(1, 3, cost=5), make_staged_row(2, 3, cost=6)]
    assert load(first + second, rate=10) == [(1, "A", 50), (1, None, 2), (2, "A", 60)]


def test_repeated_empty_and_stale_loads_are_noops(spark, warehouse_dir, load):
    for rows in ([make_staged_row(1, 5, cost=1)], [make_staged_row(1, 5, cost=1)], []):
        assert load(rows) == [(1, "A", 1)]
    assert not Warehouse(spark, warehouse_dir).adgroup_facts.folders(after_version=1)
    assert load([make_staged_row(1, 4, cost=9)]) == [(1, "A", 1)]


def test_multipart_load_is_complete_after_failure_and_retry(load):
    parts = [make_staged_row(1, 2, cost=1), make_staged_row(1, 2, cost=2)]
    load(parts[:1])
    with stopped_at("adgroup_facts"):
        load(parts)
    assert load(parts) == [(1, "A", 1), (1, "A", 2)]


def test_truncating_and_reloading_staging_loses_no_rows(load):
    load([make_staged_row(1, 2, cost=1)])
    load([make_staged_row(1, 2, "B", cost=1)])
    assert load([make_staged_row(1, 2, cost=2)]) == [
        (1, "A", 1),
        (1, "A", 2),
        (1, "B", 1),
    ]


@pytest.mark.parametrize("job", [loading.load_quality_facts, loading.compact_elements])
def test_processed_files_are_not_reread(spark, data_path, warehouse_dir, job):
    table = "ad_elements" if job is loading.compact_elements else "quality_stage"
    for day in (1, 2):
        append_input_file(
            data_path,
            table,
            [dict(ad_id=day) if table == "ad_elements" else make_staged_row(day, 3)],
        )
        assert job(spark, data_path, warehouse_dir=warehouse_dir).count() == day
        # Corrupt the file so that a reread would fail, but preserve its size and mtime.
        file = data_path / f"{table}.parquet/{day - 1}.parquet"
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert job(spark, data_path, warehouse_dir=warehouse_dir).count() == 2


def test_duplicate_rows_across_files_of_same_load_are_preserved(
    spark, data_path, warehouse_dir
):
    for expected_count in (1, 2):
        append_input_file(data_path, "quality_stage", [make_staged_row(1, 2)])
        facts_df = loading.load_quality_facts(
            spark, data_path, warehouse_dir=warehouse_dir
        )
        assert facts_df.count() == expected_count


def test_trailing_window_is_replaced_in_load_arrival_order(
    spark, data_path, warehouse_dir
):
    def run(rows):
        data_dir = write_inputs(data_path, quality_stage=rows)
        result_df = loading.replace_trailing_window(
            spark, data_dir, warehouse_dir=warehouse_dir
        )
        return [
            (day.day, loaded_at.day)
            for day, loaded_at in values(result_df, "day", "loaded_at")
        ]

    rows = [make_staged_row(1, 10), make_staged_row(4, 10), make_staged_row(5, 10, "B")]
    assert run(rows) == [(1, 10), (4, 10), (5, 10)]
    rows += [make_staged_row(1, 12), make_staged_row(11, 12)]
    assert run(rows) == run(rows) == [(1, 10), (1, 12), (4, 10), (11, 12)]
    rows += [make_staged_row(10, 11)]
    assert run(rows) == [(1, 10), (1, 12), (11, 12)]


def test_compaction_keeps_name_versions_and_recovers_from_failure(
    spark, data_path, warehouse_dir
):
    def compact(*names):
        rows = [
            dict(feed="bing", adgroup_name=name, loaded_at="2018-03-01")
            for name in names
        ]
        data_dir = write_inputs(data_path, ad_elements=rows)
        lookup_df = loading.compact_elements(
            spark, data_dir, warehouse_dir=warehouse_dir
        )
        return values(lookup_df, "adgroup_name")

    assert compact("a", "a", "", None, None) == [("",), ("a",), (None,)]
    with stopped_at("elements"):
        compact("A")
    assert compact("A") == [("",), ("A",), ("a",), (None,)]
