"""Tests that compare sketch-based estimates with exact counts and ranks."""

import math
from datetime import date

import pytest

from clickledger.analysis import reach, spend
from clickledger.statements import expand_sql
from tests.support import run_sql, get_sample_dir, values, write_inputs
from tests.users import make_touch


@pytest.fixture(params=["odd", "sf0.1"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else get_sample_dir(request.param)


def query_exact_results(sql, data_dir, n_keys):
    rows = [
        tuple(row.values()) for row in run_sql(expand_sql(sql), data_dir).to_pylist()
    ]
    return {row[:n_keys]: row[n_keys:] for row in rows}


def assert_counts_are_close(result_df, expected):
    actual = {row[:2]: row[2:] for row in result_df.collect()}
    assert actual.keys() == expected.keys()
    for key, (n_touches, *estimates) in actual.items():
        assert n_touches == expected[key][0]
        assert estimates == pytest.approx(expected[key][1:], rel=0.04, abs=2)


def test_campaign_reach(spark, data_dir):
    sql = """
        SELECT engine, campaign_id, count(*), count(DISTINCT user_id) FROM ${parse_touches}
        WHERE COLUMNS(['user_id', 'engine', 'campaign_id']) IS NOT NULL
        GROUP BY engine, ROLLUP (campaign_id)
    """
    assert_counts_are_close(
        reach.approx_campaign_reach(spark, data_dir),
        query_exact_results(sql, data_dir, 2),
    )


def test_rolling_reach(spark, data_dir):
    sql = """
        WITH seen AS (
            SELECT engine, touched_at::DATE AS day, user_id FROM ${parse_touches}
            WHERE user_id IS NOT NULL
        )
        SELECT d.*, count(DISTINCT user_id) FILTER (s.day = d.day),
            count(DISTINCT user_id) FILTER (s.day > d.day - 7), count(DISTINCT user_id)
        FROM (SELECT engine, day, count(*) FROM seen GROUP BY ALL) d
        JOIN seen s ON s.engine = d.engine AND s.day BETWEEN d.day - 44 AND d.day
        GROUP BY ALL
    """
    assert_counts_are_close(
        reach.approx_rolling_reach(spark, data_dir),
        query_exact_results(sql, data_dir, 2),
    )


def test_rolling_reach_reuses_stored_sketches_without_source_touches(
    spark, data_path, warehouse_dir
):
    for day, user_ids in ((date(2018, 3, 1), [1, 2, 3]), (date(2018, 3, 8), [3, 4])):
        write_inputs(
            data_path,
            touches=[make_touch(user_id, touched_at=str(day)) for user_id in user_ids],
        )
        reach_df = reach.approx_rolling_reach(
            spark, data_path, warehouse_dir=warehouse_dir, first_day=day
        )
    assert values(reach_df, "reach_7d", "reach_45d") == [(2, 4), (3, 3)]


def test_cpc_quantiles(spark, data_dir):
    sql = """
        SELECT date_trunc('month', day)::DATE, engine, account, list_sort(list(cost_gbp / clicks))
        FROM ${load_adgroup_facts} WHERE clicks > 0 AND cost_gbp IS NOT NULL GROUP BY ALL
    """
    expected = query_exact_results(sql, data_dir, 3)
    rows = spend.approx_cpc_quantiles(spark, data_dir).collect()
    assert {row[:3] for row in rows} == expected.keys()
    for row in rows:
        (cpcs,) = expected[row[:3]]
        assert row.n_rows == len(cpcs)
        for name, quantile in spend.CPC_QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.002) * len(cpcs)), 1)
            max_rank = min(math.ceil((quantile + 0.002) * len(cpcs)), len(cpcs))
            assert cpcs[min_rank - 1] - 1e-9 <= row[name] <= cpcs[max_rank - 1] + 1e-9
