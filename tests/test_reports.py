from datetime import date

from clickledger.catalog import jobs
from clickledger.plans import reports
from clickledger.plans.daily import daily_run
from clickledger.sources.warehouse import Warehouse
from clickledger.statements import load_statement
from tests.odd_tables import APP_ACCOUNT, APP_CAMPAIGN
from tests.support import assert_matches_sql, stopped_at, values, write_inputs
from tests.users import make_element, payers, make_touch, value, make_visit

DAY = "2018-03-25"


def make_fact_row(**overrides):
    names = dict(engine="google", account="A", campaign="C", adgroup="G")
    return {"day": DAY, "loaded_at": "2018-03-31", **names, **overrides}


def test_app_users_join_to_spend_only_in_summary_v1(spark, data_path):
    install = make_visit(
        0, DAY, "Mobile App", cntry_first_address="GBR", creation_platform="iOS App"
    )
    names = dict(account=APP_ACCOUNT, campaign=APP_CAMPAIGN, adgroup="")
    data_dir = write_inputs(
        data_path,
        user_meta=payers(DAY)["user_meta"],
        first_visits=[install],
        touches=[make_touch(0, source="uac", campaign="1")],
        ad_elements=[make_element((APP_ACCOUNT, APP_CAMPAIGN), feed="app")],
        adgroup_stage=[make_fact_row(**names, device="Mobile devices", cost=3)],
    )
    assert values(reports.summary_v1(spark, data_dir), "adgroup", "cost", "mnu") == [
        ("", 3, 1)
    ]
    preview_rows = values(
        reports.preview_summary(spark, data_dir), "adgroup", "cost", "new_users"
    )
    assert preview_rows == [("", 3, 0), ("UNKNOWN", 0, 1)]


def test_multi_touch_user_splits_credit_but_not_ltv_and_quality_requires_spend(
    spark, data_path
):
    tables = payers(DAY)
    tables["touches"] = [
        make_touch(0, campaign=ids, first_paid_touch=0.5) for ids in ("1___2", "1___3")
    ]
    data_dir = write_inputs(
        data_path,
        **tables,
        user_ltv=[value(0, 100)],
        ad_elements=[make_element(), make_element(("A", "C", "H"), adgroup_id=3)],
        adgroup_stage=[
            make_fact_row(impressions=10, avg_pos=1.5),
            make_fact_row(adgroup=None),
        ],
        quality_stage=[
            make_fact_row(adgroup=name, wqs=70) for name in ("G", "H", None)
        ],
    )
    report_df = reports.preview_summary(spark, data_dir)
    assert values(report_df, "adgroup", "wpos", "new_users", "ltv_12m", "wqs") == [
        ("G", 15, 0.5, 100, 70),
        ("H", 0, 0.5, 100, 0),
        (None, 0, 0, 0, 0),
    ]


def test_incremental_run_backfills_refreshes_ltv_and_keeps_older_days(
    spark, data_path, warehouse_dir
):
    tables = payers("2018-01-20", "2018-02-20", "2018-03-05", "2018-03-25")
    for run_date, amount in ((date(2018, 3, 1), 10), (date(2018, 3, 31), 20)):
        write_inputs(
            data_path, **tables, user_ltv=[value(user, amount) for user in range(4)]
        )
        report_df = reports.summary_v2(
            spark, data_path, warehouse_dir=warehouse_dir, run_date=run_date
        )
    assert [ltv for _, ltv in values(report_df, "day", "ltv_12m")] == [10, 20, 20, 20]


def test_failed_ltv_report_leaves_previous_version_readable(
    spark, data_path, warehouse_dir
):
    data_dir = write_inputs(
        data_path,
        **payers(DAY),
        ad_elements=[make_element()],
        user_ltv=[value(0, 100), value(0, 80, "responsive")],
        adgroup_stage=[make_fact_row(cost=3), make_fact_row(campaign="Idle", cost=4)],
    )
    reports.campaign_ltv(spark, data_dir, warehouse_dir=warehouse_dir)
    with stopped_at("campaign_ltv"):
        later_date = date(2019, 1, 1)
        reports.campaign_ltv(
            spark, data_dir, warehouse_dir=warehouse_dir, run_date=later_date
        )
    report_df = Warehouse(spark, warehouse_dir).campaign_ltv.read()
    assert values(
        report_df, "campaign", "cost_gbp", "new_users", "ltr12", "ltrres12"
    ) == [
        ("C", 3, 1, 100, 80),
        ("Idle", 4, None, None, None),
    ]


def test_daily_run_recovers_from_failure_in_each_phase(spark, odd_dir, warehouse_dir):
    for table in ("slot_stage", "geo_facts", "summary_v2"):
        with stopped_at(table, published=table != "slot_stage"):
            daily_run(spark, odd_dir, warehouse_dir=warehouse_dir)
    report_df = daily_run(spark, odd_dir, warehouse_dir=warehouse_dir)

    warehouse = Warehouse(spark, warehouse_dir)
    assert_matches_sql(report_df, load_statement("daily_run"), odd_dir)
    assert_matches_sql(
        warehouse.geo_facts.read(), load_statement("load_geo_facts"), odd_dir
    )
    assert not warehouse.summary_v1.read().isEmpty()
    assert not warehouse.campaign_ltv.read().isEmpty()


def test_daily_run_backfills_missed_runs(spark, data_path, warehouse_dir):
    days = ["2018-02-27", "2018-03-01", "2018-03-10", "2018-03-30"]
    ad_tables = dict(
        ad_elements=[make_element()],
        adgroup_stage=[make_fact_row(day=day) for day in days],
    )
    data_dir = write_inputs(data_path, **payers(*days), **ad_tables)
    for run_date in (date(2018, 3, 1), date(2018, 3, 31)):
        daily_run(spark, data_dir, warehouse_dir=warehouse_dir, run_date=run_date)
    summary = values(Warehouse(spark, warehouse_dir).summary_v1.read(), "day", "mnu")
    assert summary == [(date.fromisoformat(day), 1) for day in days]


def test_analyses_require_only_published_tables(
    spark, odd_dir, tmp_path, warehouse_dir
):
    reports.summary_v2(spark, odd_dir, warehouse_dir=warehouse_dir)
    for name in ("campaign_scorecard", "campaign_payback", "reconcile_slot_spend"):
        result_df = jobs()[name](
            spark, tmp_path / "no inputs", warehouse_dir=warehouse_dir
        )
        assert_matches_sql(result_df, load_statement(name), odd_dir)
