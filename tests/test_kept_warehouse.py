"""Test jobs against a warehouse populated by earlier runs, and against non-file sources."""

import json
from datetime import date

import pytest

from clickledger.catalog import jobs
from clickledger.plans import attribution, reports, revisions
from clickledger.session import run_concurrently
from clickledger.sources.database import Database
from clickledger.sources.inputs import SOURCES_FILE, Inputs
from clickledger.sources.warehouse import Warehouse
from clickledger.statements import load_statement
from tests.odd_tables import APP_ACCOUNT, APP_CAMPAIGN
from tests.support import assert_matches_sql, stopped_at, values, write_inputs
from tests.users import make_element, payers, value, make_visit

ATTRIBUTION_CONSUMERS = [
    *(
        "daily_credited_users",
        "attribution_coverage",
        "attribution_agreement",
        "summary_by_id",
    ),
    *("attribution_model_comparison", "country_acquisition_cost", "wasted_spend"),
    *("campaign_payback", "daily_new_users", "campaign_value", "unreported_users"),
    "campaign_scorecard",
]


def make_fact_row(day, loaded, **overrides):
    names = dict(engine="google", account="A", campaign="C", adgroup="G")
    return {
        "day": f"2018-{day}",
        "loaded_at": f"2018-{loaded} 06:00",
        **names,
        **overrides,
    }


def test_days_missing_from_warehouse_are_computed_from_inputs(
    spark, odd_dir, warehouse_dir
):
    job_kwargs = dict(spark=spark, data_dir=odd_dir, warehouse_dir=warehouse_dir)
    attribution.attribution_v1(**job_kwargs)
    reports.summary_v2(**job_kwargs, run_date=date(2018, 3, 24))
    attribution.attribution_v2(**job_kwargs, run_date=date(2018, 3, 22))

    def make_check(name):
        return lambda: assert_matches_sql(
            jobs()[name](**job_kwargs), load_statement(name), odd_dir
        )

    run_concurrently(spark, *map(make_check, ATTRIBUTION_CONSUMERS))


def test_missing_days_without_inputs_raise(spark, odd_dir, tmp_path, warehouse_dir):
    attribution.attribution_v2(spark, odd_dir, warehouse_dir=warehouse_dir)
    credited_df = reports.daily_credited_users(
        spark, odd_dir, warehouse_dir=warehouse_dir
    )
    assert_matches_sql(credited_df, load_statement("daily_credited_users"), odd_dir)
    with pytest.raises(FileNotFoundError):
        reports.daily_credited_users(
            spark, tmp_path / "no inputs", warehouse_dir=warehouse_dir
        )


def test_backfill_rewrites_only_partitions_with_changed_names(
    spark, data_path, warehouse_dir
):
    visits = [make_visit(1, "2018-03-25"), make_visit(2, "2018-03-26", "Google 8___9")]
    job_kwargs = dict(
        data_dir=write_inputs(data_path, first_visits=visits),
        warehouse_dir=warehouse_dir,
    )
    table = Warehouse(spark, warehouse_dir).attribution_v1
    attribution.attribution_v1(spark, **job_kwargs)
    attribution.backfill_names(spark, **job_kwargs)
    assert table.published().version == 1
    write_inputs(data_path, ad_elements=[make_element()])
    attribution.backfill_names(spark, **job_kwargs)
    assert [
        partition_dir[-10:] for partition_dir in table.folders(after_version=1)
    ] == ["2018-03-25"]


def test_revisions_track_late_loads_and_names_and_resume_after_failure(
    spark, data_path, warehouse_dir
):
    loads = [("01-30", "02-01", 1), ("01-30", "03-31", 9), ("02-10", "02-11", 2)]
    loads += [("02-10", "03-31", 5), ("03-30", "03-31", 7), ("03-30", "04-01", 8)]
    data_dir = write_inputs(
        data_path,
        **payers("2018-02-10"),
        adgroup_stage=[
            make_fact_row(day, loaded, clicks=clicks) for day, loaded, clicks in loads
        ],
        ad_elements=[make_element(loaded_at="2018-03-31")],
    )
    job_kwargs = dict(
        warehouse_dir=warehouse_dir, run_dates=[date(2018, 3, 30), date(2018, 3, 31)]
    )
    with stopped_at("report_revisions", skip=1):
        revisions.report_revisions(spark, data_dir, **job_kwargs)
    for _ in range(2):
        history_df = revisions.report_revisions(spark, data_dir, **job_kwargs)
    actual = values(
        history_df, "run_date", "day", "n_rows", "clicks", "new_users", "clicks_change"
    )
    assert [
        (run_date.day, f"{day:%m-%d}", *rest) for run_date, day, *rest in actual
    ] == [
        (30, "01-30", 1, 1, 0, None),
        (30, "02-10", 2, 2, 1, None),
        (31, "01-30", 1, 1, 0, 0),
        (31, "02-10", 1, 5, 1, 3),
        (31, "03-30", 1, 7, 0, None),
    ]


def test_rule_change_impact_with_catalog_and_database_sources(spark, data_path):
    irish_ios_user = dict(cntry_first_address="IRL", creation_platform="iOS App")
    data_dir = write_inputs(
        data_path,
        adgroup_stage=[
            make_fact_row("03-25", "03-26", cost=10, currency="EUR", campaign=None),
            make_fact_row("03-25", "03-26", cost=10, currency="USD"),
            make_fact_row(
                "03-25", "03-26", cost=3, account=APP_ACCOUNT, campaign=APP_CAMPAIGN
            )
            | dict(device="Mobile"),
        ],
        fx_rates=[
            dict(from_currency_id=1, rate=0.9),
            dict(from_currency_id=3, rate=0.5),
        ],
        first_visits=[make_visit(1, "2018-03-25", "Mobile App", **irish_ios_user)],
        user_ltv=[value(1, 40)],
    )
    inputs = Inputs(spark, data_dir)
    database = Database.embedded(spark)
    database.append(inputs.read("fx_rates"), "rates")
    sources = {
        "fx_rates": dict(url=database.url, table="rates", split_by="from_currency_id")
    }
    for table in ("adgroup_stage", "first_visits", "ad_elements", "user_ltv"):
        inputs.read(table).createOrReplaceTempView(f"trial_{table}")
        sources[table] = dict(table=f"trial_{table}")
    (data_path.parent / SOURCES_FILE).write_text(json.dumps(sources))

    assert values(revisions.rule_change_impact(spark, data_path.parent)) == [
        ("google", "A", None, "Computers", 10, 9, None, None, None, None),
        ("google", APP_ACCOUNT, APP_CAMPAIGN, "Mobile", 3, 3, None, 1, None, 40),
    ]
    noop_rules = dict(new_currencies={"USD": 3}, new_app_regions={"IRL": "EU"})
    assert revisions.rule_change_impact(spark, data_dir, **noop_rules).isEmpty()
