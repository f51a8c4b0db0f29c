from datetime import date

import pytest

from clickledger.functions.periods import ALL_TIME
from clickledger.operators.names import NAME_COLUMNS
from clickledger.plans import attribution
from clickledger.plans.views import Views
from clickledger.schemas import PAID_AT
from clickledger.sources.warehouse import Warehouse
from tests.support import stopped_at, values, write_inputs
from tests.users import make_element, payers, make_touch, value, make_visit


def test_name_lookup_key_depends_on_available_ids(spark, data_path):
    elements = [
        make_element(("A", "C2", "G1")),
        make_element(("A", "C1", "G2")),
        make_element(("A", "By ad", "Ad's group"), campaign_id=5, ad_id=7),
        make_element(
            ("B", "Bing ad", "Bing's group"), feed="bing", campaign_id=5, ad_id=7
        ),
    ]
    expected = {
        ("Google 1___2", "?creative=7"): ("A", "C1", "G2"),
        ("Google", "?creative=7"): ("A", "By ad", "Ad's group"),
        ("Google 8___9", "?creative=7"): (None, None, None),
        ("Google", "?creative=7&campaignid=5"): (None, None, None),
        ("Bing", "?creative=7&campaignid=5"): (None, None, "Bing's group"),
        ("Bing", "?creative=7&adgroupid=2"): ("B", "Bing ad", None),
        ("Bing 1___2", None): (None, None, None),
        ("Mobile App", None): (None, None, ""),
    }
    visits = [
        make_visit(user_id, "2018-03-25", *origin)
        for user_id, origin in enumerate(expected)
    ]
    views = Views(
        spark, write_inputs(data_path, first_visits=visits * 2, ad_elements=elements)
    )
    actual = values(views.visit_attribution(ALL_TIME), "user_id", *NAME_COLUMNS)
    assert actual == sorted(
        [(user_id, *names) for user_id, names in enumerate(expected.values())] * 2
    )


def test_touch_attribution_resolves_names_by_source_and_deduplicates(spark, data_path):
    tables = payers("2018-03-25")
    tables["user_meta"] *= 3
    tables["touches"] = [
        make_touch(0, touched_at="2018-03-01"),
        make_touch(0, touched_at="2018-03-02", source="Google Ads"),
        make_touch(0, source="uac", campaign="1", first_paid_touch=0.0),
        make_touch(0, source="quora_uac", campaign="1"),
        make_touch(0, first_paid_touch=None, content="unscored"),
        make_touch(0, medium="CPC", content="not paid"),
        make_touch(9, content="unknown user"),
    ]
    elements = [
        make_element(),
        make_element(("Apps", "Installs", "ignored"), feed="app"),
    ] * 2
    views = Views(spark, write_inputs(data_path, **tables, ad_elements=elements))
    assert values(views.touch_attribution(ALL_TIME), "engine", *NAME_COLUMNS) == [
        ("google", "A", "C", "G"),
        ("google", "Apps", "Installs", None),
        ("quora", None, None, None),
    ]


@pytest.mark.parametrize(
    "job", [attribution.attribution_v1, attribution.attribution_v2]
)
def test_consecutive_runs_store_boundary_payments_exactly_once(
    spark, data_path, warehouse_dir, job
):
    payment_times = [
        "2018-03-21 00:00",
        "2018-03-21 12:00",
        "2018-03-22 00:00",
        "2018-03-30 23:59",
    ]
    data_dir = write_inputs(data_path, **payers(*payment_times, "2018-03-31 00:00"))
    for day in (30, 31, 31):
        stored_df = job(
            spark, data_dir, warehouse_dir=warehouse_dir, run_date=date(2018, 3, day)
        )
    assert values(stored_df, "user_id") == [(0,), (1,), (2,), (3,)]


def test_failed_replay_resumes_from_first_incomplete_run(
    spark, data_path, warehouse_dir
):
    tables = payers("2018-03-14 00:00", "2018-03-14 00:01", "2018-03-22")
    elements = [make_element(loaded_at="2018-03-24 23:00")]
    data_dir = write_inputs(data_path, **tables, ad_elements=elements)
    with stopped_at("attribution_v2", skip=1):
        attribution.replay_attribution_runs(
            spark, data_dir, warehouse_dir=warehouse_dir
        )
    stored_df = attribution.replay_attribution_runs(
        spark, data_dir, warehouse_dir=warehouse_dir
    )
    assert values(stored_df, "user_id", "account_name", "run_date") == [
        (0, None, date(2018, 3, 17)),
        (1, "A", date(2018, 3, 24)),
        (2, "A", date(2018, 3, 31)),
    ]
    assert Warehouse(spark, warehouse_dir).attribution_v2.published().version == 3


def test_backfills_late_arriving_names(spark, data_path, warehouse_dir):
    visits = [
        make_visit(0, "2018-03-01 00:00"),
        make_visit(1, "2018-02-28 23:59"),
        make_visit(2, "2018-03-05", "Mobile App"),
        make_visit(3, "2018-03-05", "Google"),
    ]
    data_dir = write_inputs(data_path, first_visits=visits)
    attribution.attribution_v1(spark, data_dir, warehouse_dir=warehouse_dir, days=60)
    write_inputs(data_path, ad_elements=[make_element()])
    with stopped_at("attribution_v1"):
        attribution.backfill_names(spark, data_dir, warehouse_dir=warehouse_dir)

    backfilled_df = attribution.backfill_names(
        spark, data_dir, warehouse_dir=warehouse_dir
    )
    assert values(backfilled_df, "user_id", "adgroup_name", "outcome") == [
        (0, "G", "found"),
        (1, None, "kept"),
        (2, None, "missed"),
        (3, None, "kept"),
    ]
    attribution.backfill_names(spark, data_dir, warehouse_dir=warehouse_dir)
    stored_df = Warehouse(spark, warehouse_dir).attribution_v1.read()
    assert values(stored_df) == values(backfilled_df.drop("outcome"))


def test_refresh_ltv_updates_recent_rows_and_rejects_conflicting_values(
    spark, data_path, warehouse_dir
):
    tables = payers("2018-01-30 00:00", "2018-01-30 00:01", "2018-03-25")
    data_dir = write_inputs(
        data_path, **tables, user_ltv=[value(user_id, 10) for user_id in range(3)]
    )
    attribution.attribution_v2(spark, data_dir, warehouse_dir=warehouse_dir, days=90)

    write_inputs(data_path, user_ltv=[value(1, 20), value(1, 21)])
    with pytest.raises(Exception, match="User 1 has several lifetime values"):
        attribution.refresh_ltv(spark, data_dir, warehouse_dir=warehouse_dir)
    assert (
        values(Warehouse(spark, warehouse_dir).attribution_v2.read(), "ltv_12m")
        == [(10,)] * 3
    )

    write_inputs(
        data_path, user_ltv=[value(0, 20), value(1, 20), value(2, 20, "responsive")]
    )
    refreshed_df = attribution.refresh_ltv(spark, data_dir, warehouse_dir=warehouse_dir)
    assert [ltv for _, ltv in values(refreshed_df, PAID_AT, "ltv_12m")] == [
        10,
        20,
        None,
    ]
