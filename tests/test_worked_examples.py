"""Test each audit and analysis job on small synthetic inputs against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal
from math import log, sqrt

import pytest

from clickledger.catalog import jobs
from tests.support import assert_same_rows, write_inputs
from tests.users import make_element, payers, make_touch, value, make_visit

G, DAY = "google", "2018-03-25"
RATES = [dict(from_currency_id=3, rate=0.5, currency="USD")]
ACCOUNTS = [dict(customer_id=1, name="A", engine=G)]


def _normalize_cell(cell):
    if isinstance(cell, date):
        return f"{cell:%m-%d}"
    return (
        float(cell)
        if isinstance(cell, Decimal | int) and not isinstance(cell, bool)
        else cell
    )


@pytest.fixture
def check(spark, data_path):
    """Run a job on the given tables and check selected columns. Dates and timestamps compare as MM-DD."""

    def assert_job_output(job_name, columns, expected, **tables):
        data_dir = write_inputs(
            data_path, **{"fx_rates": RATES, "ad_accounts": ACCOUNTS, **tables}
        )
        actual = jobs()[job_name](spark, data_dir).select(columns.split()).collect()
        assert_same_rows(
            *(
                [map(_normalize_cell, row) for row in rows]
                for rows in (actual, expected)
            )
        )

    return assert_job_output


def make_fact_row(day="03-25", loaded="03-31", **overrides):
    row = dict(
        engine=G, account="A", campaign="C", adgroup="G", campaign_id=1, adgroup_id=2
    )
    return {**row, "day": f"2018-{day}", "loaded_at": f"2018-{loaded}", **overrides}


def make_report_lines(report, lines, day=31):
    file_metadata = dict(file_id=day, report=report, exported_at=datetime(2018, 3, day))
    return [
        dict(file_metadata, line_no=line_no, line=line)
        for line_no, line in enumerate(lines, 1)
    ]


def keyword(text, day=25, adgroup_id=2, impressions=10, score=5):
    return f"2018-03-{day},A,C,G,{text},1,{adgroup_id},Computers,{impressions},{score}"


def test_load_slot_facts(check):
    stage_rows = [
        make_fact_row(loaded="03-26", slot=slot, cost=9) for slot in ("Top", "Other")
    ]
    stage_rows += [make_fact_row(slot="Top", cost=4, currency="USD", position=7)] * 2
    stage_rows += [
        make_fact_row(
            loaded="03-26", slot="Other", account=None, cost=4, currency="usd"
        )
    ]
    expected = [("A", "Top", 2, 7), ("A", "Top", 2, 7), (None, "Other", 4, None)]
    check(
        "load_slot_facts", "account slot cost position", expected, slot_stage=stage_rows
    )


def test_daily_top_slot(check):
    placements = [
        ("Top", "Tablets", 1),
        ("Top", None, 2),
        ("Top", "MOBILE", 4),
        ("Other", None, 8),
    ]
    stage_rows = [
        make_fact_row(slot=slot, device=device, clicks=n, position=n * 3)
        for slot, device, n in placements
    ]
    expected = [("Computers", 3, 9), ("Mobile", 4, 12)]
    check(
        "daily_top_slot",
        "device top_page_clicks top_page_wpos",
        expected,
        slot_stage=stage_rows,
    )


def test_validate_user_tables(check):
    tables = payers(DAY, DAY, DAY)
    tables["first_visits"] += [make_visit(1, "2018-03-24", date_user_created=DAY)]
    tables["user_meta"] += [dict(user_id=2)]
    tables["touches"] += [make_touch(7), make_touch(7), make_touch(None)]
    issues = [
        (1, "repeated_visit", 1),
        (1, "payment_mismatch", 1),
        (1, "paid_before_signup", 1),
    ]
    issues += [(2, "repeated_meta", 1), (7, "missing_visit", 2), (7, "missing_meta", 2)]
    check("validate_user_tables", "*", issues, **tables)


def test_audit_journey_weights(check):
    weights = [
        (1, 0.5),
        (1, 0.5),
        (2, 0.0),
        (3, 0.4),
        (3, None),
        (4, 1.5),
        (4, -0.5),
        (None, 0.3),
    ]
    expected = [(3, "first_paid_touch", 1, 0.4, 0), (4, "first_paid_touch", 2, 1, 2)]
    touches = [
        make_touch(user_id, first_paid_touch=weight) for user_id, weight in weights
    ]
    check("audit_journey_weights", "*", expected, touches=touches)


def test_restatement_changes(check):
    stage_rows = [
        make_fact_row(loaded="03-26", adgroup_id=n, clicks=5) for n in (1, 2, 3)
    ]
    stage_rows += [
        make_fact_row(adgroup_id=n, clicks=c, adgroup="New")
        for n, c in ((1, 5), (2, 7), (4, None))
    ]
    expected = [
        (2, "03-26", "changed", 2),
        (3, "03-26", "removed", -5),
        (4, "03-26", "added", 0),
    ]
    columns = "adgroup_id previous_loaded_at change_type clicks_delta"
    check("restatement_changes", columns, expected, adgroup_stage=stage_rows)


def test_restatement_maturity(check):
    """Conversions reach 50%, 80%, 99% and 100% of their final value after 1, 2, 4 and 7 days."""
    loads = [
        (1, 1, 50),
        (1, 2, 80),
        (10, 2, 160),
        (10, 7, 200),
        (20, 1, 500),
        (20, 4, 990),
    ]
    stage_rows = [
        make_fact_row(
            f"03-{day:02}", f"03-{day + age:02}", clicks=10, conversions=conversions
        )
        for day, age, conversions in [*loads, (28, 3, 1)]
    ]
    expected = [
        (G, 1, 2, 1, 0.5, False),
        (G, 2, 2, 1, 0.8, False),
        (G, 3, 1, None, None, None),
    ]
    expected += [(G, 4, 1, 1, 0.99, True), (G, 7, 1, 1, 1, True)]
    check("restatement_maturity", "*", expected, adgroup_stage=stage_rows)


def test_reconcile_slot_spend(check):
    slots = [(1, "Top", 60), (1, "Other", 41), (2, "Top", 102), (4, "Top", None)]
    check(
        "reconcile_slot_spend",
        "adgroup_id adgroup_cost slot_cost status",
        [
            (2, 100, 102, "differs"),
            (3, 100, None, "adgroup_only"),
            (4, None, 0, "slot_only"),
        ],
        adgroup_stage=[
            *(make_fact_row(adgroup_id=n, cost=100) for n in (1, 2, 3)),
            make_fact_row("03-26", cost=1),
        ],
        slot_stage=[
            make_fact_row(adgroup_id=n, slot=slot, cost=cost) for n, slot, cost in slots
        ],
    )


def test_spend_all_currencies(check):
    eur_rates = [
        dict(from_currency_id=n, rate=rate, currency="EUR")
        for n, rate in ((1, 0.9), (2, 7))
    ]
    check(
        "spend_all_currencies",
        "currency reported_gbp converted_gbp overstated_gbp",
        [("USD", 5, 5, 0), ("EUR", 10, 9, 1), ("usd", 10, None, None)],
        adgroup_stage=[
            make_fact_row(cost=10, currency=currency)
            for currency in ("USD", "EUR", "usd")
        ],
        fx_rates=RATES + eur_rates,
    )


def test_unreported_users(check):
    visits = [
        make_visit(1, DAY),
        make_visit(2, DAY, creation_platform="iOS App"),
        make_visit(3, "2018-03-26"),
    ]
    visits += [make_visit(4, "2018-01-05"), make_visit(5, DAY, "Google 8___9")]
    outcomes = [
        ("03-25", "reported"),
        ("03-25", "other_device"),
        ("03-26", "other_names"),
    ]
    check(
        "unreported_users",
        "day outcome",
        [*outcomes, ("01-05", "no_spend"), ("03-25", "unnamed")],
        first_visits=visits,
        ad_elements=[make_element()],
        adgroup_stage=[make_fact_row(), make_fact_row("03-26", adgroup="Renamed")],
    )


def test_unlisted_adgroups(check):
    stage_rows = [
        make_fact_row(),
        make_fact_row(adgroup_id=0),
        make_fact_row(engine="bing", cost=1),
    ]
    check(
        "unlisted_adgroups",
        "*",
        [("bing", 1, 2, "01-02", "03-25", 3)],
        adgroup_stage=[*stage_rows, make_fact_row("01-02", engine="bing", cost=2)],
        ad_elements=[make_element(), make_element(feed="app", adgroup_id=None)],
    )


def test_click_tracking_gaps(check):
    check(
        "click_tracking_gaps",
        "day clicks touches tracked_share",
        [("01-02", 4, 2, 0.5), ("03-25", 5, 0, 0), ("03-26", 0, 1, None)],
        adgroup_stage=[make_fact_row("01-02", clicks=4), make_fact_row(clicks=5)],
        touches=[
            make_touch(1, touched_at=f"2018-{day}")
            for day in ("01-02", "01-02", "03-26")
        ],
    )


def test_account_period_spend(check):
    days = ["03-31", "03-30", "03-24", "03-17", "03-16", "02-28"]
    period_clicks = dict(
        yesterday=2, last_7_days=6, last_14_days=14, last_six_months=32
    )
    other_accounts = [
        dict(customer_id=2, name="A", engine="bing"),
        dict(customer_id=3, name="Top mCC"),
    ]
    check(
        "account_period_spend",
        "customer_id period clicks",
        [(1, *period) for period in period_clicks.items()]
        + [(2, period, 0) for period in period_clicks],
        adgroup_stage=[make_fact_row(day, clicks=2**n) for n, day in enumerate(days)],
        ad_accounts=ACCOUNTS + other_accounts,
    )


def test_spend_rollup(check):
    stage_rows = [
        make_fact_row(adgroup=name, cost=cost)
        for name, cost in (("G", 4), ("H", 4), (None, 2))
    ]
    expected = [
        (0, None, 10, None, 1),
        *((depth, None, 10, 1, 1) for depth in (1, 2, 3)),
    ]
    expected += [(4, "G", 4, 0.4, 1), (4, "H", 4, 0.4, 1), (4, None, 2, 0.2, 3)]
    columns = "depth adgroup cost_gbp parent_share cost_rank"
    check("spend_rollup", columns, expected, adgroup_stage=stage_rows)


def test_rolling_campaign_kpis(check):
    stage_rows = [
        make_fact_row("03-01", cost=10, conversions=4),
        make_fact_row("03-08", cost=30),
        make_fact_row(campaign_id=None),
    ]
    expected = [
        *((f"03-0{day}", 10, 2.5, None) for day in range(1, 8)),
        ("03-08", 30, None, 3),
    ]
    columns = "day cost_7d cost_per_conversion_7d week_ratio"
    check("rolling_campaign_kpis", columns, expected, adgroup_stage=stage_rows)


def test_spend_anomalies(check):
    """Against a 9, 10, 11 baseline, 15 is exactly at the five-deviation threshold; 16 and 0 exceed it."""
    costs = [9, 10, 11] * 7 + [15, 16]
    stage_rows = [
        make_fact_row(f"03-{day:02}", cost=cost) for day, cost in enumerate(costs, 7)
    ]
    expected = [(G, 1, "03-29", 16, 10, 1, 6), (G, 1, "03-30", 0, 10, 1, -10)]
    check("spend_anomalies", "*", expected, adgroup_stage=stage_rows)


def test_top_slot_lift(check):
    top_row = make_fact_row(
        slot="Top", impressions=100, clicks=10, cost=20, position=150
    )
    other_row = make_fact_row(
        slot="top", impressions=300, clicks=6, cost=3, position=1200
    )
    expected = [(G, 1, "Computers", 100, 300, 0.25, 0.1, 0.02, 2, 0.5, 1.5, 4, 5)]
    check("top_slot_lift", "*", expected, slot_stage=[top_row, other_row])


def test_weekly_cost_changes(check):
    """Total cost rises from 1,010 to 1,040. Campaign 3 doubles its impressions and cost per click."""
    weeks = [(1, "03-12", 100, 1000), (2, "03-19", 100, 1000), (3, "03-12", 100, 10)]
    stage_rows = [
        make_fact_row(
            day,
            campaign_id=n,
            impressions=impressions,
            clicks=impressions // 10,
            cost=cost,
        )
        for n, day, impressions, cost in [
            *weeks,
            (3, "03-25", 200, 40),
            (3, "03-26", 900, 900),
        ]
    ]
    expected = [
        (G, 1, "03-19", 0, -1000, 0, 0, 0, -1000),
        (G, 3, "03-19", 40, 30, 15, 0, 15, 0),
    ]
    expected += [(G, 2, "03-19", 1000, 1000, 0, 0, 0, 1000)]
    check("weekly_cost_changes", "*", expected, adgroup_stage=stage_rows)


def test_spend_response_curves(check):
    """Clicks equal 3 * sqrt(cost). Campaign 2 is one day short of the minimum sample size."""
    stage_rows = [
        make_fact_row(f"03-{n:02}", campaign_id=campaign_id, cost=n * n, clicks=3 * n)
        for campaign_id in (1, 2)
        for n in range(campaign_id, 15)
    ]
    check(
        "spend_response_curves",
        "*",
        [(G, 1, 14, log(3), 0.5, 1)],
        adgroup_stage=stage_rows,
    )


def test_smooth_conversion_rates(check):
    """A mean of 0.2 and a variance of 0.01 - 0.002 give a prior strength of 25 clicks."""
    stage_rows = [
        make_fact_row(adgroup_id=n, clicks=100, conversions=10 * n) for n in (1, 3)
    ] + [make_fact_row(clicks=0)]
    expected = [(0.1, 0.2, 25, 0.12), (0.3, 0.2, 25, 0.28)]
    columns = "raw_rate prior_rate prior_clicks smoothed_rate"
    check("smooth_conversion_rates", columns, expected, adgroup_stage=stage_rows)


def make_multi_touch_user(**weights):
    """Build tables for one business user with an LTV of 100, given attribution weights by ID pair."""
    touches = [
        make_touch(0, campaign=id_pair, first_paid_touch=weight)
        for id_pair, weight in weights.items()
    ]
    profile = dict(
        user_id=0, transfer_date=DAY, profile_type="business", profile_country="GBR"
    )
    return {
        **payers(DAY),
        "touches": touches,
        "user_meta": [profile],
        "user_ltv": [value(0, 100)],
    }


def test_summary_by_id(check):
    check(
        "summary_by_id",
        "campaign_id adgroup_id side cost_per_user",
        [(1, 2, "both", 24), (5, 0, "both", 2), (7, 7, "users_only", 0)]
        + [(1, 3, "spend_only", None)],
        **make_multi_touch_user(c1___2=0.25, c5___=0.5, c7___7=0.25, c1___3=0.0),
        adgroup_stage=[
            *(make_fact_row(cost=3, device=device) for device in ("Mobile", None)),
            make_fact_row(campaign_id=5, adgroup_id=0, cost=1),
            make_fact_row(adgroup_id=3, cost=1),
            make_fact_row("01-30", cost=9),
        ],
    )


def test_campaign_scorecard(check):
    high_volume_row = make_fact_row(
        impressions=300, clicks=15, cost=30, avg_pos=1, impression_share=0.4
    )
    check(
        "campaign_scorecard",
        "*",
        [(G, "A", "C", 40, 0.5, 0.05, 2, 80, 2, 0.3, 7, 0.25, 2.5)],
        **make_multi_touch_user(c1___2=0.5),
        ad_elements=[make_element()],
        adgroup_stage=[
            high_volume_row,
            make_fact_row("03-26", impressions=100, clicks=5, cost=10, avg_pos=5),
        ],
        quality_stage=[make_fact_row(impressions=10, wqs=70)],
        slot_stage=[make_fact_row(slot="Top", impressions=100)],
    )


def test_campaign_payback(check):
    check(
        "campaign_payback",
        "*",
        [(G, 1, 10, 0.25, 0.25, 25, 40, 2.5), (G, 5, 0, 0.75, 0.75, 75, 0, None)],
        **make_multi_touch_user(c1___2=0.25, c5___6=0.75),
        adgroup_stage=[
            make_fact_row(day, cost=5) for day in ("02-14", "02-15", "03-30", "03-31")
        ],
    )


def test_wasted_spend(check):
    stage_rows = [
        make_fact_row(adgroup_id=n, cost=cost)
        for n, cost in ((0, 1), (2, 1), (3, 1), (4, 1), (5, 0))
    ]
    check(
        "wasted_spend",
        "adgroup_id cost_gbp active_days assisted_users",
        [(3, 1, 1, 1), (4, 3, 2, 0)],
        **make_multi_touch_user(c1___2=1.0, c1___3=0.0),
        adgroup_stage=[*stage_rows, make_fact_row("02-15", adgroup_id=4, cost=2)],
    )


def test_country_acquisition_cost(check):
    lines = [
        f"2018-03-01,{country_id},A,C,G,1,2,3,0,8000000,USD"
        for country_id in (1, 1, 99)
    ]
    check(
        "country_acquisition_cost",
        "*",
        [("03-01", "GBR", 6, 8, 0.5, 16), ("03-01", "UNKNOWN", 3, 4, 0, None)],
        **make_multi_touch_user(c1___2=0.5),
        report_lines=make_report_lines("google_geo", lines),
        geo_codes=[dict(country_id=1, iso_3="GBR")],
    )


def test_attribution_coverage(check):
    outcomes = {
        "Google 1___2": "named",
        "Mobile App": "app_no_country",
        "Google": "no_ids",
    }
    outcomes |= {"Google 1___": "no_adgroup_id", "Google 8___9": "lookup_miss"}
    check(
        "attribution_coverage",
        "engine outcome share",
        [
            *((G, outcome, 0.2) for outcome in outcomes.values()),
            ("quora", "no_lookup", 1),
        ],
        first_visits=[
            make_visit(1, "2018-01-02", category) for category in [*outcomes, "Quora"]
        ],
        ad_elements=[make_element()],
    )


def test_attribution_agreement(check):
    tables = payers(DAY, DAY, DAY, DAY)
    tables["touches"] = [
        make_touch(0),
        make_touch(1, campaign="5___6"),
        make_touch(2, source="bing"),
        make_touch(2),
    ]
    expected = [(G, G, 2, 1), (G, "bing", 1, 0), (G, "NONE", 1, 0)]
    check("attribution_agreement", "*", expected, **tables)


def test_attribution_model_comparison(check):
    tables = payers(DAY, "2018-01-02")
    assist_weights = dict(first_paid_touch=0.0, even_weights=0.5)
    tables["touches"] = [
        make_touch(0),
        make_touch(0, **assist_weights),
        make_touch(1, **assist_weights),
        make_touch(1, campaign="x"),
    ]
    expected = [(G, "A", "C", 1, 1, 0, 2, 1), (G, "UNKNOWN", "UNKNOWN", 1, 0, 0, 1, 0)]
    check(
        "attribution_model_comparison",
        "*",
        expected,
        **tables,
        ad_elements=[make_element()],
    )


@pytest.mark.parametrize("year", [2018, 1970])
def test_time_decay_attribution(check, year):
    first_touch = make_touch(0, touched_at=f"{year}-01-01")
    touches = [
        first_touch,
        first_touch,
        make_touch(0, touched_at=f"{year}-01-08", campaign="5___6"),
    ]
    tables = {
        **payers(DAY),
        "touches": [*touches, make_touch(0, touched_at="2018-03-26")],
    }
    check(
        "time_decay_attribution",
        "*",
        [(G, 1, 1 / 3, 0, 1), (G, 5, 2 / 3, 1, 1)],
        **tables,
    )


def test_journey_paths(check):
    media = ["display", "cpc", "cpc", "CPC", "email", "cpc", "direct", "social"]
    touches = [
        make_touch(user_id, medium=medium, touched_at=f"2018-03-{day}")
        for user_id in (0, 1)
        for day, medium in enumerate(media, 19)
    ]
    paths = [
        ("cpc>other>email>cpc>direct", 1, 1, 1),
        ("other>email>cpc>direct>social", 1, 0, 0),
    ]
    check("journey_paths", "*", paths, **{**payers(DAY), "touches": touches})


def test_ad_variant_lift(check):
    """The variants convert 2/2 and 1/2 users. The pooled rate of 3/4 gives a standard error of sqrt(3/16)."""
    exposures = [
        make_touch(user_id, content=ad, touched_at="2018-03-01")
        for user_id, ad in enumerate("aabb")
    ]
    tables = {
        **payers(DAY, DAY, DAY),
        "touches": [*exposures, make_touch(3, content="a", touched_at=DAY)],
    }
    z_score = 0.5 / sqrt(3 / 16)
    expected = [(G, 1, "a", 2, 2, 1, 0.5, z_score), (G, 1, "b", 2, 1, 0.5, 1, -z_score)]
    check("ad_variant_lift", "*", expected, **tables)


def test_landing_page_conversion(check):
    urls = ["https://a.example/Buy//?x=/y", "/buy#top", "https://a.example?p=/q", None]
    visits = [
        make_visit(user_id, None if user_id else DAY, url=url)
        for user_id, url in enumerate(urls)
    ]
    expected = [(G, "/buy", 2, 1, 0.5), (G, "/", 1, 0, 0), (G, None, 1, 0, 0)]
    check("landing_page_conversion", "*", expected, first_visits=visits * 2)


def test_signup_cohorts(check):
    payment_dates = ["2018-03-01", "2018-03-05", "2018-03-06", "2018-03-15", None]
    visits = [
        make_visit(*user_payment, date_user_created="2018-03-04")
        for user_payment in enumerate(payment_dates)
    ]
    check("signup_cohorts", "*", [("02-26", G, 5, 4, 2, 3, 4, 36)], first_visits=visits)


def test_ltv_model_gap(check):
    standard_ltv = [
        value(user_id, amount) for user_id, amount in enumerate([10, 20, 30, 99])
    ]
    responsive_ltv = [
        value(user_id, amount, "responsive")
        for user_id, amount in enumerate([10, 30, 20])
    ]
    visits = [make_visit(user_id, None) for user_id in (0, 0, 1, 2, 3)]
    expected = [(G, 1, 3, 60, 60, 20 / 3, 0.5)]
    check(
        "ltv_model_gap",
        "*",
        expected,
        first_visits=visits,
        user_ltv=standard_ltv + responsive_ltv,
    )


RENAMED_ELEMENTS = [
    make_element(("A", "C", name), loaded_at=f"2018-03-{day}")
    for day, name in ((10, "G"), (11, "G"), (11, "H"), (12, "g"), (13, None), (14, "G"))
]


def test_element_name_history(check):
    expected = [
        (1, "G", "03-10", "03-12"),
        (2, "g", "03-12", "03-14"),
        (3, "G", "03-14", None),
    ]
    columns = "version adgroup_name valid_from valid_to"
    check("element_name_history", columns, expected, ad_elements=RENAMED_ELEMENTS)


def test_names_at_payment(check):
    visits = [
        make_visit(1, "2018-03-01"),
        make_visit(2, "2018-03-12"),
        make_visit(3, DAY, "Bing 1___2"),
    ]
    expected = [(1, 1, "G", True), (2, 2, "g", False), (3, None, None, False)]
    tables = dict(
        first_visits=[*visits, make_visit(4, None)], ad_elements=RENAMED_ELEMENTS
    )
    check(
        "names_at_payment", "id_user version adgroup_name backdated", expected, **tables
    )


def test_campaign_lineage(check):
    names = [(3, "x"), (2, "x"), (2, "y"), (4, "y"), (5, "Y"), (5, None), (6, None)]
    rows = [
        make_element(("A", name), campaign_id=n, loaded_at=f"2018-03-0{9 - n}")
        for n, name in names
    ]
    expected = [(G, n, 2, 3, "03-05") for n in (2, 3, 4)]
    expected += [(G, 5, 5, 1, "03-04"), (G, 6, 6, 1, "03-03")]
    check("campaign_lineage", "*", expected, ad_elements=rows)


def test_keyword_quality_changes(check):
    scores = [(10, 5), (11, 5), (12, " --"), (20, 3), (20, 7)]
    lines = make_report_lines(
        "google_keyword", [keyword("pay", day, score=score) for day, score in scores]
    )
    lines += make_report_lines(
        "google_keyword", [keyword("pay", 20, score=9), keyword("Pay", 21)], day=30
    )
    expected = [(1, 2, "pay", "03-20", 7, "03-11", 5)]
    check("keyword_quality_changes", "*", expected, report_lines=lines)


BIDS = [("+Send  +money", 3, 300), ("[send money]", 2, 300), ("send money", 4, 200)]
BIDS += [("alone", 2, 198), ("rare", 2, 2), ("alone", 3, 0)]
BID_LINES = make_report_lines(
    "google_keyword", [keyword(text, 25, *rest) for text, *rest in BIDS]
)


def test_competing_keywords(check):
    expected = [("A", "send money", 3, 800, 1, 2, 0.375)]
    check("competing_keywords", "*", expected, report_lines=BID_LINES)


def test_heavy_keywords(check):
    expected = [("send money", 800, 1000), ("alone", 198, 1000)]
    check("heavy_keywords", "*", expected, report_lines=BID_LINES)
