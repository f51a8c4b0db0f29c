import pytest

from clickledger.functions.app_names import AppRegion, app_account_name
from clickledger.operators.touches import parse_paid_touches, tracking_columns
from clickledger.operators.visits import (
    CATEGORY_COLUMN,
    URL_COLUMN,
    app_install_names,
    parse_paid_visits,
)
from clickledger.settings import BusinessRules
from tests.support import make_df

# Synthetic (category, URL) inputs mapped to the expected engine and ad, campaign and ad group IDs.
VISIT_CASES = {
    ("Google 11___22", "/?campaignid=9&adgroupid=8&creative=7"): ("google", 7, 11, 22),
    ("Bing", "/?campaignid=11&adgroupid=22#top"): ("bing", None, 11, 22),
    ("Google", "/?creative=12#top"): ("google", None, None, None),
    ("Google", "/?xcreative=5"): ("google", 5, None, None),
    ("Google", "/?creative={creative}&campaignid=11"): ("google", None, 11, None),
    ("Google", "/?campaignid=1campaignid=2"): ("google", None, 1, None),
    ("Mobile App iOS", None): ("google", None, 0, 0),
    ("Mobile App iOS", "/?campaignid=5"): ("google", None, 5, 0),
    ("Paid Mobile App", None): ("google", None, None, None),
    ("Quora 11___22", "/?creative=7"): ("quora", None, None, None),
    ("Plumbing", "/?utm_source=google"): ("bing", None, None, None),
    (None, "/?UTM-source=bing&creative=7"): ("bing", 7, None, None),
    ("Google a___b", "/?campaignid=11"): ("google", None, None, None),
    (None, None): (None, None, None, None),
}

# Synthetic (source, campaign) inputs mapped to the expected engine and campaign and ad group IDs.
TOUCH_CASES = {
    ("Google", "brand_11___022_b"): ("google", 11, 22),
    ("uac", "900"): ("google", 900, None),
    ("bing_uac", "1___2"): ("bing", None, 2),
    ("bing", "a___b 11___22"): ("bing", None, None),
    ("google", "quora_11___22"): ("google", None, None),
    ("quora", "11___22"): ("quora", 11, 22),
    ("Other", None): ("Other", None, None),
    ("google", "123___"): ("google", 123, None),
    (None, "9223372036854775808___1"): (None, None, 1),
}


def visits(spark, cases):
    rows = [
        {"attr_category_level_2": "Paid Search", CATEGORY_COLUMN: c, URL_COLUMN: url}
        for c, url in cases
    ]
    return make_df(spark, "first_visits", rows)


def touches(spark, cases):
    return make_df(
        spark, "touches", [dict(medium="cpc", source=s, campaign=c) for s, c in cases]
    )


def test_parses_engine_and_ids_from_visits(spark):
    columns = (
        CATEGORY_COLUMN,
        URL_COLUMN,
        "engine",
        "creative_id",
        "campaign_id",
        "adgroup_id",
    )
    rows = parse_paid_visits(visits(spark, VISIT_CASES)).select(*columns).collect()
    assert {row[:2]: row[2:] for row in rows} == VISIT_CASES


def test_parses_engine_and_ids_from_touches(spark):
    columns = ("source", "campaign", "engine", "campaign_id", "adgroup_id")
    rows = parse_paid_touches(touches(spark, TOUCH_CASES)).select(*columns).collect()
    assert {row[:2]: row[2:] for row in rows} == TOUCH_CASES


def test_strict_parsing_rejects_malformed_ids_and_allows_missing_ids(spark):
    accepted_df = touches(
        spark, [("google", "a___b"), ("google", None), ("google", "1___2")]
    )
    assert len(accepted_df.withColumns(tracking_columns(strict=True)).collect()) == 3
    with pytest.raises(Exception, match="Broken tracking id 'x'"):
        parse_paid_visits(
            visits(spark, [("Google", "/?campaignid=x")]), strict=True
        ).collect()


def test_derives_app_install_names_from_region_and_platform(spark):
    cases = [
        ("BRA", "iOS App"),
        ("CAN", "Android App"),
        ("FRA", "Web"),
        (None, "iOS App"),
    ]
    rows = [
        dict(cntry_first_address=country, creation_platform=p) for country, p in cases
    ]
    installs_df = make_df(spark, "first_visits", rows)
    assert [
        tuple(row)
        for row in installs_df.select(*app_install_names().values()).collect()
    ] == [
        (
            "BR | Consumer | Universal App Campaign | Portuguese",
            "BR | Consumer | iOS Universal App Campaign | Portuguese",
            "",
        ),
        (
            "US | Consumer | Universal App Campaigns | English",
            "US | Consumer | Android Universal App Campaign | English",
            "",
        ),
        ("EU | Consumer | Universal App Campaign | English", None, ""),
        (None, None, ""),
    ]
    single_region_col = app_account_name(
        installs_df.cntry_first_address, [AppRegion("World")]
    )
    assert installs_df.select(single_region_col).first()[0].startswith("World | ")
    region_override_col = app_install_names(BusinessRules(app_regions={"BRA": "UK"}))[
        "account_name"
    ]
    assert installs_df.select(region_override_col).first()[0].startswith("UK | ")
