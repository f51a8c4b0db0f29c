"""Tests for staging CSV exports from a landing directory. All export files are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from clickledger.functions.periods import Period
from clickledger.plans import ingest
from clickledger.plans.feeds import FeedRegistry, get_cleaned_report_table
from clickledger.plans.loading import load_adgroup_facts, load_geo_facts
from clickledger.session import session_settings
from clickledger.sources.inputs import Inputs
from clickledger.sources.warehouse import Warehouse
from tests.support import stopped_at, values, write_inputs

APP_ACCOUNT = "EU Universal App Campaign"
ACCOUNTS = [
    ("Shop", "google"),
    ("Top MCC", "google"),
    (APP_ACCOUNT, "google"),
    ("Shop", "bing"),
]

ADGROUP_REPORT_LINES = [
    '"ADGROUP_PERFORMANCE (Mar 30, 2018)"',
    "Day,Account,Campaign,Ad group,Campaign ID,Ad group ID,Device,Impr,Clicks,Pos,Conv,Cost,Curr",
    '2018-03-30,Shop,"Brand, ""exact""", NA,102,1004,Computers,100,7,1.5,2.00,12500000,USD',
    "2018-03-29,Shop,Brand,Group,102,1004,Computers,50,3,1.5,n/a,1000000,USD",
    "2018-03-30,Shop,Brand,Group,102,1004,Computers,0,0,0.0,0.00,0,USD",
    "2018-03-30,Top MCC,Brand,Group,102,1004,Computers,100,7,1.5,2.00,12500000,USD",
    "2018-03-30,Shop,Brand,Gro",
    "",
    "Total, --, --, --, --, --, --,100,7,1.5,2.00,12500000, --",
]
CAMPAIGN_REPORT_LINES = [
    f"2018-03-30,{APP_ACCOUNT},Installs,900,Mobile,10,2,1.0,1.00,3000000,GBP",
    "2018-03-30,Shop,Brand,102,Computers,100,7,1.5,2.00,12500000,USD",
]


@pytest.fixture
def data_dir(data_path):
    accounts = [
        dict(customer_id=i, name=n, engine=e) for i, (n, e) in enumerate(ACCOUNTS)
    ]
    return write_inputs(
        data_path,
        ad_accounts=accounts,
        fx_rates=[dict(from_currency_id=3, rate=0.8)],
        geo_codes=[dict(country_id=1, country_code="NA", iso_3="NAM")],
    )


@pytest.fixture
def export(data_path):
    def write_export(
        report, lines, exported_at="2018-03-31T13-05-00", name="a.csv", ending="\n"
    ):
        partition_dir = (
            data_path / "exports" / f"report={report}" / f"exported_at={exported_at}"
        )
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / name).write_bytes(
            "".join(line + ending for line in lines).encode()
        )

    return write_export


def test_line_numbers_are_preserved_across_file_splits(spark, data_dir, export):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 501)]
    export("google_ads", lines)
    export("bing_ads", lines[:3], ending="\r\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines_df = Inputs(spark, data_dir).exports().numbered_lines()
    actual = values(lines_df, "report", "line_no", "line")
    files = {"bing_ads": lines[:3], "google_ads": lines}
    assert actual == [
        (report, *line)
        for report, file_lines in files.items()
        for line in enumerate(file_lines, 1)
    ]


def test_prunes_partitions_by_report_and_export_date(spark, data_dir, export):
    export("google_ads", ["wanted"])
    export("bing_ads", ["not really compressed"], name="a.csv.gz")
    export("google_ads", ["not really compressed"], "2018-03-30T13-05-00", "a.csv.gz")
    exports = Inputs(spark, data_dir).exports()
    lines_df = exports.numbered_lines(["google_ads"], Period(date(2018, 3, 31)))
    assert values(lines_df, "line_no", "line") == [(1, "wanted")]


def test_landing_directory_without_exports_stages_no_rows(spark, data_dir, data_path):
    (data_path / "exports").mkdir()
    (data_path / "exports" / "notes.txt").write_text("Not an export.")
    assert ingest.ingest_geo(spark, data_dir).isEmpty()


def test_google_ingest_writes_staging_report_and_quarantine_tables(
    spark, data_dir, warehouse_dir, export
):
    export("google_adgroup", ADGROUP_REPORT_LINES)
    staged_rows = values(
        ingest.ingest_google_adgroups(spark, data_dir, warehouse_dir=warehouse_dir)
    )
    assert staged_rows == [
        (
            date(2018, 3, 30),
            "Shop",
            'Brand, "exact"',
            " NA",
            102,
            1004,
            "Computers",
            100,
            7,
        )
        + (
            Decimal("1.5"),
            2,
            Decimal("12.5"),
            "USD",
            "google",
            datetime(2018, 3, 31, 13, 5),
        )
    ]
    warehouse = Warehouse(spark, warehouse_dir)
    feed = FeedRegistry(Inputs(spark, data_dir)).google_adgroups(days=1)
    assert values(get_cleaned_report_table(warehouse, feed).read()) == staged_rows
    assert values(warehouse.adgroup_stage.read(), "impression_share") == [(None,)]
    quarantined_rows = values(warehouse.quarantine.read(), "line_no", "reason")
    assert quarantined_rows == [(4, "bad_number"), (7, "field_count")]
    facts_df = load_adgroup_facts(spark, data_dir, warehouse_dir=warehouse_dir)
    assert values(facts_df, "cost_gbp") == [(10,)]


def test_loads_only_new_files_including_late_arrivals(
    spark, data_dir, warehouse_dir, export
):
    def ingest_and_collect_clicks():
        staged_df = ingest.ingest_google_week(
            spark, data_dir, warehouse_dir=warehouse_dir
        )
        return values(staged_df, "clicks")

    export("google_adgroup", ADGROUP_REPORT_LINES)
    assert ingest_and_collect_clicks() == [(3,), (7,)]
    assert ingest_and_collect_clicks() == []
    export("google_adgroup", ADGROUP_REPORT_LINES, exported_at="2018-03-30T13-00-00")
    assert ingest_and_collect_clicks() == [(3,)]
    assert ingest.ingest_google_adgroups(
        spark, data_dir, warehouse_dir=warehouse_dir
    ).isEmpty()


def test_weekly_ingest_loads_days_skipped_by_daily_ingest(
    spark, data_dir, warehouse_dir, export
):
    export("google_adgroup", ADGROUP_REPORT_LINES)
    for job, clicks in (
        (ingest.ingest_google_adgroups, 7),
        (ingest.ingest_google_week, 3),
    ):
        assert values(job(spark, data_dir, warehouse_dir=warehouse_dir), "clicks") == [
            (clicks,)
        ]
        facts_df = load_adgroup_facts(spark, data_dir, warehouse_dir=warehouse_dir)
    assert values(facts_df, "clicks") == [(3,), (7,)]


@pytest.mark.parametrize(
    "table", ["export_files", "quarantine", "adgroup_stage", "app_campaigns"]
)
def test_restart_after_failure_loads_each_file_exactly_once(
    spark, data_dir, warehouse_dir, export, table
):
    export("google_adgroup", ADGROUP_REPORT_LINES)
    export("google_campaign", CAMPAIGN_REPORT_LINES)
    with stopped_at(table):
        ingest.ingest_google_week(spark, data_dir, warehouse_dir=warehouse_dir)
    ingest.ingest_google_week(spark, data_dir, warehouse_dir=warehouse_dir)

    warehouse = Warehouse(spark, warehouse_dir)
    feeds = FeedRegistry(Inputs(spark, data_dir)).google_week()
    staged_rows = values(warehouse.adgroup_stage.read(), "adgroup", "adgroup_id")
    assert staged_rows == [("", 0), (" NA", 1004), ("Group", 1004)]
    assert [
        get_cleaned_report_table(warehouse, feed).read().count() for feed in feeds
    ] == [2, 1]
    assert warehouse.quarantine.read().count() == 2


def test_bing_ingest_drops_incomplete_rows_and_normalizes_device_labels(
    spark, data_dir, export
):
    template = '"2018-03-30","Shop","{}","Group","1","2","Tablet","{}","2.0","2.3","2.7","1.56","USD"'
    lines = [
        template.format("Brand", 24),
        template.format("Brand", 0),
        template.format("", 24),
    ]
    export(
        "bing_adgroup",
        ['"Title: Ad groups"', *lines, '"The end, of it"'],
        ending="\r\n",
    )
    staged_df = ingest.ingest_bing_adgroups(spark, data_dir)
    assert values(staged_df, "device", "clicks", "conversions", "cost") == [
        ("Tablets with full browsers", 2, 2, Decimal("1.56"))
    ]


def test_quality_scores_and_slot_positions_are_weighted_by_impressions(
    spark, data_dir, export
):
    keyword_template = "2018-03-24,Shop,Brand,Group,pay,1,2,Computers,{},{}"
    export(
        "google_keyword",
        [keyword_template.format(100, 7), keyword_template.format(9, " --")],
    )
    export("google_keyword", [keyword_template.format(50, 4)], name="b.csv")
    scores_df = ingest.ingest_keyword_quality(spark, data_dir)
    assert values(scores_df, "impressions", "wqs") == [(150, 900)]

    slot_template = "2018-03-30,Shop,Brand,Group,1,2,Computers,{},1,{},0,0,GBP,{}"
    placements = [
        (100, 1.5, "Search: Top"),
        (50, 2, "Partners: Top"),
        (1, 4, "top"),
        (1, 5, ""),
    ]
    export(
        "google_slot", [slot_template.format(*placement) for placement in placements]
    )
    staged_rows = values(
        ingest.ingest_slots(spark, data_dir), "slot", "impressions", "position"
    )
    assert staged_rows == [("Other", 2, 9), ("Top", 150, 250)]


def test_app_backfill_filters_by_date_range_and_app_account(spark, data_dir, export):
    days = ["2017-10-31", "2017-11-01", "2018-01-21", "2018-01-22"]
    export(
        "google_campaign",
        [day + line[10:] for day in days for line in CAMPAIGN_REPORT_LINES],
    )
    staged_df = ingest.ingest_app_campaigns(spark, data_dir)
    assert values(staged_df, "day", "account", "adgroup", "adgroup_id", "cost") == [
        (date(2017, 11, 1), APP_ACCOUNT, "", 0, 3),
        (date(2018, 1, 21), APP_ACCOUNT, "", 0, 3),
    ]


def test_google_elements_allow_nulls_and_exclude_removed_ads(spark, data_dir, export):
    non_data_lines = [
        '"AD_PERFORMANCE (Mar 30)"',
        "Account,a,b,c,d,e,f",
        "Total, --, --, --, --, --, --",
    ]
    ads = [
        "Shop,C,G,1,2,3,removed",
        "Shop,C,G,1,2,4,REMOVED",
        'Shop,"",G,x,2,5,',
        "Top MCC,,,,,6,",
    ]
    export("google_ads", non_data_lines + ads)
    assert [
        row[:-1] for row in values(ingest.ingest_google_elements(spark, data_dir))
    ] == [
        ("google", "Shop", "C", "G", 1, 2, 3),
        ("google", "Shop", None, "G", None, 2, 5),
    ]


def test_bing_elements_require_all_fields_including_unused_spend(
    spark, data_dir, export
):
    ads = ["Shop,NA,null,1.9,2,3,0.5"] * 2 + ["Shop,C,G,1,2,4,n/a", "Shop,,G,1,2,5,1"]
    export("bing_ads", ["AccountName,a,b,c,d,e,f", *ads, f"{APP_ACCOUNT},C,G,1,2,6,1"])
    expected_row = ("bing", "Shop", "NA", "null", 1, 2, 3, datetime(2018, 3, 31, 13, 5))
    assert values(ingest.ingest_bing_elements(spark, data_dir)) == [expected_row] * 2


def test_app_elements_require_clicks_and_app_account(spark, data_dir, export):
    campaigns = [
        f"{APP_ACCOUNT},{fields}"
        for fields in ("Installs,9,1", "Idle,8,0", ",,2", "X,7, --")
    ]
    export("google_apps", [*campaigns, "Shop,Brand,1,5"])
    assert [
        row[:-1] for row in values(ingest.ingest_app_elements(spark, data_dir))
    ] == [
        ("app", APP_ACCOUNT, "Installs", 9),
        ("app", APP_ACCOUNT, None, None),
    ]


GEO_LINE_TEMPLATE = "2018-03-01,{},Shop,Brand,Group,1,2,3,0.00,10000000,USD"


def test_unknown_country_fails_only_in_strict_mode(
    spark, data_dir, warehouse_dir, export
):
    export("google_geo", [GEO_LINE_TEMPLATE.format(1), GEO_LINE_TEMPLATE.format(99)])
    with pytest.raises(Exception, match="Unknown country id 99"):
        ingest.ingest_geo(spark, data_dir, warehouse_dir=warehouse_dir, strict=True)
    staged_df = ingest.ingest_geo(spark, data_dir, warehouse_dir=warehouse_dir)
    assert values(staged_df, "country_id", "country_code") == [(1, "NA"), (99, None)]


@pytest.mark.parametrize("published", [False, True])
def test_daily_geo_exports_accumulate_within_month_after_failure(
    spark, data_dir, warehouse_dir, export, published
):
    export(
        "google_geo", [GEO_LINE_TEMPLATE.format(1)], exported_at="2018-03-30T13-00-00"
    )
    with stopped_at("geo_facts", published=published):
        load_geo_facts(spark, data_dir, warehouse_dir=warehouse_dir)
    export("google_geo", [GEO_LINE_TEMPLATE.format(1)])
    facts_df = load_geo_facts(spark, data_dir, warehouse_dir=warehouse_dir)
    assert values(facts_df, "code2", "code3", "cost_gbp") == [("NA", "NAM", 8)] * 2
    assert Warehouse(spark, warehouse_dir).geo_stage.read().isEmpty()
