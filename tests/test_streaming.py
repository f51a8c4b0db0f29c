"""Tests for streaming jobs under restarts, batch replays and out-of-order data."""

import pytest

from clickledger.schemas import LONG, schema
from clickledger.sources.formats import CSV_WITH_HEADER
from clickledger.sources.tables import Table
from clickledger.streaming import reports, runner, spend, touches
from clickledger.streaming.runner import StreamSourceConfig, append_batch
from tests.support import make_df, append_input_file, stopped_at, values, write_inputs
from tests.users import make_element, payers, make_touch, make_visit


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def run(spark, data_path, landing, warehouse_dir):
    """Return a function that adds one input file per table and processes all available data."""

    def run_job(job, **rows_by_table):
        for table, rows in rows_by_table.items():
            append_input_file(landing, table, rows)
        source_config = StreamSourceConfig(str(landing), files_per_batch=1)
        return job(
            spark,
            write_inputs(data_path),
            warehouse_dir=warehouse_dir,
            intake=source_config,
        )

    return run_job


def make_staged_row(load_day, clicks, **overrides):
    row = dict(
        day="2018-03-25", engine="google", account="A", campaign="C", adgroup="G"
    )
    return {**row, "loaded_at": f"2018-03-{load_day}", "clicks": clicks, **overrides}


def test_staging_log_ingests_each_file_exactly_once(run):
    run(spend.stream_consume_staging, adgroup_stage=[make_staged_row(26, 1)] * 2)
    run(
        spend.stream_consume_staging,
        adgroup_stage=[make_staged_row(26, 1), make_staged_row(27, 2)],
    )
    assert values(run(spend.stream_consume_staging), "clicks") == [
        (1,),
        (1,),
        (1,),
        (2,),
    ]


def test_restatement_handles_split_late_and_replayed_loads(run):
    job = spend.stream_restate_facts
    run(job, adgroup_stage=[make_staged_row(26, 1), make_staged_row(28, 2)])
    with stopped_at("adgroup_facts", published=True):
        run(
            job,
            adgroup_stage=[
                make_staged_row(28, 3),
                make_staged_row(27, 4),
                make_staged_row(27, 5, account=None),
            ],
        )
    assert values(run(job), "account", "clicks") == [("A", 2), ("A", 3), (None, 5)]


@pytest.fixture
def land_csv(spark, landing):
    def write_csv(table, rows):
        df = make_df(spark, table, rows).coalesce(1)
        CSV_WITH_HEADER.writer(df).save(f"{landing}/{table}.csv", mode="append")

    return write_csv


@pytest.mark.parametrize(
    "job", [spend.stream_consume_staging, spend.stream_restate_facts]
)
def test_ingests_csv_staging_files_across_restarts(run, land_csv, job):
    names = ["", 'a,"\n', None]
    for file_count, name in enumerate(names, 1):
        land_csv("adgroup_stage", [make_staged_row(26, 1, adgroup=name)])
        assert values(run(job), "adgroup") == [(name,) for name in names[:file_count]]


def test_csv_feeds_restate_independently_and_malformed_file_fails_job(
    run, land_csv, landing
):
    job = spend.stream_csv_feeds
    quality_row = dict(day="2018-03-25", engine="google", account="A")
    land_csv("adgroup_stage", [make_staged_row(26, 1)])
    land_csv("slot_stage", [make_staged_row(28, 2)])
    land_csv("quality_stage", [dict(quality_row, loaded_at="2018-03-26")])
    with stopped_at("slot_facts"):
        run(job)
    land_csv("slot_stage", [make_staged_row(28, 3), make_staged_row(27, 4)])
    expected = [("adgroup", 1), ("quality", None), ("slot", 2), ("slot", 3)]
    assert (
        values(run(job), "feed", "clicks")
        == values(run(job), "feed", "clicks")
        == expected
    )
    (landing / "slot_stage.csv/broken.csv").write_text("made,up\nfor the,test\n")
    with pytest.raises(Exception, match="broken.csv"):
        run(job)


def test_geo_totals_update_incrementally_from_csv_files(run, data_path, landing):
    def write_export(filename):
        folder = landing / "exports/report=google_geo/exported_at=2018-03-31T13-00-00"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / filename).write_text(
            "Month,x\n2018-03-01,7,A,C,G,1,2,3,n/a,500000,GBP\n2018-03-01,7"
        )

    write_inputs(
        data_path, ad_accounts=[dict(customer_id=1, name="A", engine="google")]
    )
    (landing / "exports").mkdir(parents=True)
    assert run(spend.stream_geo_spend).isEmpty()
    write_export("a.csv")
    with stopped_at("totals", published=True):
        run(spend.stream_geo_spend)
    write_export("b.csv")
    assert [row[1:] for row in values(run(spend.stream_geo_spend))] == [
        (None, 2, 6, 0, 1)
    ]


def test_late_arriving_name_does_not_overwrite_newer_name(run):
    job = spend.stream_element_lookup
    run(job, ad_elements=[make_element(("New",), ad_id=1, loaded_at="2018-03-09")])
    ads_df = run(
        job, ad_elements=[make_element(("Former",), ad_id=1, loaded_at="2018-03-02")]
    )
    assert [
        (ad.account_name, ad.first_seen.day, ad.last_seen.day)
        for ad in ads_df.collect()
    ] == [("New", 2, 9)]


def test_element_lookup_appends_batches_and_compacts_periodically(
    spark, run, warehouse_dir, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_FOLDERS_PER_PARTITION", 2)
    ads_table = Table(
        spark, f"{warehouse_dir}/live/element_lookup/ads", spend.CURRENT_ADS
    )
    for day, expected_count in ((1, 1), (2, 2), (3, 1)):
        element = make_element((str(day),), ad_id=1, loaded_at=f"2018-03-0{day}")
        ads_df = run(spend.stream_element_lookup, ad_elements=[element])
        assert (values(ads_df, "account_name"), ads_table.read().count()) == (
            [(str(day),)],
            expected_count,
        )


def test_visit_batch_replay_is_idempotent(run):
    job = reports.stream_visit_attribution
    with stopped_at("new_users", published=True):
        run(job, first_visits=[make_visit(1, "2018-03-25"), make_visit(2, None)])
    assert values(run(job, first_visits=[make_visit(1, "2018-03-25")]), "mnu") == [(2,)]


def test_summary_retracts_restated_rows_and_deduplicates_touches(run, data_path):
    job = reports.stream_summary
    write_inputs(data_path, **payers("2018-03-25"), ad_elements=[make_element()])
    initial_df = run(
        job,
        adgroup_stage=[make_staged_row(26, 1, adgroup="Dropped")],
        touches=[make_touch(0)],
    )
    assert values(initial_df, "adgroup", "clicks", "new_users") == [
        ("Dropped", 1, 0),
        ("G", 0, 1),
    ]
    with stopped_at("summary_v2"):
        run(job, adgroup_stage=[make_staged_row(27, 5)], touches=[make_touch(0)])
    assert values(run(job), "adgroup", "clicks", "new_users") == [("G", 5, 1)]


@pytest.mark.parametrize("published", [False, True])
def test_deduplicates_touches_across_batches(run, published):
    job = touches.stream_hourly_touches
    event_time = "2018-03-11 02:59:59"
    with stopped_at("seen", published=published):
        run(job, touches=[make_touch(None, touched_at=event_time)] * 2)
    next_batch = [
        make_touch(None, touched_at=event_time, even_weights=0.5),
        make_touch(1, touched_at=event_time, campaign="x"),
    ]
    (counts,) = run(job, touches=next_batch).collect()
    assert (str(counts.hour_start), *counts[1:]) == (
        "2018-03-11 02:00:00",
        "google",
        2,
        1,
    )


@pytest.mark.parametrize("table", ["pairs", "clicks"])
def test_joins_touches_and_payments_in_either_arrival_order(run, table):
    def make_payment(user_id):
        return dict(user_id=user_id, transfer_date="2018-03-15")

    job = touches.stream_touch_payments
    times = ["2018-03-04 23:59:59", "2018-03-05", "2018-03-15", "2018-03-15 00:00:01"]
    run(
        job,
        touches=[make_touch(1, touched_at=time) for time in times],
        user_meta=[make_payment(2)] * 2,
    )
    with stopped_at(table, published=True):
        run(
            job,
            touches=[make_touch(2, touched_at="2018-03-14 23:59:58.5")],
            user_meta=[make_payment(1)],
        )
    assert values(run(job), "user_id", "lag_seconds") == [
        (1, 0),
        (1, 864_000),
        (2, 1),
        (2, 1),
    ]


def test_late_touch_merges_sessions_across_midnight(run):
    job = touches.stream_touch_sessions
    times = [
        "2018-03-01 12:00",
        "2018-03-02 23:40",
        "2018-03-03 00:40",
        "2018-03-03 01:10:01",
    ]
    assert (
        run(job, touches=[make_touch(1, touched_at=time) for time in times]).count()
        == 4
    )
    with stopped_at("sessions", published=True):
        run(job, touches=[make_touch(1, touched_at="2018-03-03 00:10", medium="email")])
    sessions = values(run(job), "session_start", "n_touches", "n_paid")
    assert [session[1:] for session in sessions] == [(1, 1), (3, 2), (1, 1)]


def test_late_touch_does_not_rewrite_later_partitions(spark, run, warehouse_dir):
    job = touches.stream_touch_sessions
    days = ["2018-03-01", "2018-03-05", "2018-03-09"]
    run(
        job,
        touches=[
            make_touch(user_id, touched_at=f"{day} 12:00")
            for day in days
            for user_id in (1, 2)
        ],
    )
    assert run(job, touches=[make_touch(1, touched_at="2018-03-01 12:10")]).count() == 6
    table = Table(
        spark, f"{warehouse_dir}/live/touch_sessions/sessions", touches.SESSIONS
    )
    assert [folder[-10:] for folder in table.folders(after_version=1)] == days[:1]


def test_append_batch_raises_on_lost_checkpoint(spark, tmp_path):
    table = Table(spark, str(tmp_path), schema(id=LONG))
    append_batch(table, 5, spark.range(1))
    with pytest.raises(RuntimeError, match="checkpoint"):
        append_batch(table, 0, spark.range(1))
