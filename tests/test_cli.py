from datetime import date

import pytest

from clickledger import cli
from clickledger.catalog import jobs
from tests.support import values, write_inputs
from tests.users import payers


def parse_command(command):
    return cli.build_parser().parse_args(command.split())


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in jobs())


def test_options_are_derived_from_job_parameters():
    replay_args = parse_command(
        "replay_attribution_runs --data-dir in --run-dates 2018-01-01 2018-01-08"
    )
    assert (replay_args.run_dates, replay_args.days) == (
        [date(2018, 1, 1), date(2018, 1, 8)],
        10,
    )
    assert parse_command("ingest_geo --data-dir in --strict").strict
    assert (
        parse_command(
            "stream_geo_spend --data-dir in --files-per-batch 5"
        ).files_per_batch
        == 5
    )


def test_options_override_business_rules(spark, data_path):
    spend_row = dict(
        day="2018-03-01", engine="bing", loaded_at="2018-03-02", cost=10, currency="EUR"
    )
    write_inputs(
        data_path,
        adgroup_stage=[spend_row],
        fx_rates=[dict(from_currency_id=1, rate=0.9)],
    )
    for options, expected_cost in (
        ("", 10),
        ("--currencies USD=3 EUR=1 --app-regions IRL=UK", 9),
    ):
        spend_df = cli.run(
            spark, parse_command(f"daily_spend --data-dir {data_path} {options}")
        )
        assert values(spend_df, "cost") == [(expected_cost,)]


@pytest.mark.parametrize(
    "command", ["daily_run --data-dir in", "backfill_names --data-dir in"]
)
def test_exits_when_required_run_date_or_warehouse_is_missing(command):
    with pytest.raises(SystemExit):
        parse_command(command)


@pytest.mark.parametrize(
    "job, column",
    [
        ("attribution_v1 --run-date 2020-05-05", "user_id"),
        ("stream_visit_attribution", "mnu"),
    ],
)
def test_job_writes_result_to_output_path(spark, tmp_path, data_path, job, column):
    data_dir = write_inputs(data_path, **payers(None, "2020-05-04"))
    cli.run(
        spark, parse_command(f"{job} --data-dir {data_dir} --output {tmp_path}/out")
    )
    assert values(spark.read.parquet(f"{tmp_path}/out"), column) == [(1,)]


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        cli.run(spark, parse_command(f"ingest_slots --data-dir {tmp_path}"))
