"""Audit tests with hand-computed expected results. The malformed files and IDs are synthetic."""

from datetime import date

import pytest

from clickledger.audits import exports, loads, users
from tests.support import make_df, values, write_inputs
from tests.users import make_touch


def file(file_id, lines, exported_at="2018-03-31", step=1):
    file_metadata = dict(file_id=file_id, report="google_geo", exported_at=exported_at)
    return [
        dict(file_metadata, line_no=1 + step * i, line=line)
        for i, line in enumerate(lines)
    ]


def test_block_totals_are_summed_across_file_sections(spark):
    def make_line(first_field, clicks):
        return f"{first_field},1,Shop,Brand,Group,1,2,{clicks},0,0,GBP"

    day = "2018-03-01"
    lines = [
        make_line(day, 100),
        "Month",
        *[make_line(day, 1)] * 7,
        make_line("Total", 7),
        make_line("Total", 0),
    ]
    lines += [
        "Month",
        make_line(day, "n/a"),
        make_line("Total", 2),
        "Month",
        "Total,cut",
    ]
    lines_df = make_df(spark, "report_lines", file(1, lines))
    blocks_df = exports.check_block_totals(lines_df, section_lines=3)
    assert values(
        blocks_df, "header_line_no", "data_lines", "clicks", "stated_clicks", "status"
    ) == [
        (2, 7, 7, 7, "match"),
        (12, 1, 0, 2, "mismatch"),
        (15, 0, 0, None, "no_total"),
    ]


def test_duplicate_files_require_same_lines_in_same_order(spark):
    rows = [
        *file(1, "abca"),
        *file(2, "abca", "2018-03-30", step=5),
        *file(3, "acba"),
        *file(4, ["ab", "ca"]),
    ]
    duplicates_df = exports.find_duplicate_files(
        make_df(spark, "report_lines", rows), section_lines=2
    )
    assert values(duplicates_df, "file_id", "original_file_id", "n_lines") == [
        (1, 2, 4)
    ]


def test_load_gaps_are_reported_through_end_date(spark):
    rows = [
        dict(engine="bing", account="A", day=date(2018, 3, day))
        for day in (1, 2, 2, 5, 20)
    ]
    gaps_df = loads.find_load_gaps(
        make_df(spark, "adgroup_stage", rows), date(2018, 3, 6)
    )
    actual = values(gaps_df, "gap_start", "n_days")
    assert actual == [(date(2018, 3, 3), 2), (date(2018, 3, 6), 1)]


def test_strict_audit_fails_only_on_malformed_id(spark, data_path):
    valid_dir = write_inputs(
        data_path, touches=[make_touch(1), make_touch(1, campaign="a___b")]
    )
    assert users.audit_tracking_ids(spark, valid_dir, strict=True).isEmpty()
    malformed_dir = write_inputs(data_path, touches=[make_touch(1, campaign="1___")])
    with pytest.raises(ValueError, match="Broken adgroup_id in touches"):
        users.audit_tracking_ids(spark, malformed_dir, strict=True)
