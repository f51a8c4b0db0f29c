"""Layouts of the ad networks' exports, and parsing of raw lines into typed rows.

An export mixes data with titles, headers, totals and notes. A distributed scan can't skip a fixed
number of leading lines, so each line is classified by its content alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import evaluate_once
from clickledger.functions.fields import (
    read_date,
    read_decimal,
    read_integer,
    read_text,
    split_fields,
)

# First-field values that identify header, total and title lines.
DATE_HEADERS = ("Day", "Month", "TimePeriod")
ACCOUNT_HEADERS = ("Account", "AccountName")
TOTAL_LABEL = "Total"
TITLE_KEYWORDS = ("AD_PERFORMANCE", "CAMPAIGN_PERFORMANCE")

# Google's placeholder for a missing numeric value.
NULL_MARKER = " --"

DATE_FIELDS = ("day", "month")
DECIMAL_FIELDS = ("avg_pos", "conversions", "spend")
INTEGER_FIELDS = (
    "country_id",
    "campaign_id",
    "adgroup_id",
    "ad_id",
    "impressions",
    "clicks",
    "quality_score",
    "cost_micros",
)
_FIELD_PARSERS = {
    **dict.fromkeys(DATE_FIELDS, read_date),
    **dict.fromkeys(DECIMAL_FIELDS, read_decimal),
    **dict.fromkeys(INTEGER_FIELDS, read_integer),
}

# Field names for each report, in CSV column order.
_REPORT_FIELDS = {
    "google_adgroup": (
        "day account campaign adgroup campaign_id adgroup_id device impressions clicks avg_pos "
        "conversions cost_micros currency"
    ),
    "google_slot": (
        "day account campaign adgroup campaign_id adgroup_id device impressions clicks avg_pos "
        "conversions cost_micros currency slot"
    ),
    "google_campaign": (
        "day account campaign campaign_id device impressions clicks avg_pos conversions "
        "cost_micros currency"
    ),
    "google_keyword": (
        "day account campaign adgroup keyword campaign_id adgroup_id device impressions "
        "quality_score"
    ),
    "google_geo": (
        "month country_id account campaign adgroup campaign_id adgroup_id clicks conversions "
        "cost_micros currency"
    ),
    "google_ads": "account campaign adgroup campaign_id adgroup_id ad_id status",
    "google_apps": "account campaign campaign_id clicks",
    "bing_adgroup": (
        "day account campaign adgroup campaign_id adgroup_id device impressions clicks avg_pos "
        "conversions spend currency"
    ),
    "bing_ads": "account campaign adgroup campaign_id adgroup_id ad_id spend",
}
LAYOUTS = {report: tuple(fields.split()) for report, fields in _REPORT_FIELDS.items()}
DATED_REPORTS = tuple(
    report for report, fields in LAYOUTS.items() if fields[0] in DATE_FIELDS
)


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Split each report line into the ``fields`` array column used by the expressions below."""
    return lines_df.select("*", evaluate_once(fields=split_fields(F.col("line"))))


def field(position: Column | int) -> Column:
    """Return the raw field at a zero-based position, or null if out of range."""
    return F.get("fields", position)


def _lookup_by_report(values_by_report: dict[str, object]) -> Column:
    """Build a CASE expression on ``report``, so that one scan can handle several reports."""
    cases = " ".join(
        f"WHEN '{report}' THEN {value}" for report, value in values_by_report.items()
    )
    return F.expr(f"CASE report {cases} END")


def has_all_fields() -> Column:
    """Check that a line's field count matches its report layout; null for an unknown report."""
    return F.size("fields") == _lookup_by_report(
        {report: len(names) for report, names in LAYOUTS.items()}
    )


def field_positions(*field_names: str) -> Column:
    """Return the named fields' positions in each line's report layout, skipping absent fields."""

    def format_positions(layout: tuple[str, ...]) -> str:
        return ", ".join(
            str(layout.index(name)) for name in field_names if name in layout
        )

    return _lookup_by_report(
        {
            report: f"array({format_positions(layout)})"
            for report, layout in LAYOUTS.items()
        }
    )


def read_report(lines_df: DataFrame, report: str) -> DataFrame:
    """Parse one report's data lines into typed columns, keeping ``exported_at``.

    A data line has the expected field count and starts with a valid date or an account name.
    """
    field_names = LAYOUTS[report]
    split_df = with_fields(lines_df.filter(F.col("report") == report))
    complete_df = split_df.filter(F.size("fields") == len(field_names))
    if report not in DATED_REPORTS:
        is_title = F.substring_index(field(0), " ", 1).isin(*TITLE_KEYWORDS)
        complete_df = complete_df.filter(
            ~is_title & ~field(0).isin(*ACCOUNT_HEADERS, TOTAL_LABEL)
        )
    parsed_columns = {
        name: _FIELD_PARSERS.get(name, read_text)(field(i))
        for i, name in enumerate(field_names)
    }
    parsed_df = complete_df.select(evaluate_once(**parsed_columns), "exported_at")
    return (
        parsed_df.dropna(subset=field_names[0])
        if report in DATED_REPORTS
        else parsed_df
    )
