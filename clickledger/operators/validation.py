"""Detect malformed report lines, ignoring headers and footers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import evaluate_once
from clickledger.functions.fields import read_date, read_decimal, read_integer
from clickledger.sources import layouts
from clickledger.sources.layouts import field

_HEADER_FOOTER_LABELS = (
    *layouts.DATE_HEADERS,
    *layouts.ACCOUNT_HEADERS,
    layouts.TOTAL_LABEL,
)


def _has_unparseable_field(
    field_names: tuple[str, ...], parse: Callable[[Column], Column]
) -> Column:
    def is_unparseable(position: Column) -> Column:
        return parse(field(position)).isNull() & ~field(position).isin(
            "", layouts.NULL_MARKER
        )

    return F.exists(layouts.field_positions(*field_names), is_unparseable)


def _validation_error() -> Column:
    """Return a line's first validation error, or null for valid data, headers and footers."""
    report = F.col("report")
    reason = (
        F.when(~report.isin(*layouts.LAYOUTS), "unknown_report")
        .when(~layouts.has_all_fields(), "field_count")
        .when(
            report.isin(*layouts.DATED_REPORTS) & read_date(field(0)).isNull(),
            "bad_date",
        )
        .when(
            _has_unparseable_field(layouts.INTEGER_FIELDS, read_integer), "bad_number"
        )
        .when(
            _has_unparseable_field(layouts.DECIMAL_FIELDS, read_decimal), "bad_number"
        )
    )
    return F.when(
        (F.size("fields") > 1) & ~field(0).isin(*_HEADER_FOOTER_LABELS), reason
    )


def mask_valid_lines(lines: DataFrame) -> DataFrame:
    """Keep all rows, setting ``line`` to null unless it fails validation."""
    split_lines = layouts.with_fields(lines)
    return split_lines.withColumn(
        "line", F.when(_validation_error().isNotNull(), F.col("line"))
    ).drop("fields")


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation, with the first error as ``reason``."""
    validation_cols = evaluate_once(
        reason=_validation_error(), n_fields=F.size("fields")
    )
    return (
        layouts.with_fields(lines)
        .select("file_id", "line_no", "report", validation_cols, "line")
        .filter(F.col("reason").isNotNull())
    )
