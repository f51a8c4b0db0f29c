"""Aggregates and ratios shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_amount(value: Column | str) -> Column:
    """Sum an amount exactly to six decimal places, returning 0 when there are no values."""
    return total(value).cast("decimal(38,6)")


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles, returning null when the divisor is 0."""
    return F.try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )


def weight_by_impressions(metric: str) -> Column:
    """Multiply an average, such as position or quality score, by impressions to make it additive."""
    return F.col(metric) * F.col("impressions")


def lowest(*columns: str) -> Column:
    """Return a struct of the columns from each group's first row, ordered by them with nulls last.

    Unlike ``row_number`` over a window, this is partially aggregated before the shuffle, so it
    handles groups of any size.
    """
    sort_keys = []
    for name in columns:
        sort_keys += [F.isnull(name).alias(f"lacks_{name}"), name]
    return F.min(F.struct(*sort_keys))


def log_bucket(value: Column | str) -> Column:
    """Return a log-scale bucket index, non-decreasing in the value. Buckets are about 1% wide."""
    micros = _to_column(value).cast("double") * 1e6
    return F.floor(F.signum(micros) * F.log1p(F.abs(micros)) * 100)
