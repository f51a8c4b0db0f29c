"""Report periods, lookback windows and time arithmetic independent of the session time zone."""

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def to_day(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(timestamp_col).cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact wall-clock seconds between two timestamps, counting 86,400 per day."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(timestamp_col: str) -> Column:
    """Return the exact wall-clock seconds since 1970-01-01."""
    return seconds_between(start_of_day(date(1970, 1, 1)), F.col(timestamp_col))


def time_bucket(timestamp_col: str, duration: timedelta) -> Column:
    """Return the index of the fixed-duration bucket that contains a timestamp."""
    return F.floor(
        F.floor(epoch_seconds(timestamp_col)).cast("long") / duration.total_seconds()
    )


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``; ``None`` leaves that end unbounded.

    ``skip_first_instant`` excludes the midnight at the start of the period. Dates within ``gap``
    are also excluded.
    """

    first: date | None = None
    last: date | None = None
    skip_first_instant: bool = False
    gap: "Period | None" = None

    def has_day(self, date_col: str = "day") -> Column:
        """Return a filter for dates in the period that supports partition pruning."""
        in_period = F.col(date_col).isNotNull()
        if self.first:
            in_period &= F.col(date_col) >= self.first
        if self.last:
            in_period &= F.col(date_col) <= self.last
        return in_period & ~self.gap.has_day(date_col) if self.gap else in_period

    def has_time(self, timestamp_col: str) -> Column:
        """Return a filter for timestamps in the period that supports predicate pushdown."""
        in_period = F.col(timestamp_col).isNotNull()
        if self.first:
            start = start_of_day(self.first)
            in_period &= (
                F.col(timestamp_col) > start
                if self.skip_first_instant
                else F.col(timestamp_col) >= start
            )
        if self.last:
            in_period &= F.col(timestamp_col) < start_of_day(self.last + timedelta(1))
        return in_period & ~self.gap.has_time(timestamp_col) if self.gap else in_period

    def is_within(self, start_date: date, end_date: date) -> bool:
        """Return whether the period is contained in the given inclusive date range."""
        return (
            start_date <= (self.first or date.min)
            and (self.last or date.max) <= end_date
        )

    def onwards(self) -> "Period":
        """Return a copy of the period with no end date."""
        return replace(self, last=None)


ALL_TIME = Period()


def before(run_date: date) -> Period:
    """Return the period covering all days before the run date."""
    return Period(last=run_date - timedelta(1))


def last_n_days(run_date: date, days: int) -> Period:
    """Return the last ``days`` full days before the run date."""
    return Period(run_date - timedelta(days), run_date - timedelta(1))


def lookback_period(run_date: date, days: int) -> Period:
    """Return the dates between ``run_date - days`` and ``run_date``, both exclusive."""
    return last_n_days(run_date, days - 1)


def timestamp_lookback_period(run_date: date, days: int) -> Period:
    """Return the period from midnight on ``run_date - days`` to midnight on ``run_date``, exclusive."""
    return replace(last_n_days(run_date, days), skip_first_instant=True)


def last_n_months(run_date: date, months: int) -> Period:
    """Return the last ``months`` full calendar months before the run date's month."""
    year, month = divmod(run_date.year * 12 + run_date.month - 1 - months, 12)
    return Period(date(year, month + 1, 1), run_date.replace(day=1) - timedelta(1))


def get_report_periods(run_date: date) -> dict[str, Period]:
    """Return the ad networks' standard report periods, keyed by name."""
    return {
        "yesterday": last_n_days(run_date, 1),
        "last_7_days": last_n_days(run_date, 7),
        "last_14_days": last_n_days(run_date, 14),
        "last_six_months": last_n_months(run_date, 6),
    }


def is_in_export_window(days: int) -> Column:
    """Return whether a report row is dated 1 to ``days`` days before its export date."""
    return F.datediff(to_day("exported_at"), "day").between(1, days)
