"""Track the date range loaded into each table so that later runs can backfill missed days."""

from datetime import date, timedelta

from clickledger.functions.periods import Period
from clickledger.settings import ATTRIBUTION_DAYS
from clickledger.sources.tables import Progress, Table


def _get_coverage_bounds(table: Table) -> tuple[date, date]:
    """Return the exclusive bounds of the contiguous date range covered by previous runs."""
    bounds = table.published().progress.get("covered")
    return tuple(map(date.fromisoformat, bounds)) if bounds else (date.max, date.min)


def get_covered_period(table: Table) -> Period | None:
    """Return the range of days known to be fully loaded, or ``None`` if there are none."""
    start, end = _get_coverage_bounds(table)
    return (
        Period(start + timedelta(1), end - timedelta(1))
        if (end - start).days > 1
        else None
    )


def get_catch_up_days(table: Table, run_date: date, history_days: int) -> int:
    """Return the lookback in days needed to cover at least ``history_days`` without gaps.

    This is the default ``ATTRIBUTION_DAYS`` unless the table is new or runs have been missed.
    """
    start, end = _get_coverage_bounds(table)
    if start > run_date - timedelta(history_days):
        return history_days
    return max(ATTRIBUTION_DAYS, (run_date - end).days + 1)


def coverage_after_run(table: Table, run_date: date, lookback_days: int) -> Progress:
    """Return the coverage metadata that a run with this lookback commits along with its rows."""
    start, end = _get_coverage_bounds(table)
    run_start = run_date - timedelta(lookback_days)
    new_start = min(start, run_start) if run_start < end else run_start
    return {"covered": [str(new_start), str(run_date)]}
