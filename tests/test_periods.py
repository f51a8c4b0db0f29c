from datetime import date

from pyspark.sql import functions as F

from clickledger.functions import periods
from clickledger.functions.periods import Period
from clickledger.schemas import TIME, schema
from tests.support import make_df


def test_report_periods_cross_year_boundary():
    assert periods.get_report_periods(date(2024, 1, 5)) == {
        "yesterday": Period(date(2024, 1, 4), date(2024, 1, 4)),
        "last_7_days": Period(date(2023, 12, 29), date(2024, 1, 4)),
        "last_14_days": Period(date(2023, 12, 22), date(2024, 1, 4)),
        "last_six_months": Period(date(2023, 7, 1), date(2023, 12, 31)),
    }


def test_date_and_timestamp_lookbacks_differ_only_on_boundary_day(spark):
    times = ["01-21 00:00", "01-21 12:00", "01-22 00:00", "01-30 23:59", "01-31 00:00"]
    df = make_df(
        spark, schema(at=TIME), [{"at": f"2024-{time}"} for time in times] + [{}]
    )
    in_date_lookback = periods.lookback_period(date(2024, 1, 31), 10).has_time("at")
    in_timestamp_lookback = periods.timestamp_lookback_period(
        date(2024, 1, 31), 10
    ).has_time("at")
    assert list(zip(*df.select(in_date_lookback, in_timestamp_lookback).collect())) == [
        (False, False, True, True, False, False),
        (False, True, True, True, False, False),
    ]


def test_seconds_between_ignores_dst_in_session_time_zone(spark):
    df = make_df(
        spark,
        schema(a=TIME, b=TIME),
        [dict(a="2018-03-10 02:30", b="2018-03-11 02:30")],
    )
    assert (
        df.select(periods.seconds_between(F.col("a"), F.col("b"))).first()[0] == 86_400
    )
