"""Test that the bucketed ordering operators match a single window per group."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickledger.functions.measures import log_bucket
from clickledger.operators import ordering
from clickledger.operators.grouping import deduplicate_by_key
from clickledger.schemas import AMOUNT, DATE, LONG, TEXT, TIME, schema
from tests.support import make_df, values


@pytest.fixture
def amounts(spark):
    rng = random.Random(3)
    sizes = [0, 0, -1, 1e-6, 10**11] + [
        rng.randint(-(10**7), 10**7) / 10**4 for _ in range(200)
    ]
    rows = [
        dict(key=rng.choice(["a", "b", None]), size=rng.choice(sizes))
        for _ in range(900)
    ]
    return make_df(spark, schema(key=TEXT, size=AMOUNT), rows)


def test_log_bucket_is_monotonic(spark):
    sizes_df = spark.range(-30_000, 30_000).selectExpr(
        "sign(id) * exp(abs(id) / 500 - 20) AS size"
    )
    buckets = [
        bucket for _, bucket in values(sizes_df.select("size", log_bucket("size")))
    ]
    assert buckets == sorted(buckets) and len(set(buckets)) > 10_000


def test_running_totals(amounts):
    df = amounts.groupBy("key", "size").count()
    window = Window.partitionBy("key")
    actual_df = ordering.with_running_totals(
        df, ["key"], "size", log_bucket("size"), n=F.col("count")
    )
    expected_df = df.select(
        "*", F.sum("count").over(window.orderBy("size")), F.sum("count").over(window)
    )
    assert values(actual_df, *df.columns, "n", "all_n") == values(expected_df)


def test_rank(amounts):
    expected_rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("size")))
    actual_df = ordering.rank_descending(amounts, ["key"], "size", "rank")
    assert values(actual_df) == values(amounts.select("*", expected_rank))


def test_lag_and_lead(spark):
    rng = random.Random(4)
    times = [datetime(2018, 3, 11) + timedelta(minutes=20 * step) for step in range(40)]
    times += [
        datetime(1970, 1, 1) + timedelta(seconds=step / 4) for step in range(-8, 12)
    ]
    times += [datetime(1970, 1, 1) + timedelta(hours=9 * step) for step in range(1, 12)]
    rows = [
        dict(user=rng.choice([1, user]), at=rng.choice(times), to=rng.choice("abc"))
        for user in rng.choices(range(90), k=600)
    ]
    events_df = make_df(spark, schema(user=LONG, at=TIME, to=TEXT), rows).distinct()
    window = Window.partitionBy("user").orderBy("at", "to")
    expected_df = events_df.select(
        "*", F.lag("to").over(window), F.lead("to").over(window)
    )
    assert values(ordering.with_lag_and_lead(events_df, "user", "at", "to")) == values(
        expected_df
    )


def test_fill_missing_days(spark):
    rows = [dict(key=1, day="2018-01-01", n=5), dict(key=1, day="2018-01-03", n=7)]
    daily_df = make_df(spark, schema(key=LONG, day=DATE, n=LONG), rows)
    filled_df = ordering.fill_missing_days(daily_df, ["key"], until=date(2018, 1, 4))
    assert [(day.day, n) for _, day, n in values(filled_df)] == [
        (1, 5),
        (2, 0),
        (3, 7),
        (4, 0),
    ]


def test_deduplicate_keeps_one_whole_row_with_nulls_last(spark):
    names = [(None, "a"), ("b", None), ("b", "z"), ("c", "a")]
    df = make_df(
        spark, schema(key=LONG, x=TEXT, y=TEXT), [dict(x=x, y=y) for x, y in names]
    )
    assert values(deduplicate_by_key(df, ["key"], ["x", "y"])) == [(None, "b", "z")]
