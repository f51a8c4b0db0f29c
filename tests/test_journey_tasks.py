"""Test that journey processing scales its task count with the number of touches."""

import re

import pytest
from pyspark.sql import functions as F

from clickledger.analysis.journeys import (
    aggregate_conversion_paths,
    compute_state_values,
)
from clickledger.operators import journeys
from tests.support import make_df, values
from tests.test_plans import get_physical_plan
from tests.users import make_touch

ROWS_PER_TASK = 800


@pytest.fixture
def users(spark):
    return spark.sparkContext.defaultParallelism * ROWS_PER_TASK


@pytest.fixture
def tables(spark, users, no_broadcast, monkeypatch):
    """Give each user a direct, email (duplicated) and social touch. Every second user converts."""
    monkeypatch.setattr(journeys, "TOUCHES_PER_TASK", ROWS_PER_TASK, raising=False)
    journey = [("direct", 1), ("email", 2), ("social", 2), ("email", 2)]
    touches = [
        make_touch(user, medium=medium, touched_at=f"2018-03-0{day}")
        for medium, day in journey
        for user in range(users)
    ]
    payments = [
        dict(user_id=user, transfer_date="2018-03-02") for user in range(0, users, 2)
    ]
    return make_df(spark, "touches", touches), make_df(spark, "user_meta", payments)


def get_max_task_size(df):
    pdf = df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    return pdf["task"].value_counts().max()


def test_task_size_stays_bounded_as_touches_grow(tables):
    assert (
        get_max_task_size(journeys.build_journey_steps(*tables, F.col("medium")))
        < 1.5 * ROWS_PER_TASK
    )


def test_conversion_paths_do_not_reshuffle_unskewed_users(tables, users):
    paths_df = aggregate_conversion_paths(*tables)
    limit_modes = re.findall(
        r"WindowGroupLimit .*(Partial|Final)", get_physical_plan(paths_df)
    )
    assert limit_modes == ["Final"]
    assert values(paths_df) == [("direct>email>social", users, users // 2, 0.5)]


def test_touches_are_deduplicated_without_hash_aggregate(tables, users):
    unskewed_df, _ = journeys.build_journey_steps_by_skew(*tables, F.col("medium"))
    assert not re.search(
        r"Aggregate\(keys?=\[[^]]*touched_at", get_physical_plan(unskewed_df)
    )
    assert values(journeys.step_counts(unskewed_df)) == [
        ("direct", "email", False, users),
        ("email", "social", False, users),
        ("social", None, False, users // 2),
        ("social", None, True, users // 2),
    ]


def test_state_values_count_steps_in_bounded_tasks(tables, users, monkeypatch):
    def checked_step_counts(steps_df):
        assert get_max_task_size(steps_df) < 1.5 * ROWS_PER_TASK
        return journeys.step_counts(steps_df)

    monkeypatch.setattr(
        "clickledger.analysis.journeys.step_counts", checked_step_counts
    )
    expected = [
        (state, users, pytest.approx(0.5)) for state in ("direct", "email", "social")
    ]
    assert values(compute_state_values(*tables)) == expected
