import random

import pytest
from pyspark.sql import functions as F

from clickledger.operators.joins import join_lookup
from clickledger.schemas import INT, LONG, schema
from clickledger.session import session_settings
from tests.support import assert_same_rows, make_df

ROWS_SCHEMA = schema(key=LONG, n=LONG)
LOOKUP_SCHEMA = schema(key=INT, found=LONG)

# AQE skew join settings, scaled down to test-sized data.
TINY_PARTITIONS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": "40",
}


def nested_loop_join(rows, lookup, how, nulls_match):
    for key, n in rows:
        matches = [
            f
            for k, f in lookup
            if k == key and (key is not None or nulls_match) and f != n
        ]
        if how in ("inner", "left"):
            yield from ((key, n, f) for f in matches or [None] * (how == "left"))
        elif bool(matches) == (how == "semi"):
            yield key, n


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("limit", ["10MB", "-1"])
def test_all_join_strategies_match_nested_loop_join(spark, how, nulls_match, limit):
    rng = random.Random(2)
    rows = [
        (rng.choice([1, None, 7, rng.randrange(400)]), rng.randrange(3))
        for _ in range(900)
    ]
    lookup = [(1, 1), (1, 2), (None, 0)] + [(key, key % 4) for key in range(8, 300)]
    input_dfs = [
        make_df(
            spark, side_schema, [dict(zip(side_schema.names, row)) for row in side_rows]
        )
        for side_schema, side_rows in ((ROWS_SCHEMA, rows), (LOOKUP_SCHEMA, lookup))
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        options = dict(condition=F.col("found") != F.col("n"))
        joined_df = join_lookup(
            *input_dfs, ["key"], how, nulls_match=nulls_match, **options
        )
        assert_same_rows(
            joined_df.collect(), nested_loop_join(rows, lookup, how, nulls_match)
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
@pytest.mark.parametrize("hot_key", [0, None])
def test_skewed_key_is_split_despite_downstream_group_by(
    spark, no_broadcast, how, hot_key
):
    key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 30_000, 1, 12).select(key, F.xxhash64("id").alias("n"))
    lookup_df = spark.range(30_000).groupBy(key).agg(F.max("id").alias("found"))
    with session_settings(spark, TINY_PARTITIONS):
        joined_df = join_lookup(
            df, lookup_df, ["key"], how, nulls_match=hot_key is None
        )
        max_row_hash = F.max(F.hash(*joined_df.columns))
        counts_df = joined_df.groupBy("key", F.spark_partition_id()).agg(
            F.count("*"), max_row_hash
        )
        sizes = [size for _, _, size, _ in counts_df.collect()]
    assert sum(sizes) == 30_000 and max(sizes) < 30_000 / 4


@pytest.mark.parametrize("groups, is_broadcast", [(10, True), (100_000, False)])
def test_aggregate_is_broadcast_only_if_small_at_runtime(spark, groups, is_broadcast):
    df = spark.range(100_000).selectExpr(f"id % {groups} AS key", "id AS n")
    lookup_df = df.groupBy("key").agg(F.max("n").alias("found"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50KB"}):
        joined_df = join_lookup(df, lookup_df, ["key"])
        joined_df.toArrow()
    final_plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin" in final_plan) == is_broadcast


def test_join_planning_is_lazy(spark, no_broadcast):
    failing_df = spark.range(9).selectExpr("CAST(raise_error('ran') AS LONG) AS key")
    join_lookup(failing_df, failing_df.groupBy("key").count(), ["key"]).explain()
