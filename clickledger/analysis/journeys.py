"""Attribution models computed directly from user journeys, without the upstream weights."""

from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.functions.labels import CHANNELS, channel, fill_unknown
from clickledger.functions.measures import safe_divide
from clickledger.functions.periods import seconds_between
from clickledger.operators.absorption import DenseMarkovChain, pay_chances
from clickledger.operators.grouping import deduplicate_by_key, sum_by, union_all
from clickledger.operators.joins import join_lookup
from clickledger.operators.journeys import (
    build_journey_steps_by_skew,
    build_journey_steps,
    journey_touches,
    step_counts,
)
from clickledger.operators.series import CAMPAIGN_KEYS
from clickledger.operators.touches import is_paid_touch, tracking_columns
from clickledger.sources.folders import materialize
from clickledger.sources.inputs import Inputs

HALF_LIFE_DAYS = 7
MAX_PATH_LENGTH = 5


def _read_journey_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.read("touches"), inputs.read("user_meta")


def _channel_column() -> Column:
    return channel(F.col("medium"))


def _campaign_columns() -> dict[str, Column]:
    tracking = tracking_columns()
    return {name: tracking[name] for name in CAMPAIGN_KEYS}


def compute_time_decay_attribution(
    touches: DataFrame, user_meta: DataFrame, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Compute credited users per campaign under exponential time-decay and last-touch attribution."""
    age_seconds = seconds_between(F.col("touched_at"), F.col("paid_at")).cast("double")
    half_lives = age_seconds / (half_life_days * 86_400)
    # Pre-aggregation leaves one row per campaign and half-life in a user's window, not one per touch.
    # Whole half-lives are relative to the user's latest touch, so the weights can't all underflow to 0.
    user_window = Window.partitionBy("user_id")
    decayed_weight = F.col("weight") * F.pow(
        0.5, F.col("halvings") - F.min("halvings").over(user_window)
    )
    return (
        journey_touches(
            touches.filter(is_paid_touch()), user_meta, **_campaign_columns()
        )
        .filter(F.col("paid_at").isNotNull())
        .distinct()
        .groupBy("user_id", *CAMPAIGN_KEYS, F.floor(half_lives).alias("halvings"))
        .agg(
            F.sum(F.pow(0.5, half_lives % 1)).alias("weight"),
            F.max("touched_at").alias("latest"),
        )
        .withColumn("weight", decayed_weight)
        .groupBy("user_id", *CAMPAIGN_KEYS)
        .agg(F.sum("weight").alias("weight"), F.max("latest").alias("latest"))
        .withColumn(
            "is_last",
            (F.col("latest") == F.max("latest").over(user_window)).cast("int"),
        )
        .withColumns(
            {
                name: safe_divide(name, F.sum(name).over(user_window))
                for name in ("weight", "is_last")
            }
        )
        .groupBy(*CAMPAIGN_KEYS)
        .agg(
            F.sum("weight").alias("decay_users"),
            F.sum("is_last").alias("last_touch_users"),
            F.count("*").alias("touched_users"),
        )
    )


def time_decay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each payer's credit across their paid touches by recency, alongside last-touch credit."""
    return compute_time_decay_attribution(*_read_journey_tables(spark, data_dir))


def compare_variant_conversion_rates(
    touches: DataFrame, user_meta: DataFrame
) -> DataFrame:
    """Compare each ad variant's conversion rate with the rest of its campaign, using a z-score.

    Users are assigned to the first variant they clicked in the campaign, so the groups are
    disjoint. Engines don't serve variants at random, so a high score doesn't establish causation.
    """
    variant_columns = {**_campaign_columns(), "content": F.col("content")}
    clicks = journey_touches(
        touches.filter(is_paid_touch()), user_meta, **variant_columns
    )
    clicks = clicks.dropna(subset=list(variant_columns))
    first_clicks = deduplicate_by_key(
        clicks, ["user_id", "paid_at", *CAMPAIGN_KEYS], ["touched_at", "content"]
    )
    counts = (F.count("*").alias("n_users"), F.count("paid_at").alias("n_payers"))
    variants = materialize(first_clicks.groupBy(*variant_columns).agg(*counts))
    campaigns = sum_by(variants.drop("content"), CAMPAIGN_KEYS).toDF(
        *CAMPAIGN_KEYS, "users", "payers"
    )

    pooled_rate = safe_divide("payers", "users")
    other_users = F.col("users") - F.col("n_users")
    std_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / F.col("n_users") + 1 / other_users)
    )
    return (
        join_lookup(
            variants, campaigns, CAMPAIGN_KEYS, "inner", condition=other_users > 0
        )
        .withColumn("pay_rate", safe_divide("n_payers", "n_users"))
        .withColumn(
            "others_pay_rate",
            safe_divide(F.col("payers") - F.col("n_payers"), other_users),
        )
        .withColumn(
            "z_score",
            safe_divide(F.col("pay_rate") - F.col("others_pay_rate"), std_error),
        )
        .drop("users", "payers")
    )


def ad_variant_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ad variants within each campaign by conversion rate."""
    return compare_variant_conversion_rates(*_read_journey_tables(spark, data_dir))


def aggregate_conversion_paths(
    touches: DataFrame, user_meta: DataFrame, max_steps: int = MAX_PATH_LENGTH
) -> DataFrame:
    """Count users and payers by their last ``max_steps`` channels, collapsing consecutive repeats."""
    latest_first_window = Window.partitionBy("user_id").orderBy(
        F.desc("touched_at"), F.desc("state")
    )
    sorted_steps = F.sort_array(F.collect_list(F.struct("touched_at", "state")))
    paths = union_all(
        steps.filter(~F.col("state").eqNullSafe(F.col("next")))
        # Spark also applies this window group limit to each partition before the shuffle.
        .withColumn("place", F.row_number().over(latest_first_window))
        .filter(F.col("place") <= max_steps)
        .groupBy("user_id", "paid")
        .agg(F.array_join(sorted_steps.state, ">").alias("path"))
        for steps in build_journey_steps_by_skew(touches, user_meta, _channel_column())
    )
    return (
        paths.groupBy("path")
        .agg(F.count("*").alias("n_users"), F.count_if("paid").alias("n_payers"))
        .withColumn("pay_rate", safe_divide("n_payers", "n_users"))
    )


def journey_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the channel sequences that end user journeys, with the conversion rate of each."""
    return aggregate_conversion_paths(*_read_journey_tables(spark, data_dir))


def compute_shapley_values(touches: DataFrame, user_meta: DataFrame) -> DataFrame:
    """Compute each channel's Shapley value. A coalition's value is the conversion rate of the users
    who were touched only by channels in that coalition.

    Channel sets are encoded as bitmasks, so users are first aggregated to one row per set.
    """
    n_channels = len(CHANNELS)
    all_channels_mask = 2**n_channels - 1
    bit_position = (
        F.array_position(F.lit(list(CHANNELS)), _channel_column()).cast("int") - 1
    )
    channel_sets = (
        journey_touches(touches, user_meta, position=bit_position)
        .groupBy("user_id", "paid_at")
        .agg(F.expr("bit_or(shiftleft(1, position)) AS met"))
        .groupBy("met")
        .agg(F.count("*").alias("users"), F.count("paid_at").alias("payers"))
    )
    # The empty set is a subset of every coalition, so coalitions with no users still get a row.
    empty_set = touches.sparkSession.sql("SELECT 0 AS met, 0L AS users, 0L AS payers")
    coalitions = (
        channel_sets.unionByName(empty_set)
        .withColumn(
            "coalition", F.explode(F.sequence(F.lit(0), F.lit(all_channels_mask)))
        )
        .filter("met & coalition = met")
        .groupBy("coalition")
        .agg(F.sum("users").alias("users"), F.sum("payers").alias("payers"))
    )

    # Shapley weights: the probability that a channel joins a given coalition, indexed by its size.
    weights = [
        factorial(n) * factorial(n_channels - n - 1) / factorial(n_channels)
        for n in range(n_channels)
    ]
    n_other_channels = F.bit_count(F.expr("coalition & ~shiftleft(1, position)"))
    sign = F.expr("IF(getbit(coalition, position) = 1, 1, -1)")
    coalition_value = F.zeroifnull(safe_divide("payers", "users"))
    return (
        coalitions.select(
            "*", F.posexplode(F.lit(list(CHANNELS))).alias("position", "channel")
        )
        .groupBy("channel")
        .agg(
            F.sum(
                F.when(n_other_channels == n_channels - 1, sign * F.col("users"))
            ).alias("n_users"),
            F.sum(
                sign * F.get(F.lit(weights), n_other_channels) * coalition_value
            ).alias("contribution"),
        )
    )


def shapley_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the conversion rate to channels using Shapley values over channel combinations."""
    return compute_shapley_values(*_read_journey_tables(spark, data_dir))


def compute_removal_effects(touches: DataFrame, user_meta: DataFrame) -> DataFrame:
    """Compute each channel's removal effect (the share of payments lost without it) and the
    resulting credit. The Markov chain has one state per channel, so its size is fixed.
    """
    chain = DenseMarkovChain(
        step_counts(build_journey_steps(touches, user_meta, _channel_column()))
    )
    effects = credit = pa.nulls(len(chain.states), pa.float64())
    if total_payers := chain.payments.sum():
        remaining_payers = np.array(
            [chain.expected_payers(removed_state) for removed_state in chain.states]
        )
        effects = 1 - remaining_payers / chain.expected_payers()
        credit = total_payers * effects / effects.sum()
    channels = pa.array(chain.states, pa.string())
    result = pa.table(
        {"channel": channels, "removal_effect": effects, "credited_users": credit}
    )
    return touches.sparkSession.createDataFrame(result)


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit channels by the drop in conversion probability when each is removed."""
    return compute_removal_effects(*_read_journey_tables(spark, data_dir))


def compute_state_values(touches: DataFrame, user_meta: DataFrame) -> DataFrame:
    """Compute the conversion probability from each state: a tracked campaign, or else the medium."""
    tracking = tracking_columns()
    campaign = F.concat(tracking["engine"], F.lit(":"), tracking["campaign_id"])
    state = F.coalesce(F.when(is_paid_touch(), campaign), fill_unknown("medium"))
    transitions = materialize(
        step_counts(build_journey_steps(touches, user_meta, state))
    )
    visit_counts = transitions.groupBy("state").agg(F.sum("n").alias("n_visits"))
    return visit_counts.join(pay_chances(transitions), "state").selectExpr(
        "state", "n_visits", "least(greatest(chance, 0), 1) AS pay_probability"
    )


def touchpoint_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each campaign and channel by the probability that a journey through it converts."""
    return compute_state_values(*_read_journey_tables(spark, data_dir))
