"""Distinct users reached by paid touches, estimated with HyperLogLog sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from clickledger.functions.periods import Period, to_day
from clickledger.operators.facts import replace_window
from clickledger.operators.series import CAMPAIGN_KEYS
from clickledger.operators.touches import parse_paid_touches
from clickledger.schemas import DATE, LONG, TEXT, schema
from clickledger.sources.inputs import Inputs
from clickledger.sources.warehouse import Warehouse

# 2^14 buckets: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14
REACH_WINDOW_DAYS = (1, 7, 45)

DAILY_AUDIENCES_SCHEMA = schema(
    engine=TEXT, day=DATE, n_touches=LONG, audience=BinaryType()
)


def _build_audience_sketches(touches: DataFrame, keys: list[str]) -> DataFrame:
    paid_touches = parse_paid_touches(touches).withColumn("day", to_day("touched_at"))
    sketch = F.hll_sketch_agg("user_id", SKETCH_BITS).alias("audience")
    valid_touches = paid_touches.dropna(subset=["user_id", *keys])
    return valid_touches.groupBy(*keys).agg(F.count("*").alias("n_touches"), sketch)


def estimate_campaign_reach(touches: DataFrame) -> DataFrame:
    """Count touches and estimate distinct users per campaign and per engine (null ``campaign_id``)."""
    reach = F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("reach")
    grouped = _build_audience_sketches(touches, list(CAMPAIGN_KEYS)).groupingSets(
        [CAMPAIGN_KEYS, ["engine"]], *CAMPAIGN_KEYS
    )
    return grouped.agg(F.sum("n_touches").alias("n_touches"), reach)


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users reached by each campaign and each engine."""
    return estimate_campaign_reach(Inputs(spark, data_dir).read("touches"))


def daily_audiences(touches: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of touched users per engine and day."""
    return _build_audience_sketches(touches, ["engine", "day"])


def estimate_rolling_reach(
    audiences: DataFrame, window_days: tuple[int, ...] = REACH_WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct users over trailing windows, using only the ``daily_audiences`` sketches."""
    engine_window = Window.partitionBy("engine").orderBy(F.unix_date("day"))

    def rolling_reach(days: int) -> Column:
        merged_sketch = F.hll_union_agg("audience").over(
            engine_window.rangeBetween(1 - days, 0)
        )
        return F.hll_sketch_estimate(merged_sketch).alias(f"reach_{days}d")

    return audiences.select(
        "engine", "day", "n_touches", *map(rolling_reach, window_days)
    )


def approx_rolling_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    first_day: date | None = None,
) -> DataFrame:
    """Store daily audience sketches per engine and merge them to estimate rolling reach.

    If ``first_day`` is set, only touches from that day on are read, and earlier sketches are kept.
    """
    table = Warehouse(spark, warehouse_dir).table(
        "daily_audiences", DAILY_AUDIENCES_SCHEMA
    )
    period = Period(first=first_day)
    touches = (
        Inputs(spark, data_dir).read("touches").filter(period.has_time("touched_at"))
    )
    table.overwrite(
        replace_window(table.read(), daily_audiences(touches), period.has_day())
    )
    return estimate_rolling_reach(table.read())
