"""Seven-day campaign spend forecast: a recent level multiplied by weekday seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.functions.measures import safe_divide, sum_amount
from clickledger.functions.periods import Period, before
from clickledger.operators.joins import join_lookup
from clickledger.operators.ordering import fill_missing_days
from clickledger.operators.series import CAMPAIGN_KEYS, campaign_days
from clickledger.plans.views import Views
from clickledger.settings import CURRENT_RULES, DEFAULT_RUN_DATE, BusinessRules
from clickledger.sources.folders import materialize

DAYS_PER_WEEK = 7
LEVEL_WINDOW_DAYS = 14
SEASONALITY_WINDOW_DAYS = 56


def _weekday_factors(history: DataFrame) -> DataFrame:
    """Return a map per engine from weekday to spend relative to the average day.

    Campaigns are pooled because each has too few samples per weekday to separate seasonality
    from noise.
    """
    medians = history.groupBy(*CAMPAIGN_KEYS, F.weekday("day").alias("weekday")).agg(
        F.median("cost_gbp").alias("typical")
    )
    return (
        medians.withColumn(
            "average", F.avg("typical").over(Window.partitionBy(*CAMPAIGN_KEYS))
        )
        .groupBy("engine", "weekday")
        .agg(safe_divide(F.sum("typical"), F.sum("average")).alias("factor"))
        .groupBy("engine")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("weekday", "factor"))).alias(
                "factors"
            )
        )
    )


def forecast_week(
    adgroup_facts: DataFrame,
    cutoff_date: date,
    level_days: int = LEVEL_WINDOW_DAYS,
    pattern_days: int = SEASONALITY_WINDOW_DAYS,
) -> DataFrame:
    """Forecast the seven days after ``cutoff_date`` from data up to and including that date.

    Level and seasonal pattern use medians over the last ``level_days`` and ``pattern_days``, so
    they track budget changes but are robust to spikes and missing loads. For evaluation,
    ``actual_gbp`` is the recorded spend and ``naive_gbp`` is the spend one week earlier.
    """
    daily = materialize(
        campaign_days(adgroup_facts).select(*CAMPAIGN_KEYS, "day", "cost_gbp")
    )
    train_df = daily.filter(Period(last=cutoff_date).has_day())
    history = fill_missing_days(train_df, CAMPAIGN_KEYS, until=cutoff_date)

    def get_recent_history(days: int) -> DataFrame:
        return history.filter(F.col("day") > cutoff_date - timedelta(days))

    factors = materialize(_weekday_factors(get_recent_history(pattern_days)))
    factor = F.coalesce(F.try_element_at("factors", F.weekday("day")), F.lit(1.0))
    level = F.zeroifnull(F.median(safe_divide("cost_gbp", factor)))
    forecast_dates = [
        cutoff_date + timedelta(offset + 1) for offset in range(DAYS_PER_WEEK)
    ]
    forecasts = (
        join_lookup(get_recent_history(level_days), factors, ["engine"])
        .groupBy(*CAMPAIGN_KEYS)
        .agg(level.alias("level"), F.first("factors").alias("factors"))
        .withColumn("day", F.explode(F.lit(forecast_dates)))
        .withColumn("forecast_gbp", F.greatest(F.col("level") * factor, F.lit(0)))
        .drop("level", "factors")
    )

    is_history = F.col("day") <= cutoff_date
    target_date = F.when(is_history, F.date_add("day", DAYS_PER_WEEK)).otherwise(
        F.col("day")
    )

    def sum_spend_if(condition: Column) -> Column:
        return sum_amount(F.when(condition, F.col("cost_gbp")))

    benchmarks = (
        daily.filter(target_date.isin(forecast_dates))
        .groupBy(*CAMPAIGN_KEYS, target_date.alias("day"))
        .agg(
            sum_spend_if(~is_history).alias("actual_gbp"),
            sum_spend_if(is_history).alias("naive_gbp"),
        )
    )
    zero_filled = {name: F.zeroifnull(name) for name in ("actual_gbp", "naive_gbp")}
    return forecasts.join(benchmarks, [*CAMPAIGN_KEYS, "day"], "left").withColumns(
        zero_filled
    )


def forecast_campaign_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    held_out_days: int = DAYS_PER_WEEK,
    level_days: int = LEVEL_WINDOW_DAYS,
    pattern_days: int = SEASONALITY_WINDOW_DAYS,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Forecast a week of daily spend per campaign, by default as a backtest of the last week.

    With ``held_out_days=0``, the forecast starts on the run date.
    """
    period = before(run_date)
    facts = Views(spark, data_dir, warehouse_dir, rules).adgroup_facts(period)
    return forecast_week(
        facts, period.last - timedelta(held_out_days), level_days, pattern_days
    )
