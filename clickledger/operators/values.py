"""Twelve-month revenue, costs and lifetime value (LTV) per user, from the upstream LTV models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.periods import Period
from clickledger.operators.joins import join_lookup
from clickledger.schemas import PAID_AT

STANDARD_MODEL = "standard"
RESPONSIVE_MODEL = "responsive"
LTV_COLUMNS = ("ltr_12m", "costs_12m", "ltv_12m")


def select_model_ltv(user_ltv: DataFrame, model: str = STANDARD_MODEL) -> DataFrame:
    """Select ``user_id`` and the three LTV columns for one model."""
    model_ltv = user_ltv.filter(F.col("model") == model)
    return model_ltv.select(F.col("id_user").alias("user_id"), *LTV_COLUMNS)


def pivot_ltv_models(user_ltv: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Pivot both current models to ``<model>_ltr`` and ``<model>_costs``, optionally for ``users`` only."""
    models = [STANDARD_MODEL, RESPONSIVE_MODEL]
    pivot_aggs = [
        F.max(F.when(F.col("model") == model, F.col(f"{name}_12m"))).alias(
            f"{model}_{name}"
        )
        for model in models
        for name in ("ltr", "costs")
    ]
    model_ltv = user_ltv.filter(F.col("model").isin(models)).withColumnRenamed(
        "id_user", "user_id"
    )
    if users is not None:
        model_ltv = model_ltv.join(
            users.select("user_id").distinct(), "user_id", "semi"
        )
    return model_ltv.groupBy("user_id").agg(*pivot_aggs)


def with_current_ltv(
    attribution: DataFrame, ltv: DataFrame, paid_period: Period
) -> DataFrame:
    """Overwrite the LTV columns of rows paid in ``paid_period``; users missing from ``ltv`` get nulls.

    Fails if any of those users has multiple LTV rows, since the correct value is ambiguous.
    """
    payers = (
        attribution.filter(paid_period.has_time(PAID_AT)).select("user_id").distinct()
    )
    payer_ltv = ltv.join(payers, "user_id", "semi")
    ltv_per_user = payer_ltv.groupBy("user_id").agg(
        F.count("*").alias("n_values"),
        *(F.max(name).alias(f"new_{name}") for name in LTV_COLUMNS),
    )
    duplicate_error = F.raise_error(
        F.format_string("User %s has several lifetime values", "user_id")
    )
    refreshed_cols = {
        name: F.when(~paid_period.has_time(PAID_AT), F.col(name))
        .when(F.col("n_values") > 1, duplicate_error)
        .otherwise(F.col(f"new_{name}"))
        for name in LTV_COLUMNS
    }
    joined = join_lookup(attribution, ltv_per_user, ["user_id"])
    return joined.withColumns(refreshed_cols).select(*attribution.columns)
