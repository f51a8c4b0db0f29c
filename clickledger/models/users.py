"""User-level models for payment probability and revenue.

Both are linear models on hashed categorical features, so model size is independent of cardinality
and unseen categories are handled safely. Each job saves its model to the warehouse, scores with the
saved copy and records its error alongside a simple baseline's in the ``model_errors`` table.
"""

import logging
from datetime import date, timedelta
from uuid import uuid4

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.labels import business_flag
from clickledger.functions.periods import Period, seconds_between
from clickledger.functions.text import extract_url_path
from clickledger.functions.tracking import engine_from_visit
from clickledger.operators.joins import join_lookup
from clickledger.operators.values import select_model_ltv
from clickledger.operators.visits import CATEGORY_COLUMN, URL_COLUMN
from clickledger.schemas import DOUBLE, LONG, PAID_AT, TEXT, schema
from clickledger.settings import DEFAULT_RUN_DATE
from clickledger.sources.folders import materialize
from clickledger.sources.inputs import Inputs
from clickledger.sources.tables import Table
from clickledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PAYMENT_HORIZON_DAYS = 10
SCORING_WINDOW_DAYS = 30

HASH_BUCKETS = 2**14
# Regularization strength: shrinks each coefficient towards 0 with the weight of about this many users.
PRIOR_USERS = 5.0
MIN_PROBABILITY = 1e-6

MODEL_ERRORS = schema(
    model=TEXT,
    saved_at=TEXT,
    metric=TEXT,
    n_users=LONG,
    error=DOUBLE,
    baseline_error=DOUBLE,
)


def model_errors(warehouse: Warehouse) -> Table:
    """Return the table with one row per fitted model and its error on the scored users."""
    return warehouse.table("model_errors", MODEL_ERRORS)


def _first_visit_features() -> dict[str, Column]:
    """Return aggregate expressions for first-visit features, taking the minimum on conflicts."""
    return {
        "platform": F.min("creation_platform"),
        "channel": F.min("attr_category_level_2"),
        "country": F.min("cntry_first_address"),
        "engine": F.min(engine_from_visit(F.col(CATEGORY_COLUMN), F.col(URL_COLUMN))),
        "page": F.min(extract_url_path(F.col(URL_COLUMN))),
    }


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _fit_and_save(
    estimator: Estimator, train_df: DataFrame, path: str
) -> PipelineModel:
    """Fit ``label`` on all other columns, save the model to ``path`` and return the reloaded copy."""
    feature_cols = [name for name in train_df.columns if name != "label"]
    hasher = FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
        numFeatures=HASH_BUCKETS,
    )
    # Two dummy rows with null features keep the fit defined for empty input or a constant label.
    dummy_df = train_df.sparkSession.sql("VALUES (0D), (1D) AS anchors(label)")
    train_df = train_df.unionByName(dummy_df, allowMissingColumns=True)
    estimator.setParams(
        regParam=PRIOR_USERS / train_df.count(), standardization=False, tol=1e-5
    )
    Pipeline(stages=[hasher, estimator]).fit(train_df).save(path)
    return PipelineModel.load(path)


def _record_model_errors(
    warehouse: Warehouse,
    errors: DataFrame,
    model_name: str,
    model_path: str,
    metric: str,
) -> None:
    metadata = {
        "model": F.lit(model_name),
        "saved_at": F.lit(model_path),
        "metric": F.lit(metric),
    }
    mean_errors = errors.dropna().agg(
        F.count("*").alias("n_users"),
        *(F.avg(name).alias(name) for name in errors.columns),
    )
    table = model_errors(warehouse)
    previous_version = table.published().version
    table.append(mean_errors.withColumns(metadata))
    log.info("Fitted %s", table.read(after_version=previous_version).first().asDict())


def build_labelled_signups(
    first_visits: DataFrame, horizon_days: int = PAYMENT_HORIZON_DAYS
) -> DataFrame:
    """Return each user's signup time, features and a ``label`` for payment within the horizon."""
    signed_up = F.min("date_user_created")
    paid_within_horizon = (
        seconds_between(signed_up, F.min(PAID_AT)) <= horizon_days * 86_400
    )
    outcome = {
        "signed_up": signed_up,
        "label": F.when(paid_within_horizon, 1).otherwise(0),
    }
    return first_visits.groupBy("id_user").agg(
        *_alias_columns({**outcome, **_first_visit_features()})
    )


def predict_payment(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    include_undecided: bool = False,
) -> DataFrame:
    """Predict the probability of payment within ten days for the last month's signups.

    The model is trained only on users whose outcome was known at the start of that month. With
    ``include_undecided``, signups still within their ten days are also scored, but never evaluated.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    horizon = timedelta(PAYMENT_HORIZON_DAYS + 1)
    scoring_start = run_date - timedelta(SCORING_WINDOW_DAYS)
    users = materialize(
        build_labelled_signups(Inputs(spark, data_dir).read("first_visits"))
    )
    train_df = users.filter(Period(last=scoring_start - horizon).has_time("signed_up"))

    path = warehouse.path(f"models/payment-{uuid4().hex[:8]}")
    estimator = LogisticRegression(probabilityCol="odds")
    model = _fit_and_save(estimator, train_df.drop("id_user", "signed_up"), path)
    probability = MIN_PROBABILITY + vector_to_array("odds")[1] * (
        1 - 2 * MIN_PROBABILITY
    )
    scored_df = model.transform(
        users.filter(Period(first=scoring_start).has_time("signed_up"))
    )
    scored_df = scored_df.select(
        "id_user", "signed_up", "platform", "label", probability.alias("p")
    )
    eval_df = scored_df.filter(Period(last=run_date - horizon).has_time("signed_up"))

    smoothed_rate = F.expr("(sum(label) + 1) / (count(*) + 2) AS rate")
    baseline_rates = train_df.groupBy("platform").agg(smoothed_rate)
    losses = join_lookup(
        eval_df, baseline_rates, ["platform"], nulls_match=True
    ).selectExpr(
        "-ln(abs(1 - label - p)) AS error",
        "-ln(abs(1 - label - coalesce(rate, 0.5D))) AS baseline_error",
    )
    _record_model_errors(warehouse, losses, "payment", path, "log loss")
    result = scored_df if include_undecided else eval_df
    return result.selectExpr("id_user", "label", "p AS probability")


def payers(
    user_meta: DataFrame, first_visits: DataFrame, user_ltv: DataFrame
) -> DataFrame:
    """Return each paying user's payment time, features and revenue under the standard model."""
    profile_aggs = {
        "paid_at": F.min("transfer_date"),
        "business": F.max(business_flag(F.col("profile_type"))),
        "country": F.min("profile_country"),
    }
    visit_aggs = {
        name: _first_visit_features()[name]
        for name in ("platform", "channel", "engine")
    }
    profiles = (
        user_meta.groupBy("user_id")
        .agg(*_alias_columns(profile_aggs))
        .dropna(subset="paid_at")
    )
    visits = first_visits.groupBy(F.col("id_user").alias("user_id")).agg(
        *_alias_columns(visit_aggs)
    )
    revenue = select_model_ltv(user_ltv).selectExpr("user_id", "ltr_12m AS actual_ltr")
    return profiles.join(visits, "user_id", "left").join(revenue, "user_id", "left")


def predict_ltv(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Predict twelve-month revenue for the last month's payers from features known at payment.

    Revenue is long-tailed and feature effects are multiplicative, so the label is transformed with
    asinh, which is log-like but handles zero and refunds. Predictions are typical values, not means.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tables = map(
        Inputs(spark, data_dir).read, ("user_meta", "first_visits", "user_ltv")
    )
    users = materialize(payers(*tables))
    is_recent = Period(first=run_date - timedelta(SCORING_WINDOW_DAYS)).has_time(
        "paid_at"
    )
    train_df = users.filter(~is_recent).dropna(subset="actual_ltr")

    path = warehouse.path(f"models/revenue-{uuid4().hex[:8]}")
    labelled_df = train_df.withColumn("label", F.asinh("actual_ltr"))
    estimator = LinearRegression(solver="l-bfgs")
    model = _fit_and_save(
        estimator, labelled_df.drop("user_id", "paid_at", "actual_ltr"), path
    )
    scored_df = model.transform(users.filter(is_recent)).selectExpr(
        "user_id", "business", "actual_ltr", "sinh(prediction) AS predicted_ltr"
    )

    class_means = train_df.groupBy("business").agg(
        F.avg("actual_ltr").alias("class_mean")
    )
    errors = join_lookup(scored_df, class_means, ["business"]).selectExpr(
        "abs(actual_ltr - predicted_ltr) AS error",
        "abs(actual_ltr - coalesce(class_mean, 0)) AS baseline_error",
    )
    _record_model_errors(warehouse, errors, "revenue", path, "mean absolute error")
    return scored_df.drop("business")
