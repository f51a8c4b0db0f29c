"""K-means segmentation of ad groups by performance."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.measures import safe_divide
from clickledger.operators.series import ADGROUP_KEYS, sum_by_adgroup
from clickledger.plans.views import Views
from clickledger.schemas import DOUBLE, INT, LONG, schema
from clickledger.session import run_concurrently
from clickledger.settings import CURRENT_RULES, BusinessRules
from clickledger.sources.folders import materialize
from clickledger.sources.warehouse import Warehouse

NUM_SEGMENTS = 4
MIN_CLICKS = 100
NUM_RESTARTS = 4

RATE_FEATURES = {
    "ctr": ("clicks", "impressions"),
    "cpc": ("cost_gbp", "clicks"),
    "conversion_rate": ("conversions", "clicks"),
}
SEGMENT_CENTROIDS = schema(
    segment=INT, n_adgroups=LONG, **dict.fromkeys(RATE_FEATURES, DOUBLE)
)


def segment_adgroups(
    adgroup_facts: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    min_clicks: int = MIN_CLICKS,
) -> DataFrame:
    """Return the ``RATE_FEATURES`` and segment of each ad group with enough clicks to compare.

    Features are standardised so that none dominates because of its scale. K-means can converge to
    a poor local optimum, so it runs with several seeds and the lowest-cost model is kept.
    """
    is_eligible = (F.col("clicks") >= min_clicks) & (F.col("impressions") > 0)
    rates = [
        safe_divide(*operands).alias(name) for name, operands in RATE_FEATURES.items()
    ]
    adgroups = materialize(
        sum_by_adgroup(adgroup_facts).filter(is_eligible).select(*ADGROUP_KEYS, *rates)
    )

    moments = adgroups.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in RATE_FEATURES)
    ).first()
    z_scores = {
        f"{name}_score": (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(RATE_FEATURES, moments)
        if stddev
    }
    if not z_scores:
        return adgroups.withColumn("segment", F.lit(0))
    features_df = VectorAssembler(
        inputCols=list(z_scores), outputCol="features"
    ).transform(adgroups.withColumns(z_scores))
    estimators = (
        KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=0.005, predictionCol="segment"
        )
        for seed in range(NUM_RESTARTS)
    )
    models = run_concurrently(
        adgroups.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(*adgroups.columns, "segment")


def adgroup_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Cluster ad groups by CTR, CPC and conversion rate, and save the centroids."""
    segmented = segment_adgroups(
        Views(spark, data_dir, warehouse_dir, rules).adgroup_facts()
    )
    centroids = segmented.groupBy("segment").agg(
        F.count("*").alias("n_adgroups"),
        *(F.avg(name).alias(name) for name in RATE_FEATURES),
    )
    Warehouse(spark, warehouse_dir).table(
        "segment_centres", SEGMENT_CENTROIDS
    ).overwrite(centroids)
    return segmented
