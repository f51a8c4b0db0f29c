"""Data quality checks on user tables: invalid tracking ids, inconsistent rows and bad weights."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.tracking import (
    ID_FIELDS,
    parse_id,
    extract_raw_touch_ids,
    extract_raw_visit_ids,
)
from clickledger.operators.grouping import union_all
from clickledger.operators.touches import WEIGHT_COLUMNS, is_paid_touch
from clickledger.operators.visits import (
    CATEGORY_COLUMN,
    URL_COLUMN,
    filter_paid_search_visits,
)
from clickledger.schemas import PAID_AT
from clickledger.sources.inputs import Inputs

WEIGHT_TOLERANCE = 1e-6

USER_ISSUE_CONDITIONS = {
    "repeated_visit": "n_visits > 1",
    "repeated_meta": "n_profiles > 1",
    "missing_visit": "n_touches > 0 AND n_visits = 0",
    "missing_meta": "n_touches > 0 AND n_profiles = 0",
    "payment_mismatch": "n_visits > 0 AND n_profiles > 0 AND NOT (visit_paid <=> profile_paid)",
    "paid_before_signup": "paid_early",
}


def find_invalid_tracking_ids(first_visits: DataFrame, touches: DataFrame) -> DataFrame:
    """Return raw tracking ids that fail to parse, with counts of affected rows and users."""

    def unpivot_raw_ids(
        df: DataFrame, origin: str, raw_ids: dict[str, Column]
    ) -> DataFrame:
        tagged = df.withColumns({"origin": F.lit(origin), **raw_ids})
        return tagged.unpivot(
            ["origin", "user_id"], list(ID_FIELDS), "id_field", "raw_text"
        )

    visits = filter_paid_search_visits(first_visits).withColumnRenamed(
        "id_user", "user_id"
    )
    visit_ids = unpivot_raw_ids(
        visits,
        "first_visits",
        extract_raw_visit_ids(F.col(CATEGORY_COLUMN), F.col(URL_COLUMN)),
    )
    touch_id_columns = extract_raw_touch_ids(F.col("source"), F.col("campaign"))
    raw_id = F.col("raw_text")
    return (
        visit_ids.unionByName(
            unpivot_raw_ids(
                touches.filter(is_paid_touch()), "touches", touch_id_columns
            )
        )
        .filter(raw_id.isNotNull() & parse_id(raw_id).isNull())
        .groupBy("origin", "id_field", "raw_text")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("user_id").alias("n_users"))
    )


def audit_tracking_ids(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """List invalid campaign and ad-group ids in visits and touches; in strict mode, fail on any."""
    inputs = Inputs(spark, data_dir)
    invalid_ids = find_invalid_tracking_ids(
        inputs.read("first_visits"), inputs.read("touches")
    )
    if strict and (example := invalid_ids.first()):
        raise ValueError(
            f"Broken {example.id_field} in {example.origin}: {example.raw_text!r}"
        )
    return invalid_ids


def find_user_issues(
    first_visits: DataFrame, user_meta: DataFrame, touches: DataFrame
) -> DataFrame:
    """Return one row per user and matching issue in ``USER_ISSUE_CONDITIONS``."""
    visits = first_visits.selectExpr(
        "id_user AS user_id",
        "'visits' AS origin",
        f"{PAID_AT} AS visit_paid",
        f"{PAID_AT} < date_user_created AS paid_early",
    )
    profiles = user_meta.selectExpr(
        "user_id", "'profiles' AS origin", "transfer_date AS profile_paid"
    )
    user_touches = touches.dropna(subset="user_id").selectExpr(
        "user_id", "'touches' AS origin"
    )
    origins = ("visits", "profiles", "touches")
    users = (
        union_all([visits, profiles, user_touches])
        .groupBy("user_id")
        .agg(
            *(
                F.count_if(F.col("origin") == origin).alias(f"n_{origin}")
                for origin in origins
            ),
            F.min("visit_paid").alias("visit_paid"),
            F.min("profile_paid").alias("profile_paid"),
            F.max("paid_early").alias("paid_early"),
        )
    )
    issues = F.array(
        *(
            F.when(F.expr(condition), issue)
            for issue, condition in USER_ISSUE_CONDITIONS.items()
        )
    )
    return users.select(
        "user_id", F.explode(issues).alias("issue"), "n_touches"
    ).dropna()


def validate_user_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users that attribution would drop or duplicate, with the reason for each."""
    tables = map(Inputs(spark, data_dir).read, ("first_visits", "user_meta", "touches"))
    return find_user_issues(*tables)


def find_invalid_weights(
    touches: DataFrame, tolerance: float = WEIGHT_TOLERANCE
) -> DataFrame:
    """Return user-model pairs with a weight outside [0, 1] or a sum that is neither 0 nor 1."""
    model_stats = (
        F.struct(
            F.lit(model).alias("model"),
            F.count(model).alias("n_weights"),
            F.sum(model).alias("total"),
            F.count_if(~F.col(model).between(0, 1)).alias("n_out_of_range"),
        )
        for model in WEIGHT_COLUMNS
    )
    has_invalid_total = (F.abs("total") > tolerance) & (
        F.abs(F.col("total") - 1) > tolerance
    )
    return (
        touches.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(F.array(*model_stats).alias("models"))
        .select("user_id", F.inline("models"))
        .filter(has_invalid_total | (F.col("n_out_of_range") > 0))
    )


def audit_journey_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with invalid attribution weights before they distort reported user counts."""
    return find_invalid_weights(Inputs(spark, data_dir).read("touches"))
