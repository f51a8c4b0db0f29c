"""Keyword-level analyses: quality score changes, overlapping terms and heavy hitters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.functions.measures import lowest, safe_divide
from clickledger.functions.text import search_term
from clickledger.operators.cleaning import filter_active_rows
from clickledger.operators.facts import latest_loads
from clickledger.operators.grouping import sum_by
from clickledger.plans.views import Views

HEAVY_HITTER_MIN_SHARE = 0.005

_ADGROUP_ID_COLUMNS = ("campaign_id", "adgroup_id")


def _read_keyword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Views(spark, data_dir).report_rows("google_keyword")


def aggregate_term_impressions(keywords: DataFrame) -> DataFrame:
    """Sum impressions per account, search term and ad group, using each day's latest export."""
    keys = ["account", "term", *_ADGROUP_ID_COLUMNS]
    latest_rows = latest_loads(keywords, ("account", "day"), "exported_at")
    active_rows = filter_active_rows(latest_rows, "impressions").dropna(
        subset=_ADGROUP_ID_COLUMNS
    )
    terms = active_rows.withColumn("term", search_term(F.col("keyword"))).filter(
        "term != ''"
    )
    return sum_by(terms.select(*keys, "impressions"), keys)


def detect_quality_score_changes(keywords: DataFrame) -> DataFrame:
    """Return the days on which a keyword's quality score differs from its previous daily score.

    The daily score is the highest one in the keyword's latest export for that day.
    """
    keyword_keys = [*_ADGROUP_ID_COLUMNS, "keyword"]
    keyword_window = Window.partitionBy(*keyword_keys).orderBy("day")
    return (
        keywords.dropna(subset=[*keyword_keys, "quality_score"])
        .groupBy(*keyword_keys, "day")
        .agg(
            F.max(F.struct("exported_at", "quality_score")).quality_score.alias("score")
        )
        .withColumns(
            {
                f"previous_{name}": F.lag(name).over(keyword_window)
                for name in ("day", "score")
            }
        )
        .filter("score != previous_score")
    )


def keyword_quality_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which a keyword's quality score changed."""
    return detect_quality_score_changes(_read_keyword_report(spark, data_dir))


def find_overlapping_terms(keywords: DataFrame) -> DataFrame:
    """Find terms shared by multiple ad groups in an account, with the top ad group by impressions."""
    return (
        aggregate_term_impressions(keywords)
        .withColumn("shortfall", -F.col("impressions"))
        .groupBy("account", "term")
        .agg(
            F.count("*").alias("n_adgroups"),
            F.sum("impressions").alias("impressions"),
            *(
                lowest("shortfall", *_ADGROUP_ID_COLUMNS)[name].alias(f"leader_{name}")
                for name in _ADGROUP_ID_COLUMNS
            ),
            safe_divide(F.max("impressions"), F.sum("impressions")).alias(
                "leader_share"
            ),
        )
        .filter("n_adgroups > 1")
    )


def competing_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the search terms on which an account's ad groups compete with each other."""
    return find_overlapping_terms(_read_keyword_report(spark, data_dir))


def find_heavy_hitter_terms(
    keywords: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return the terms that account for at least ``min_share`` of all impressions.

    The counts are exact: partial aggregation reduces the shuffle to about one row per term and
    task, so a sketch would save little.
    """
    terms = sum_by(
        aggregate_term_impressions(keywords).select("term", "impressions"), ["term"]
    )
    terms_with_total = terms.withColumn(
        "total_impressions", terms.agg(F.sum("impressions")).scalar()
    )
    return terms_with_total.filter(
        safe_divide("impressions", "total_impressions") >= min_share
    )


def heavy_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the search terms that account for a large share of all impressions."""
    return find_heavy_hitter_terms(_read_keyword_report(spark, data_dir))
