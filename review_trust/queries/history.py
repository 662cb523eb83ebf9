"""Trust score and review volume trends over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from review_trust.operators import history
from review_trust.queries.common import CUTOFF, load_reviews, load_scored


def product_trust_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's cumulative and trailing 12-month scores by month."""
    return history.compute_monthly_product_trust(load_scored(spark, data_dir))


def company_trust_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's yearly score and its trend direction."""
    return history.compute_yearly_company_trust(load_scored(spark, data_dir))


def published_score_changes(
    spark: SparkSession, data_dir: str, published_on: date = CUTOFF
) -> DataFrame:
    """Find product scores that are new or have changed since the `published_on` snapshot."""
    return history.find_score_changes_since(load_scored(spark, data_dir), published_on)


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with a spike in a product's review volume that may distort its score."""
    return history.burst_days(load_reviews(spark, data_dir))


def burst_free_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of review bursts on the scores of affected products."""
    return history.score_without_bursts(load_scored(spark, data_dir))
