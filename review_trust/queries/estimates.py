"""Approximate queries with error bounds."""

from pyspark.sql import DataFrame, SparkSession

from review_trust.operators import estimates
from review_trust.queries.common import load_reviews, load_scored, load_scorer


def distinct_reviewers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and products per category and year, per category and overall."""
    return estimates.estimate_distinct_counts(load_reviews(spark, data_dir))


def trust_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of product trust scores per category."""
    return estimates.estimate_trust_quantiles(load_scored(spark, data_dir))


def dominant_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with at least 2% of a category's reviews, which can skew its mean scores."""
    return estimates.find_frequent_products(load_reviews(spark, data_dir))


def sampled_category_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's mean sentiment by scoring a random sample of 500 reviews."""
    return estimates.estimate_mean_sentiment(
        load_reviews(spark, data_dir), load_scorer(spark, data_dir)
    )
