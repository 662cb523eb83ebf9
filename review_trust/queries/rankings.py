"""Product and company rankings by trust score."""

from pyspark.sql import DataFrame, SparkSession

from review_trust.operators import leaderboards
from review_trust.queries.common import load_scored


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's ten most trusted products with at least five reviews in that category."""
    return leaderboards.get_top_products(load_scored(spark, data_dir))


def company_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's rank and percentile by trust score."""
    return leaderboards.rank_companies(load_scored(spark, data_dir))


def weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product scores and ranks under different rating and sentiment weights."""
    return leaderboards.rank_products_by_blend(load_scored(spark, data_dir))


def company_weakest_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product that lowers each company's trust score the most."""
    return leaderboards.find_weakest_products(load_scored(spark, data_dir))
