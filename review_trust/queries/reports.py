"""Chart and dashboard metrics for review volume, ratings, sentiment and trust."""

from pyspark.sql import DataFrame, SparkSession

from review_trust.operators import reports
from review_trust.operators.complaints import find_distinctive_terms
from review_trust.operators.themes import find_complaint_themes
from review_trust.operators.trust import TrustScores
from review_trust.queries.common import load_reviews, load_scored


def top_categories(
    spark: SparkSession, data_dir: str, count: int = reports.TOP_BY_VOLUME
) -> DataFrame:
    """Return the categories with the most reviews."""
    return reports.get_top_categories_by_volume(load_reviews(spark, data_dir), count)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of reviews for each star rating."""
    return reports.compute_rating_distribution(load_reviews(spark, data_dir))


def trust_score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of product and company scores across all reviews."""
    return reports.compute_score_histograms(
        TrustScores.of(load_scored(spark, data_dir)).cells
    )


def top_trusted_categories(
    spark: SparkSession, data_dir: str, count: int = reports.TOP_BY_TRUST
) -> DataFrame:
    """Return the top categories by mean product trust score, with their mean company score."""
    trust = TrustScores.of(load_scored(spark, data_dir), detail=["product_category"])
    return reports.get_top_categories_by_trust(trust.cells, count)


def yearly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review volume and mean rating per year."""
    return reports.aggregate_ratings(
        load_reviews(spark, data_dir), review_year="year(review_date)"
    )


def monthly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review volume and mean rating per month."""
    return reports.aggregate_ratings(
        load_reviews(spark, data_dir),
        review_year="year(review_date)",
        review_month="month(review_date)",
    )


def verified_rating_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review volume and mean rating per raw `verified_purchase` value."""
    return reports.aggregate_ratings(
        load_reviews(spark, data_dir), verified_purchase="verified_purchase"
    )


def vine_rating_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ratings between Vine (free product) and non-Vine reviews."""
    return reports.compute_free_product_effect(load_reviews(spark, data_dir))


def category_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sentiment per category and year."""
    return reports.aggregate_sentiment(
        load_scored(spark, data_dir),
        product_category="product_category",
        review_year="year(review_date)",
    )


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of dashboard totals over category, year and verified purchase."""
    return reports.build_dashboard_cube(load_scored(spark, data_dir))


def category_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that distinguish each category's negative reviews from negative reviews overall."""
    return find_distinctive_terms(load_reviews(spark, data_dir))


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring topics in negative reviews and which ones affect each category's trust."""
    return find_complaint_themes(load_reviews(spark, data_dir))
