"""Robustness checks for trust scores: alternative weightings, reviewer bias and confidence."""

from pyspark.sql import DataFrame, SparkSession

from review_trust.operators import alternatives, customers
from review_trust.operators.cleaning import clean_reviews, get_all_marketplace_reviews
from review_trust.operators.families import compute_family_scores
from review_trust.operators.stated_ratings import with_product_rating
from review_trust.operators.versions import compare_latest_version_scores
from review_trust.queries.common import load_reviews, load_scored, load_scorer
from review_trust.sources.inputs import raw_reviews


def verified_only_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product scores from verified purchases only with the baseline scores."""
    return alternatives.score_by_verification(load_scored(spark, data_dir))


def helpful_weighted_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product scores with reviews weighted by helpfulness."""
    clean_df = clean_reviews(raw_reviews(spark, data_dir))
    return alternatives.score_by_helpfulness(
        load_scorer(spark, data_dir).score(clean_df)
    )


def one_voice_per_customer_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product scores that count each customer once, regardless of review count."""
    return alternatives.score_by_unique_customer(load_scored(spark, data_dir))


def recency_weighted_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product scores with review weights that decay with a one-year half-life."""
    return alternatives.score_by_recency(load_scored(spark, data_dir))


def latest_version_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product scores before and after deduplicating reviews to their latest version."""
    return compare_latest_version_scores(
        load_reviews(spark, data_dir), load_scorer(spark, data_dir)
    )


def marketplace_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product scores per marketplace to show what the US-only filter excludes."""
    reviews = get_all_marketplace_reviews(raw_reviews(spark, data_dir))
    return alternatives.score_by_marketplace(
        load_scorer(spark, data_dir).score(reviews)
    )


def review_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned review's star rating with its product's mean rating."""
    reviews = load_reviews(spark, data_dir).select(
        "review_id", "product_id", "star_rating"
    )
    return with_product_rating(reviews)


def trust_score_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's 95% confidence interval and a score adjusted for small samples."""
    return alternatives.score_with_confidence(load_scored(spark, data_dir))


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's activity and rating deviation from other customers."""
    return customers.build_customer_profiles(load_reviews(spark, data_dir))


def reviewer_adjusted_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product scores adjusted for consistently lenient or harsh reviewers."""
    return customers.compute_leniency_adjusted_scores(load_scored(spark, data_dir))


def product_family_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one score per family of parent IDs connected by shared products."""
    return compute_family_scores(load_scored(spark, data_dir))
