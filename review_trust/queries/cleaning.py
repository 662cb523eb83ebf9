"""Cleaning and data quality queries for the raw export."""

from pyspark.sql import DataFrame, SparkSession

from review_trust.operators import cleaning, products, quality, votes
from review_trust.plans.publish import publish_reviews
from review_trust.queries.common import load_reviews, get_or_create_store
from review_trust.schema import REVIEW_COLUMNS
from review_trust.sources.inputs import raw_reviews
from review_trust.sources.stores import TableStore


def standardize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and normalize the raw columns, dropping rows without a product."""
    return cleaning.standardize(raw_reviews(spark, data_dir)).select(*REVIEW_COLUMNS)


def review_master_build(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Overwrite the `review_master` table with the clean reviews."""
    clean = cleaning.clean_reviews(raw_reviews(spark, data_dir))
    return publish_reviews(clean, get_or_create_store(spark, store))


def rejected_reviews(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Quarantine rows rejected by cleaning and return the reason and relevant raw values."""
    rejected = cleaning.get_rejected_rows(raw_reviews(spark, data_dir))
    return (
        get_or_create_store(spark, store)
        .replace("rejected_reviews", rejected)
        .select(
            "review_id",
            "product_id",
            "marketplace",
            "review_date",
            "star_rating",
            "reason",
        )
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each stage of the job."""
    return cleaning.stage_counts(raw_reviews(spark, data_dir))


def vote_clipping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outlier fences for both vote columns and the amount removed by clipping."""
    return votes.clipping_report(
        cleaning.get_home_marketplace_reviews(raw_reviews(spark, data_dir))
    )


def vote_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the outlier fences for both vote columns using a quantile sketch."""
    return votes.approximate_fences(
        cleaning.get_home_marketplace_reviews(raw_reviews(spark, data_dir))
    )


def category_vote_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vote outlier fences per category to show where the global fence is too tight or loose."""
    return votes.category_fences(
        cleaning.get_home_marketplace_reviews(raw_reviews(spark, data_dir))
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: missing values, distinct values, lengths and most frequent value."""
    return quality.profile_columns(raw_reviews(spark, data_dir))


def review_rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the data quality rules that cleaning assumes but does not enforce."""
    return quality.count_rule_violations(
        cleaning.standardize(raw_reviews(spark, data_dir))
    )


def repeated_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate review IDs. A version count of one indicates exact duplicates."""
    return quality.find_duplicate_ids(raw_reviews(spark, data_dir))


def product_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with conflicting parents, titles or categories, and the resolved values."""
    return products.find_attribute_conflicts(load_reviews(spark, data_dir))


def delivery_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected and late-arriving rows per arrival month, flagging spikes in rejections."""
    return quality.compute_delivery_quality(raw_reviews(spark, data_dir))
