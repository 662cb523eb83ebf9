"""Readers for the input tables in a data folder, each stored as `NAME.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from review_trust.models.token_weights import WEIGHT_COLUMNS
from review_trust.schema import REVIEW_COLUMNS, require_columns

_SCHEMAS = {
    "json_reviews": "line_text string",
    "product_listings": (
        "listing_id bigint, parent_asin string, main_category string, "
        "categories array<string>, store string"
    ),
    "sentiment_model": ", ".join(
        ["token string", *(f"{name} double" for name in WEIGHT_COLUMNS)]
    ),
}


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the untyped export with `arrived_at` timestamps. Raise if a review column is missing."""
    return require_columns(
        spark.read.parquet(f"{data_dir}/raw_reviews.parquet"), REVIEW_COLUMNS
    )


def load_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the second source's reviews as one JSON string per row."""
    return _read(spark, data_dir, "json_reviews")


def product_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the second source's product catalog."""
    return _read(spark, data_dir, "product_listings")


def token_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weights of the five-class token model."""
    return _read(spark, data_dir, "sentiment_model")


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
