"""Queries over the second source: newer reviews in JSON Lines format and their product catalog."""

from pyspark.sql import DataFrame, SparkSession

from review_trust.operators import catalog
from review_trust.operators.alternatives import score_by_source
from review_trust.plans.json_ingest import ingest_json_reviews
from review_trust.queries.common import load_reviews, load_scorer, get_or_create_store
from review_trust.sources.inputs import load_json_lines, product_listings
from review_trust.sources.json_lines import json_reviews
from review_trust.sources.stores import TableStore


def json_review_ingest(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Ingest JSON reviews, enrich them with their category, and quarantine invalid lines."""
    lines = load_json_lines(spark, data_dir)
    listings = product_listings(spark, data_dir)
    return ingest_json_reviews(lines, listings, get_or_create_store(spark, store))


def two_source_product_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's combined and per-source scores."""
    scorer = load_scorer(spark, data_dir)
    export_df = load_reviews(spark, data_dir)
    json_df = json_reviews(load_json_lines(spark, data_dir))
    return score_by_source(scorer.score(export_df), scorer.score(json_df))


def brand_trust_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trust scores per brand, using brand names from the catalog."""
    return catalog.compute_brand_scores(
        _load_scored(spark, data_dir), product_listings(spark, data_dir)
    )


def category_tree_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review counts and trust scores for each node of the catalog's category tree."""
    listings = product_listings(spark, data_dir)
    return catalog.compute_category_tree_scores(_load_scored(spark, data_dir), listings)


def _load_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_scorer(spark, data_dir).score(
        json_reviews(load_json_lines(spark, data_dir))
    )
