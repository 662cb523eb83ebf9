"""Catalog enrichment for the second review source: categories, brands and the category tree."""

from pyspark.sql import DataFrame

from review_trust.functions.columns import named
from review_trust.functions.scores import DEFAULT_WEIGHTS, Weights
from review_trust.operators.cleaning import UNKNOWN_CATEGORY
from review_trust.operators.skew import lookup
from review_trust.operators.trust import (
    PRODUCT_AND_PARENT,
    rollup_totals,
    aggregate_review_totals,
)
from review_trust.runtime.scratch import checkpoint


def get_latest_listings(listings: DataFrame, **fields: str) -> DataFrame:
    """Evaluate the named SQL expressions on the latest listing for each `product_parent`."""
    return (
        listings.filter("parent_asin IS NOT NULL")
        .groupBy(*named(product_parent="parent_asin"))
        .agg(
            *named(
                **{name: f"max_by({expr}, listing_id)" for name, expr in fields.items()}
            )
        )
    )


def with_category(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Add each review's `product_category` from the catalog."""
    categories = get_latest_listings(listings, listed_category="trim(main_category)")
    return lookup(reviews, categories, ["product_parent"]).select(
        *reviews.columns,
        *named(product_category=f"coalesce(listed_category, '{UNKNOWN_CATEGORY}')"),
    )


def compute_brand_scores(
    scored: DataFrame, listings: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute review volume and trust score per brand. Unknown brands are grouped under null."""
    brands = get_latest_listings(listings, brand="nullif(lower(trim(store)), '')")
    totals = checkpoint(aggregate_review_totals(scored, PRODUCT_AND_PARENT))
    return (
        lookup(totals, brands, ["product_parent"])
        .groupBy("brand")
        .agg(
            *named(
                review_count="sum(review_count)",
                product_count="count(DISTINCT product_id)",
                avg_rating="sum(rating_sum) / sum(review_count)",
                avg_sentiment="sum(sentiment_sum) / sum(review_count)",
                brand_score=weights.of_totals(),
            )
        )
    )


def compute_category_tree_scores(
    scored: DataFrame, listings: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute review volume and trust score for every node of the category tree.

    Paths end before their first null. Reviews are pre-aggregated by full path before being
    rolled up to its ancestors.
    """
    end_flags = "transform(categories, entry -> entry IS NULL) || array(true)"
    path_length = f"int(array_position({end_flags}, true)) - 1"
    paths = get_latest_listings(listings, path=f"slice(categories, 1, {path_length})")
    totals = checkpoint(aggregate_review_totals(scored, ["product_parent"]))
    totals_with_path = lookup(
        totals, paths.filter("size(path) > 0"), ["product_parent"], "inner"
    )
    return (
        rollup_totals(totals_with_path, ["path"])
        .select("*", *named(path_depth="explode(sequence(1, size(path)))"))
        .groupBy(
            *named(category_path="array_join(slice(path, 1, path_depth), ' > ')"),
            "path_depth",
        )
        .agg(*named(review_count="sum(review_count)", trust_score=weights.of_totals()))
    )
