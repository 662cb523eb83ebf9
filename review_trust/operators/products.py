"""Builds one canonical record per product from reviews whose attributes may conflict."""

from pyspark.sql import DataFrame

from review_trust.functions.columns import named
from review_trust.functions.scores import DEFAULT_WEIGHTS, Weights
from review_trust.operators.cleaning import UNKNOWN_CATEGORY
from review_trust.operators.skew import HotKeys
from review_trust.operators.trust import (
    PRODUCT_AND_PARENT,
    TOTAL_COLUMNS,
    TrustScores,
    product_scores,
    aggregate_review_totals,
)
from review_trust.runtime.scratch import checkpoint
from review_trust.schema import STARS


def compute_attribute_modes(
    rows: DataFrame, weight: str, **attributes: str
) -> DataFrame:
    """Compute each attribute's distinct count (`NAME_count`) and mode (`main_NAME`) per product.

    Nulls are ignored, and ties resolve to the first value in code point order.
    """
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in attributes.items())
    aggregations = {}
    for name in attributes:
        attribute_filter = f"FILTER (WHERE attribute = '{name}' AND value IS NOT NULL)"
        aggregations[f"{name}_count"] = f"count(*) {attribute_filter}"
        aggregations[f"main_{name}"] = (
            f"min_by(value, struct(-uses, value)) {attribute_filter}"
        )
    return (
        rows.selectExpr(
            "product_id",
            f"{weight} AS uses",
            f"stack({len(attributes)}, {stack_args}) AS (attribute, value)",
        )
        .groupBy("product_id", "attribute", "value")
        .agg(*named(uses="sum(uses)"))
        .groupBy("product_id")
        .agg(*named(**aggregations))
    )


def find_attribute_conflicts(reviews: DataFrame) -> DataFrame:
    """Return products whose reviews have conflicting parents, titles or known categories."""
    attributes = {
        "parent": "product_parent",
        "title": "product_title",
        "category": f"nullif(product_category, '{UNKNOWN_CATEGORY}')",
    }
    count_columns = [f"{name}_count" for name in attributes]
    return (
        compute_attribute_modes(reviews, weight="1", **attributes)
        .filter(f"greatest({', '.join(count_columns)}) > 1")
        .select("product_id", *count_columns, *(f"main_{name}" for name in attributes))
    )


def product_cards(scored: DataFrame, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Return each product's title, company, trust scores, star counts and most helpful review.

    Votes should be uncapped; otherwise all reviews above the outlier threshold would tie.
    """
    helpfulness_key = """struct(
        helpful_votes IS NULL, -CAST(helpful_votes AS BIGINT), -unix_date(review_date), review_id
    )"""
    star_counts = {
        f"stars_{stars}": f"count_if(star_rating = {stars})" for stars in STARS
    }
    totals = checkpoint(
        aggregate_review_totals(
            scored,
            [*PRODUCT_AND_PARENT, "product_title"],
            top_review=f"min({helpfulness_key}) FILTER (WHERE review_id IS NOT NULL)",
            **star_counts,
        )
    )
    attributes = compute_attribute_modes(
        totals, "review_count", title="product_title", parent="product_parent"
    ).selectExpr(
        "product_id", "main_title AS product_title", "main_parent AS product_parent"
    )
    products = product_scores(
        totals,
        weights,
        star_counts=f"array({', '.join(f'sum({name})' for name in star_counts)})",
        top_review_id="min(top_review).review_id",
    ).join(attributes, "product_id")
    trust = TrustScores(totals.select(*PRODUCT_AND_PARENT, *TOTAL_COLUMNS), weights)
    companies = trust.companies.select("product_parent", "final_company_score")
    return (
        HotKeys.find(totals, ["product_parent"])
        .lookup(products, companies)
        .select(
            "product_id",
            "product_title",
            "product_parent",
            "final_product_score",
            "final_company_score",
            "star_counts",
            "top_review_id",
        )
    )
