"""Rankings of products and companies by trust score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from review_trust.functions.columns import named
from review_trust.functions.scores import DEFAULT_WEIGHTS, Weights, round_score
from review_trust.operators.ordering import get_top_rows, with_rank_and_cume_dist
from review_trust.operators.skew import lookup
from review_trust.operators.trust import (
    TrustScores,
    compute_company_scores,
    product_scores,
    aggregate_review_totals,
    score_products,
)
from review_trust.runtime.scratch import checkpoint


def get_top_products(
    scored: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    limit: int = 10,
    min_reviews: int = 5,
) -> DataFrame:
    """Return each category's top-scoring products with at least `min_reviews` reviews in it."""
    totals = checkpoint(
        aggregate_review_totals(scored, ["product_category", "product_id"])
    )
    scores = product_scores(totals, weights).select("product_id", "final_product_score")
    eligible = lookup(
        totals.filter(f"review_count >= {min_reviews:d}"), scores, ["product_id"]
    )
    order_by = (
        f"{round_score('final_product_score')} DESC, review_count DESC, product_id"
    )
    return get_top_rows(eligible, limit, order_by, within=["product_category"]).select(
        "product_category", "place", "product_id", "review_count", "final_product_score"
    )


def rank_companies(scored: DataFrame, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Return each company's rank by trust score and the fraction of companies at or below it."""
    rated = TrustScores.of(scored, weights).rated.filter("product_parent IS NOT NULL")
    companies = compute_company_scores(rated, weights, product_count="count(*)").select(
        "product_parent", "review_count", "product_count", "final_company_score"
    )
    return with_rank_and_cume_dist(checkpoint(companies), "final_company_score")


def rank_products_by_blend(
    scored: DataFrame,
    rating_percents: Sequence[int] = (0, 30, 50, 70, 100),
    baseline: int = 70,
) -> DataFrame:
    """Score and rank products at each rating weight, with their rank gain over the baseline."""
    percents = ", ".join(
        f"{percent:d}" for percent in sorted({*rating_percents, baseline})
    )
    score_expr = """rating_percent / 100 * average_product_rating
        + (100 - rating_percent) / 100 * bert_sentiment_score"""
    blends = (
        checkpoint(score_products(scored))
        .select("*", *named(rating_percent=f"explode(array({percents}))"))
        .select("product_id", "rating_percent", *named(product_score=score_expr))
    )
    base_rank = f"max(IF(rating_percent = {baseline:d}, place, 0)) OVER (PARTITION BY product_id)"
    return with_rank_and_cume_dist(
        blends, "product_score", within=["rating_percent"]
    ).select(*blends.columns, "place", *named(places_gained=f"{base_rank} - place"))


def find_weakest_products(
    scored: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """For each multi-product company, find the product whose removal maximizes its score.

    Leave-one-out scores subtract each product from the company totals, avoiding a pairwise join.
    Decimal sums keep the remainder exact when one product has nearly all the reviews.
    """
    rated = TrustScores.of(scored, weights).rated
    score_sum = weights.blend("review_count * average_product_rating", "sentiment_sum")
    product_totals = rated.filter("product_parent IS NOT NULL").select(
        "product_parent",
        "product_id",
        *named(
            product_reviews="review_count",
            points=f"CAST({score_sum} AS DECIMAL(27, 13))",
        ),
    )
    company_totals = (
        product_totals.groupBy("product_parent")
        .agg(
            *named(
                all_reviews="sum(product_reviews)",
                all_points="sum(points)",
                size="count(*)",
            )
        )
        .filter("size > 1")
    )
    leave_one_out_score = (
        "try_divide(double(all_points - points), all_reviews - product_reviews)"
    )
    company_score = "max(double(all_points) / all_reviews)"
    sort_key = f"struct(-{round_score('score_without')}, product_id, product_reviews, score_without)"
    return (
        lookup(product_totals, company_totals, ["product_parent"], "inner")
        .select("*", *named(score_without=leave_one_out_score))
        .groupBy("product_parent")
        .agg(*named(final_company_score=company_score, weakest=f"min({sort_key})"))
        .select(
            "product_parent",
            "final_company_score",
            "weakest.product_id",
            "weakest.product_reviews",
            "weakest.score_without",
        )
    )
