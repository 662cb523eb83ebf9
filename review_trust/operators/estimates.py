"""Approximate metrics from sketches and samples, for when exact results are too expensive."""

import math

from pyspark.sql import DataFrame

from review_trust.functions.columns import double, named
from review_trust.functions.scores import DEFAULT_WEIGHTS, Weights
from review_trust.operators.ordering import get_top_rows, estimate_weighted_quantiles
from review_trust.operators.sentiment import Scorer
from review_trust.operators.skew import lookup
from review_trust.operators.trust import product_scores, aggregate_review_totals
from review_trust.runtime.scratch import checkpoint, spill

# 16,384 registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# Pre-merge each group's sketches in this many buckets, so that no single task merges them all.
_MERGE_BUCKETS = 256
_MERGE_BUCKET_EXPR = f"spark_partition_id() % {_MERGE_BUCKETS}"
_OVERSAMPLING = 2


def estimate_distinct_counts(reviews: DataFrame) -> DataFrame:
    """Estimate distinct customers and products per category and year, per category and overall.

    HyperLogLog sketches are built once at the finest grain, then unioned for the rollup levels.
    """

    def build_sketch_expr(column: str) -> str:
        # Hash ids first, because the sketch ignores empty strings.
        hashed_id = f"IF({column} IS NULL, NULL, xxhash64({column}))"
        return f"hll_sketch_agg({hashed_id}, {_DISTINCT_SKETCH_BITS})"

    def build_estimate_expr(sketch_column: str) -> str:
        # Union the sketch with itself to make the estimate independent of insertion order.
        merged = f"hll_union_agg({sketch_column})"
        return f"hll_sketch_estimate(hll_union({merged}, {merged}))"

    return (
        reviews.select(
            "*", *named(review_year="year(review_date)", lane=_MERGE_BUCKET_EXPR)
        )
        .groupBy("product_category", "review_year", "lane")
        .agg(
            *named(
                size="count(*)",
                customers=build_sketch_expr("customer_id"),
                products=build_sketch_expr("product_id"),
            )
        )
        .rollup("product_category", "review_year")
        .agg(
            *named(
                review_count="sum(size)",
                customer_estimate=build_estimate_expr("customers"),
                product_estimate=build_estimate_expr("products"),
            )
        )
    )


def estimate_trust_quantiles(
    scored: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Estimate the p10, p50 and p90 product scores per category, weighted by review count."""
    totals = checkpoint(
        aggregate_review_totals(scored, ["product_category", "product_id"])
    )
    scores = product_scores(totals, weights).select("product_id", "final_product_score")
    return estimate_weighted_quantiles(
        lookup(totals, scores, ["product_id"]),
        keys=["product_category"],
        item="product_id",
        value="final_product_score",
        weight="review_count",
        shares={"p10": 0.1, "p50": 0.5, "p90": 0.9},
    )


def find_frequent_products(
    reviews: DataFrame, min_share: float = 0.02, max_error: float = 0.002
) -> DataFrame:
    """Find products with at least `min_share` of a category's reviews via a frequent-items sketch.

    Counts are off by at most `max_error` times the category size. There are no false negatives,
    but products within twice `max_error` below `min_share` may be included.
    """
    cutoff = min_share - max_error
    # The sketch error is below 3.5 / max_tracked, and at most 1 / cutoff products can qualify.
    max_tracked = math.ceil(3.5 / max_error)
    top_k = math.ceil(1 / (cutoff - max_error))
    return (
        reviews.select("*", *named(lane=_MERGE_BUCKET_EXPR))
        .groupBy("product_category", "lane")
        .agg(
            *named(
                size="count(*)",
                sketch=f"approx_top_k_accumulate(product_id, {max_tracked})",
            )
        )
        .groupBy("product_category")
        .agg(
            *named(
                category_reviews="sum(size)",
                sketch=f"approx_top_k_combine(sketch, {max_tracked})",
            )
        )
        .selectExpr("*", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(f"count >= {double(cutoff)} * category_reviews")
        .selectExpr(
            "product_category",
            "item AS product_id",
            "category_reviews",
            "count AS review_estimate",
        )
    )


def estimate_mean_sentiment(
    reviews: DataFrame, scorer: Scorer, sample_size: int = 500, seed: int = 0
) -> DataFrame:
    """Estimate mean sentiment per category, running inference only on a uniform sample."""
    return (
        scorer.score(_sample_texts(reviews, sample_size, seed))
        .groupBy("product_category", "review_count")
        .agg(
            *named(
                sample_size="count(*)", sentiment_estimate="avg(bert_sentiment_score)"
            )
        )
    )


def _sample_texts(reviews: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample the `size` texts with the lowest random draws per category, with its `review_count`.

    Rows are pre-filtered by a threshold on the draw, so only likely candidates are sorted. In
    the rare case that a category has too few candidates, sampling retries with a higher threshold.
    """
    counts = spill(
        reviews.groupBy("product_category").agg(*named(review_count="count(*)"))
    )
    target_count = counts.selectExpr(
        f"coalesce(sum(least(review_count, {size:d})), 0)"
    ).first()[0]
    texts = reviews.select(
        "product_category", "review_body", *named(draw=f"rand({seed:d})")
    )
    texts_with_counts = lookup(texts, counts, ["product_category"], match_nulls=True)
    threshold = _OVERSAMPLING * (size + 50)
    while True:
        candidates = texts_with_counts.filter(
            f"draw * review_count < {double(threshold)}"
        )
        sample = checkpoint(
            get_top_rows(candidates, size, "draw", within=["product_category"])
        )
        if sample.count() == target_count:
            return sample
        threshold *= 4
