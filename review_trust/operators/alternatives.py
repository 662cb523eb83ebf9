"""Alternative product scores that filter or weight reviews differently."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from review_trust.functions.columns import double, named
from review_trust.functions.scores import DEFAULT_WEIGHTS, Weights, clamp_score
from review_trust.operators.trust import aggregate_review_totals
from review_trust.runtime.scratch import checkpoint


def score_by_verification(
    scored: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Score each product over all reviews, verified purchases and the remaining reviews."""
    is_verified = "verified_purchase <=> 'Y'"
    return scored.groupBy("product_id").agg(
        *named(
            review_count="count(*)",
            verified_count=f"count_if({is_verified})",
            final_product_score=weights.of_reviews(),
            verified_score=weights.of_reviews(is_verified),
            other_score=weights.of_reviews(f"NOT {is_verified}"),
        )
    )


def score_by_helpfulness(
    scored: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Score each product, weighting reviews by 1 + helpful votes (ideally capped upstream)."""
    weight = "(1D + greatest(helpful_votes, 0))"
    return (
        scored.groupBy("product_id")
        .agg(
            *named(
                total_weight=f"sum({weight})",
                weighted_rating=f"sum({weight} * star_rating) / sum({weight})",
                weighted_sentiment=f"sum({weight} * bert_sentiment_score) / sum({weight})",
            )
        )
        .select(
            "*",
            *named(
                weighted_score=weights.blend("weighted_rating", "weighted_sentiment")
            ),
        )
    )


def score_by_unique_customer(
    scored: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Score each product, weighting customers equally regardless of their review count.

    Each review with a null `customer_id` counts as a separate customer.
    """
    return (
        scored.groupBy("product_id", "customer_id")
        .agg(
            *named(
                reviews="count(*)",
                voices="IF(customer_id IS NULL, count(*), 1)",
                score=weights.of_reviews(),
            )
        )
        .groupBy("product_id")
        .agg(
            *named(
                review_count="sum(reviews)",
                voice_count="sum(voices)",
                voice_score="sum(voices * score) / sum(voices)",
            )
        )
    )


def score_by_recency(
    scored: DataFrame, weights: Weights = DEFAULT_WEIGHTS, half_life_days: float = 365
) -> DataFrame:
    """Score each product with exponential time decay: weights halve every `half_life_days`.

    Age is relative to the product's latest review. Review dates are capped at `arrived_at`, so
    an erroneous date in the far future cannot make all other reviews look old.
    """
    dated = scored.select(
        "*", *named(day="least(review_date, CAST(arrived_at AS DATE))")
    )
    age_days = "datediff(max(day) OVER (PARTITION BY product_id), day)"
    return (
        aggregate_review_totals(dated, ["product_id", "day"])
        .select("*", *named(weight=f"pow(0.5D, {age_days} / {double(half_life_days)})"))
        .groupBy("product_id")
        .agg(
            *named(
                review_count="sum(review_count)",
                recent_weight="sum(weight * review_count)",
                final_product_score=weights.of_totals(),
                recent_score=f"""sum(weight * {weights.blend("rating_sum", "sentiment_sum")})
                    / sum(weight * review_count)""",
            )
        )
    )


def score_by_marketplace(
    scored: DataFrame, weights: Weights = DEFAULT_WEIGHTS, home: str = "US"
) -> DataFrame:
    """Score each product per marketplace, alongside its `home` marketplace and overall scores."""
    product_window = "PARTITION BY product_id"
    means = named(
        avg_rating="rating_sum / review_count",
        avg_sentiment="sentiment_sum / review_count",
    )
    score = F.expr(weights.blend("avg_rating", "avg_sentiment"))
    home_score = F.max(F.when(F.col("marketplace") == home, score))
    return (
        aggregate_review_totals(scored, ["product_id", "marketplace"])
        .select("*", *means)
        .select(
            "*",
            score.alias("marketplace_score"),
            home_score.over(Window.partitionBy("product_id")).alias(
                f"{home.lower()}_score"
            ),
            *named(overall_score=weights.of_totals(product_window)),
        )
        .drop("rating_sum", "sentiment_sum")
    )


def score_by_source(
    first_source: DataFrame,
    second_source: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Score each product from two sources of scored reviews, separately and combined."""
    columns = ["product_id", "star_rating", "bert_sentiment_score"]
    return (
        first_source.select(*columns, *named(is_first="true"))
        .unionByName(second_source.select(*columns, *named(is_first="false")))
        .groupBy("product_id")
        .agg(
            *named(
                first_count="count_if(is_first)",
                second_count="count_if(NOT is_first)",
                first_score=weights.of_reviews("is_first"),
                second_score=weights.of_reviews("NOT is_first"),
                combined_score=weights.of_reviews(),
            )
        )
    )


def score_with_confidence(
    scored: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    z_value: float = 1.96,
    prior_reviews: float = 10,
) -> DataFrame:
    """Compute each product's score, confidence interval and Bayesian average.

    The Bayesian average adds `prior_reviews` pseudo-reviews at the global mean score.
    """
    products = checkpoint(
        scored.groupBy("product_id").agg(
            *named(
                review_count="count(*)",
                final_product_score=weights.of_reviews(),
                margin=f"{double(z_value)} * stddev_samp({weights.blend()}) / sqrt(count(*))",
            )
        )
    )
    score_sum = "review_count * final_product_score"
    prior = double(prior_reviews)
    global_mean = products.selectExpr(f"sum({score_sum}) / sum(review_count)").scalar()
    return products.withColumn("overall", global_mean).select(
        "product_id",
        "review_count",
        "final_product_score",
        *named(
            lower_bound=clamp_score("final_product_score - margin"),
            upper_bound=clamp_score("final_product_score + margin"),
            smoothed_score=f"({score_sum} + {prior} * overall) / (review_count + {prior})",
        ),
    )
