"""Agreement metrics between star ratings and review text sentiment.

Pass only reviews with text: the others get a neutral score that says nothing about the model.
"""

from pyspark.sql import DataFrame

from review_trust.functions.columns import double, named
from review_trust.functions.scores import round_score

_RATING_SENTIMENT_GAP = "star_rating - bert_sentiment_score"


def build_confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count reviews by actual and predicted rating, with each cell's share of its actual rating."""
    predicted_stars = f"CAST(floor({round_score('bert_sentiment_score')} + 0.5) AS INT)"
    share = "review_count / sum(review_count) OVER (PARTITION BY star_rating)"
    return (
        scored.groupBy("star_rating", *named(text_stars=predicted_stars))
        .agg(*named(review_count="count(*)"))
        .select("*", *named(rating_share=share))
    )


def compute_category_agreement(scored: DataFrame) -> DataFrame:
    """Compute the mean absolute gap and correlation between rating and sentiment per category."""
    has_variance = f"""min(star_rating) < max(star_rating)
        AND {round_score("min(bert_sentiment_score)")} < {round_score("max(bert_sentiment_score)")}"""
    # Computed manually because `corr` raises on a constant column in ANSI mode.
    correlation = """try_divide(
        covar_pop(star_rating, bert_sentiment_score),
        stddev_pop(star_rating) * stddev_pop(bert_sentiment_score)
    )"""
    return scored.groupBy("product_category").agg(
        *named(
            review_count="count(*)",
            mean_abs_gap=f"avg(abs({_RATING_SENTIMENT_GAP}))",
            within_one_count=f"count_if({round_score(f'abs({_RATING_SENTIMENT_GAP})')} <= 1)",
            correlation=f"IF({has_variance}, greatest(-1, least(1, {correlation})), NULL)",
        )
    )


def find_contradicting_reviews(scored: DataFrame, min_gap: float = 2) -> DataFrame:
    """Return reviews whose rating and sentiment differ by over `min_gap`, and which is higher."""
    return scored.filter(
        f"{round_score(f'abs({_RATING_SENTIMENT_GAP})')} > {double(min_gap)}"
    ).select(
        "*",
        *named(
            mismatch=f"IF({_RATING_SENTIMENT_GAP} > 0, 'stars_higher', 'text_higher')"
        ),
    )


def find_inflated_products(
    scored: DataFrame, min_reviews: int = 5, min_gap: float = 1
) -> DataFrame:
    """Return products whose mean rating exceeds their mean sentiment by more than `min_gap`."""
    return (
        scored.groupBy("product_id")
        .agg(
            *named(
                review_count="count(*)",
                avg_rating="avg(star_rating)",
                avg_sentiment="avg(bert_sentiment_score)",
                rating_gap="avg(star_rating) - avg(bert_sentiment_score)",
            )
        )
        .filter(f"review_count >= {min_reviews:d}")
        .filter(f"{round_score('rating_gap')} > {double(min_gap)}")
    )
