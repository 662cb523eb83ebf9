"""Trust scores and review volume over time.

Reviews are pre-aggregated by period, so a window holds at most one row per calendar period,
regardless of how many reviews a product or company has.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from review_trust.functions.columns import named
from review_trust.functions.dates import is_before, month_index, month_start
from review_trust.functions.scores import DEFAULT_WEIGHTS, Weights, round_score
from review_trust.operators.trust import TrustScores, aggregate_review_totals


@dataclass(frozen=True)
class BurstRule:
    """Thresholds for detecting review bursts.

    A burst is a day with at least `min_reviews` reviews and more reviews than the preceding
    `lookback_days` days combined.
    """

    min_reviews: int = 5
    lookback_days: int = 30

    def mark(self, daily_counts: DataFrame) -> DataFrame:
        """Add `prior_count` and `is_burst` to review counts per product and day."""
        lookback_window = f"""PARTITION BY product_id ORDER BY unix_date(review_date)
            RANGE BETWEEN {self.lookback_days:d} PRECEDING AND 1 PRECEDING"""
        is_burst = (
            f"review_count >= {self.min_reviews:d} AND review_count > prior_count"
        )
        with_prior_count = daily_counts.select(
            "*",
            *named(
                prior_count=f"ifnull(sum(review_count) OVER ({lookback_window}), 0)"
            ),
        )
        return with_prior_count.select("*", *named(is_burst=is_burst))


DEFAULT_BURST_RULE = BurstRule()


def compute_monthly_product_trust(
    scored: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute cumulative and rolling 12-month scores for each product and month with reviews."""
    month_window = f"PARTITION BY product_id ORDER BY {month_index('month_start')}"
    with_month = scored.select("*", *named(month_start=month_start("review_date")))
    return aggregate_review_totals(with_month, ["product_id", "month_start"]).select(
        "product_id",
        "month_start",
        "review_count",
        *named(
            reviews_to_date=f"sum(review_count) OVER ({month_window})",
            score_to_date=weights.of_totals(month_window),
            score_12_months=weights.of_totals(f"{month_window} RANGE 11 PRECEDING"),
        ),
    )


def compute_yearly_company_trust(
    scored: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute each company's non-cumulative yearly score and its year-over-year direction."""
    with_year = scored.select("*", *named(review_year="year(review_date)"))
    previous_year_window = """PARTITION BY product_parent ORDER BY review_year
        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"""
    return (
        TrustScores.of(with_year, weights, within=["review_year"])
        .companies.filter("product_parent IS NOT NULL")
        .select(
            "product_parent",
            "review_year",
            "review_count",
            *named(
                company_score="final_company_score",
                previous_score=f"max(final_company_score) OVER ({previous_year_window})",
            ),
        )
        .select(
            "*", *named(direction=_change_direction("previous_score", "company_score"))
        )
    )


def find_score_changes_since(
    scored: DataFrame, published_on: date, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return products with a new or changed score from arrivals on or after `published_on`."""
    is_published = is_before("arrived_at", published_on)
    return (
        scored.groupBy("product_id")
        .agg(
            *named(
                old_score=weights.of_reviews(is_published),
                new_score=weights.of_reviews(),
                added_reviews=f"count_if(NOT {is_published})",
            )
        )
        .select(
            "product_id",
            "old_score",
            "new_score",
            *named(
                movement=f"coalesce({_change_direction('old_score', 'new_score')}, 'new')"
            ),
            "added_reviews",
        )
        .filter("added_reviews > 0 AND movement <> 'same'")
    )


def burst_days(reviews: DataFrame, rule: BurstRule = DEFAULT_BURST_RULE) -> DataFrame:
    """Return each product's burst days with their review counts and mean rating."""
    daily = reviews.groupBy("product_id", "review_date").agg(
        *named(
            review_count="count(*)",
            avg_rating="avg(star_rating)",
            verified_count="count_if(verified_purchase = 'Y')",
        )
    )
    columns = ["review_count", "prior_count", "avg_rating", "verified_count"]
    return (
        rule.mark(daily)
        .filter("is_burst")
        .select("product_id", "review_date", *columns)
    )


def score_without_bursts(
    scored: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    rule: BurstRule = DEFAULT_BURST_RULE,
) -> DataFrame:
    """Score each product that has bursts, both including and excluding its burst days.

    `calm_score` is null if all of the product's reviews fall on burst days.
    """
    score_sum = weights.blend("rating_sum", "sentiment_sum")
    non_burst = "FILTER (WHERE NOT is_burst)"
    return (
        rule.mark(aggregate_review_totals(scored, ["product_id", "review_date"]))
        .groupBy("product_id")
        .agg(
            *named(
                burst_days="count_if(is_burst)",
                burst_reviews="sum(review_count) FILTER (WHERE is_burst)",
                review_count="sum(review_count)",
                final_product_score=weights.of_totals(),
                calm_score=f"sum({score_sum}) {non_burst} / sum(review_count) {non_burst}",
            )
        )
        .filter("burst_days > 0")
    )


def _change_direction(old_score: str, new_score: str) -> str:
    """Build a SQL expression for 'up', 'down' or 'same'; null if either score is null."""
    change_sign = f"sign({round_score(new_score)} - {round_score(old_score)})"
    return f"CASE {change_sign} WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'same' END"
