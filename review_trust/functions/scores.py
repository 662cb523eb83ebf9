"""SQL expressions for ratings, sentiment and trust scores, which share a 1-5 scale."""

from dataclasses import dataclass

from review_trust.functions.columns import double

NEUTRAL_SCORE = 3.0


@dataclass(frozen=True)
class Weights:
    """Rating and sentiment weights for the trust score. They are used as given, not normalized."""

    rating: float = 0.7
    sentiment: float = 0.3

    def blend(
        self, rating: str = "star_rating", sentiment: str = "bert_sentiment_score"
    ) -> str:
        """Compute the trust score as a weighted sum of rating and sentiment, per review by default."""
        return f"({double(self.rating)} * ({rating}) + {double(self.sentiment)} * ({sentiment}))"

    def of_reviews(self, condition: str = "true") -> str:
        """Aggregate a group's reviews matching `condition` into a trust score; null if none match."""
        return self.blend(
            f"avg(star_rating) FILTER (WHERE {condition})",
            f"avg(bert_sentiment_score) FILTER (WHERE {condition})",
        )

    def of_totals(self, window: str | None = None) -> str:
        """Compute the trust score from pre-aggregated totals, per group or over `window` if given."""
        over_clause = f"OVER ({window})" if window else ""
        return self.blend(
            f"sum(rating_sum) {over_clause} / sum(review_count) {over_clause}",
            f"sum(sentiment_sum) {over_clause} / sum(review_count) {over_clause}",
        )


DEFAULT_WEIGHTS = Weights()


def clamp_score(score: str) -> str:
    """Clamp `score` to [1, 5], preserving nulls, which `least` and `greatest` would otherwise skip."""
    return f"CASE WHEN ({score}) IS NOT NULL THEN greatest(1, least(5, {score})) END"


def round_score(score: str) -> str:
    """Round to six decimal places so that summation order does not affect ranks or thresholds."""
    return f"round({score}, 6)"
