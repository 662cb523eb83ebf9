"""Scores reviews as they arrive, and raises alerts on those far below their product's score."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from review_trust.functions.columns import double, named
from review_trust.functions.scores import DEFAULT_WEIGHTS, Weights, round_score
from review_trust.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_reviews,
    usable_reviews,
)
from review_trust.operators.sentiment import Scorer
from review_trust.operators.skew import HotKeys
from review_trust.operators.votes import Fences
from review_trust.schema import STARS, VOTE_COLUMNS
from review_trust.sources.appends import AppendTable
from review_trust.streaming.deliveries import StreamSettings

_REVIEW_KEY_COLUMNS = ("review_id", "product_id", "review_date")


def score_deliveries(
    deliveries: DataFrame,
    fences: Fences,
    scorer: Scorer,
    table: AppendTable,
    settings: StreamSettings,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append cleaned reviews with sentiment scores, capping votes at the pre-fitted `fences`."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(batch_id, scorer.score(batch_df).drop("review_body"))

    clean_df = clean_reviews(deliveries, rules, fences)
    input_df = clean_df.select(
        *_REVIEW_KEY_COLUMNS, "star_rating", *VOTE_COLUMNS, "review_body"
    )
    return settings.for_each_batch("scoring", input_df, table.folder, write_batch)


def raise_trust_alerts(
    deliveries: DataFrame,
    published_df: DataFrame,
    scorer: Scorer,
    table: AppendTable,
    settings: StreamSettings,
    min_drop: float = 2,
    weights: Weights = DEFAULT_WEIGHTS,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append alerts for reviews scoring more than `min_drop` below their product's published score.

    Reviews whose star rating rules out an alert, even with worst-case sentiment and the highest
    published score, are filtered out before model inference.
    """
    scores = published_df.select(
        "product_id", *named(published_score="final_product_score")
    )
    max_score = double(scores.selectExpr("max(published_score)").first()[0])
    score_bounds = ", ".join(
        weights.blend(sentiment=str(bound)) for bound in (STARS[0], STARS[-1])
    )
    candidates = usable_reviews(deliveries, rules).filter(
        f"{max_score} - least({score_bounds}) >= {double(min_drop)}"
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = scorer.score(batch_df).select(
            *_REVIEW_KEY_COLUMNS, *named(review_score=weights.blend())
        )
        alerts = (
            HotKeys.find(batch_df, ["product_id"])
            .lookup(scored_df, scores, "inner")
            .filter(
                f"{round_score('published_score - review_score')} > {double(min_drop)}"
            )
        )
        table.add(
            batch_id,
            alerts.select(*_REVIEW_KEY_COLUMNS, "review_score", "published_score"),
        )

    input_df = candidates.select(*_REVIEW_KEY_COLUMNS, "star_rating", "review_body")
    return settings.for_each_batch("alerts", input_df, table.folder, write_alerts)
