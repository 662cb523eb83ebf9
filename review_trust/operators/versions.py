"""Product scores from only the latest version of each review."""

from pyspark.sql import DataFrame

from review_trust.functions.columns import named
from review_trust.functions.scores import DEFAULT_WEIGHTS, Weights
from review_trust.operators.sentiment import Scorer
from review_trust.operators.skew import lookup
from review_trust.runtime.scratch import spill
from review_trust.schema import VERSION_ORDER

_SCORE_INPUT_COLUMNS = ("product_id", "star_rating", "bert_sentiment_score")
_VERSION_ORDER_WITHOUT_BODY = [name for name in VERSION_ORDER if name != "review_body"]


def compare_latest_version_scores(
    reviews: DataFrame, scorer: Scorer, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return product scores before and after deduplicating on `review_id` by `VERSION_ORDER`.

    Rows with a null review ID are always included. Text is shuffled only for the rare reviews
    whose latest versions tie on everything but the text and have different sentiment scores.
    """
    scored = scorer.score(reviews).select(
        "review_id", *_VERSION_ORDER_WITHOUT_BODY, "bert_sentiment_score"
    )
    scored = spill(scored)
    order_by = ", ".join(_VERSION_ORDER_WITHOUT_BODY)
    sentiment_bounds = (
        scored.dropna(subset="review_id")
        .groupBy("review_id")
        .agg(
            *named(
                kindest=f"max(struct({order_by}, bert_sentiment_score))",
                harshest=f"-max(struct({order_by}, -bert_sentiment_score AS negated)).negated",
            )
        )
    )
    needs_tiebreak = named(is_contested="kindest.bert_sentiment_score <> harshest")
    candidates = spill(
        sentiment_bounds.select("review_id", "kindest.*", *needs_tiebreak)
    )
    latest = candidates.filter("NOT is_contested").select(*_SCORE_INPUT_COLUMNS)
    if not (
        tied_ids := spill(candidates.filter("is_contested").select("review_id"))
    ).isEmpty():
        tied_groups = lookup(reviews, tied_ids, ["review_id"], "left_semi").groupBy(
            "review_id"
        )
        resolved = tied_groups.agg(
            *named(won=f"max(struct({order_by}, review_body))")
        ).select("won.*")
        latest = latest.union(scorer.score(resolved).select(*_SCORE_INPUT_COLUMNS))

    all_versions = scored.select(
        *_SCORE_INPUT_COLUMNS, *named(is_row="true", is_latest="review_id IS NULL")
    )
    all_are_latest = "count_if(is_row) = count_if(is_latest)"
    baseline_score = weights.of_reviews("is_row")
    latest_score = weights.of_reviews("is_latest")
    return (
        all_versions.union(latest.selectExpr("*", "false", "true"))
        .groupBy("product_id")
        .agg(
            *named(
                review_count="count_if(is_row)",
                latest_count="count_if(is_latest)",
                final_product_score=baseline_score,
                latest_score=f"IF({all_are_latest}, {baseline_score}, {latest_score})",
            )
        )
    )
