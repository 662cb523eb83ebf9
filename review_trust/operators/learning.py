"""Model fitting on review data: a text classifier, a calibration curve and the blend weight.

Each is solved exactly from counts and sums, without iterating over the reviews.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from review_trust.functions.columns import double, named
from review_trust.functions.dates import is_before
from review_trust.functions.scores import DEFAULT_WEIGHTS, round_score
from review_trust.functions.text import has_text
from review_trust.models.token_weights import WEIGHT_COLUMNS
from review_trust.operators.sentiment import Scorer
from review_trust.operators.token_counts import token_tallies
from review_trust.runtime.scratch import checkpoint
from review_trust.schema import STARS

# Mean squared rating-sentiment differences up to this value are treated as floating-point noise.
_EPSILON = 1e-24


@dataclass(frozen=True)
class TrainedModel:
    """Token weights (columns `token` and `w1` to `w5`) and one bias logit per star rating."""

    weights: DataFrame
    bias: tuple[float, ...]


def train_text_model(
    reviews: DataFrame, smoothing: float = 1, temperature: float = 2, min_count: int = 2
) -> TrainedModel:
    """Fit multinomial naive Bayes on reviews with text to predict star ratings from tokens.

    Each token gets `smoothing` pseudocounts, split by each class's share of all tokens, so rare
    tokens stay near neutral. Weights are divided by `temperature` because the words of a review
    are not independent. All tokens in the first 1,000 code points of a body are counted. The
    vocabulary is uncapped and includes every token that occurs at least `min_count` times.
    """
    per_star = {f"n{k}": f"sum(IF(star_rating = {k}, uses, 0))" for k in STARS}
    token_counts = token_tallies(reviews, max_tokens=None)
    counts = checkpoint(
        token_counts.groupBy("token").agg(*named(**per_star, uses="sum(uses)"))
    )
    token_totals = counts.selectExpr(
        *(f"coalesce(sum({name}), 0)" for name in per_star)
    ).first()
    label_counts = reviews.filter(has_text()).selectExpr(
        *(f"count_if(star_rating = {k})" for k in STARS)
    )
    token_priors = _compute_class_priors(token_totals)
    review_priors = _compute_class_priors(label_counts.first())
    alpha = double(smoothing)
    log_lifts = {
        name: f"ln((n{k} / {double(prior)} + {alpha}) / (uses + {alpha})) / {double(temperature)}"
        for name, k, prior in zip(WEIGHT_COLUMNS, STARS, token_priors)
    }
    vocabulary = counts.filter(f"uses >= {min_count:d}")
    return TrainedModel(
        vocabulary.select("token", *named(**log_lifts)),
        tuple(map(math.log, review_priors)),
    )


def _compute_class_priors(counts: Sequence[int]) -> list[float]:
    """Convert per-class counts to probabilities, with add-one smoothing to avoid zeros."""
    smoothed = [count + 1 for count in counts]
    return [count / sum(smoothed) for count in smoothed]


def fit_calibration_curve(scored: DataFrame, bins_per_star: int = 16) -> DataFrame:
    """Fit a least-squares isotonic regression from binned sentiment to star rating.

    Uses the max-min formula: bin i's fitted value is the maximum over j <= i of the minimum over
    k >= i of the mean rating in bins j..k. Windows run over the bins, not individual reviews.
    """
    last_bin = bins_per_star * (STARS[-1] - STARS[0]) - 1
    bin_index = (
        f"floor({bins_per_star:d} * ({round_score('bert_sentiment_score')} - 1))"
    )
    asc = "OVER (ORDER BY sentiment_step)"
    desc = "OVER (ORDER BY sentiment_step DESC)"
    preceding_totals = (
        "struct(seen - review_count AS seen, stars - rating_sum AS stars)"
    )
    fitted_rating = """array_max(transform(starts, first -> array_min(transform(ends, last ->
        (last.stars - first.stars) / (last.seen - first.seen)
    ))))"""
    return (
        scored.groupBy(
            *named(sentiment_step=f"CAST(least({bin_index}, {last_bin}) AS INT)")
        )
        .agg(*named(review_count="count(*)", rating_sum="sum(star_rating)"))
        .select(
            "*", *named(seen=f"sum(review_count) {asc}", stars=f"sum(rating_sum) {asc}")
        )
        .select(
            "*",
            *named(
                starts=f"collect_list({preceding_totals}) {asc}",
                ends=f"collect_list(struct(seen, stars)) {desc}",
            ),
        )
        .select(
            "sentiment_step",
            "review_count",
            *named(
                avg_rating="rating_sum / review_count", calibrated_rating=fitted_rating
            ),
        )
    )


def fit_blend(
    reviews: DataFrame,
    scorer: Scorer,
    split_date: date,
    baseline: float = DEFAULT_WEIGHTS.rating,
) -> DataFrame:
    """Fit the rating weight at which scores from before `split_date` best predict later ratings.

    A later review's residual is `miss - weight * gap`, where `miss` is its star rating and `gap`
    is its product's past rating, each minus the past sentiment. The squared error is therefore
    quadratic in the weight and determined by three sums. Only earlier reviews are scored.
    """
    is_train = is_before("review_date", split_date)
    train_means = (
        scorer.score(reviews.filter(is_train))
        .groupBy("product_id")
        .agg(*named(rating="avg(star_rating)", sentiment="avg(bert_sentiment_score)"))
    )
    target_counts = (
        reviews.filter(f"NOT {is_train}").groupBy("product_id", "star_rating").count()
    )
    moments = (
        target_counts.join(train_means, "product_id")
        .select(
            "count", *named(miss="star_rating - sentiment", gap="rating - sentiment")
        )
        .agg(
            *named(
                case_count="coalesce(sum(count), 0)",
                miss_miss="sum(count * miss * miss) / sum(count)",
                miss_gap="sum(count * miss * gap) / sum(count)",
                gap_gap="sum(count * gap * gap) / sum(count)",
            )
        )
    )
    optimal_weight = f"""CASE
        WHEN gap_gap > {double(_EPSILON)} THEN greatest(0, least(1, miss_gap / gap_gap))
        WHEN case_count > 0 THEN {double(baseline)}
    END"""

    def rmse(weight: str) -> str:
        return f"sqrt(abs(miss_miss - 2 * {weight} * miss_gap + {weight} * {weight} * gap_gap))"

    return moments.select("*", *named(rating_weight=optimal_weight)).select(
        "case_count",
        "rating_weight",
        *named(
            fitted_rmse=f"least({rmse('rating_weight')}, {rmse(double(baseline))})",
            standard_rmse=rmse(double(baseline)),
        ),
    )
