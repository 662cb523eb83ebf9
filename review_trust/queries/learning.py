"""Model training, calibration and blend weight fitting, using star ratings as labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from review_trust.functions.columns import named
from review_trust.functions.dates import is_before
from review_trust.functions.text import has_text
from review_trust.operators import learning
from review_trust.plans.model_training import load_trained_scorer, train_and_save
from review_trust.queries.common import (
    CUTOFF,
    TOKEN_MODEL_BATCH_SIZE,
    load_reviews,
    load_scored_texts,
    load_scorer,
    get_or_create_store,
)
from review_trust.sources.stores import TableStore


def sentiment_model_training(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    split_on: date = CUTOFF,
) -> DataFrame:
    """Train and save a model on reviews before `split_on`, then score the held-out reviews."""
    reviews = load_reviews(spark, data_dir)
    store = get_or_create_store(spark, store)
    is_train = is_before("review_date", split_on)
    train_and_save(reviews.filter(is_train), store)
    scorer = load_trained_scorer(store, TOKEN_MODEL_BATCH_SIZE)
    return scorer.score(reviews.filter(f"NOT {is_train}")).select(
        "review_id",
        "product_id",
        "star_rating",
        *named(has_text=has_text(), predicted_score="bert_sentiment_score"),
    )


def sentiment_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonically increasing calibration curve from model scores to actual star ratings."""
    return learning.fit_calibration_curve(load_scored_texts(spark, data_dir))


def blend_weight_fit(
    spark: SparkSession, data_dir: str, split_on: date = CUTOFF
) -> DataFrame:
    """Fit the rating/sentiment blend that best predicts later ratings, against a 0.7 baseline."""
    return learning.fit_blend(
        load_reviews(spark, data_dir), load_scorer(spark, data_dir), split_on
    )
