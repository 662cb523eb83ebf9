"""Queries for review sentiment scoring and model evaluation."""

from pyspark.sql import DataFrame, SparkSession

from review_trust.models.base import SentimentModel, StrictDecodingModel
from review_trust.models.pretrained import TransformersModel
from review_trust.operators import agreement, coverage
from review_trust.operators.sentiment import DEFAULT_BATCH_SIZE, ModelScorer
from review_trust.operators.trust import score_products
from review_trust.plans.audited_scoring import score_and_report_failures
from review_trust.queries.common import (
    load_reviews,
    load_scored_texts,
    load_scorer,
    get_or_create_store,
)
from review_trust.sources.inputs import token_weights
from review_trust.sources.stores import TableStore


def review_sentiment(
    spark: SparkSession,
    data_dir: str,
    model: SentimentModel | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Score cleaned reviews with `model`, defaulting to the token model in `data_dir`."""
    scorer = (
        ModelScorer(model, batch_size)
        if model
        else load_scorer(spark, data_dir, batch_size)
    )
    return scorer.score(load_reviews(spark, data_dir)).select(
        "review_id", "product_id", "star_rating", "bert_sentiment_score"
    )


def pretrained_model_sentiment(
    spark: SparkSession, data_dir: str, model: SentimentModel = TransformersModel()
) -> DataFrame:
    """Return each cleaned review's sentiment and score status from a pretrained language model.

    Inference is slow, so inputs with fewer partitions than cores are repartitioned first.
    """
    columns = ["review_id", "product_id", "star_rating", "review_body"]
    reviews = load_reviews(spark, data_dir).select(*columns)
    num_cores = spark.sparkContext.defaultParallelism
    needs_repartition = reviews.rdd.getNumPartitions() < num_cores
    scorer = ModelScorer(model, partitions=num_cores if needs_repartition else None)
    return scorer.score_with_status(reviews).drop("review_body", "score_error")


def sentiment_fallback_status(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Score reviews with a model that rejects incorrectly decoded text, and flag fallbacks."""
    reviews = load_reviews(spark, data_dir).select(
        "review_id", "product_id", "review_body"
    )
    scorer = load_scorer(spark, data_dir, DEFAULT_BATCH_SIZE, wrap=StrictDecodingModel)
    return score_and_report_failures(
        reviews, scorer, get_or_create_store(spark, store)
    ).select("review_id", "product_id", "score_status", "bert_sentiment_score")


def sentiment_rating_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of actual star ratings against those predicted from the text."""
    return agreement.build_confusion_matrix(load_scored_texts(spark, data_dir))


def sentiment_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between sentiment scores and star ratings per category."""
    return agreement.compute_category_agreement(load_scored_texts(spark, data_dir))


def rating_text_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews whose sentiment score and star rating differ by more than two points."""
    scored_df = load_scored_texts(spark, data_dir).select(
        "review_id", "product_id", "customer_id", "star_rating", "bert_sentiment_score"
    )
    return agreement.find_contradicting_reviews(scored_df)


def overrated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose star ratings are well above their review sentiment."""
    return agreement.find_inflated_products(load_scored_texts(spark, data_dir))


def truncation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sentiment of long reviews with and without truncation."""
    return coverage.score_full_texts(
        load_reviews(spark, data_dir), load_scorer(spark, data_dir)
    )


def whole_text_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product scores from untruncated review text."""
    scorer = load_scorer(spark, data_dir, whole_text=True)
    return score_products(scorer.score(load_reviews(spark, data_dir)))


def model_vocabulary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-vocabulary tokens with their frequency and associated star ratings."""
    return coverage.find_unknown_tokens(
        load_reviews(spark, data_dir), token_weights(spark, data_dir)
    )
