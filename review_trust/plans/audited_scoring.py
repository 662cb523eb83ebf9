"""Scores reviews and records the texts the model failed on, so that failures are visible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_trust.operators.sentiment import Scorer
from review_trust.sources.stores import TableStore, compact_partitions

SCORE_TABLE = "review_scores"
FAILURE_TABLE = "failed_texts"


def score_and_report_failures(
    reviews: DataFrame, scorer: Scorer, store: TableStore
) -> DataFrame:
    """Write each review's score and status, plus a separate table of failed texts and errors.

    The model runs once, and text is written only for failed reviews.
    """
    failed_text = F.expr("IF(score_status = 'failed', review_body, NULL)")
    scored = scorer.score_with_status(reviews).withColumn("review_body", failed_text)
    stored = store.replace(SCORE_TABLE, scored)
    failures = stored.filter("score_status = 'failed'").drop(
        "score_status", "bert_sentiment_score"
    )
    store.replace(FAILURE_TABLE, compact_partitions(failures))
    return stored.drop("review_body")
