"""Incrementally built tables. Pass the same `folder` to resume a previous run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from review_trust.operators.cleaning import clean_reviews, usable_reviews
from review_trust.plans.monthly_archive import MonthlyArchive
from review_trust.plans.resumable_scoring import UNIT_ROWS, ResumableScoring
from review_trust.plans.score_refresh import ScoreRefresh
from review_trust.queries.common import (
    CUTOFF,
    LOAD_CUTOFFS,
    load_reviews,
    load_scorer,
    split_by_arrival,
)
from review_trust.runtime.scratch import new_scratch_path
from review_trust.sources.inputs import raw_reviews


def incremental_trust_refresh(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cutoffs: tuple[date, ...] = LOAD_CUTOFFS,
) -> DataFrame:
    """Ingest reviews in incremental loads and return the product and company scores."""
    refresh = ScoreRefresh(
        spark,
        folder or new_scratch_path(spark, "refresh"),
        load_scorer(spark, data_dir),
    )
    for load_id, reviews in split_by_arrival(
        load_reviews(spark, data_dir), cutoffs
    ).items():
        refresh.add(load_id, reviews)
    return refresh.read()


def resumable_sentiment_scoring(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    unit_rows: int = UNIT_ROWS,
) -> DataFrame:
    """Score sentiment for all clean reviews, stopping after one work unit and then resuming."""
    folder = folder or new_scratch_path(spark, "scoring")
    scorer = load_scorer(spark, data_dir)

    def preprocess(raw: DataFrame) -> DataFrame:
        return usable_reviews(raw).select(
            "review_id", "product_id", "review_date", "review_body"
        )

    for max_units in (1, None):
        scoring = ResumableScoring(spark, folder, unit_rows)
        scoring.run(f"{data_dir}/raw_reviews.parquet", scorer, preprocess, max_units)
    return scoring.read()


def late_review_backfill(
    spark: SparkSession, data_dir: str, folder: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Archive pre-`cutoff` arrivals by month, backfill the rest, and report which months changed."""
    archive = MonthlyArchive(spark, folder or new_scratch_path(spark, "archive"))
    loads = split_by_arrival(clean_reviews(raw_reviews(spark, data_dir)), (cutoff,))
    for load_id, reviews in loads.items():
        archive.add(load_id, reviews)
    return archive.effect_of(list(loads)[-1])
