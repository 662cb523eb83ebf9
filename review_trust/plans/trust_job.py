"""End-to-end job, from a folder of review files to published tables and reports."""

import logging
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from review_trust.functions.scores import DEFAULT_WEIGHTS, Weights
from review_trust.functions.text import MAX_CHARACTERS
from review_trust.models.base import SentimentModel
from review_trust.operators import cleaning
from review_trust.operators.cleaning import DEFAULT_RULES, CleaningRules
from review_trust.operators.reports import TOP_BY_TRUST, TOP_BY_VOLUME
from review_trust.operators.sentiment import DEFAULT_BATCH_SIZE, ModelScorer, Scorer
from review_trust.operators.token_scoring import build_token_weight_scorer
from review_trust.plans.publish import MASTER_TABLE, publish_all, publish_release
from review_trust.plans.report_export import export_reports
from review_trust.runtime.scratch import spill, temporary_spills
from review_trust.sources import tsv
from review_trust.sources.stores import FolderStore, ReleaseStore, TableStore
from review_trust.sources.text_files import list_files

SMOKE_TEST_TEXT = "It works as described."
# Stage counts and outlier fences do not depend on these columns, so the first pass blanks them.
_BULKY_COLUMNS = (
    "customer_id",
    "review_id",
    "product_title",
    "review_headline",
    "review_body",
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelSettings:
    """Inference settings. `device` applies to pretrained models; see `ModelScorer` for the rest."""

    max_characters: int = MAX_CHARACTERS
    whole_text: bool = False
    device: str | None = None
    batch_size: int = DEFAULT_BATCH_SIZE
    on_error: Literal["neutral", "raise"] = "neutral"

    def scorer(self, model: SentimentModel | DataFrame) -> Scorer:
        """Build a scorer from a model or a table of token weights."""
        options = {
            name: value for name, value in vars(self).items() if name != "device"
        }
        if isinstance(model, DataFrame):
            return build_token_weight_scorer(model, **options)
        if self.device and hasattr(model, "device"):
            model = replace(model, device=self.device)
        return ModelScorer(model, **options)


@dataclass(frozen=True)
class JobSettings:
    """Configuration for a job run.

    Attributes:
        any_line_end: Whether to accept CR or CRLF line endings and a byte-order mark.
        top_by_volume: Number of categories in the most-reviewed categories report.
        top_by_trust: Number of categories in the most-trusted categories report.
    """

    model: ModelSettings = ModelSettings()
    weights: Weights = DEFAULT_WEIGHTS
    rules: CleaningRules = DEFAULT_RULES
    master_table: str = MASTER_TABLE
    any_line_end: bool = False
    top_by_volume: int = TOP_BY_VOLUME
    top_by_trust: int = TOP_BY_TRUST


def run_trust_job(
    spark: SparkSession,
    input_folder: str,
    destination: ReleaseStore | TableStore,
    report_folder: str,
    model: SentimentModel | DataFrame,
    settings: JobSettings = JobSettings(),
) -> DataFrame:
    """Clean and score the review files, publish tables and reports, and return the master table.

    `model` is a text model or a table of token weights. A `ReleaseStore` destination publishes
    the four tables atomically, so a failure leaves the previous release intact. Reports are
    overwritten only after the tables are published. The job is idempotent.
    Row counts and model failures are logged; exceptions are logged and re-raised.
    """
    try:
        with temporary_spills(spark):
            scorer = _validate_scorer(spark, settings.model.scorer(model))
            rules = settings.rules
            uris = tsv.filter_accepted_files(
                spark, list_files(spark, input_folder), settings.any_line_end
            )
            # Cleaning drops header rows along with other marketplaces, so no header detection is needed.
            raw = tsv.read_review_files(
                spark, uris, any_line_end=settings.any_line_end, with_headers=True
            )
            # First pass: stage counts and outlier fences require a full scan before cleaning.
            pruned_raw = spill(
                raw.withColumns(dict.fromkeys(_BULKY_COLUMNS, F.lit("")))
            )
            clean = cleaning.clean_reviews(
                raw, rules, cleaning.fit_vote_fences(pruned_raw, rules)
            )
            publish = (
                publish_release
                if isinstance(destination, ReleaseStore)
                else publish_all
            )
            published = publish(
                clean, scorer, destination, settings.weights, settings.master_table
            )

            stage_counts = cleaning.stage_counts(
                pruned_raw, rules, master_count=published.master.count()
            )
            header_count = F.when(
                F.col("stage").isin("raw", "standardized"), len(uris)
            ).otherwise(0)
            reports = export_reports(
                published.reviews,
                published.cells,
                stage_counts.withColumn("row_count", F.col("row_count") - header_count),
                FolderStore(spark, report_folder),
                settings.top_by_volume,
                settings.top_by_trust,
            )
        _log.info(
            "Rows after each stage: %s", dict(reports["stage_row_counts"].collect())
        )
        level = logging.WARNING if published.failed_texts else logging.INFO
        _log.log(level, "Texts on which the model failed: %d", published.failed_texts)
        return published.master
    except Exception:
        _log.exception("The trust job on %s failed", input_folder)
        raise


def _validate_scorer(spark: SparkSession, scorer: Scorer) -> Scorer:
    """Smoke-test the scorer with one text on an executor so that a broken model fails fast."""
    sample = spark.range(1, numPartitions=1).select(
        F.lit(SMOKE_TEST_TEXT).alias("review_body")
    )
    [result] = scorer.score_with_status(sample).collect()
    if result.score_status != "scored":
        raise ValueError(f"The model cannot score a plain text: {result.score_error}")
    return scorer
