"""Shared input loaders and helpers for queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from review_trust.functions.dates import is_before
from review_trust.functions.text import has_text
from review_trust.operators.cleaning import usable_reviews
from review_trust.operators.sentiment import Scorer
from review_trust.operators.token_scoring import build_token_weight_scorer
from review_trust.runtime.scratch import new_scratch_path
from review_trust.sources import inputs
from review_trust.sources.stores import FolderStore, TableStore

# Cutoff date separating a previous publication or training period from later data.
CUTOFF = date(2015, 1, 1)
# Cutoff dates for splitting historical data into incremental loads.
LOAD_CUTOFFS = (date(2014, 1, 1), CUTOFF)

# Token models are lightweight, so this larger batch size doubles their throughput.
TOKEN_MODEL_BATCH_SIZE = 1000


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean reviews, skipping the vote clipping pass."""
    return usable_reviews(inputs.raw_reviews(spark, data_dir))


def load_scorer(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = TOKEN_MODEL_BATCH_SIZE,
    **options,
) -> Scorer:
    """Load the token model scorer from `data_dir`, passing `options` to `build_token_weight_scorer`."""
    weights = inputs.token_weights(spark, data_dir)
    return build_token_weight_scorer(weights, batch_size=batch_size, **options)


def load_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean reviews and score their sentiment."""
    return load_scorer(spark, data_dir).score(load_reviews(spark, data_dir))


def load_scored_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean reviews that have text and score their sentiment."""
    return load_scorer(spark, data_dir).score(
        load_reviews(spark, data_dir).filter(has_text())
    )


def get_or_create_store(spark: SparkSession, store: TableStore | None) -> TableStore:
    """Return `store` if provided, otherwise create one in a new scratch folder."""
    return store or FolderStore(spark, new_scratch_path(spark, "tables"))


def split_by_arrival(
    df: DataFrame, cutoffs: tuple[date, ...] = LOAD_CUTOFFS
) -> dict[str, DataFrame]:
    """Split rows into consecutive loads at the given arrival date cutoffs, keyed by load ID."""
    loads = {}
    for cutoff in sorted(cutoffs):
        loads[f"before-{cutoff}"] = df.filter(is_before("arrived_at", cutoff))
        df = df.filter(f"NOT {is_before('arrived_at', cutoff)}")
    return loads | {f"since-{max(cutoffs)}": df}
