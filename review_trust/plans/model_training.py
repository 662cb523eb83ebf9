"""Saves a trained text model as tables and loads it for scoring."""

from pyspark.sql import DataFrame

from review_trust.functions.columns import double, named
from review_trust.models.token_weights import WEIGHT_COLUMNS
from review_trust.operators.learning import train_text_model
from review_trust.operators.sentiment import DEFAULT_BATCH_SIZE, Scorer
from review_trust.operators.token_scoring import build_token_weight_scorer
from review_trust.sources.stores import TableStore

WEIGHT_TABLE = "trained_token_weights"
BIAS_TABLE = "trained_class_bias"


def train_and_save(reviews: DataFrame, store: TableStore) -> None:
    """Train a text model using star ratings as labels and overwrite the stored model."""
    model = train_text_model(reviews)
    bias = named(**dict(zip(WEIGHT_COLUMNS, map(double, model.bias))))
    store.replace(WEIGHT_TABLE, model.weights)
    store.replace(
        BIAS_TABLE, reviews.sparkSession.range(0, 1, numPartitions=1).select(*bias)
    )


def load_trained_scorer(
    store: TableStore, batch_size: int = DEFAULT_BATCH_SIZE
) -> Scorer:
    """Load the stored model as a drop-in replacement for the pretrained scorer."""
    bias = tuple(store.read(BIAS_TABLE).select(*WEIGHT_COLUMNS).first())
    weights = store.read(WEIGHT_TABLE)
    return build_token_weight_scorer(
        weights, bias, max_tokens=None, batch_size=batch_size
    )
