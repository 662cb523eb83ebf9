"""Scores review sentiment as the expected star rating under a five-class model."""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from review_trust.functions.columns import double
from review_trust.functions.scores import NEUTRAL_SCORE
from review_trust.functions.text import MAX_CHARACTERS, truncate_model_input
from review_trust.models.base import Predictor, SentimentModel
from review_trust.models.inference import InferenceRunner
from review_trust.runtime.shipping import ship_package
from review_trust.schema import require_columns

DEFAULT_BATCH_SIZE = 50

OUTCOME_SCHEMA = StructType(
    [StructField("score", DoubleType()), StructField("error", StringType())]
)
_STATUS_EXPR = """CASE
    WHEN _outcome.score IS NOT NULL THEN 'scored'
    WHEN _outcome.error IS NOT NULL THEN 'failed'
    ELSE 'missing'
END"""

_log = logging.getLogger(__name__)
_predictor_cache: dict[str, Predictor] = {}


class Scorer(ABC):
    """Base class for scorers that compute a sentiment score from `review_body`."""

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add `bert_sentiment_score`, in 1..5; neutral without text."""
        return self.score_with_status(reviews).drop("score_status", "score_error")

    @abstractmethod
    def score_with_status(self, reviews: DataFrame) -> DataFrame:
        """Add the score, `score_status` (scored, missing or failed) and any `score_error`."""


@dataclass(frozen=True)
class ModelScorer(Scorer):
    """Runs model inference inside the tasks that read the reviews, without a shuffle.

    Attributes:
        model: Model to load once per Python worker. A load failure fails the job.
        batch_size: Maximum number of texts per model call. Does not affect scores.
        on_error: Whether an inference error falls back to `neutral_score` or fails the job.
        neutral_score: Score assigned to reviews without text.
        max_characters: Maximum length of a single model input.
        whole_text: Whether to score longer texts in chunks instead of truncating them.
        partitions: If set, repartition a small input across this many tasks. Useful when the
            model is slow enough to justify shuffling the text.
    """

    model: SentimentModel
    batch_size: int = DEFAULT_BATCH_SIZE
    on_error: Literal["neutral", "raise"] = "neutral"
    neutral_score: float = NEUTRAL_SCORE
    max_characters: int = MAX_CHARACTERS
    whole_text: bool = False
    partitions: int | None = None
    _identity: str = field(
        default_factory=lambda: uuid.uuid4().hex, init=False, repr=False
    )

    def __post_init__(self) -> None:
        if min(self.batch_size, self.max_characters) < 1:
            raise ValueError("batch_size and max_characters must be at least 1")
        if self.on_error not in ("neutral", "raise"):
            raise ValueError(
                f"on_error must be 'neutral' or 'raise', not {self.on_error!r}"
            )

    def score_with_status(self, reviews: DataFrame) -> DataFrame:
        require_columns(reviews, ["review_body"])
        ship_package(reviews.sparkSession)
        if self.partitions:
            reviews = reviews.repartition(self.partitions)

        def sentiment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            predictor = self._load_once()
            for texts in batches:
                yield self.outcomes(predictor, texts)

        # Mark the UDF nondeterministic so the optimizer does not duplicate it in a later filter.
        sentiment_udf = F.arrow_udf(sentiment, OUTCOME_SCHEMA).asNondeterministic()
        return self.with_results(
            reviews.withColumn("_outcome", sentiment_udf(self.text))
        )

    @property
    def text(self) -> Column:
        """The model input column: `review_body`, truncated unless `whole_text` is set."""
        return F.expr(
            "string(review_body)"
            if self.whole_text
            else truncate_model_input(size=self.max_characters)
        )

    def with_results(self, reviews: DataFrame) -> DataFrame:
        """Unpack the `_outcome` struct from `outcomes` into score, status and error columns."""
        result_exprs = {
            "bert_sentiment_score": f"coalesce(_outcome.score, {double(self.neutral_score)})",
            "score_status": _STATUS_EXPR,
            "score_error": "_outcome.error",
        }
        columns = {name: F.expr(sql) for name, sql in result_exprs.items()}
        return reviews.withColumns(columns).drop("_outcome")

    def outcomes(self, predictor: Predictor, texts: pa.Array) -> pa.StructArray:
        """Score each distinct text in an Arrow batch once and return a result for every row."""
        runner = InferenceRunner(predictor, self.batch_size, self.on_error == "raise")
        encoded = texts.dictionary_encode()
        distinct_texts = encoded.dictionary.to_numpy(zero_copy_only=False)
        if self.whole_text:
            scores, errors = runner.score_in_pieces(distinct_texts, self.max_characters)
        else:
            scores, errors = runner.score(distinct_texts)
        if failures := list(filter(None, errors)):
            _log.warning("The model failed on %d texts: %s", len(failures), failures[0])
        columns = pa.array(scores, from_pandas=True), pa.array(errors, pa.string())
        per_row = [column.take(encoded.indices) for column in columns]
        return pa.StructArray.from_arrays(per_row, OUTCOME_SCHEMA.names)

    def _load_once(self) -> Predictor:
        """Load and cache the latest model in the Python worker, which Spark reuses across tasks."""
        if self._identity not in _predictor_cache:
            _predictor_cache.clear()
            _predictor_cache[self._identity] = self.model.load()
        return _predictor_cache[self._identity]
