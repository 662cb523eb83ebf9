"""Scoring with a token weight table (`token`, `w1` to `w5`) of any size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_trust.functions.text import MAX_TOKENS
from review_trust.models.base import SentimentModel
from review_trust.models.token_weights import ZERO_BIAS, WEIGHT_COLUMNS, TokenWeights
from review_trust.models.tokenizer import TOKEN_ENCODING, tokenize
from review_trust.operators.sentiment import OUTCOME_SCHEMA, ModelScorer, Scorer
from review_trust.operators.skew import lookup
from review_trust.runtime.scratch import spill
from review_trust.runtime.shipping import ship_package
from review_trust.schema import require_columns

# Limits memory per Python worker: about 30 MB for typical words, 280 MB in the worst case.
MAX_IN_TASK_VOCABULARY = 500_000
MAX_IN_TASK_TOKEN_BYTES = 512


def build_token_weight_scorer(
    weights: DataFrame,
    bias: Sequence[float] = ZERO_BIAS,
    max_tokens: int | None = MAX_TOKENS,
    wrap: Callable[[SentimentModel], SentimentModel] | None = None,
    **options,
) -> Scorer:
    """Build a token-weight scorer with `ModelScorer` options, applying any `wrap` to the model.

    Weight tables within the size limits are shipped to the tasks; larger ones are joined to the
    texts. Only the query plan differs. With `whole_text`, `max_tokens` is ignored.
    """
    token_limit = None if options.get("whole_text") else max_tokens

    def build_model(table: pa.Table) -> SentimentModel:
        model = TokenWeights.from_arrow(table, bias, token_limit)
        return wrap(model) if wrap else model

    token_or_null = F.when(
        F.octet_length("token") <= MAX_IN_TASK_TOKEN_BYTES, F.col("token")
    )
    bounded_weights = weights.select(token_or_null.alias("token"), *WEIGHT_COLUMNS)
    table = bounded_weights.limit(MAX_IN_TASK_VOCABULARY + 1).toArrow()
    if len(table) <= MAX_IN_TASK_VOCABULARY and not table["token"].null_count:
        return ModelScorer(build_model(table), **options)
    return JoinScorer(
        weights, build_model, ModelScorer(build_model(table[:0]), **options)
    )


@dataclass(frozen=True)
class JoinScorer(Scorer):
    """Scores each distinct text by joining its tokens to the weight table.

    `model_of` builds a small model per Arrow batch, which runs with the options of `like`.
    """

    weights: DataFrame
    model_of: Callable[[pa.Table], SentimentModel]
    like: ModelScorer

    def score_with_status(self, reviews: DataFrame) -> DataFrame:
        ship_package(reviews.sparkSession)
        text_hash = F.unhex(F.sha2(self.like.text, 256))
        keyed = require_columns(reviews, ["review_body"]).withColumn(
            "_text_key", text_hash
        )
        texts = spill(
            keyed.select("_text_key", self.like.text.alias("text")).dropna().distinct()
        )
        scored = lookup(keyed, spill(self._outcomes(texts)), ["_text_key"])
        return self.like.with_results(scored.select(*reviews.columns, "_outcome"))

    def _outcomes(self, texts: DataFrame) -> DataFrame:
        base_scorer = self.like
        build_model = self.model_of

        def extract_tokens(batch: pa.Array) -> pa.Array:
            token_lists = [
                _distinct_tokens(text, base_scorer.max_characters)
                for text in batch.to_pylist()
            ]
            return pa.array(token_lists, pa.list_(pa.string()))

        def predict_sentiment(batch: pa.Array, batch_weights: pa.Array) -> pa.Array:
            weight_rows = batch_weights.flatten()
            token_ids = (
                weight_rows.field("token").dictionary_encode().indices.to_numpy()
            )
            unique_rows = weight_rows.take(np.unique(token_ids, return_index=True)[1])
            return base_scorer.outcomes(
                build_model(pa.Table.from_struct_array(unique_rows)).load(), batch
            )

        tokenized = texts.withColumn(
            "tokens", F.arrow_udf(extract_tokens, "array<string>")("text")
        )
        tokens = spill(
            tokenized.select("_text_key", F.explode_outer("tokens").alias("token"))
        )
        weights_by_text = (
            lookup(tokens, self.weights, ["token"], "inner")
            .groupBy("_text_key")
            .agg(F.collect_list(F.struct("token", *WEIGHT_COLUMNS)).alias("known"))
        )
        outcome = F.arrow_udf(predict_sentiment, OUTCOME_SCHEMA)("text", "known").alias(
            "_outcome"
        )
        return texts.join(weights_by_text, "_text_key", "left").select(
            "_text_key", outcome
        )


def _distinct_tokens(text: str, chunk_size: int) -> list[str]:
    chunks = [
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    ]
    return [token.decode(TOKEN_ENCODING) for token in tokenize(chunks, None).distinct]
