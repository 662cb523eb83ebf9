"""Token frequencies per star rating, for the tokens that a token-weight model reads."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from review_trust.functions.columns import named
from review_trust.functions.text import MAX_TOKENS, has_text, truncate_model_input
from review_trust.models.tokenizer import TOKEN_ENCODING, tokenize
from review_trust.runtime.shipping import ship_package


def token_tallies(reviews: DataFrame, max_tokens: int | None = MAX_TOKENS) -> DataFrame:
    """Return partial term (`uses`) and document (`reviews`) counts per `token` and `star_rating`.

    Each Arrow batch is pre-aggregated map-side to avoid emitting a row per occurrence. Callers
    must sum the partial counts.
    """
    ship_package(reviews.sparkSession)
    texts = reviews.filter(has_text()).select(
        "star_rating", *named(text=truncate_model_input())
    )
    count_tokens = partial(_count_batch_tokens, max_tokens)
    return texts.mapInArrow(
        count_tokens, "token string, star_rating int, uses bigint, reviews bigint"
    )


def _count_batch_tokens(
    max_tokens: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ratings = batch["star_rating"].to_numpy()
        texts = batch["text"].to_numpy(zero_copy_only=False)
        for rating in np.unique(ratings):
            tokens = tokenize(texts[ratings == rating], max_tokens)
            vocab_size = len(tokens.distinct)
            doc_indices = np.repeat(np.arange(len(tokens.per_text)), tokens.per_text)
            doc_token_keys = np.sort(doc_indices * vocab_size + tokens.codes)
            deduped_codes = (
                doc_token_keys[np.diff(doc_token_keys, prepend=-1) > 0] % vocab_size
            )
            yield pa.record_batch(
                {
                    "token": pa.array(
                        [token.decode(TOKEN_ENCODING) for token in tokens.distinct],
                        pa.string(),
                    ),
                    "star_rating": np.full(vocab_size, rating, np.int32),
                    "uses": np.bincount(tokens.codes),
                    "reviews": np.bincount(deduped_codes),
                }
            )
