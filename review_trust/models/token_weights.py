"""A linear model: each occurrence of a known token adds its five weights to the logits."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa

from review_trust.functions.text import MAX_TOKENS
from review_trust.models.base import TruncatingPredictor, Predictor
from review_trust.models.tokenizer import TOKEN_ENCODING, tokenize
from review_trust.schema import STARS

WEIGHT_COLUMNS = tuple(f"w{stars}" for stars in STARS)
ZERO_BIAS = (0.0,) * len(STARS)


@dataclass(frozen=True, eq=False)
class TokenWeights:
    """A bag-of-words model with one row of five `weights` per token and a `bias` per class.

    Input is truncated to `max_tokens` tokens. Pass None to disable truncation.
    """

    vocabulary: Sequence[str]
    weights: np.ndarray
    bias: Sequence[float] = ZERO_BIAS
    max_tokens: int | None = MAX_TOKENS

    @classmethod
    def from_arrow(
        cls,
        table: pa.Table,
        bias: Sequence[float] = ZERO_BIAS,
        max_tokens: int | None = MAX_TOKENS,
    ) -> "TokenWeights":
        """Build the model from a table with the columns `token` and `w1` to `w5`."""
        weights = np.column_stack([table[name].to_numpy() for name in WEIGHT_COLUMNS])
        return cls(table["token"].to_pylist(), weights, bias, max_tokens)

    def load(self) -> Predictor:
        token_to_id = {
            token.encode(TOKEN_ENCODING): i for i, token in enumerate(self.vocabulary)
        }
        oov_id = len(self.vocabulary)
        weights = np.vstack([self.weights, np.zeros(len(STARS))])

        def predict(texts: Sequence[str]) -> np.ndarray:
            tokens = tokenize(texts, self.max_tokens)
            token_ids = np.fromiter(
                map(token_to_id.get, tokens.distinct, repeat(oov_id)), np.intp
            )
            nonempty = tokens.per_text > 0
            offsets = (np.cumsum(tokens.per_text) - tokens.per_text)[nonempty]
            sums = np.zeros((len(texts), len(STARS)))
            sums[nonempty] = np.add.reduceat(
                weights[token_ids].take(tokens.codes, axis=0), offsets
            )
            return sums + self.bias

        def is_within_token_limit(text: str) -> bool:
            return tokenize([text], None).per_text[0] <= self.max_tokens

        return (
            TruncatingPredictor(predict, is_within_token_limit)
            if self.max_tokens
            else predict
        )
