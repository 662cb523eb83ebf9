"""The model interface required by the sentiment operator."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np

Predictor = Callable[[Sequence[str]], np.ndarray]


class SentimentModel(Protocol):
    """A lightweight, picklable model spec. Heavy state belongs in the predictor from `load`."""

    def load(self) -> Predictor:
        """Return a function from n non-empty texts to n rows of logits for one to five stars."""


@dataclass(frozen=True)
class TruncatingPredictor:
    """A predictor that truncates long texts. `fits` checks if a text is within its input limit."""

    predict: Predictor
    fits: Callable[[str], bool]

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        return self.predict(texts)


def reads_whole(predict: Predictor, text: str) -> bool:
    """Return whether the predictor would process `text` without truncation."""
    return not isinstance(predict, TruncatingPredictor) or predict.fits(text)


@dataclass(frozen=True)
class StrictDecodingModel:
    """Wraps a model to raise on texts containing U+FFFD, which indicates a decoding error."""

    model: SentimentModel

    def load(self) -> Predictor:
        predict = self.model.load()

        def validate_and_predict(texts: Sequence[str]) -> np.ndarray:
            if any("\N{REPLACEMENT CHARACTER}" in text for text in texts):
                raise UnicodeError("The text holds U+FFFD, so it was decoded wrongly")
            return predict(texts)

        return TruncatingPredictor(validate_and_predict, partial(reads_whole, predict))
