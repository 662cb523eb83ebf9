"""Test models with deterministic outputs."""

import json
import uuid
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from review_trust.models.token_weights import TokenWeights
from review_trust.operators.sentiment import ModelScorer
from tests.support.tables import weight_table


def token_model() -> TokenWeights:
    return TokenWeights.from_arrow(weight_table())


def token_scorer() -> ModelScorer:
    return ModelScorer(token_model())


class LiteralModel:
    """A model that parses each text as its score and raises on non-numeric input."""

    def load(self):
        def predict(texts):
            five_star_prob = (np.array([float(text) for text in texts]) - 1) / 4
            with np.errstate(divide="ignore"):
                return np.log(
                    np.outer(1 - five_star_prob, [1, 0, 0, 0, 0])
                    + np.outer(five_star_prob, [0, 0, 0, 0, 1])
                )

        return predict


@dataclass
class ConstantModel:
    """A model that returns the same logits for every text."""

    logits: list

    def load(self):
        return lambda texts: [self.logits] * len(texts)


class UnloadableModel:
    """A model whose weights are missing."""

    def load(self):
        raise FileNotFoundError("no weights here")


@dataclass
class RecordingModel:
    """A token model wrapper that records every input batch in `folder`, from any process."""

    folder: Path

    @property
    def calls(self) -> list[list[str]]:
        return [json.loads(path.read_text()) for path in self.folder.iterdir()]

    @property
    def texts(self) -> list[str]:
        return sorted(text for call in self.calls for text in call)

    def load(self):
        predict = token_model().load()

        def record_and_predict(texts):
            (self.folder / uuid.uuid4().hex).write_text(json.dumps(texts))
            return predict(texts)

        return record_and_predict
