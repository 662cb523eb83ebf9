"""What happens to one Arrow batch of texts inside a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from review_trust.models.base import Predictor, reads_whole
from review_trust.schema import STARS

# Per text its score, or NaN if it has none, and the model's error message, or None.
InferenceResults = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class InferenceRunner:
    """Feeds texts to a loaded model in batches, and keeps a failure from spreading."""

    predict: Predictor
    batch_size: int
    raise_errors: bool

    def score(self, texts: np.ndarray) -> InferenceResults:
        """Score the non-empty texts, batched by length to limit padding."""
        scores = np.full(len(texts), np.nan)
        errors = np.full(len(texts), None)
        lengths = np.fromiter(map(len, texts), int)
        order = np.argsort(lengths)[np.count_nonzero(lengths == 0) :]
        pending = [
            order[at : at + self.batch_size]
            for at in range(0, len(order), self.batch_size)
        ]
        while pending:
            batch = pending.pop()
            try:
                scores[batch] = expected_stars(
                    self.predict(texts[batch].tolist()), len(batch)
                )
            except Exception as error:
                if self.raise_errors:
                    raise
                if len(batch) > 1:
                    # Halving narrows the failure down to its text and spares the neighbours.
                    pending += np.array_split(batch, 2)
                else:
                    errors[batch] = f"{type(error).__name__}: {error}"
        return scores, errors

    def score_in_pieces(self, texts: np.ndarray, size: int) -> InferenceResults:
        """Score each text as the length-weighted mean of its pieces. It fails if any piece does."""
        cut = [list(self._pieces(text, size)) for text in texts]
        pieces = np.array([piece for parts in cut for piece in parts], object)
        owners = np.repeat(np.arange(len(texts)), np.fromiter(map(len, cut), int))
        shares = [
            len(piece) / len(texts[owner]) for piece, owner in zip(pieces, owners)
        ]
        piece_scores, piece_errors = self.score(pieces)
        means = np.bincount(owners, piece_scores * shares, len(texts)).clip(
            STARS[0], STARS[-1]
        )
        errors = np.full(len(texts), None)
        failed = np.isnan(piece_scores)
        errors[owners[failed]] = piece_errors[failed]
        return np.where(texts == "", np.nan, means), errors

    def _pieces(self, text: str, size: int) -> Iterator[str]:
        """A piece with more tokens than the model takes ends early, and the next has the rest."""
        start = 0
        while piece := text[start : start + size]:
            while len(piece) > 1 and not reads_whole(self.predict, piece):
                piece = piece[: len(piece) * 3 // 4]
            yield piece
            start += len(piece)


def expected_stars(logits: np.ndarray, text_count: int) -> np.ndarray:
    """The mean of one to five stars under the softmax of each row, however large the logits."""
    logits = np.asarray(logits, np.float64)
    if logits.shape != (text_count, len(STARS)) or np.isnan(logits).any():
        raise ValueError(
            f"Expected five numbers per text, got NaN or the shape {logits.shape}"
        )
    finite = np.finfo(np.float64).max / 2
    logits = logits.clip(-finite, finite)
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return ((odds * STARS).sum(axis=1) / odds.sum(axis=1)).clip(STARS[0], STARS[-1])
