"""Text quality signals that are broadly comparable across whitespace-delimited languages."""

import string
from collections.abc import Sequence

import numpy as np

from review_trust.llm.words import WordBuffer

SIGNALS = (
    "log_words",
    "log_word_bytes",
    "log_line_words",
    "repeated_line_share",
    "repeated_word_share",
    "commonest_word_share",
    "echoed_word_share",
    "capitalised_word_share",
    "unlettered_word_share",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "exclamation_share",
    "symbol_share",
)

# Smoothing terms added to the denominators, so that one outlier does not dominate a short text.
_EXTRA_WORDS, _EXTRA_BYTES = 8, 40
# Repeats are counted per passage of this length, since nearly every word recurs in a long text. It
# also caps the length signal, so a text is not penalised for being longer than all trusted texts.
_PASSAGE_WORDS = 128
_PUNCTUATION, _SYMBOLS = ".,;:'\"()-", "#$%&*+/<=>@[\\]^_`{|}~"
_BYTE_CLASSES = (string.ascii_uppercase, string.digits, _PUNCTUATION, "!?", _SYMBOLS)
_BYTE_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _BYTE_CLASSES]
)
_IS_CAPITAL = _BYTE_CLASS_MASKS[0]
_IS_NO_LETTER = _BYTE_CLASS_MASKS[1:].any(axis=0)


def compute_text_signals(texts: Sequence[bytes]) -> np.ndarray:
    """Compute a row of `SIGNALS` per full UTF-8 text. `log_words` is 0 only if it has no words."""
    words = WordBuffer(texts)
    n_words = words.counts
    n_bytes = np.array([len(text) for text in texts])
    n_lines, repeated_bytes = np.array([_compute_line_stats(text) for text in texts]).T
    byte_counts = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts
    ]
    same_text = words.owners[1:] == words.owners[:-1]
    first_bytes = words.data[words.starts]

    def compute_word_share(
        text_indices: np.ndarray, counts: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, counts, len(texts)) / (n_words + _EXTRA_WORDS)

    passage_text_indices, repeats, max_repeats = _count_repeats_per_passage(words)
    columns = [
        np.log1p(np.minimum(n_words, _PASSAGE_WORDS)),
        np.log((n_bytes + _EXTRA_BYTES) / (n_words + _EXTRA_WORDS)),
        np.log1p(n_words / np.maximum(n_lines, 1)),
        repeated_bytes / (n_bytes + _EXTRA_BYTES),
        compute_word_share(passage_text_indices, repeats),
        compute_word_share(passage_text_indices, max_repeats),
        compute_word_share(
            words.owners[1:][same_text & (words.ids[1:] == words.ids[:-1])]
        ),
        compute_word_share(words.owners[1:][same_text & _IS_CAPITAL[first_bytes[1:]]]),
        compute_word_share(words.owners[_IS_NO_LETTER[first_bytes]]),
        *(
            _BYTE_CLASS_MASKS
            @ np.array(byte_counts, float).T
            / (n_bytes + _EXTRA_BYTES)
        ),
    ]
    return np.column_stack(columns).astype(np.float32)


def _count_repeats_per_passage(
    words: WordBuffer,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's text index, total repeats and repeats of its most frequent word."""
    is_start = (
        np.arange(len(words.owners)) - words.firsts[words.owners]
    ) % _PASSAGE_WORDS == 0
    passage_ids, _, frequencies = words.uses(is_start.cumsum() - 1)
    starts = np.flatnonzero(np.diff(passage_ids, prepend=-1))
    repeats = frequencies - 1
    aggregates = (ufunc.reduceat(repeats, starts) for ufunc in (np.add, np.maximum))
    return words.owners[is_start], *aggregates


def _compute_line_stats(text: bytes) -> tuple[int, int]:
    lines = list(filter(None, text.split(b"\n")))
    return len(lines), sum(map(len, lines)) - sum(map(len, set(lines)))
