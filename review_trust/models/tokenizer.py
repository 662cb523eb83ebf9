"""Vectorized batch tokenizer that avoids allocating a Python object per token.

A token is a run of alphanumeric characters, or any other single non-whitespace character.
On short reviews this is several times faster than a regular expression in Python or the JVM.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from review_trust.functions.text import MAX_TOKENS

# A fixed-width encoding, so character offsets map directly to buffer offsets.
TOKEN_ENCODING = "utf-32-le"

_SPACE, _WORD, _SYMBOL = 0, 1, 2


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens in input order: `codes` index the `distinct` token bytes."""

    distinct: np.ndarray
    codes: np.ndarray
    per_text: np.ndarray


def tokenize(texts: Sequence[str], max_tokens: int | None = MAX_TOKENS) -> Tokens:
    """Return the first `max_tokens` lowercased tokens of each text, or all tokens if None."""
    lowercased = [text.lower() for text in texts]
    code_points = np.frombuffer(
        " ".join(["", *lowercased, " "]).encode(TOKEN_ENCODING), "<u4"
    )
    char_classes = _build_char_class_table().take(code_points)
    boundaries = np.flatnonzero((char_classes[:-1] & char_classes[1:]) != _WORD) + 1
    buffers = [
        None,
        pa.py_buffer(boundaries * code_points.itemsize),
        pa.py_buffer(code_points),
    ]
    segments = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    indices = np.flatnonzero(char_classes.take(boundaries[:-1]) != _SPACE)

    offsets = np.searchsorted(
        boundaries.take(indices),
        np.cumsum([0, *(len(text) + 1 for text in lowercased)]),
    )
    counts = np.diff(offsets)
    if max_tokens and (counts > max_tokens).any():
        indices = indices[
            np.arange(len(indices)) - np.repeat(offsets[:-1], counts) < max_tokens
        ]
        counts = np.minimum(counts, max_tokens)
    encoded = segments.take(indices).dictionary_encode()
    return Tokens(
        distinct=encoded.dictionary.to_numpy(zero_copy_only=False),
        codes=encoded.indices.to_numpy(),
        per_text=counts,
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    char_classes = np.where(np.char.isalnum(characters), _WORD, _SYMBOL).astype(
        np.uint8
    )
    char_classes[np.char.isspace(characters)] = _SPACE
    # Python treats the four ASCII separator control characters as whitespace; Unicode does not.
    char_classes[0x1C:0x20] = _SYMBOL
    return char_classes
