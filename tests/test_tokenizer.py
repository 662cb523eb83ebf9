"""Tests for the vectorized tokenizer and token model against a reference implementation."""

import sys
import unicodedata
from itertools import groupby

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from review_trust.functions.text import MAX_TOKENS
from review_trust.models.tokenizer import TOKEN_ENCODING, tokenize
from tests.support.models import token_model
from tests.support.tables import EDGE_CASE_BODIES, TOKEN_WEIGHTS

BODIES = [body for body in EDGE_CASE_BODIES if body]
FRAGMENTS = st.sampled_from([*TOKEN_WEIGHTS, "GOOD", " ", "\0", "İ", "Σ"]) | st.text(
    max_size=3
)
BATCHES = st.lists(st.lists(FRAGMENTS).map("".join), min_size=1)


def kind(character: str) -> str:
    category = unicodedata.category(character)[0]
    if category == "Z" or character in "\t\n\v\f\r\x85":
        return "space"
    return "word" if category in "LN" else "symbol"


def reference_tokens(text: str) -> list[str]:
    tokens = []
    for char_class, group in groupby(text.lower(), kind):
        characters = list(group)
        tokens += {"space": [], "word": ["".join(characters)], "symbol": characters}[
            char_class
        ]
    return tokens[:MAX_TOKENS]


def fast_tokens(texts: list[str]) -> list[list[str]]:
    tokens = tokenize(texts)
    decoded = (token.decode(TOKEN_ENCODING) for token in tokens.distinct[tokens.codes])
    return [[next(decoded) for _ in range(count)] for count in tokens.per_text]


@settings(deadline=None, database=None)
@given(BATCHES)
@example(BODIES)
def test_tokenizer_matches_reference(texts):
    assert fast_tokens(texts) == [reference_tokens(text) for text in texts]


def test_classifies_every_code_point_by_unicode_category():
    chars = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    texts = [
        "a".join(chars[start : start + 200]) for start in range(0, len(chars), 200)
    ]
    assert fast_tokens(texts) == [reference_tokens(text) for text in texts]


@settings(deadline=None, database=None)
@given(BATCHES)
@example(BODIES)
def test_logits_equal_sum_of_known_token_weights(texts):
    expected = [
        sum(
            (TOKEN_WEIGHTS.get(token, 0) for token in reference_tokens(text)),
            np.zeros(5),
        )
        for text in texts
    ]
    assert np.array_equal(token_model().load()(texts), expected)
