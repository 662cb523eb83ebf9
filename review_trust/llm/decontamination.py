"""Detect evaluation benchmark contamination in a corpus with an Aho-Corasick automaton.

Words are sequences of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. The
automaton indexes every word n-gram of the benchmark items and scans each document in a single
pass, without a shuffle, regardless of the number of n-grams.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from review_trust.functions.columns import named
from review_trust.llm.frames import (
    make_row_udf,
    row_key,
    unique_column_name,
    utf8,
    with_struct_fields,
)
from review_trust.runtime.scratch import spill

_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(bytes([byte])) else 32 for byte in range(256)
).lower()
# Upper bound on automaton memory per n-gram word: two states and their transitions.
_BYTES_PER_WORD = 100

_SPANS_TYPE = (
    "array<struct<first_word bigint, end_word bigint, start bigint, end bigint>>"
)
_MATCHES_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = 10,
    automaton_bytes: int = 512 << 20,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids` and `spans` to each document.

    `benchmark` has `item_id` and the text columns `fields`, such as question and answer. Each text
    is split into n-grams of `ngram_size` words; a shorter text is a single n-gram. `n_hit` counts
    the words covered by any match. `spans` lists contiguous ranges of matched words, with `start`
    and `end` as code point offsets into the original text (zero-based, end-exclusive). `item_ids`
    are sorted as strings.

    If the automaton would exceed `automaton_bytes` in a Python worker, the benchmark is partitioned
    into blocks that fit, at the cost of one scan per block. The result is the same.

    Null and empty texts have no words in either input, and long texts are not truncated. Items with
    a null ID still match but are omitted from `item_ids`, and duplicate items count once. Each
    document row is matched on its own text, regardless of ID. An empty benchmark matches nothing.
    """
    ngrams_df = spill(_build_benchmark_ngrams(benchmark, fields, ngram_size))
    estimated_bytes = F.sum(F.length("words") + ngram_size * _BYTES_PER_WORD)
    n_blocks = math.ceil(
        (ngrams_df.agg(estimated_bytes).first()[0] or 1) / automaton_bytes
    )
    block_id = F.pmod(F.xxhash64("words", "item_id"), F.lit(n_blocks))
    final_block, *other_blocks = (
        ngrams_df.filter(block_id == i) for i in range(n_blocks)
    )
    null_matches = F.lit(None).cast(f"array<struct<{_MATCHES_SCHEMA}>>")
    if not other_blocks:
        return with_struct_fields(documents, _match_ngrams(final_block, null_matches))

    join_key = unique_column_name(documents, "key")
    prior_col = unique_column_name(documents, "earlier")
    scan_dfs = (
        documents.select(
            row_key().alias(join_key), _match_ngrams(block, null_matches).alias("found")
        )
        for block in other_blocks
    )
    matches_df = reduce(
        DataFrame.union, [spill(df.filter("found.n_hit > 0")) for df in scan_dfs]
    )
    matches_df = spill(
        matches_df.groupBy(join_key).agg(F.collect_set("found").alias(prior_col))
    )
    joined_df = documents.withColumn(join_key, row_key()).join(
        matches_df, join_key, "left"
    )
    return with_struct_fields(
        joined_df, _match_ngrams(final_block, F.col(prior_col))
    ).drop(join_key, prior_col)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the rows, unchanged, in which `find_contamination` with `options` finds no match."""
    packed_df = documents.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        find_contamination(packed_df, benchmark, **options)
        .filter("n_hit = 0")
        .select("row.*")
    )


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _extract_ngrams(size: int, text: bytes) -> list[bytes]:
    words = _split_words(text)
    starts = range(max(len(words) - size, 0) + 1) if words else ()
    return [b" ".join(words[start : start + size]) for start in starts]


def _build_benchmark_ngrams(
    benchmark: DataFrame, fields: Sequence[str], size: int
) -> DataFrame:
    ngrams_udf = make_row_udf(
        benchmark.sparkSession, partial(_extract_ngrams, size), "array<binary>"
    )
    texts_df = benchmark.select(
        *named(item_id="string(item_id)"),
        F.explode(F.array(*map(utf8, fields))).alias("text"),
    )
    ngrams_df = texts_df.select("item_id", ngrams_udf("text").alias("windows"))
    return ngrams_df.select("item_id", F.explode("windows").alias("words")).distinct()


def _match_ngrams(ngrams_df: DataFrame, prior_matches: Column) -> Column:
    """Match one block of n-grams against `text` and merge in the matches from prior blocks."""
    spark = ngrams_df.sparkSession
    matcher = spark.sparkContext.broadcast(_NgramMatcher(ngrams_df.toArrow()))
    return make_row_udf(spark, lambda *row: matcher.value.scan(*row), _MATCHES_SCHEMA)(
        utf8(), prior_matches
    )


@dataclass
class _NgramMatcher:
    """An automaton over the n-grams in `windows`, built lazily once per worker.

    Each word is encoded as two symbols from disjoint alphabets. This aligns matches with word
    boundaries, maps positions to word indices, and needs a third of the states of matching by letter.
    """

    windows: pa.Table

    @cached_property
    def _spellings(self) -> dict[bytes, str]:
        vocabulary = {
            word for ngram in self.windows["words"] for word in ngram.as_py().split()
        }
        base = math.isqrt(len(vocabulary)) + 1
        return {
            word: chr(1 + word_id // base) + chr(1 + base + word_id % base)
            for word_id, word in enumerate(sorted(vocabulary))
        }

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        item_ids_by_pattern = defaultdict(set)
        for ngram, item_id in zip(self.windows["words"], self.windows["item_id"]):
            item_ids_by_pattern[self._spell(ngram.as_py().split())].add(item_id.as_py())
        automaton = ahocorasick.Automaton()
        for pattern, item_ids in item_ids_by_pattern.items():
            automaton.add_word(
                pattern, (len(pattern) // 2, frozenset(item_ids - {None}))
            )
        automaton.make_automaton()
        return automaton

    def _spell(self, words: list[bytes]) -> str:
        return "".join(map(self._spellings.get, words, repeat("\0\0")))

    def scan(self, text: bytes, prior_matches: list[dict] | None) -> tuple:
        words, word_spans, item_id_sets = _split_words(text), [], set()
        if self.windows.num_rows:
            for position, (length, item_ids) in self._automaton.iter(
                self._spell(words)
            ):
                end = (position + 1) // 2
                word_spans.append((end - length, end))
                item_id_sets.add(item_ids)
        for match in prior_matches or ():
            word_spans += [
                (span["first_word"], span["end_word"]) for span in match["spans"]
            ]
            item_id_sets.add(frozenset(match["item_ids"]))
        word_spans = _merge_spans(word_spans)
        n_hit = sum(end - start for start, end in word_spans)
        return (
            len(words),
            n_hit,
            sorted(set().union(*item_id_sets)),
            _add_char_offsets(text, word_spans),
        )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _add_char_offsets(
    text: bytes, word_spans: list[list[int]]
) -> list[tuple[int, int, int, int]]:
    """Return each word span with its start and end code point offsets in `text`."""
    word_offsets = (
        [match.span() for match in _WORD_PATTERN.finditer(text)] if word_spans else []
    )
    spans, byte_pos, char_pos = [], 0, 0
    for first_word, end_word in word_spans:
        byte_start = word_offsets[first_word][0]
        byte_end = word_offsets[end_word - 1][1]
        char_start = char_pos + len(text[byte_pos:byte_start].decode(errors="replace"))
        byte_pos = byte_end
        char_pos = char_start + len(text[byte_start:byte_end].decode(errors="replace"))
        spans.append((first_word, end_word, char_start, char_pos))
    return spans
