"""Tests automaton-based contamination detection against a brute-force n-gram search."""

import hashlib
import re

import pytest

from review_trust.llm import queries
from review_trust.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    make_df,
    generate_text,
    with_colliding_columns,
)
from tests.support.compare import assert_rows

# The questions and answers are synthetic test data.
QUESTION = "How many apples does Zoé have left if she gives 3 of her 12 away?"
BENCHMARK_ITEMS = [
    (9, QUESTION, "Nine apples"),
    (10, QUESTION, None),
    (10, QUESTION, None),
    (None, generate_text(5, 30), ""),
    (11, LONG_TEXT[-150:], "?!"),
    (12, "so " * 10, None),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (1, f"👍é … {QUESTION.replace(' ', ' -_ ').replace('How', 'HOW')} More."),
    (2, QUESTION.replace("Zoé", "ZOÉ")),
    (3, "Somehow many apples does Zoé have left if she gives"),
    (4, "nine apples, ninety apples and NINE\nAPPLES"),
    (5, generate_text(5, 60)),
    (6, "so " * 25 + "what " + "so " * 9),
    (6, "nine apples"),
]


def find_words(text: str | None) -> list[re.Match]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_windows(items: list[tuple]) -> dict[tuple, set]:
    windows = {}
    for item_id, *fields in items:
        for words in ([match[0] for match in find_words(field)] for field in fields):
            for start in range(max(len(words) - 9, 1) if words else 0):
                windows.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    return windows


def reference_findings(
    text: str | None, windows: dict = reference_windows(BENCHMARK_ITEMS)
) -> tuple:
    word_matches, hits, item_ids = find_words(text), set(), set()
    words = [match[0] for match in word_matches]
    for size in set(map(len, windows)):
        for start in range(len(words) - size + 1):
            if matched_ids := windows.get(tuple(words[start : start + size])):
                hits |= set(range(start, start + size))
                item_ids |= matched_ids - {None}
    starts, ends = (
        [i for i in sorted(hits) if i + step not in hits] for step in (-1, 1)
    )
    spans = [
        (a, b + 1, word_matches[a].start(), word_matches[b].end())
        for a, b in zip(starts, ends)
    ]
    return len(words), len(hits), sorted(map(str, item_ids)), spans


@pytest.fixture
def benchmark(spark):
    return make_df(
        spark, BENCHMARK_ITEMS, "item_id long, question string, answer string"
    )


@pytest.mark.parametrize(
    "automaton_bytes", [1 << 30, 25_000], ids=["one automaton", "blocks"]
)
def test_contamination_matches_brute_force_search(spark, benchmark, automaton_bytes):
    result = find_contamination(
        with_colliding_columns(make_df(spark, ROWS), "n_hit", "SPANS"),
        benchmark,
        ["question", "answer"],
        automaton_bytes=automaton_bytes,
    ).collect()
    assert_colliding_columns_preserved(result)
    assert_rows(
        [
            (r.doc_id, r.n_words, r.n_hit, r.item_ids, list(map(tuple, r.spans)))
            for r in result
        ],
        [(doc_id, *reference_findings(text)) for doc_id, text in ROWS],
    )
    [document] = (row for row in result if row.doc_id == 1)
    passage = document.text[document.spans[0].start : document.spans[0].end]
    assert document.item_ids == ["10", "9"] and re.fullmatch("HOW.*away", passage)


def test_drops_contaminated_rows(spark, benchmark):
    documents = with_colliding_columns(make_df(spark, ROWS), "n_hit")
    clean_df = drop_contaminated(documents, benchmark, fields=["question", "answer"])
    assert clean_df.columns == documents.columns
    assert_rows(
        clean_df.select("doc_id", "text"),
        [r for r in ROWS if not reference_findings(r[1])[1]],
    )


def test_empty_benchmark_drops_no_rows(spark, benchmark):
    clean_df = drop_contaminated(
        make_df(spark, ROWS), benchmark.limit(0), fields=["question"]
    )
    assert_rows(clean_df, ROWS)


def test_contamination_query_matches_reference_on_sample_data(spark, sample_dir):
    windows = reference_windows(queries.table(spark, sample_dir, "benchmark").collect())
    expected = []
    for row in queries.table(spark, sample_dir, "documents").collect():
        n_words, n_hit, item_ids, _ = reference_findings(row.text, windows)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append((row.doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0))
    assert any(row[-1] for row in expected)
    assert_rows(
        queries.benchmark_contamination(spark, sample_dir).drop("hit_offsets"), expected
    )
