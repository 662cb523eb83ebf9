"""Tests content-defined chunking, and exact deduplication against a direct text comparison."""

import hashlib
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from review_trust.llm import exact_dedup
from review_trust.llm.exact_dedup import (
    ContentDefinedChunker,
    drop_exact_duplicates,
    find_exact_duplicates,
    find_collision_free_width,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    make_df,
    generate_text,
    with_colliding_columns,
)
from tests.support.compare import assert_rows

SMALL_CHUNKER = ContentDefinedChunker(min_bytes=8, mean_gap=16, max_bytes=64)
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, generate_text(n % 7, 200)) for n in range(30)),
    (40, generate_text(1, 200).replace(" ", " \t")),
    (41, generate_text(2, 200).upper()),
    (42, LONG_TEXT + "\n"),
    (43, LONG_TEXT + "!"),
    (44, "a" * 64 + "b" * 64),
    (45, "b" * 64 + "a" * 64),
    (46, "a" * 64 + "b" * 128),
    (None, generate_text(3, 200)),
]


def reference_duplicates(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text or ""))
    result = []
    for normalised_text, members in groups.items():
        keep_id, _ = min(
            members, key=lambda row: (-len(row[1]), row[0] is None, row[0] or 0)
        )
        digest = hashlib.sha256(normalised_text.encode()).hexdigest()
        result += [
            (doc_id, keep_id, len(members), doc_id == keep_id, digest)
            for doc_id, _ in members
        ]
    return result


@settings(deadline=None, database=None)
@given(st.binary(max_size=600))
def test_chunks_reconstruct_content_and_respect_size_limits(content):
    chunks = list(SMALL_CHUNKER.split(content))
    assert b"".join(chunks) == content
    assert all(0 < len(chunk) <= 64 for chunk in chunks)
    assert all(len(chunk) >= 8 for chunk in chunks[:-1])


def test_insertion_changes_only_nearby_chunks():
    before = list(ContentDefinedChunker().split(LONG_TEXT.encode()))
    after = set(ContentDefinedChunker().split(b"A new opening. " + LONG_TEXT.encode()))
    assert len(before) > 100 and len(set(before) - after) <= 2


def test_chunk_boundaries_are_independent_of_hash_batch_size(monkeypatch):
    expected = list(ContentDefinedChunker().split(LONG_TEXT.encode()))
    monkeypatch.setattr(exact_dedup, "_WINDOWS_AT_ONCE", 101)
    assert list(ContentDefinedChunker().split(LONG_TEXT.encode())) == expected


def test_duplicate_groups_match_reference(spark, everything_is_hot):
    documents = with_colliding_columns(
        make_df(spark, ROWS), "recipe", "n_chars", "kept"
    )
    assert_rows(
        find_exact_duplicates(documents).drop("recipe"), reference_duplicates(ROWS)
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    rows = [*ROWS, (50, "two spellings"), (50, "two   spellings")]
    deduped = drop_exact_duplicates(
        with_colliding_columns(make_df(spark, rows), "recipe")
    ).collect()
    assert_colliding_columns_preserved(deduped)
    expected_ids = {
        digest: keep_id for _, keep_id, _, _, digest in reference_duplicates(rows)
    }
    assert_rows([row[:1] for row in deduped], zip(expected_ids.values()))
    assert {(50, "two   spellings")} <= {row[:2] for row in deduped} <= set(rows)
    assert drop_exact_duplicates(make_df(spark, [])).isEmpty()


def test_hash_collisions_are_detected_and_do_not_merge_groups(spark):
    rows = [(n, f"text {n % 400}") for n in range(500)]
    documents = make_df(spark, rows)
    assert find_collision_free_width(documents, SMALL_CHUNKER, 1) > 1
    result_df = find_exact_duplicates(documents, SMALL_CHUNKER, identifier_bytes=1)
    assert_rows(result_df.drop("recipe"), reference_duplicates(rows))


def test_rejects_invalid_chunk_sizes():
    with pytest.raises(ValueError):
        ContentDefinedChunker(min_bytes=10, max_bytes=5)
