"""Tests for SimHash fingerprints and groups against xxhash and brute-force all-pairs references."""

import numpy as np
import pytest
import xxhash
from hypothesis import example, given, settings
from hypothesis import strategies as st

from review_trust.llm import gray_index, queries
from review_trust.llm.gray_index import GrayIndex, gray_rank
from review_trust.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicates,
    simhashes,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    make_df,
    generate_text,
    with_colliding_columns,
)
from tests.support.compare import assert_rows

FRAGMENTS = st.sampled_from([b" ", b"\t\n", b"\x1c", b"Word ", b"y" * 40]) | st.binary(
    max_size=9
)
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, generate_text(n % 4, 500 + 6 * n)) for n in range(40)),
    (50, generate_text(0, 500).replace(" ", "\t").replace("k", "K")),
    (None, generate_text(1, 506)),
]


def plain_simhash(text: bytes) -> int:
    words = text.lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    bits = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return sum(is_set << bit for bit, is_set in enumerate(bits)) - (bits[63] << 64)


def partition(n_nodes: int, edges) -> set[frozenset[int]]:
    components = {node: frozenset([node]) for node in range(n_nodes)}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return set(components.values())


def reference_groups(
    fingerprints: np.ndarray, max_distance: int, anchor: int = 0
) -> set[frozenset[int]]:
    diff_bits = fingerprints.view(np.uint64)[:, None] ^ fingerprints.view(np.uint64)
    is_match = (np.bitwise_count(diff_bits) <= max_distance) & (
        diff_bits & np.uint64(anchor) == 0
    )
    return partition(len(fingerprints), np.argwhere(is_match).tolist())


def make_clustered_hashes(
    count: int, n_clusters: int, flip_probability: float
) -> np.ndarray:
    rng = np.random.default_rng(count)
    flip_masks = np.packbits(rng.random(count * 64) < flip_probability).view(np.uint64)
    return np.unique(
        rng.choice(rng.integers(0, 2**64, n_clusters, np.uint64), count) ^ flip_masks
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(FRAGMENTS).map(b"".join), min_size=1))
@example(
    [
        b"",
        *(b"z" * size for size in range(1, 300, 7)),
        b"a " * 999,
        generate_text(0, 700).encode(),
    ]
)
def test_fingerprints_match_reference(texts):
    assert simhashes(texts) == list(map(plain_simhash, texts))


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(1024, dtype=np.uint64) << 54
    ordered = codes[np.argsort(gray_rank(codes))]
    assert (np.bitwise_count(ordered[1:] ^ ordered[:-1]) == 1).all()


@pytest.mark.parametrize("anchor", [0, 0x8000_0101_0000_0011])
@pytest.mark.parametrize("distance", [0, 1, 4, 7])
@pytest.mark.parametrize("count", [0, 1, 2, 3, 777])
def test_index_components_match_brute_force(monkeypatch, count, distance, anchor):
    monkeypatch.setattr(gray_index, "PAIRS_AT_ONCE", 64)
    index = GrayIndex(make_clustered_hashes(count, 1 + count // 100, 0.05), anchor)
    positions = {value: i for i, value in enumerate(index.fingerprints.tolist())}
    actual = partition(
        len(positions),
        enumerate(map(positions.get, index.components(distance).tolist())),
    )
    assert actual == reference_groups(index.fingerprints, distance, anchor)


def test_splitting_dense_clusters_preserves_connected_components(
    spark, everything_is_hot
):
    fingerprints = make_clustered_hashes(2500, 2, 0.07).view(np.int64)
    positions = {value: i for i, value in enumerate(fingerprints.tolist())}
    edges = build_fingerprint_edges(
        make_df(spark, zip(positions), "fingerprint long"), 4, node_size=150
    )
    actual = partition(
        len(positions),
        ((positions[node], positions[root]) for node, root in edges.collect()),
    )
    assert actual == reference_groups(fingerprints, 4) and 100 < len(actual) < 2000


@pytest.fixture(scope="module")
def expected_groups() -> list[list[tuple]]:
    fingerprints = [plain_simhash((text or "").encode()) for _, text in ROWS]
    groups = reference_groups(np.array(fingerprints), 4)
    assert any(len({fingerprints[i] for i in group}) > 2 for group in groups)
    return [[(ROWS[i][0], fingerprints[i]) for i in group] for group in groups]


def smallest_id(group: list[tuple]) -> int | None:
    return min((doc_id for doc_id, _ in group if doc_id is not None), default=None)


def test_component_id_is_min_doc_id_in_component(spark, expected_groups):
    actual = find_near_duplicates(
        with_colliding_columns(make_df(spark, ROWS), "fingerprint", "root")
    )
    assert_rows(
        actual,
        [
            (*row, smallest_id(rows), len(rows))
            for rows in expected_groups
            for row in rows
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark, expected_groups):
    deduplicated_rows = drop_near_duplicates(
        with_colliding_columns(make_df(spark, ROWS))
    ).collect()
    assert_colliding_columns_preserved(deduplicated_rows)
    assert_rows(
        [row[:1] for row in deduplicated_rows], zip(map(smallest_id, expected_groups))
    )


def test_query_formats_fingerprints_as_unsigned_hex(spark, odd_corpus_dir):
    documents = queries.table(spark, odd_corpus_dir, "documents").collect()
    fingerprints = {
        row.doc_id: plain_simhash((row.text or "").encode()) % 2**64
        for row in documents
    }
    actual = queries.simhash_groups(spark, odd_corpus_dir).select(
        "doc_id", "fingerprint"
    )
    assert_rows(
        actual, [(doc_id, f"{value:016x}") for doc_id, value in fingerprints.items()]
    )
