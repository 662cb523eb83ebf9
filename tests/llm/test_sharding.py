"""Tests for the two-pass shuffle against a pure-Python reference implementation."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from review_trust.llm import queries, sharding
from review_trust.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    make_df,
    with_colliding_columns,
)
from tests.support.compare import assert_rows

ROWS = [(n, f"text {n % 3}") for n in range(1003)]


def spark_hash(*parts: bytes) -> int:
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value - (value >> 63 << 64)


def reference_order(seed: int, n_buckets: int) -> list[int]:
    seed_bytes = seed.to_bytes(4, "little")
    buckets = defaultdict(list)
    order = []
    for doc_id, text in ROWS:
        hash_value = spark_hash(seed_bytes, doc_id.to_bytes(8, "little"), text.encode())
        buckets[hash_value % n_buckets].append((hash_value, doc_id))
    for bucket, members in sorted(buckets.items()):
        permutation = list(range(len(members)))
        for i in range(len(permutation)):
            hash_value = spark_hash(
                seed_bytes, bucket.to_bytes(8, "little"), i.to_bytes(4, "little")
            )
            j = hash_value % (i + 1)
            permutation[i], permutation[j] = permutation[j], permutation[i]
        order += [
            doc_id for _, (_, doc_id) in sorted(zip(permutation, sorted(members)))
        ]
    return order


def assert_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    counts = Counter(row.shard for row in rows)
    sizes = [counts[shard] for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    expected_slots = [
        (shard, slot) for shard in range(n_shards) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


@pytest.mark.parametrize(
    ("seed", "limit", "n_buckets"),
    [(0, {"bucket_rows": 100}, 11), (1, {"bucket_bytes": 5000}, 5)],
)
def test_shuffled_buckets_are_concatenated_in_order(
    spark, monkeypatch, seed, limit, n_buckets
):
    monkeypatch.setattr(sharding, "MIN_BUCKETS", 2)
    documents = make_df(spark, ROWS[::-1]).repartition(2 + seed)
    rows = shuffle_into_shards(documents, 40, seed, **limit).collect()
    assert_balanced_and_contiguous(rows, 40)
    order = [row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))]
    assert order == reference_order(seed, n_buckets)
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.1


def test_all_permutations_are_equally_likely(spark):
    counts = (
        spark.range(24_000)
        .groupBy(fisher_yates(F.lit(4), F.col("id")))
        .count()
        .collect()
    )
    assert len(counts) == 24 and all(850 < count < 1150 for _, count in counts)


def test_edge_case_and_duplicate_rows_get_unique_slots(spark):
    rows = EDGE_CASE_ROWS + [(1, "the same row")] * 3000
    result = shuffle_into_shards(
        with_colliding_columns(make_df(spark, rows), "Shard", "slot"), 7
    ).collect()
    assert_colliding_columns_preserved(result)
    assert_balanced_and_contiguous(result, 7)
    assert_rows([(row.doc_id, row.text) for row in result], rows)


def test_round_trip_with_fewer_rows_than_shards(spark, tmp_path):
    sharded_df = shuffle_into_shards(make_df(spark, ROWS[:3]), 40)
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    stored_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert_balanced_and_contiguous(stored_df.collect(), 40)
    assert_rows(stored_df.select(sharded_df.columns), sharded_df)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3 and "Python" not in plan


def test_shuffled_shards_query_round_trips_every_text(spark, odd_corpus_dir):
    documents = queries.table(spark, odd_corpus_dir, "documents").collect()
    texts = {row.doc_id: (row.text or "").encode() for row in documents}
    rows = queries.shuffled_shards(spark, odd_corpus_dir).collect()
    assert_balanced_and_contiguous(rows, queries.SHARDS)
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert_rows([row[:4] for row in rows], expected)
