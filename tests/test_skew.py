"""Tests that salted joins match unsalted results and produce balanced partitions."""

import pytest

from review_trust.operators import skew
from review_trust.operators.skew import HotKeys, lookup
from review_trust.queries import available_queries, sql
from tests.support.compare import assert_matches_sql, assert_rows

ROWS = 1_200_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_unsalted_join(spark, everything_is_hot, how, match_nulls):
    fact_df = spark.range(300).selectExpr(
        "nullif(id % 4, 0) AS a", "string(id % 3) AS b", "id % 7 AS c"
    )
    dim_df = (
        fact_df.select("a", "b")
        .distinct()
        .filter("b <> '1'")
        .selectExpr("*", "hash(a, b) AS d")
    )
    assert HotKeys.find(fact_df, ["a", "b"]).salt_counts is not None
    dim_by_key = {
        (a, b): (d,) for a, b, d in dim_df.collect() if match_nulls or a is not None
    }
    expected = [
        row[:] + (() if how == "left_semi" else dim_by_key.get(row[:2], (None,)))
        for row in fact_df.collect()
        if how == "left" or row[:2] in dim_by_key
    ]
    assert_rows(lookup(fact_df, dim_df, ["a", "b"], how, match_nulls), expected)


@pytest.mark.parametrize(
    ("hot_key", "payload"),
    [("0", "id"), ("NULL", "id"), ("0", "1")],
    ids=["key", "null", "copies"],
)
def test_hot_key_does_not_skew_partitions(spark, configure, hot_key, payload):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    fact_df = spark.range(0, ROWS, numPartitions=32).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id % 5000) AS key", f"{payload} AS payload"
    )
    joined_df = lookup(
        fact_df, spark.range(5000).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    partition_sizes_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    max_rows, total_rows = partition_sizes_df.selectExpr(
        "max(count)", "sum(count)"
    ).first()
    assert total_rows == ROWS and max_rows < ROWS / 8


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert (
        HotKeys.find(
            spark.range(ROWS).selectExpr("id % 5000 AS key"), ["key"]
        ).salt_counts
        is None
    )


@pytest.mark.parametrize(
    "name",
    [
        "master_trust_table",
        "company_weakest_product",
        "product_trust_cards",
        "weight_sensitivity",
        "repeated_review_ids",
        "category_complaint_terms",
    ],
)
def test_queries_match_sql_when_only_some_hot_keys_are_salted(
    spark, odd_dir, everything_is_hot, monkeypatch, name
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 5)
    assert_matches_sql(
        available_queries()[name](spark, odd_dir), sql.load_statements()[name], odd_dir
    )
