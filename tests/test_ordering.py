"""Test ranking, top-N selection and quantiles against pure Python reference results."""

import random
from itertools import accumulate

from review_trust.operators.ordering import (
    get_top_rows,
    estimate_weighted_quantiles,
    with_rank_and_cume_dist,
)
from tests.support.compare import assert_rows


def test_scores_equal_at_six_decimals_share_rank_and_cume_dist(spark):
    rng = random.Random(1)
    scores = [1.0, 5.0, 5.0 - 1e-9, 2.999999, 3.0, 3.000001] + [
        rng.uniform(2.99, 3.01) for _ in range(300)
    ]
    df = spark.createDataFrame(list(enumerate(scores)), "id int, score double")
    rounded_scores = [round(score, 6) for score in scores]
    expected = [
        (
            row_id,
            1 + sum(other > score for other in rounded_scores),
            sum(other <= score for other in rounded_scores) / len(rounded_scores),
        )
        for row_id, score in enumerate(rounded_scores)
    ]
    assert_rows(with_rank_and_cume_dist(df, "score").drop("score"), expected)


def test_top_rows_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS side", "id")
    top_df = get_top_rows(df, 2, "id DESC", within=["side"])
    assert_rows(top_df, [(1, 0, 98), (2, 0, 96), (1, 1, 99), (2, 1, 97)])
    assert (
        "row_number(), 2, Partial"
        in top_df._jdf.queryExecution().executedPlan().toString()
    )


def test_weighted_quantiles_stay_within_rank_error_after_shard_compression(spark):
    row_count, heavy_value = 1_500_000, 400_000
    df = spark.range(row_count).selectExpr(
        "0 AS key",
        "id AS value",
        f"IF(id = {heavy_value}, {row_count}, 1 + id % 3) AS n",
    )
    probabilities = {"low": 0.1, "inside_heavy": 0.5, "high": 0.9}
    actual = estimate_weighted_quantiles(
        df, ["key"], "value", "value", "n", probabilities
    ).first()
    cum_weights = list(
        accumulate(
            row_count if value == heavy_value else 1 + value % 3
            for value in range(row_count)
        )
    )
    assert (actual.n, actual.inside_heavy) == (cum_weights[-1], heavy_value)
    for name, probability in probabilities.items():
        assert (
            cum_weights[actual[name] - 1] / actual.n
            < probability
            <= cum_weights[actual[name]] / actual.n + 0.0005
        )
