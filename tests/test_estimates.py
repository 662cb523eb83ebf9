"""Test that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from review_trust.operators import estimates, votes
from review_trust.operators.cleaning import get_home_marketplace_reviews
from review_trust.operators.sentiment import ModelScorer
from review_trust.operators.trust import score_products
from review_trust.queries import estimates as queries
from review_trust.queries.cleaning import vote_fences_approx
from review_trust.queries.common import load_scored
from review_trust.sources.inputs import raw_reviews
from tests.support.compare import assert_rows


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def categories(spark, folder):
    """Return scored reviews grouped by product category."""
    groups = defaultdict(list)
    for row in load_scored(spark, folder).collect():
        groups[row.product_category].append(row)
    return groups


def assert_near_rank(
    value, sorted_values: list, probability: float, relative_error: float
):
    min_rank = bisect_left(sorted_values, value - 1e-12) + 1
    max_rank = bisect_right(sorted_values, value + 1e-12)
    tolerance = relative_error * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= probability * len(sorted_values)
        <= max_rank + tolerance
    )


def test_approximate_fences(spark, folder):
    rows = (
        get_home_marketplace_reviews(raw_reviews(spark, folder))
        .select("helpful_votes", "total_votes")
        .collect()
    )
    actual = vote_fences_approx(spark, folder).collect()
    assert [row.vote_column for row in actual] == ["helpful_votes", "total_votes"]
    for column, count, q1, q3, fence in actual:
        values = sorted(row[column] for row in rows if row[column] is not None)
        assert count == len(values)
        if values:
            assert_near_rank(q1, values, 0.25, 0.0001)
            assert_near_rank(q3, values, 0.75, 0.0001)
        assert fence == (q3 + 1.5 * (q3 - q1) if values else None)


def test_approximate_fences_with_high_cardinality(spark):
    row_count = 1_000_003
    df = spark.range(0, row_count, numPartitions=40).selectExpr(
        f"int(id * 7919 % {row_count}) AS helpful_votes", "int(id) AS total_votes"
    )
    for row in votes.approximate_fences(df).collect():
        assert (row.q1, row.q3) == pytest.approx(
            (row_count / 4, 3 * row_count / 4), abs=0.0001 * row_count
        )


def test_distinct_estimates(spark, folder, categories):
    groups = defaultdict(list)
    for category, rows in categories.items():
        for row in rows:
            for key in [
                (category, row.review_date.year),
                (category, None),
                (None, None),
            ]:
                groups[key].append(row)
    actual = {
        row[:2]: row[2:]
        for row in queries.distinct_reviewers_approx(spark, folder).collect()
    }
    assert actual.keys() == groups.keys()
    for key, rows in groups.items():
        exact_counts = [
            len({row[column] for row in rows} - {None})
            for column in ("customer_id", "product_id")
        ]
        assert actual[key][0] == len(rows)
        assert actual[key][1:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_trust_quantiles(spark, folder, categories):
    scores = {
        row.product_id: row[-1]
        for row in score_products(load_scored(spark, folder)).collect()
    }
    actual = queries.trust_quantiles_approx(spark, folder).collect()
    assert len(actual) == len(categories)
    for category, count, *quantiles in actual:
        sorted_scores = sorted(scores[row.product_id] for row in categories[category])
        assert count == len(sorted_scores)
        for value, probability in zip(quantiles, (0.1, 0.5, 0.9), strict=True):
            assert_near_rank(value, sorted_scores, probability, 0.001)


def test_dominant_products(spark, folder, categories):
    actual = {
        row[:2]: row
        for row in queries.dominant_products_approx(spark, folder).collect()
    }
    for category, rows in categories.items():
        for product, count in Counter(row.product_id for row in rows).items():
            if actual_row := actual.pop((category, product), None):
                assert count >= 0.015 * len(
                    rows
                ) and actual_row.category_reviews == len(rows)
                assert abs(actual_row.review_estimate - count) <= 0.005 * len(rows)
            else:
                assert count < 0.02 * len(rows)
    assert not actual


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    row_count = 1_000_000
    product_expr = "CASE WHEN id % 50 = 0 THEN 'big' WHEN id % 70 = 1 THEN 'small' ELSE string(id) END"
    df = spark.range(row_count).selectExpr(
        "'Home' AS product_category",
        "DATE '2015-01-01' AS review_date",
        "string(id DIV 2) AS customer_id",
        f"{product_expr} AS product_id",
    )
    [heavy_hitter] = estimates.find_frequent_products(df).collect()
    assert heavy_hitter[1:] == (
        "big",
        row_count,
        pytest.approx(row_count / 50, abs=0.005 * row_count),
    )
    assert estimates.estimate_distinct_counts(
        df
    ).first().customer_estimate == pytest.approx(row_count / 2, rel=0.05)


def test_sampled_sentiment(spark, folder, categories):
    actual = queries.sampled_category_sentiment(spark, folder).collect()
    assert len(actual) == len(categories)
    for category, count, sample_size, estimate in actual:
        scores = [row.bert_sentiment_score for row in categories[category]]
        assert (count, sample_size) == (len(scores), min(500, len(scores)))
        assert estimate == pytest.approx(
            fmean(scores), abs=0.3 if count > 500 else 1e-9
        )


@pytest.mark.parametrize("oversampling", [2, 0.2], ids=["usual", "too few at first"])
def test_model_scores_only_a_uniform_sample(spark, model, monkeypatch, oversampling):
    monkeypatch.setattr(estimates, "_OVERSAMPLING", oversampling)
    df = spark.range(50_000).selectExpr(
        "'Home' AS product_category", "string(id) AS review_body"
    )
    estimates.estimate_mean_sentiment(df, ModelScorer(model)).collect()
    assert len(set(model.texts)) == len(model.texts) == 500
    bucket_counts = Counter(int(text) // 10_000 for text in model.texts)
    assert [bucket_counts[bucket] for bucket in range(5)] == pytest.approx(
        [100] * 5, abs=35
    )


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    df = spark.range(0, 60_000, numPartitions=1).selectExpr(
        "string(int(log2(id + 1))) AS product_category",
        "DATE '2015-01-01' AS review_date",
        "string(id) AS customer_id",
        "string(id DIV 3) AS product_id",
    )
    duplicated_df = df.union(df).repartition(13)
    expected_df, actual_df = (
        estimates.estimate_distinct_counts(input_df) for input_df in (df, duplicated_df)
    )
    assert_rows(actual_df.drop("review_count"), expected_df.drop("review_count"))
