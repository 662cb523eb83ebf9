"""Test leniency-adjusted ratings against a pure Python reference implementation."""

from collections import defaultdict
from statistics import fmean

import pytest

from review_trust.operators.customers import compute_leniency_adjusted_scores
from review_trust.queries.common import load_scored
from review_trust.queries.robustness import reviewer_adjusted_trust
from tests.support.compare import assert_rows


def reference_fit(reviews: list, passes: int) -> list[tuple]:
    global_mean = fmean(row.star_rating for row in reviews)
    by_product = defaultdict(list)
    by_customer = defaultdict(list)
    for row in reviews:
        by_product[row.product_id].append(row)
        by_customer[row.customer_id].append(row)

    def fit_biases(groups: dict, fixed_biases: dict, fixed_key: str) -> dict:
        return {
            key: sum(
                row.star_rating - global_mean - fixed_biases.get(row[fixed_key], 0)
                for row in rows
            )
            / (len(rows) + 5)
            for key, rows in groups.items()
            if key is not None
        }

    customer_biases = {}
    for _ in range(passes):
        product_biases = fit_biases(by_product, customer_biases, "customer_id")
        customer_biases = fit_biases(by_customer, product_biases, "product_id")
    ratings = {
        product: min(5.0, max(1.0, global_mean + bias))
        for product, bias in product_biases.items()
    }
    sentiments = {
        key: fmean(row.bert_sentiment_score for row in rows)
        for key, rows in by_product.items()
    }
    return [
        (
            product,
            len(by_product[product]),
            rating,
            0.7 * rating + 0.3 * sentiments[product],
        )
        for product, rating in ratings.items()
    ]


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_ten_pass_fit_matches_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_rows(
        reviewer_adjusted_trust(spark, data_dir),
        reference_fit(load_scored(spark, data_dir).collect(), 10),
    )


@pytest.mark.parametrize("passes", [1, 3])
def test_salted_fit_matches_reference(spark, odd_dir, everything_is_hot, passes):
    scored_df = load_scored(spark, odd_dir)
    assert_rows(
        compute_leniency_adjusted_scores(scored_df, passes=passes),
        reference_fit(scored_df.collect(), passes),
    )


def test_empty_input_returns_no_scores(spark, empty_dir):
    assert_rows(reviewer_adjusted_trust(spark, empty_dir), [])
