"""Test the dashboard cube's exact distinct customer counts and its aggregation and shuffle sizes."""

import pytest

from review_trust.functions.columns import named
from review_trust.operators.reports import build_dashboard_cube
from tests.support.compare import assert_rows
from tests.support.metrics import collect_operator_metrics

REVIEW_COUNT = 3000


@pytest.fixture
def scored(spark):
    """Generate reviews: 10% with a null customer, 10% from one hot key, a few per other customer."""
    customer_expr = (
        "CASE id % 10 WHEN 0 THEN NULL WHEN 1 THEN 0 ELSE pmod(hash(id, 0), 700) END"
    )
    return spark.range(REVIEW_COUNT).select(
        *named(
            customer_id=f"string({customer_expr})",
            product_category="string(pmod(hash(id, 1), 4))",
            review_date="make_date(2012 + pmod(hash(id, 2), 3), 6, 1)",
            verified_purchase="array('Y', 'Y', 'y', NULL)[pmod(hash(id, 3), 4)]",
            star_rating="1 + pmod(hash(id, 4), 5)",
            bert_sentiment_score="1 + pmod(hash(id, 5), 40) / 10",
        )
    )


def test_counts_each_customer_once_per_cube_cell(scored):
    reviews_df = scored.select(
        "*",
        *named(review_year="year(review_date)", verified="verified_purchase <=> 'Y'"),
    )
    aggregations = named(
        reviews="count(*)",
        customers="count(DISTINCT customer_id)",
        rating="avg(star_rating)",
        sentiment="avg(bert_sentiment_score)",
    )
    expected_df = reviews_df.cube("product_category", "review_year", "verified").agg(
        *aggregations
    )
    assert_rows(build_dashboard_cube(scored), expected_df)


def test_aggregate_and_shuffle_row_counts_do_not_exceed_input(scored):
    assert (
        max(
            collect_operator_metrics(
                build_dashboard_cube(scored), "Aggregate", "numOutputRows"
            )
        )
        <= REVIEW_COUNT
    )
    assert (
        max(
            collect_operator_metrics(
                build_dashboard_cube(scored), "Exchange", "shuffleRecordsWritten"
            )
        )
        <= REVIEW_COUNT
    )
