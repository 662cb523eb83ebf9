"""Test that every query expressible in SQL returns the same schema and rows as DuckDB."""

import pytest

from review_trust.queries import available_queries, sql
from tests.support.background import run_selected
from tests.support.compare import assert_matches_sql

QUERIES = available_queries()
STATEMENTS = sql.load_statements()


@pytest.fixture(scope="module")
def comparisons(request, spark):
    def compare(name: str, folder: str) -> None:
        assert_matches_sql(QUERIES[name](spark, folder), STATEMENTS[name], folder)

    return run_selected(request, compare)


# Queries with no exact SQL equivalent. Their rows are checked in the feature-specific test modules.
NON_SQL_QUERY_SCHEMAS = {
    "vote_fences_approx": "vote_column string, value_count bigint, q1 int, q3 int, fence double",
    "distinct_reviewers_approx": """product_category string, review_year int, review_count bigint,
        customer_estimate bigint, product_estimate bigint""",
    "trust_quantiles_approx": """product_category string, review_count bigint,
        p10 double, p50 double, p90 double""",
    "dominant_products_approx": """product_category string, product_id string,
        category_reviews bigint, review_estimate bigint""",
    "sampled_category_sentiment": """product_category string, review_count bigint,
        sample_size bigint, sentiment_estimate double""",
    "reviewer_adjusted_trust": """product_id string, review_count bigint,
        adjusted_rating double, adjusted_score double""",
    "sentiment_model_training": """review_id string, product_id string, star_rating int,
        has_text boolean, predicted_score double""",
    "complaint_topics": """product_category string, place int, topic string, topic_terms string,
        complaint_count bigint, complaint_share double, trust_drag double""",
}


@pytest.mark.parametrize("name", NON_SQL_QUERY_SCHEMAS)
def test_non_sql_queries_match_expected_schema(spark, empty_dir, name):
    expected = [
        tuple(column.split()) for column in NON_SQL_QUERY_SCHEMAS[name].split(",")
    ]
    assert QUERIES[name](spark, empty_dir).dtypes == expected
