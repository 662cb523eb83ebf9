"""Test physical plan properties that affect query scalability."""

import re

import pytest

from review_trust.operators.cleaning import clean_reviews
from review_trust.queries import available_queries
from review_trust.sources.inputs import raw_reviews
from review_trust.sources.tsv import read_review_files, read_review_folder
from tests.support.tables import tsv_line, write_tsv


@pytest.fixture
def plan_of(spark, configure, odd_dir):
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(query) -> str:
        df = (
            available_queries()[query](spark, odd_dir)
            if isinstance(query, str)
            else query
        )
        return df._jdf.queryExecution().executedPlan().toString()

    return explain


def test_cleaning_is_single_jvm_pass_with_predicate_pushdown(spark, odd_dir, plan_of):
    plan = plan_of(clean_reviews(raw_reviews(spark, odd_dir)))
    assert "EqualTo(marketplace,US)" in plan and "IsNotNull(product_id)" in plan
    assert not re.search("Exchange|Python|Join", plan)


@pytest.mark.parametrize(
    "name", ["top_categories", "rating_distribution", "stage_row_counts"]
)
def test_count_reports_prune_review_body_and_shuffle_once(plan_of, name):
    plan = plan_of(name)
    assert "review_body" not in plan and plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "name", ["verified_only_trust", "published_score_changes", "overrated_products"]
)
def test_product_scores_run_inference_once_and_shuffle_partial_aggregates_once(
    plan_of, name
):
    plan = plan_of(name)
    assert plan.count("ArrowEvalPython") == plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*partial_", plan) and "review_headline" not in plan


@pytest.mark.parametrize(
    "name", ["company_leaderboard", "weight_sensitivity", "trust_score_confidence"]
)
def test_global_aggregates_avoid_cross_join(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(name))


def test_filters_do_not_duplicate_split_expression(spark, tmp_path, plan_of):
    write_tsv(tmp_path / "a.tsv", [tsv_line()])
    assert (
        plan_of(clean_reviews(read_review_folder(spark, str(tmp_path)))).count("split(")
        == 1
    )


def test_cleaning_avoids_python_udfs_when_headers_are_retained(
    spark, tmp_path, plan_of
):
    write_tsv(tmp_path / "a.tsv", [tsv_line()])
    raw_df = read_review_files(
        spark, [(tmp_path / "a.tsv").as_uri()], with_headers=True
    )
    assert "Python" not in plan_of(clean_reviews(raw_df))
