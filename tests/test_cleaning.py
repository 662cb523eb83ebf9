"""Tests for cleaning options, error handling and IQR outlier fences on vote counts."""

import pytest

from review_trust.operators import cleaning, votes
from review_trust.queries.cleaning import review_master_build
from review_trust.schema import MissingColumnsError
from tests.support.compare import assert_rows
from tests.support.tables import make_raw_df, raw_table, make_review, write_tables


@pytest.mark.parametrize(
    ("values", "fence"),
    [
        ([0, 0, 1, 1, 2, 3, 10, 100], 7.5),
        ([1, 2, 3, 4], 6.0),
        ([0, 0, 0, 0, 50], 0.0),
        ([-(2**31), 2**31 - 1], 2**31 - 1 + 1.5 * (2**32 - 1)),
        (["x"], None),
    ],
)
def test_vote_fences_use_quartiles_without_interpolation(spark, values, fence):
    raw_df = make_raw_df(spark, (make_review(helpful_votes=value) for value in values))
    assert cleaning.fit_vote_fences(raw_df)["helpful_votes"] == fence


def test_null_fence_disables_clipping(spark):
    votes_df = spark.createDataFrame(
        [(9, 9), (None, None), (-4, -4)], "helpful_votes int, total_votes int"
    )
    clipped_df = votes.clip_votes(votes_df, {"helpful_votes": None, "total_votes": 2.5})
    assert_rows(clipped_df, [(9.0, 2.5), (None, None), (-4.0, -4.0)])


def test_standardize_trims_only_ascii_spaces_and_preserves_ids(spark):
    raw_df = make_raw_df(
        spark,
        [
            make_review(
                product_id=" 007a ", product_title=" \tLamp\xa0 ", marketplace="us"
            )
        ],
    )
    row = cleaning.standardize(raw_df).first()
    assert (row.product_id, row.product_title, row.marketplace) == (
        " 007a ",
        "\tLamp\xa0",
        "OTHER",
    )


def test_standardize_is_idempotent_on_typed_columns(spark):
    standardized_df = cleaning.standardize(
        make_raw_df(
            spark, [make_review(helpful_votes=12), make_review(review_date="x")]
        )
    )
    assert_rows(cleaning.standardize(standardized_df), standardized_df)


def test_applies_custom_cleaning_rules(spark):
    rules = cleaning.CleaningRules(
        marketplace="UK", date_pattern="dd/MM/yyyy", iqr_multiplier=0
    )
    valid_rows = [
        make_review(marketplace="UK", review_date="31/08/2015", total_votes=count)
        for count in range(4)
    ]
    raw_df = make_raw_df(spark, [*valid_rows, make_review()])
    assert_rows(
        cleaning.clean_reviews(raw_df, rules).select("total_votes"),
        [(0.0,), (1.0,), (2.0,), (2.0,)],
    )
    assert cleaning.get_rejected_rows(raw_df, rules).first().reason == "not_uk"


def test_schema_error_lists_missing_columns(spark, tmp_path):
    table = raw_table([make_review()]).drop_columns(["star_rating", "review_body"])
    with pytest.raises(MissingColumnsError, match="star_rating.*review_body"):
        review_master_build(spark, write_tables(tmp_path, {"raw_reviews": table}))
