"""End-to-end pipeline tests on eleven reviews with hand-calculated expected results."""

import pytest

from review_trust.functions.scores import Weights
from review_trust.operators import cleaning, reports
from review_trust.operators.sentiment import ModelScorer
from review_trust.operators.stated_ratings import (
    score_stated_ratings,
    with_product_rating,
)
from review_trust.operators.trust import (
    TrustScores,
    materialize_scored_reviews,
    build_master_rows,
    score_products,
)
from tests.support.compare import assert_rows
from tests.support.models import LiteralModel
from tests.support.tables import make_clean_df, make_raw_df, make_review

FIELDS = (
    "review_id marketplace product_id product_parent product_category "
    "star_rating helpful_votes total_votes review_date review_body"
).split()
ROWS = [
    ("r01", "US", "K1", "A", " Home ", "5", "0", "0", "2015-01-10", "4.5"),
    ("r02", "US", "K1", "A", "Home", "7", "1", "2", "2015-01-20", "3.5"),
    ("r03", "US", "K1", "A", "Home", "0", None, None, "2015-02-05", "1"),
    ("r04", "US", "K2", "A", None, "4.7", "2", "3", "2016-03-01", None),
    ("r05", "US", "K3", "B", "Books", "2", "100", "120", "2016-03-15", "2"),
    ("r06", "US", "K4", None, "  ", "3", "x", "1", "2016-07-04", "5"),
    ("r07", "US", "K3", "B", "Books", "abc", "3", "4", "2016-08-01", "3"),
    ("r08", "US", "K3", "B", "Books", "4", "10", "12", "2015-02-30", "3"),
    ("r09", "us", "K1", "A", "Home", "1", "500", "500", "2015-01-01", "3"),
    ("r10", None, "K1", "A", "Home", "1", "500", "500", "2015-01-01", "3"),
    ("r11", "US", None, "A", "Home", "1", "500", "500", "2015-01-01", "3"),
]
KETTLE_SCORE = 0.7 * 11 / 3 + 0.3 * 3


@pytest.fixture(scope="module")
def raw(spark):
    return make_raw_df(spark, (make_review(**dict(zip(FIELDS, row))) for row in ROWS))


@pytest.fixture(scope="module")
def scored(raw):
    return materialize_scored_reviews(
        ModelScorer(LiteralModel(), on_error="raise").score(
            cleaning.usable_reviews(raw)
        )
    )


@pytest.fixture(scope="module")
def trust(scored):
    return TrustScores.of(scored, detail=["product_category"])


def test_stage_counts_and_rejection_reasons(raw):
    expected_counts = [("raw", 11), ("standardized", 10), ("clean", 6), ("master", 6)]
    assert_rows(cleaning.stage_counts(raw), expected_counts)
    expected_reasons = {
        "r07": "bad_rating",
        "r08": "bad_date",
        "r09": "not_us",
        "r10": "not_us",
        "r11": "no_product",
    }
    assert_rows(
        cleaning.get_rejected_rows(raw).select("review_id", "reason"),
        expected_reasons.items(),
    )


@pytest.mark.parametrize("exact", [True, False])
def test_vote_fences_are_fitted_before_dropping_invalid_dates_and_ratings(raw, exact):
    fences = cleaning.fit_vote_fences(
        raw, cleaning.CleaningRules(exact_quartiles=exact)
    )
    assert fences == {"helpful_votes": 25.0, "total_votes": 10.0}


def test_cleans_ratings_and_votes(raw):
    clean_df = cleaning.clean_reviews(raw).select(
        "review_id", "star_rating", "helpful_votes", "total_votes"
    )
    expected = [
        ("r01", 5, 0.0, 0.0),
        ("r02", 5, 1.0, 2.0),
        ("r03", 1, 0.0, 0.0),
        ("r04", 4, 2.0, 3.0),
        ("r05", 2, 25.0, 10.0),
        ("r06", 3, None, 1.0),
    ]
    assert_rows(clean_df, expected)


def test_product_and_company_scores(trust):
    expected_products = {"K1": KETTLE_SCORE, "K2": 3.7, "K3": 2.0, "K4": 3.6}
    assert_rows(
        trust.products.select("product_id", "final_product_score"),
        expected_products.items(),
    )
    expected_companies = [
        ("A", 4, 3.75, 3.0, 3.525),
        ("B", 1, 2.0, 2.0, 2.0),
        (None, 1, 3.0, 5.0, 3.6),
    ]
    assert_rows(trust.companies, expected_companies)


def test_master_rows_preserve_review_sentiment_and_null_parents_have_no_company_score(
    scored, trust
):
    master_df = build_master_rows(scored, trust)
    expected = [
        ("K1", 4.5, KETTLE_SCORE, 3.525),
        ("K1", 3.5, KETTLE_SCORE, 3.525),
        ("K1", 1.0, KETTLE_SCORE, 3.525),
        ("K2", 3.0, 3.7, 3.525),
        ("K3", 2.0, 2.0, 2.0),
        ("K4", 5.0, 3.6, None),
    ]
    assert_rows(master_df.select("product_id", *master_df.columns[-3:]), expected)


def test_reports_match_for_aggregates_and_master_rows(scored, trust):
    expected_categories = [
        (1, "unknown", 3.7, 3.525),
        (2, "", 3.6, None),
        (3, "Home", KETTLE_SCORE, 3.525),
    ]
    expected_bins = [
        ("product", 5, 1),
        ("product", 10, 3),
        ("product", 11, 2),
        ("company", 5, 1),
        ("company", 11, 4),
    ]
    for df, weight in [
        (trust.cells, "review_count"),
        (build_master_rows(scored, trust), "1"),
    ]:
        assert_rows(
            reports.get_top_categories_by_trust(df, 3, weight), expected_categories
        )
        assert_rows(
            reports.compute_score_histograms(df, weight=weight).drop(
                "lower_edge", "upper_edge"
            ),
            expected_bins,
        )


def test_volume_ties_are_broken_by_category_name(scored):
    assert_rows(
        reports.get_top_categories_by_volume(scored, 3),
        [(1, "Home", 3), (2, "", 1), (3, "Books", 1)],
    )


def test_weights_are_not_normalized(scored):
    scores_df = score_products(scored, Weights(1, 2)).filter("product_id = 'K4'")
    assert scores_df.first().final_product_score == 13


def test_derived_product_ratings_produce_identical_master_rows(scored, trust):
    assert_rows(
        score_stated_ratings(with_product_rating(scored)).master,
        build_master_rows(scored, trust),
    )


def test_stated_product_ratings_override_star_ratings(scored):
    tables = score_stated_ratings(
        with_product_rating(scored.selectExpr("*", "1D AS average_product_rating"))
    )
    assert_rows(tables.products.filter("product_id = 'K4'"), [("K4", 1.0, 5.0, 2.2)])
    assert_rows(tables.companies.filter("product_parent = 'A'"), [("A", 1.0, 3.0, 1.6)])


def test_product_contributes_overall_mean_rating_to_each_parent(spark):
    rows = [
        make_review(product_parent="A", star_rating=5),
        make_review(product_parent="B", star_rating=1),
    ]
    scored_df = make_clean_df(spark, rows).selectExpr("*", "3D AS bert_sentiment_score")
    assert_rows(
        TrustScores.of(scored_df).companies.select("average_product_rating"),
        [(3.0,), (3.0,)],
    )


def test_percentages_round_half_to_even(spark):
    rows = [make_review(star_rating=stars) for stars in [1] + [2] * 3 + [5] * 12]
    expected = [(1, 1, 16, 6.2), (2, 3, 16, 18.8), (5, 12, 16, 75.0)]
    assert_rows(
        reports.compute_rating_distribution(make_clean_df(spark, rows)), expected
    )
