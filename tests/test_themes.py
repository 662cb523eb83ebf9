"""Tests for complaint theme extraction, using synthetic reviews with known themes."""

import itertools
import random
from collections import Counter

import pytest

from review_trust.operators.complaints import IS_COMPLAINT
from review_trust.operators.themes import NO_THEME, find_complaint_themes
from review_trust.queries.common import load_reviews
from review_trust.queries.reports import complaint_topics
from tests.support.compare import assert_rows
from tests.support.tables import make_clean_df, make_review

THEMES_BY_CATEGORY = {
    "Phones": "battery drains",
    "Pans": "rust",
    "Stiefel": "sohle löst",
}
FILLER_WORDS = "the a it was and this came in box".split()


def make_themed_reviews() -> list[dict]:
    rng = random.Random(5)
    rows = []
    for category, defect in THEMES_BY_CATEGORY.items():
        for stars, words, count in [
            (1, f"awful {defect}", 15),
            (1, defect, 25),
            (2, "awful", 20),
            (5, "", 140),
        ]:
            bodies = [
                " ".join([category, *rng.sample(FILLER_WORDS, 4), words])
                for _ in range(count)
            ]
            rows += [
                make_review(
                    product_category=category, star_rating=stars, review_body=body
                )
                for body in bodies
            ]
    return [
        *rows,
        make_review(product_category="Silent", star_rating=1, review_body=None),
    ]


def test_injected_theme_ranks_first_in_each_category(spark):
    top_themes = {
        row.product_category: row
        for row in find_complaint_themes(make_clean_df(spark, make_themed_reviews()))
        .filter("place = 1")
        .collect()
    }
    for category, defect in THEMES_BY_CATEGORY.items():
        theme = top_themes[category]
        assert sorted(theme.topic_terms.split(", ")) == sorted(defect.split())
        assert (theme.complaint_count, theme.complaint_share) == (
            40,
            pytest.approx(40 / 60),
        )
        assert theme.trust_drag == pytest.approx(0.7 * (740 / 160 - 780 / 200))
    assert (top_themes["Silent"].topic, top_themes["Silent"].trust_drag) == (
        NO_THEME,
        None,
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_counts_each_complaint_exactly_once(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts_by_category = Counter()
    for row in complaint_topics(spark, data_dir).collect():
        counts_by_category[row.product_category] += row.complaint_count
    complaints_df = load_reviews(spark, data_dir).filter(IS_COMPLAINT)
    assert_rows(
        counts_by_category.items(), complaints_df.groupBy("product_category").count()
    )


def test_theme_count_is_not_capped(spark):
    defects = ["".join(letters) for letters in itertools.product("abcdefg", repeat=3)][
        :300
    ]
    rows = [make_review(review_body="fine")] * 10
    rows += [
        make_review(product_category=word, star_rating=1, review_body=word)
        for word in defects
    ] * 3
    themes_df = find_complaint_themes(make_clean_df(spark, rows)).select(
        "product_category", "topic"
    )
    assert_rows(themes_df, zip(defects, defects))
