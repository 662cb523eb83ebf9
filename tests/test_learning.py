"""Test text model training, score calibration and blend weight fitting."""

import math
from datetime import date

import pytest

from review_trust.functions.text import has_text
from review_trust.operators import learning
from review_trust.operators.sentiment import ModelScorer
from review_trust.plans.model_training import WEIGHT_TABLE, load_trained_scorer
from review_trust.queries.common import load_reviews
from review_trust.queries.learning import sentiment_model_training
from review_trust.sources.stores import FolderStore
from tests.support.compare import assert_rows
from tests.support.models import LiteralModel
from tests.support.tables import make_clean_df, raw_table, make_review, write_tables

LATER_DATE = "2015-06-01"


def test_trained_model_beats_mean_baseline_on_holdout(spark, sample_dir):
    train_df = load_reviews(spark, sample_dir).filter(
        f"review_date < '2015-01-01' AND {has_text()}"
    )
    [mean_rating] = train_df.selectExpr("avg(star_rating)").first()
    holdout_rows = (
        sentiment_model_training(spark, sample_dir).filter("has_text").collect()
    )
    ratings = [row.star_rating for row in holdout_rows]
    error = math.dist(ratings, [row.predicted_score for row in holdout_rows])
    assert error <= 0.9 * math.dist(ratings, [mean_rating] * len(ratings))


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
def test_predicts_score_for_every_holdout_review(spark, request, data):
    data_dir = request.getfixturevalue(data)
    predictions = sentiment_model_training(spark, data_dir).collect()
    holdout_rows = (
        load_reviews(spark, data_dir).filter("review_date >= '2015-01-01'").collect()
    )
    expected = [
        (row.review_id, row.product_id, row.star_rating, bool(row.review_body))
        for row in holdout_rows
    ]
    assert_rows([row[:4] for row in predictions], expected)
    assert all(1 <= row[4] <= 5 if row.has_text else row[4] == 3 for row in predictions)


def test_saved_model_is_fit_on_training_reviews_only(spark, tmp_path):
    rows = [
        make_review(review_body="sturdy", star_rating=5),
        make_review(review_body="leaks", star_rating=1),
    ] * 30
    rows += [
        make_review(review_id=body, review_body=body, review_date=LATER_DATE)
        for body in ("Leaks", "LEAKS")
    ]
    rows += [
        make_review(review_id=body, review_body=body, review_date=LATER_DATE)
        for body in ("sturdy", "new new")
    ]
    store = FolderStore(spark, str(tmp_path / "model"))
    predictions_df = sentiment_model_training(
        spark, write_tables(tmp_path, {"raw_reviews": raw_table(rows)}), store
    )
    scores = {row.review_id: row.predicted_score for row in predictions_df.collect()}
    assert scores["Leaks"] == scores["LEAKS"] < scores["new new"] < scores["sturdy"]
    assert_rows(store.read(WEIGHT_TABLE).select("token"), [("sturdy",), ("leaks",)])
    rescored_df = load_trained_scorer(store).score(
        make_clean_df(spark, [make_review(review_body="sturdy")])
    )
    assert rescored_df.first().bert_sentiment_score == scores["sturdy"]


def test_calibration_pools_adjacent_violators_by_weight(spark):
    pairs = [(1.0, 1), (2.0, 4), (3.0, 2), (3.01, 2), (3.02, 2), (5.0, 5)]
    scored_df = spark.createDataFrame(
        pairs, "bert_sentiment_score double, star_rating int"
    )
    expected = [
        (0, 1, 1.0, 1.0),
        (16, 1, 4.0, 2.5),
        (32, 3, 2.0, 2.5),
        (63, 1, 5.0, 5.0),
    ]
    assert_rows(learning.fit_calibration_curve(scored_df), expected)


@pytest.mark.parametrize(
    ("past_stars", "past_text", "later_stars", "weight"),
    [(5, "1", 2, 0.25), (4, "2", 5, 1.0), (4, "2", 1, 0.0), (3, None, 5, 0.7)],
    ids=["inside", "above", "below", "all equal"],
)
def test_blend_weight_is_optimal_within_bounds(
    spark, past_stars, past_text, later_stars, weight
):
    rows = [
        make_review(star_rating=past_stars, review_body=past_text),
        make_review(star_rating=later_stars, review_date=LATER_DATE),
        make_review(product_id="without a past", review_date=LATER_DATE),
    ]
    scorer = ModelScorer(LiteralModel(), on_error="raise")
    fit = learning.fit_blend(
        make_clean_df(spark, rows), scorer, date(2015, 1, 1)
    ).first()
    assert (fit.case_count, fit.rating_weight) == (1, pytest.approx(weight))


def test_learns_rare_trailing_token_in_large_corpus(spark, monkeypatch):
    original_token_tallies = learning.token_tallies
    # Simulate the token counts of a very large corpus.
    corpus_counts_df = spark.sql("SELECT 'the', 5, 10000000000000L, 1000000000L")
    monkeypatch.setattr(
        learning,
        "token_tallies",
        lambda *args, **kwargs: original_token_tallies(*args, **kwargs).union(
            corpus_counts_df
        ),
    )
    reviews_df = make_clean_df(
        spark, [make_review(review_body="?" * 600 + " leaks", star_rating=1)] * 2
    )
    tokens_df = learning.train_text_model(reviews_df).weights.select("token")
    assert_rows(tokens_df, zip(["?", "leaks", "the"]))
