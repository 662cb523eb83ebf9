"""Tests for sentiment scoring of review text."""

import numpy as np
import pytest
from pyspark.errors import PythonException

from review_trust.functions.text import MAX_CHARACTERS
from review_trust.models.base import StrictDecodingModel
from review_trust.models.inference import expected_stars
from review_trust.operators import token_scoring
from review_trust.operators.agreement import find_contradicting_reviews
from review_trust.operators.cleaning import clean_reviews
from review_trust.operators.sentiment import ModelScorer
from review_trust.operators.token_scoring import JoinScorer, build_token_weight_scorer
from review_trust.plans.audited_scoring import FAILURE_TABLE, score_and_report_failures
from review_trust.plans.publish import publish_all
from review_trust.queries.sentiment import sentiment_fallback_status, whole_text_trust
from review_trust.sources.stores import FolderStore
from tests.support.compare import assert_rows
from tests.support.models import (
    ConstantModel,
    LiteralModel,
    UnloadableModel,
    token_model,
    token_scorer,
)
from tests.support.tables import (
    EDGE_CASE_BODIES,
    make_clean_df,
    edge_case_tables,
    make_raw_df,
    make_review,
    weight_table,
    write_tables,
)


def make_bodies_df(spark, texts):
    return spark.createDataFrame(
        [(text,) for text in texts], "review_body string"
    ).coalesce(1)


@pytest.mark.parametrize(
    ("logits", "stars"),
    [
        ([7, 7, 7, 7, 7], 3),
        (np.log([1, 1, 1, 1, 6]), 4),
        ([0, 0, 0, 0, 1e6], 5),
        ([np.inf, 0, 0, 0, -np.inf], 1),
    ],
)
def test_computes_expected_stars_from_logits(logits, stars):
    assert expected_stars([logits], 1) == pytest.approx([stars])


def test_scores_are_independent_of_batch_size(spark):
    bodies_df = make_bodies_df(spark, EDGE_CASE_BODIES * 2)
    results = [
        ModelScorer(token_model(), size).score(bodies_df).collect()
        for size in (1, 3, 50)
    ]
    assert results[0] == results[1] == results[2]


def test_model_receives_batches_of_distinct_truncated_non_empty_texts(spark, model):
    long_text = "👍" * (MAX_CHARACTERS + 1)
    ModelScorer(model, 2).score(
        make_bodies_df(spark, [None, "", " ", "a", "a", "b", "c", long_text])
    ).collect()
    assert model.texts == [" ", "a", "b", "c", long_text[:-1]]
    assert sorted(map(len, model.calls)) == [1, 2, 2]


def test_failed_text_gets_neutral_score_without_failing_batch(spark):
    scored_df = ModelScorer(LiteralModel()).score_with_status(
        make_bodies_df(spark, ["1", "oops", "5", "", None])
    )
    expected = [
        ("1", 1.0, "scored"),
        ("5", 5.0, "scored"),
        ("oops", 3.0, "failed"),
        ("", 3.0, "missing"),
        (None, 3.0, "missing"),
    ]
    assert_rows(scored_df.drop("score_error"), expected)


@pytest.mark.parametrize("logits", [[0, 0, 0], [0, 0, np.nan, 0, 0]])
def test_invalid_logits_are_marked_as_failed(spark, logits):
    row = (
        ModelScorer(ConstantModel(logits))
        .score_with_status(make_bodies_df(spark, ["a"]))
        .first()
    )
    assert (row.bert_sentiment_score, row.score_status) == (3.0, "failed")


def test_whole_text_score_is_length_weighted_mean_of_chunks(spark):
    scorer = ModelScorer(
        LiteralModel(), neutral_score=2.5, max_characters=3, whole_text=True
    )
    scored_df = scorer.score_with_status(
        make_bodies_df(spark, ["1.05", "4", "1.0bad", "", None])
    )
    expected = [
        ("1.05", 2.0, "scored"),
        ("4", 4.0, "scored"),
        ("1.0bad", 2.5, "failed"),
        ("", 2.5, "missing"),
        (None, 2.5, "missing"),
    ]
    assert_rows(scored_df.drop("score_error"), expected)


@pytest.mark.parametrize("whole_text", [False, True])
@pytest.mark.parametrize("missing", [None, ""])
def test_batch_of_only_missing_text_gets_neutral_score(spark, whole_text, missing):
    scorer = ModelScorer(token_model(), whole_text=whole_text)
    assert_rows(scorer.score(make_bodies_df(spark, [missing])), [(missing, 3.0)])


def test_on_error_raise_propagates_scoring_errors(spark):
    with pytest.raises(PythonException, match="oops"):
        ModelScorer(LiteralModel(), on_error="raise").score(
            make_bodies_df(spark, ["oops"])
        ).collect()


def test_model_load_failure_always_raises(spark):
    with pytest.raises(PythonException, match="no weights here"):
        ModelScorer(UnloadableModel()).score(make_bodies_df(spark, ["a"])).collect()


@pytest.mark.parametrize("options", [{"batch_size": 0}, {"on_error": "ignore"}])
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        ModelScorer(token_model(), **options)


def test_failed_texts_are_reported_with_their_error(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    # The corrupted text is synthetic.
    bodies_df = make_bodies_df(spark, ["good", "caf\ufffd"])
    assert (
        score_and_report_failures(
            bodies_df, ModelScorer(StrictDecodingModel(token_model())), store
        ).count()
        == 2
    )
    [failure] = store.read(FAILURE_TABLE).collect()
    assert failure.review_body == "caf\ufffd" and "U+FFFD" in failure.score_error


@pytest.mark.parametrize(
    ("bound", "options"),
    [
        ("MAX_IN_TASK_VOCABULARY", {"bias": range(5)}),
        ("MAX_IN_TASK_TOKEN_BYTES", {"wrap": StrictDecodingModel, "batch_size": 2}),
        ("MAX_IN_TASK_TOKEN_BYTES", {"whole_text": True, "max_characters": 600}),
    ],
)
def test_join_fallback_for_large_model_matches_in_task_scoring(
    spark, monkeypatch, bound, options
):
    weights_df = spark.createDataFrame(weight_table())
    bodies_df = make_bodies_df(spark, EDGE_CASE_BODIES * 2)
    in_task_scorer = build_token_weight_scorer(weights_df, **options)
    monkeypatch.setattr(token_scoring, bound, 3)
    join_scorer = build_token_weight_scorer(weights_df, **options)
    assert isinstance(in_task_scorer, ModelScorer) and isinstance(
        join_scorer, JoinScorer
    )
    assert_rows(
        join_scorer.score_with_status(bodies_df),
        in_task_scorer.score_with_status(bodies_df),
    )


@pytest.mark.parametrize("query", [sentiment_fallback_status, whole_text_trust])
def test_oversized_vocabulary_token_does_not_change_results(
    spark, odd_dir, tmp_path, query
):
    data_dir = write_tables(
        tmp_path, edge_case_tables() | {"sentiment_model": weight_table("q" * 600)}
    )
    assert_rows(query(spark, data_dir), query(spark, odd_dir))


def test_whole_text_scoring_includes_sentiment_beyond_token_limit(spark):
    bodies_df = make_bodies_df(spark, ["?" * 600 + " bad" * 50])
    weights_df = spark.createDataFrame(weight_table())
    limited_scorer = ModelScorer(StrictDecodingModel(token_model()), whole_text=True)
    assert build_token_weight_scorer(weights_df).score(bodies_df).first()[1] == 3
    assert build_token_weight_scorer(weights_df, whole_text=True).score(
        bodies_df
    ).first()[1] == pytest.approx(1)
    assert limited_scorer.score(bodies_df).first()[1] == pytest.approx(
        (450 * 3 + 350 * 1) / 800
    )


def test_rescoring_overwrites_existing_score(spark):
    scored_df = token_scorer().score(make_bodies_df(spark, ["5"]))
    assert_rows(
        ModelScorer(LiteralModel(), partitions=2).score(scored_df), [("5", 5.0)]
    )


def test_filtering_on_score_does_not_rerun_inference(spark, model):
    scored_df = ModelScorer(model).score(
        make_clean_df(spark, [make_review(review_body="bad bad")])
    )
    assert len(find_contradicting_reviews(scored_df).collect()) == 1
    assert model.texts == ["bad bad"]


def test_publish_all_scores_each_clean_text_once(spark, tmp_path, model):
    rows = [
        make_review(review_body="a"),
        make_review(review_body="b"),
        make_review(marketplace="UK"),
    ]
    publish_all(
        clean_reviews(make_raw_df(spark, rows)),
        ModelScorer(model),
        FolderStore(spark, str(tmp_path)),
    )
    assert model.texts == ["a", "b"]
