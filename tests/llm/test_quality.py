"""Tests for positive-unlabelled (PU) quality classification. Low-quality texts are synthetic."""

import zlib

import numpy as np
import pytest

from review_trust.llm import pu_learning, queries
from review_trust.llm.quality import QualityClassifier, compute_quality_scores
from review_trust.llm.text_signals import SIGNALS, compute_text_signals
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    make_df,
    generate_text,
    with_colliding_columns,
)
from tests.support.compare import assert_rows

TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " $$ "),
    lambda text: "buy now " * 60,
]
GOOD = [(n, generate_text(n, 30 + n % 200)) for n in range(700)]
LOW_QUALITY_ROWS = [
    (n, TEXT_CORRUPTIONS[n % 3](generate_text(n, 30 + n % 200)))
    for n in range(1000, 1300)
]
TRUSTED_ROWS = [(doc_id, None) for doc_id in [*range(0, 700, 2), 0, None, 5000]]


def test_text_signals_are_independent_of_batching():
    texts = [
        b"",
        b"go go go! 42 #\ngo go go! 42 #",
        b"# x",
        b" \n",
        generate_text(0, 99).encode(),
    ]
    batch_signals = compute_text_signals(texts)
    assert np.array_equal(
        batch_signals, np.concatenate([compute_text_signals([text]) for text in texts])
    )
    expected = {
        "log_words": np.log(11),
        "repeated_line_share": 14 / (29 + 40),
        "commonest_word_share": 3 / (10 + 8),
        "echoed_word_share": 2 / (10 + 8),
        "unlettered_word_share": 4 / (10 + 8),
        "digit_share": 4 / (29 + 40),
    }
    assert {
        name: batch_signals[1, SIGNALS.index(name)] for name in expected
    } == pytest.approx(expected)


def test_prior_is_estimated_from_ranks_without_negatives():
    positives = np.array([5000, 4000, 900, 100])
    negatives = np.array([0, 0, 2000, 8000])
    examples = pu_learning.TrainingExamples(
        np.arange(4.0)[:, None], positives, 3 * positives + negatives
    )
    assert pu_learning.estimate_prior(examples) == pytest.approx(0.75)


@pytest.mark.parametrize("prior", [0.2, 0.9])
def test_negative_class_risk_stays_non_negative(prior):
    rng = np.random.default_rng(0)
    features = rng.exponential(0.1, (1150, 30))
    is_labelled = np.arange(1150) < 150
    is_negative = np.arange(1150) >= 150 + 1000 * prior
    features[is_negative, :2] += 2
    examples = pu_learning.TrainingExamples(features, is_labelled, ~is_labelled)
    scores = pu_learning.fit_non_negative_risk(examples, prior).scores(features)
    assert scores[~is_labelled].mean() - prior * scores[is_labelled].mean() > -0.005
    assert ((scores < 0.5) == is_negative).mean() > 0.97


def test_rejects_low_quality_texts_without_negative_labels(spark):
    documents = with_colliding_columns(
        make_df(spark, GOOD + LOW_QUALITY_ROWS + EDGE_CASE_ROWS), "signals", "score"
    )
    classifier = QualityClassifier.train(
        documents, make_df(spark, TRUSTED_ROWS), sample_rows=300
    )
    assert classifier.prior == pytest.approx(0.7, abs=0.05)

    scored_rows = classifier.score(documents).collect()
    assert_colliding_columns_preserved(scored_rows)
    scores = {row.doc_id: row.score for row in scored_rows}
    assert np.mean([scores[doc_id] >= 0.3 for doc_id, _ in GOOD]) >= 0.99
    assert np.mean([scores[doc_id] < 0.3 for doc_id, _ in LOW_QUALITY_ROWS]) >= 0.99
    assert scores[900] == scores[901] == scores[902] == 0 and scores[905] >= 0.3
    assert_rows(
        compute_quality_scores(
            documents.repartition(2), make_df(spark, TRUSTED_ROWS), sample_rows=300
        ),
        [(row.doc_id, row.score) for row in scored_rows],
    )
    filtered_df = classifier.keep(documents, 0.3)
    assert filtered_df.schema == documents.schema
    assert filtered_df.count() == sum(row.score >= 0.3 for row in scored_rows)


def test_without_positive_labels_only_texts_with_no_words_are_rejected(spark):
    scores = compute_quality_scores(
        make_df(spark, [(1, "ANY!!"), (2, None)]), make_df(spark, [])
    )
    assert_rows(scores, [(1, 1.0), (2, 0.0)])


def test_predicts_held_out_labels_on_sample_data(spark, sample_dir):
    predictions = queries.quality_predictions(spark, sample_dir)
    rows = predictions.join(
        queries.table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        predicted_labels = [
            row.predicted for row in rows if row.held_out and row.quality == label
        ]
        assert np.mean(np.equal(predicted_labels, label)) >= 0.9
    trusted_ids = {
        row.doc_id
        for row in queries.load_trusted_documents(spark, sample_dir).collect()
    }
    assert trusted_ids == {
        row.doc_id for row in rows if row.quality == 1 and not row.held_out
    }
