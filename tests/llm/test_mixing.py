"""Tests that raked sampling probabilities and the resulting sample match all target marginals."""

import random
from collections import Counter

import pytest

from review_trust.llm import mixing
from review_trust.llm.mixing import (
    ExplicitTargets,
    TemperatureTargets,
    mix,
    with_tokens_and_topic,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    make_df,
    with_colliding_columns,
)
from tests.support.compare import assert_rows

SCHEMA = (
    "doc_id long, text string, source string, lang string, topic int, n_tokens long"
)
TARGETS = {
    "source": ExplicitTargets({"web": 5, "books": 3, None: 2}),
    "lang": ExplicitTargets({"en": 0.6, "fr": 0.4, "absent": 9}),
    "topic": TemperatureTargets(0),
}


def make_correlated_rows(n_rows: int) -> list[tuple]:
    rng, rows = random.Random(1), []
    for doc_id in range(n_rows):
        [source] = rng.choices(["web", "books", None, "spam"], [10, 3, 3, 1])
        lang = "en" if rng.random() < (0.9 if source == "web" else 0.5) else "fr"
        topic = rng.choice([0, 1, 2, 2] if lang == "en" else [0, 1, 2])
        rows.append(
            (doc_id, "", source, lang, topic, rng.randint(1, 99 if topic else 50))
        )
    return rows


def shares(rows: list, column: str, weight_column: str) -> dict:
    token_counts = Counter()
    for row in rows:
        token_counts[row[column]] += row.n_tokens * row[weight_column]
    return {
        value: count / token_counts.total()
        for value, count in token_counts.items()
        if count
    }


def test_expected_and_sampled_tokens_match_target_marginals(spark):
    mixture = mix(
        make_df(spark, make_correlated_rows(20_000), SCHEMA), TARGETS, budget=0.4
    )
    rows = mixture.documents.collect()
    target_shares = {
        "source": {"web": 0.5, "books": 0.3, None: 0.2},
        "lang": {"en": 0.6, "fr": 0.4},
        "topic": dict.fromkeys(range(3), 1 / 3),
    }
    for column, target in target_shares.items():
        assert shares(rows, column, "probability") == pytest.approx(target, abs=0.002)
        assert shares(rows, column, "sampled") == pytest.approx(target, abs=0.02)
    assert mixture.sweeps > 2 and max(row.probability for row in rows) <= 1
    expected_tokens = sum(row.n_tokens * row.probability for row in rows)
    assert expected_tokens == pytest.approx(
        0.4 * sum(row.n_tokens for row in rows), rel=0.002
    )


def test_distributed_raking_matches_in_memory_raking(spark, monkeypatch):
    documents = make_df(spark, make_correlated_rows(300), SCHEMA)
    in_memory = mix(documents, TARGETS, 0.4, max_sweeps=2)
    monkeypatch.setattr(mixing, "CELLS_IN_MEMORY", 1)
    distributed = mix(documents, TARGETS, 0.4, max_sweeps=2)
    assert_rows(distributed.documents, in_memory.documents)
    assert distributed.error == pytest.approx(in_memory.error)


@pytest.mark.parametrize(
    ("target", "large"),
    [
        (ExplicitTargets({"large": 1, "tiny": 1}), 10 / 990),
        (TemperatureTargets(0), 490 / 990),
    ],
)
def test_small_source_is_fully_sampled_and_constrains_only_explicit_targets(
    spark, target, large
):
    rows = [(1, "", "large", None, None, 990), (2, "", "tiny", None, None, 10)]
    mixed_df = mix(make_df(spark, rows, SCHEMA), {"source": target}, 0.5).documents
    assert_rows(mixed_df.select("doc_id", "probability"), [(1, large), (2, 1.0)])


def test_reports_conflicting_targets(spark, caplog):
    rows = [(1, "", "a", "en", None, 100), (2, "", "b", "fr", None, 100)]
    targets = {
        "source": ExplicitTargets({"a": 3, "b": 1}),
        "lang": ExplicitTargets({"en": 1, "fr": 3}),
    }
    assert mix(make_df(spark, rows, SCHEMA), targets, 0.2).error > 0.5
    assert "missed" in caplog.text


def test_edge_cases_get_tokens_and_topics_and_duplicates_are_sampled_consistently(
    spark,
):
    rows = [*EDGE_CASE_ROWS, (1, "Kettle, kettle and teapot"), (2, "a KETTLE")]
    enriched_df = with_tokens_and_topic(
        with_colliding_columns(make_df(spark, rows), "topic", "probability"), 1000
    )
    result = mix(enriched_df, {"topic": TemperatureTargets(1)}, 0.5).documents.collect()
    assert_colliding_columns_preserved(result)
    expected_counts = [
        (doc_id, len((text or "").encode().split())) for doc_id, text in rows
    ]
    assert_rows([(row.doc_id, row.n_tokens) for row in result], expected_counts)
    topics = {row.doc_id: row.topic for row in result}
    assert (
        topics[900] is None
        and topics[1] is not None
        and topics[1] == topics[2] != topics[905]
    )
    assert all(row.probability == pytest.approx(0.5) for row in result)
    assert len({(row.doc_id, row.text, row.sampled) for row in result}) == len(
        set(rows)
    )


def test_treats_null_and_negative_token_counts_as_zero(spark):
    rows = [
        (n, "", f"source {n}", None, None, count)
        for n, count in enumerate([None, -5, 8], 1)
    ]
    mixed_df = mix(
        make_df(spark, rows, SCHEMA), {"source": TemperatureTargets(0)}, 1
    ).documents
    expected = [(1, 0.0, False), (2, 0.0, False), (3, 1.0, True)]
    assert_rows(mixed_df.select("doc_id", "probability", "sampled"), expected)
