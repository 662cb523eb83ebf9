"""Tests that streaming jobs restarted mid-batch produce the same results as a batch run."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from review_trust.functions.dates import is_late_arrival
from review_trust.operators import cleaning
from review_trust.operators.token_scoring import build_token_weight_scorer
from review_trust.operators.trust import score_products
from review_trust.schema import REVIEW_COLUMNS
from review_trust.sources.appends import AppendTable
from review_trust.sources.inputs import raw_reviews
from review_trust.sources.upserts import KeyedTable
from review_trust.streaming import file_ingest, running_totals, scoring
from review_trust.streaming.deliveries import StreamSettings, read_deliveries
from review_trust.streaming.first_copies import deduplicate_deliveries
from tests.support.compare import assert_rows
from tests.support.faults import stopping
from tests.support.models import token_scorer
from tests.support.tables import (
    raw_table,
    make_review,
    tsv_line,
    weight_table,
    write_tsv,
)


@pytest.fixture
def raw(spark, odd_dir):
    return raw_reviews(spark, odd_dir)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def run_with_restart(spark, odd_dir, tmp_path):
    """Run a job on two of three files, delete the second batch's commit, then add the third and restart."""
    table = pq.read_table(Path(odd_dir) / "raw_reviews.parquet")
    landing_dir = tmp_path / "landing"
    checkpoint_dir = tmp_path / "progress"
    landing_dir.mkdir()

    def run(start_job) -> None:
        for shards in ([0, 1], [2]):
            for commit in checkpoint_dir.glob("*/commits/*1*"):
                commit.unlink()
            for shard in shards:
                pq.write_table(table[shard::3], landing_dir / f"{shard}.parquet")
            queries = start_job(
                read_deliveries(spark, str(landing_dir), 1),
                StreamSettings(str(checkpoint_dir)),
            )
            for query in queries if isinstance(queries, list) else [queries]:
                assert query.awaitTermination(120)

    return run


@pytest.fixture(params=[[], ["q" * 600]], ids=["model in the tasks", "model joined"])
def scorer(request, spark):
    return build_token_weight_scorer(
        spark.createDataFrame(weight_table(*request.param))
    )


def test_scored_reviews_match_batch(spark, raw, run_with_restart, output, scorer):
    fences = cleaning.fit_vote_fences(raw)
    table = AppendTable(spark, output)
    run_with_restart(
        lambda stream_df, settings: scoring.score_deliveries(
            stream_df, fences, scorer, table, settings
        )
    )
    stored_df = table.read()
    assert_rows(
        stored_df,
        token_scorer().score(cleaning.clean_reviews(raw)).select(stored_df.columns),
    )


def test_deduplication_matches_batch(spark, raw, run_with_restart, output):
    run_with_restart(
        lambda stream_df, settings: deduplicate_deliveries(stream_df, output, settings)
    )
    assert_rows(spark.read.parquet(output), set(raw.select(*REVIEW_COLUMNS).collect()))


def test_product_trust_matches_batch(spark, raw, run_with_restart, output, scorer):
    table = KeyedTable(spark, output, running_totals.PRODUCT_KEYS)
    run_with_restart(
        lambda stream_df, settings: running_totals.track_product_trust(
            stream_df, scorer, table, settings
        )
    )
    scored_df = token_scorer().score(cleaning.usable_reviews(raw))
    assert_rows(
        table.read(), score_products(scored_df, last_review_date="max(review_date)")
    )


def test_stage_counts_match_batch(spark, raw, run_with_restart, output):
    table = KeyedTable(spark, output, running_totals.STAGE_COUNT_KEYS)
    run_with_restart(
        lambda stream_df, settings: running_totals.track_stage_counts(
            stream_df, table, settings
        )
    )
    assert_rows(
        table.read(), cleaning.count_rows_by_stage(raw, day="to_date(arrived_at)")
    )


def test_category_months_and_late_reviews_match_batch(
    spark, raw, run_with_restart, output, tmp_path
):
    table = KeyedTable(spark, output, running_totals.CATEGORY_MONTH_KEYS)
    late_dir = str(tmp_path / "late")
    run_with_restart(
        lambda stream_df, settings: running_totals.track_category_months(
            stream_df, table, late_dir, settings
        )
    )
    reviews_df = cleaning.usable_reviews(raw)
    assert_rows(spark.read.parquet(late_dir), reviews_df.filter(is_late_arrival()))
    expected_df = spark.sql(
        """SELECT product_category, trunc(review_date, 'MM'), count_if(on_time),
            count_if(NOT on_time), avg(IF(on_time, star_rating, NULL))
        FROM (SELECT *, date(arrived_at) <= review_date + 7 AS on_time FROM {rows})
        GROUP BY 1, 2""",
        rows=reviews_df,
    )
    assert_rows(table.read(), expected_df)


def test_interval_trigger_keeps_running_and_picks_up_new_files(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    settings = StreamSettings(str(tmp_path / "progress"), interval="100 milliseconds")
    query = deduplicate_deliveries(
        read_deliveries(spark, str(landing_dir)), output, settings
    )
    try:
        query.processAllAvailable()
        pq.write_table(raw_table([make_review()] * 2), tmp_path / "late.parquet")
        (tmp_path / "late.parquet").rename(landing_dir / "late.parquet")
        # The first call can return on a trigger that listed the directory just before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(output).count() == 1


def test_glob_like_file_name_raises_instead_of_duplicating_rows(
    spark, tmp_path, output
):
    (tmp_path / "landing").mkdir()
    pq.write_table(
        raw_table([make_review()]), tmp_path / "landing" / "copy [1].parquet"
    )
    stream_df = read_deliveries(spark, str(tmp_path / "landing"))
    with pytest.raises(Exception, match="named like a glob pattern"):
        deduplicate_deliveries(
            stream_df, output, StreamSettings(str(tmp_path / "progress"))
        ).awaitTermination()


def test_rejects_table_with_mismatched_keys(spark, tmp_path, output):
    with pytest.raises(ValueError, match="keyed by"):
        running_totals.track_stage_counts(
            read_deliveries(spark, str(tmp_path)),
            KeyedTable(spark, output, ["raw_count"]),
            StreamSettings(output),
        )


def test_trust_alerts_match_batch(spark, raw, run_with_restart, output):
    scores = {"HOT": 4.9, "P3": 3.9, "P4": 1.0}
    published_df = spark.createDataFrame(
        scores.items(), "product_id string, final_product_score double"
    )
    alerts = AppendTable(spark, output)
    run_with_restart(
        lambda stream_df, settings: scoring.raise_trust_alerts(
            stream_df, published_df, token_scorer(), alerts, settings
        )
    )
    expected = []
    for row in token_scorer().score(cleaning.usable_reviews(raw)).collect():
        review_score = 0.7 * row.star_rating + 0.3 * row.bert_sentiment_score
        product_score = scores.get(row.product_id, 0)
        if round(product_score - review_score, 6) > 2:
            expected.append(
                (
                    row.review_id,
                    row.product_id,
                    row.review_date,
                    review_score,
                    product_score,
                )
            )
    assert expected
    assert_rows(alerts.read(), expected)


def test_ingests_each_file_exactly_once(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    table = AppendTable(spark, output)

    def run_ingest(run_number: int) -> None:
        settings = StreamSettings(str(tmp_path / "progress"))
        file_ingest.ingest_new_files(
            spark, str(landing_dir), table, settings, run_number
        ).awaitTermination()

    write_tsv(landing_dir / "first [a].tsv", [tsv_line(), tsv_line()])
    write_tsv(landing_dir / "beside it.tsv", [tsv_line()])
    write_tsv(landing_dir / "refused.tsv", [tsv_line()], header="other")
    write_tsv(landing_dir / "partial.tsv.tmp", [tsv_line()])
    run_ingest(1)
    write_tsv(landing_dir / "second.tsv", [tsv_line(), tsv_line(review_id="R2")])
    with stopping(AppendTable, "add", after=True):
        run_ingest(2)
    write_tsv(landing_dir / "dated long ago.tsv", [tsv_line(review_id=None)])
    os.utime(landing_dir / "dated long ago.tsv", (10**9, 10**9))
    with stopping(AppendTable, "add", call=2):
        run_ingest(3)
    run_ingest(4)
    run_ingest(5)
    expected = [
        ("first [a].tsv", 1, 2, 1),
        ("beside it.tsv", 1, 1, 1),
        ("second.tsv", 2, 2, 2),
        ("dated long ago.tsv", 4, 1, 0),
    ]
    assert_rows(file_ingest.summarize_loaded_files(table.read()), expected)


def test_rejects_mismatched_checkpoint_and_table(spark, tmp_path, caplog):
    def run_ingest(checkpoint_name: str, table_name: str) -> None:
        table = AppendTable(spark, f"{tmp_path}/{table_name}")
        settings = StreamSettings(f"{tmp_path}/{checkpoint_name}")
        file_ingest.ingest_new_files(
            spark, f"{tmp_path}/in", table, settings, 1
        ).awaitTermination()

    write_tsv(tmp_path / "in" / "a.tsv", [tsv_line()])
    write_tsv(tmp_path / "in" / "_b.tsv", [tsv_line()])
    run_ingest("progress", "table")
    assert "_b.tsv" in caplog.text
    for pair in [("new progress", "table"), ("progress", "new table")]:
        with pytest.raises(ValueError, match="does not belong"):
            run_ingest(*pair)
