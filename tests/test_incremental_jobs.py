"""Test incremental jobs for idempotency, out-of-order loads and recovery after interruption."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from review_trust.operators.cleaning import standardize
from review_trust.operators.sentiment import ModelScorer
from review_trust.plans.latest_reviews import LatestReviews
from review_trust.plans.monthly_archive import MonthlyArchive
from review_trust.plans.resumable_scoring import ResumableScoring
from review_trust.plans.score_refresh import ScoreRefresh
from review_trust.sources.upserts import KeyedTable
from tests.support.compare import assert_rows, data_files
from tests.support.faults import stopping
from tests.support.models import token_scorer
from tests.support.tables import make_clean_df, make_raw_df, raw_table, make_review

EARLY = datetime(2014, 1, 1)
LATE = datetime(2015, 1, 1)
DELIVERIES = {
    "one": [
        make_review(
            review_id="revised", arrived_at=EARLY, total_votes=9, review_body="old"
        ),
        make_review(
            review_id="tied", arrived_at=LATE, total_votes="x", review_body="z"
        ),
        make_review(review_id="tied on votes", arrived_at=LATE, review_body="b"),
        make_review(review_id="tied on votes", arrived_at=LATE, review_body="a"),
        make_review(review_id=None),
    ],
    "two": [
        make_review(review_id="revised", arrived_at=LATE, review_body=None),
        make_review(review_id="tied", arrived_at=LATE, total_votes=-5, review_body="a"),
        make_review(review_id="tied on votes", arrived_at=LATE, review_body=None),
        make_review(review_id="new", review_body="only"),
    ],
}


@pytest.mark.parametrize("order", [("one", "two"), ("two", "one")])
def test_merge_is_idempotent_and_keeps_latest_version_in_any_order(
    spark, tmp_path, order
):
    table = LatestReviews(spark, str(tmp_path))
    for load_id in order:
        table.merge(load_id, standardize(make_raw_df(spark, DELIVERIES[load_id])))
    files_before = data_files(tmp_path)
    table.merge("one", standardize(make_raw_df(spark, DELIVERIES["one"])))

    assert data_files(tmp_path) == files_before
    expected = {"revised": None, "tied": "a", "tied on votes": "b", "new": "only"}
    assert_rows(table.read().select("review_id", "review_body"), expected.items())
    assert table.without_id.read().count() == 1


@pytest.mark.parametrize("stop_at_upsert", [1, 2])
def test_interrupted_refresh_processes_each_load_exactly_once(
    spark, tmp_path, stop_at_upsert, model
):
    refresh = ScoreRefresh(spark, str(tmp_path), ModelScorer(model))
    first_df = make_clean_df(
        spark, [make_review(product_parent="A", star_rating=5, review_body="x")]
    )
    second_df = make_clean_df(
        spark, [make_review(product_parent=None, star_rating=1, review_body="y")]
    )
    refresh.add("first", first_df)
    with stopping(KeyedTable, "upsert", stop_at_upsert, after=True):
        refresh.add("second", second_df)
    refresh.add("first", first_df)
    refresh.add("second", second_df)

    # Company A has no new reviews, but its product's mean rating decreased.
    expected = [
        ("product", "P1", 2, 3.0),
        ("company", "A", 1, 3.0),
        ("company", None, 1, 3.0),
    ]
    assert_rows(refresh.read(), expected)
    assert model.texts == ["x", "y"]


def test_refresh_writes_only_changed_scores(spark, tmp_path):
    refresh = ScoreRefresh(spark, str(tmp_path), token_scorer())
    history = [
        make_review(product_id=f"P{i}", product_parent=f"A{i}") for i in range(50)
    ]
    refresh.add("history", make_clean_df(spark, history))
    files_before = data_files(tmp_path / "scores")
    refresh.add("news", make_clean_df(spark, history[:1]))
    written_files = data_files(tmp_path / "scores").items() - files_before.items()
    assert sum(pq.read_metadata(path).num_rows for path, _ in written_files) == 2


def test_scoring_resumes_without_copying_text_or_rescoring(spark, tmp_path, model):
    texts = [f"good {i:02}" for i in range(30)]
    rows = [
        make_review(review_id=None, review_body=text) for text in [*texts, None, None]
    ]
    partition_dir = tmp_path / "raw" / "day=1"
    work_dir = tmp_path / "work"
    partition_dir.mkdir(parents=True)
    for name, file_rows in {"a": rows[:3], "b [1]": rows[3:25], "c": rows[25:]}.items():
        pq.write_table(raw_table(file_rows), partition_dir / f"{name}.parquet")

    def run_scoring(**kwargs) -> int:
        job = ResumableScoring(spark, str(work_dir), unit_rows=8)
        return job.run(str(partition_dir.parent), ModelScorer(model), **kwargs)

    assert run_scoring(max_units=1) == 3
    partial_load_dir = work_dir / "scores" / "load=1"
    partial_load_dir.mkdir()
    (partial_load_dir / "part-0.parquet").write_text("a made-up torn file")
    assert (
        ResumableScoring(spark, str(work_dir)).read().count() == 8
        and model.texts == texts[:8]
    )

    pq.write_table(raw_table(rows), partition_dir / "0 landed later.parquet")
    assert run_scoring() == run_scoring() == 0
    assert model.texts == texts
    stored_df = (
        ResumableScoring(spark, str(work_dir)).read().filter("day = 1").drop("day")
    )
    assert_rows(
        stored_df,
        token_scorer().score(make_clean_df(spark, rows)).select(stored_df.columns),
    )
    assert not any(
        "review_body" in pq.read_schema(path).names for path in data_files(work_dir)
    )


def test_resume_raises_when_input_file_changed(spark, tmp_path):
    raw_path = tmp_path / "raw.parquet"
    job = ResumableScoring(spark, str(tmp_path / "work"))
    pq.write_table(raw_table([make_review()] * 2), raw_path)
    job.run(str(raw_path), token_scorer(), max_units=0)
    pq.write_table(
        raw_table([make_review(review_body="rewritten since")] * 2), raw_path
    )
    with pytest.raises(RuntimeError, match="has changed"):
        job.run(str(raw_path), token_scorer())


def test_backfill_is_idempotent_and_preserves_existing_files(spark, tmp_path):
    archive = MonthlyArchive(spark, str(tmp_path))
    archive.add(
        "1",
        make_clean_df(
            spark,
            [make_review(review_date=day) for day in ("2014-01-31", "2014-02-01")],
        ),
    )
    files_before = data_files(tmp_path)
    late_reviews = [
        make_review(review_date=day, star_rating=2)
        for day in ("2014-02-28", "2014-02-28", "0999-12-31")
    ]
    for _ in range(2):
        archive.add("01", make_clean_df(spark, late_reviews))

    assert files_before.items() <= data_files(tmp_path).items()
    assert archive.read().count() == 5
    expected = [
        (date(2014, 1, 1), 1, 1, 5.0, False),
        (date(2014, 2, 1), 1, 3, 3.0, True),
        (date(999, 12, 1), 0, 1, 2.0, True),
    ]
    assert_rows(archive.effect_of("01"), expected)
