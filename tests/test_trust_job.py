"""End-to-end tests for the trust job, from review files to tables and reports."""

import logging
from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from review_trust.models.pretrained import TransformersModel
from review_trust.plans.trust_job import JobSettings, ModelSettings, run_trust_job
from review_trust.sources import tsv
from review_trust.sources.stores import FolderStore, ReleaseStore
from tests.support.commands import run_command
from tests.support.compare import assert_rows, data_files
from tests.support.faults import stopping
from tests.support.models import ConstantModel, UnloadableModel, token_model
from tests.support.tables import tsv_line, weight_table, write_tsv

TABLES = {"review_master", "product_scores", "parent_scores", "master_trust_score"}
REPORTS = {
    "top_categories",
    "rating_distribution",
    "trust_score_histograms",
    "top_trusted_categories",
    "stage_row_counts",
}


@dataclass
class FailingTextModel:
    """Token model wrapper that raises on any batch containing the given text."""

    text: str

    def load(self):
        predict = token_model().load()
        return lambda texts: 1 / 0 if self.text in texts else predict(texts)


@pytest.fixture
def run_job(spark, tmp_path):
    def run(destination, model, settings=JobSettings()):
        dirs = str(tmp_path / "in"), str(tmp_path / "out" / "reports")
        return run_trust_job(spark, dirs[0], destination, dirs[1], model, settings)

    return run


def test_rerunning_job_is_idempotent(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "review_trust")
    lines = [
        tsv_line(review_body=None),
        tsv_line(marketplace="UK"),
        tsv_line(product_id=None),
    ]
    write_tsv(tmp_path / "in" / "a.tsv", lines)
    write_tsv(
        tmp_path / "in" / "b.tsv", [tsv_line(star_rating=1, review_body="superb")]
    )
    pq.write_table(weight_table(), tmp_path / "weights.parquet")
    for _ in range(2):
        run_command(
            spark,
            tmp_path,
            """run ./in --folder ./out --reports ./reports --token-weights ./weights.parquet
            --master-table master --rating-weight 0.5 --sentiment-weight 0.5""",
        )

    tables = {path.name for path in (tmp_path / "out").iterdir()}
    assert tables == {"review_master", "product_scores", "parent_scores", "master"}
    expected = [
        ("P1", "A", "Kettle", "Home", 3.0, sentiment, 3.5, 3.5)
        for sentiment in (3.0, 5.0)
    ]
    assert_rows(FolderStore(spark, str(tmp_path / "out")).read("master"), expected)
    assert {path.name for path in (tmp_path / "reports").iterdir()} == REPORTS
    assert "{'raw': 4, 'standardized': 3, 'clean': 2, 'master': 2}" in caplog.text


def test_cli_options_take_effect(spark, tmp_path):
    uk_fields = {"marketplace": "UK", "review_date": "01.06.2014"}
    lines = [
        *(
            tsv_line(**uk_fields, review_body="superbly", helpful_votes=votes)
            for votes in (0, 2, 2)
        ),
        tsv_line(
            **uk_fields, product_category="Toys", review_body="", helpful_votes=50
        ),
        tsv_line(**uk_fields, product_category="Pets", review_body=""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.tsv").write_bytes(
        "\r\n".join([tsv.HEADER, *lines]).encode("utf-8-sig")
    )
    pq.write_table(weight_table(), tmp_path / "weights.parquet")
    run_command(
        spark,
        tmp_path,
        """run ./in --releases ./out --reports ./reports --token-weights ./weights.parquet
        --any-line-end --max-characters 6 --device cpu --batch-size 2 --on-error raise
        --marketplace UK --date-pattern dd.MM.yyyy --iqr-multiplier 2
        --top-by-volume 1 --top-by-trust 2""",
    )

    release = ReleaseStore(spark, str(tmp_path / "out")).current()
    sentiment_df = release.read("master_trust_score").select("bert_sentiment_score")
    assert_rows(sentiment_df, zip([5.0, 5.0, 5.0, 3.0, 3.0]))
    assert (
        release.read("review_master").selectExpr("max(helpful_votes)").first()[0] == 6
    )
    report_store = FolderStore(spark, str(tmp_path / "reports"))
    assert report_store.read("top_categories").count() == 1
    assert report_store.read("top_trusted_categories").count() == 2


def test_device_setting_is_passed_to_pretrained_model():
    assert (
        ModelSettings(device="cuda:1").scorer(TransformersModel()).model.device
        == "cuda:1"
    )


def test_job_error_is_logged_and_raised(spark, tmp_path, run_job, caplog):
    with pytest.raises(FileNotFoundError):
        run_job(FolderStore(spark, str(tmp_path)), token_model())
    assert "in failed" in caplog.text


@pytest.mark.parametrize(
    ("model", "error", "message"),
    [
        (UnloadableModel(), PythonException, "no weights here"),
        (ConstantModel([0, 0, 0]), ValueError, "five numbers per text"),
        (FailingTextModel("good"), ValueError, "failed on all 1 texts"),
    ],
)
def test_broken_model_fails_job_before_writing_tables(
    spark, tmp_path, run_job, model, error, message
):
    write_tsv(tmp_path / "in" / "a.tsv", [tsv_line()])
    with pytest.raises(error, match=message):
        run_job(FolderStore(spark, str(tmp_path / "out")), model)
    assert not (tmp_path / "out").exists()


def test_failed_run_preserves_previous_release_and_reports(
    spark, tmp_path, run_job, caplog
):
    releases = ReleaseStore(spark, str(tmp_path / "out" / "releases"))

    def get_row_counts() -> set[int]:
        return {releases.current().read(name).count() for name in TABLES}

    write_tsv(tmp_path / "in" / "a.tsv", [tsv_line()])
    run_job(releases, token_model())
    report_files = data_files(tmp_path / "out" / "reports")
    new_review = tsv_line(product_id="P2", product_parent="B", review_body="x")
    write_tsv(tmp_path / "in" / "b.tsv", [new_review])
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        run_job(
            releases,
            FailingTextModel("x"),
            JobSettings(ModelSettings(on_error="raise")),
        )
    with stopping(FolderStore, "replace", call=4):
        run_job(releases, token_model())
    assert (
        get_row_counts() == {1}
        and data_files(tmp_path / "out" / "reports") == report_files
    )

    run_job(releases, FailingTextModel("x"))
    assert (
        get_row_counts() == {2} and "Texts on which the model failed: 1" in caplog.text
    )
