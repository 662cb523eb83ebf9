"""Each CLI command runs its job and writes a table readable as Parquet, directly or via `export`."""

import pyarrow.parquet as pq
import pytest

from tests.support.commands import run_command
from tests.support.tables import (
    raw_table,
    make_review,
    tsv_line,
    weight_table,
    write_tsv,
)

MODEL_ARGS = "--token-weights ./weights.parquet"
STREAM_ARGS = "./raw_reviews.parquet ./out --progress ./progress"
LOAD_ARGS = "./raw_reviews.parquet ./out --load-id first"


@pytest.fixture
def folder(spark, tmp_path):
    negative_review = make_review(
        review_id="R2", star_rating=1, review_body="bad", review_date="2010-01-01"
    )
    rows = [
        make_review(),
        make_review(),
        negative_review,
        make_review(review_id="R3", marketplace="UK"),
    ]
    (tmp_path / "raw_reviews.parquet").mkdir()
    pq.write_table(
        raw_table(rows), tmp_path / "raw_reviews.parquet" / "delivery.parquet"
    )
    pq.write_table(weight_table(), tmp_path / "weights.parquet")
    scores_df = spark.sql("SELECT 'P1' AS product_id, 5D AS final_product_score")
    scores_df.write.parquet(str(tmp_path / "published"))
    write_tsv(tmp_path / "landing" / "a.tsv", [tsv_line(), "short"])
    return tmp_path


@pytest.mark.parametrize(
    ("commands", "table", "row_count"),
    [
        ("query yearly_review_trend ./ --output ./out", "out", 2),
        ("audit ./landing --folder ./out", "out/malformed_lines", 1),
        (
            "ingest ./landing ./out --progress ./progress --run-number 1 --any-line-end",
            "out",
            2,
        ),
        (
            f"publish ./raw_reviews.parquet --folder ./ {MODEL_ARGS} --erasable",
            "review_sentiments",
            3,
        ),
        (f"merge {LOAD_ARGS}; export ./out/reviews ./plain", "plain", 3),
        (
            f"merge {LOAD_ARGS}; compact ./out/reviews; export ./out/reviews ./plain",
            "plain",
            3,
        ),
        (f"refresh {LOAD_ARGS} {MODEL_ARGS}; export ./out/scores ./plain", "plain", 2),
        (f"backfill {LOAD_ARGS} --fences-from ./raw_reviews.parquet", "out", 3),
        (
            f"score ./raw_reviews.parquet ./out {MODEL_ARGS} --whole-text",
            "out/scores",
            3,
        ),
        (
            f"score ./raw_reviews.parquet ./out {MODEL_ARGS}; compact ./out/scores",
            "out/scores",
            3,
        ),
        (
            f"stream-scores {STREAM_ARGS} {MODEL_ARGS} --fences-from ./raw_reviews.parquet",
            "out",
            3,
        ),
        (f"stream-alerts {STREAM_ARGS} {MODEL_ARGS} --published ./published", "out", 1),
        (f"stream-months {STREAM_ARGS} --late ./late", "late", 1),
        (f"stream-trust {STREAM_ARGS} {MODEL_ARGS}; export ./out ./plain", "plain", 1),
        (f"stream-stages {STREAM_ARGS}; export ./out ./plain", "plain", 1),
        (f"stream-distinct {STREAM_ARGS}", "out", 3),
    ],
    ids=lambda value: str(value).split()[0],
)
def test_command_writes_expected_row_count(spark, folder, commands, table, row_count):
    for command in commands.split(";"):
        run_command(spark, folder, command)
    assert spark.read.parquet(str(folder / table)).count() == row_count
