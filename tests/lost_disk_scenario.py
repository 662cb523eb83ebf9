"""Simulate the loss of shuffle files. Run by `test_executor_failures` in a separate process.

Spark marks an executor as lost when its files are missing, and a local session has only one.
"""

from pathlib import Path

from review_trust.operators.sentiment import ModelScorer
from review_trust.operators.trust import (
    TrustScores,
    materialize_scored_reviews,
    build_master_rows,
)
from review_trust.queries import sql
from review_trust.queries.common import load_reviews
from tests.support.compare import assert_matches_sql


def list_shuffle_files(spark) -> dict[Path, str]:
    """Map each shuffle file in the test session's local directory to its shuffle ID."""
    paths = Path(spark.conf.get("spark.local.dir")).glob("blockmgr-*/*/shuffle_*")
    return {path: path.name.split("_")[1] for path in paths}


def test_lost_shuffle_files_are_recomputed_without_rescoring(
    spark, odd_dir, everything_is_hot, model
):
    scored_df = materialize_scored_reviews(
        ModelScorer(model, partitions=3).score(load_reviews(spark, odd_dir))
    )
    master_df = build_master_rows(scored_df, TrustScores.of(scored_df))
    master_df.collect()
    scored_texts = model.texts
    lost_files = list_shuffle_files(spark)
    for path in lost_files:
        path.unlink(missing_ok=True)

    assert_matches_sql(master_df, sql.load_statements()["master_trust_table"], odd_dir)
    recomputed_shuffle_ids = set(list_shuffle_files(spark).values())
    assert recomputed_shuffle_ids and recomputed_shuffle_ids <= set(lost_files.values())
    assert model.texts == scored_texts
