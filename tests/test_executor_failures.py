"""Results stay the same when tasks fail or an executor's disk is lost."""

import subprocess
import sys
from pathlib import Path

from pyspark import TaskContext

from review_trust.operators.sentiment import ModelScorer
from review_trust.plans.publish import publish_master
from review_trust.queries import sql
from review_trust.queries.common import load_reviews
from review_trust.sources.stores import FolderStore
from tests.support.compare import assert_matches_sql
from tests.support.models import token_model


class FailsOnFirstAttempt:
    def load(self):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up executor failure")
        return token_model().load()


def test_task_retries_produce_same_master_table(spark, odd_dir, tmp_path):
    scored_df = ModelScorer(FailsOnFirstAttempt()).score(load_reviews(spark, odd_dir))
    master_df = publish_master(scored_df, FolderStore(spark, str(tmp_path)))
    assert_matches_sql(master_df, sql.load_statements()["master_trust_table"], odd_dir)


def test_disk_loss_causes_no_data_loss_or_rescoring(tmp_path):
    scenario_path = Path(__file__).with_name("lost_disk_scenario.py")
    command = [
        sys.executable,
        "-m",
        "pytest",
        "-q",
        scenario_path,
        f"--basetemp={tmp_path / 'run'}",
    ]
    subprocess.run(command, cwd=scenario_path.parents[1], check=True, timeout=300)
