"""Tests for the shared scratch directory, spill cleanup and shipping the package to executors."""

import os
import subprocess
import sys
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from review_trust.runtime import files, scratch

PLAIN_APPLICATION = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from review_trust.queries.sentiment import review_sentiment
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", False).getOrCreate()
assert review_sentiment(spark, sys.argv[2]).collect()
"""


def mock_session(master: str, checkpoint_dir: str | None) -> MagicMock:
    session = MagicMock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_spill_writes_to_configured_directory(spark):
    [path, *_] = scratch.spill(spark.range(3)).inputFiles()
    assert spark.conf.get(scratch.SHARED_FOLDER_SETTING) in path


def test_applies_checkpoint_dir_configured_after_startup():
    session = mock_session("yarn", "hdfs:///shared")
    scratch.shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(mock_session("yarn", None))


def test_temporary_spills_removes_only_spills_created_in_context(spark):
    outer_df = scratch.spill(spark.range(3))
    with scratch.temporary_spills(spark):
        [inner_path, *_] = scratch.spill(spark.range(3)).inputFiles()
    assert not files.exists(spark, inner_path)
    assert outer_df.count() == 3


def test_ships_package_to_executors_when_not_on_pythonpath(odd_dir, tmp_path):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        PLAIN_APPLICATION,
        Path(__file__).parents[1],
        odd_dir,
    ]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=300)
