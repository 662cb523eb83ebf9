"""Spark session and data directory fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from review_trust.operators import skew
from review_trust.runtime.session import build_session
from tests.support.models import RecordingModel
from tests.support.tables import empty_tables, edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # This variable would override the session's own `spark.local.dir`.
    os.environ.pop("SPARK_LOCAL_DIRS", None)
    settings = {
        # Retry a failed task once, to mimic task retries on a cluster.
        "spark.master": "local[8,2]",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.local.dir": str(tmp_path_factory.mktemp("executor")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose results that depend on the time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "4g",
    }
    session = build_session(8, settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the shared sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small tables that contain mostly edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), empty_tables())


@pytest.fixture
def model(tmp_path_factory) -> RecordingModel:
    """A model that records its input texts."""
    return RecordingModel(tmp_path_factory.mktemp("calls"))


@pytest.fixture
def configure(spark):
    """Override Spark session options for the duration of one test."""
    original_conf = {}

    def set_option(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def everything_is_hot(configure, monkeypatch):
    """Force large-table code paths on small inputs: many partitions, salting and no broadcasts."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.files.maxPartitionBytes", "16k")
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
