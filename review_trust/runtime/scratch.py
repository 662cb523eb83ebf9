"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from review_trust.runtime import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_spill_paths: ContextVar[list[str] | None] = ContextVar("spills", default=None)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a session on a single machine may leave the setting unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not folder and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="review-trust-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage. Intended for aggregates reused across plans."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def spill(df: DataFrame) -> DataFrame:
    """Materialize `df` like `checkpoint`, but as Parquet for column pruning on large results."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, "spill")
    if (spill_paths := _spill_paths.get()) is not None:
        spill_paths.append(folder)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_spills(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the folders that `spill` created inside the block."""
    spill_paths: list[str] = []
    token = _spill_paths.set(spill_paths)
    try:
        yield
    finally:
        _spill_paths.reset(token)
        for folder in spill_paths:
            files.get_file_system(spark, folder).delete(
                files.hadoop_path(spark, folder), True
            )
