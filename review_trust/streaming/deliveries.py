"""Streaming source for deliveries, plus checkpoint and trigger settings for streaming jobs."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from review_trust.runtime import files
from review_trust.runtime.scratch import temporary_spills
from review_trust.schema import DELIVERY_SCHEMA

# By default Spark ignores a new file that is over a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


def read_deliveries(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream raw rows from the Parquet files that land in `folder`.

    A file whose path contains brackets, braces or wildcards fails the stream, because Spark would
    silently read the other files in its batch twice.
    """
    no_glob_check = """assert_true(
        NOT _metadata.file_path RLIKE '%5[BCD]|%7[BD]|%3F|[*]',
        'A delivery cannot be named like a glob pattern: ' || _metadata.file_path
    ) IS NULL"""
    return (
        spark.readStream.schema(DELIVERY_SCHEMA)
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE)
        .parquet(folder)
        .filter(f"_metadata.row_index > 0 OR {no_glob_check}")
    )


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location and trigger for a streaming job.

    With an `interval`, such as "1 minute", the job keeps running. Without one it processes the
    available data and stops. A checkpoint and its output must stay paired, because the output
    tracks batch ids assigned by the checkpoint. A job given only one of the pair fails to start.
    """

    checkpoint_folder: str
    interval: str | None = None

    def append_files(self, name: str, df: DataFrame, folder: str) -> StreamingQuery:
        """Append a stream to a Parquet folder, using the checkpoint subfolder `name`."""
        writer = df.writeStream.format("parquet").option("path", folder)
        return self._start(name, writer, df.sparkSession, folder)

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        folder: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Pass each batch's new or updated rows and id to `write_batch`, which writes `folder`."""

        def write_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_spills(batch_df.sparkSession):
                write_batch(batch_df, batch_id)

        writer = df.writeStream.outputMode("update").foreachBatch(write_with_cleanup)
        return self._start(name, writer, df.sparkSession, folder)

    def _start(
        self, name: str, writer: DataStreamWriter, spark: SparkSession, output: str
    ) -> StreamingQuery:
        checkpoint = f"{self.checkpoint_folder}/{name}"
        _bind_checkpoint_to_output(spark, checkpoint, output)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def _bind_checkpoint_to_output(
    spark: SparkSession, checkpoint: str, output: str
) -> None:
    """Write the same stream id to both folders on first use, and validate it on later runs."""
    id_paths = [f"{folder}/_stream_id" for folder in (checkpoint, output)]
    checkpoint_id, output_id = (
        files.is_nonempty_file(spark, p) and files.read_file(spark, p) for p in id_paths
    )
    if not output_id and not files.glob_paths(spark, f"{checkpoint}/offsets/*"):
        stream_id = uuid.uuid4().hex.encode()
        for path in id_paths:
            files.write_file(spark, path, stream_id)
    elif checkpoint_id != output_id:
        raise ValueError(
            f"The progress in {checkpoint} does not belong to the table in {output}"
        )
