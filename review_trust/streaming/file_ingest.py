"""Appends newly landed review files to the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from review_trust.functions.columns import named
from review_trust.schema import REVIEW_COLUMNS
from review_trust.sources import tsv
from review_trust.sources.appends import AppendTable
from review_trust.sources.text_files import list_files
from review_trust.streaming.deliveries import MAX_FILE_AGE, StreamSettings

RAW_TABLE_SCHEMA = ", ".join(
    [
        "file_name string",
        *(f"{name} string" for name in REVIEW_COLUMNS),
        "run_number int",
    ]
)


def ingest_new_files(
    spark: SparkSession,
    landing_folder: str,
    raw_table: AppendTable,
    settings: StreamSettings,
    run_number: int,
    files_per_batch: int = 10_000,
    any_line_end: bool = False,
) -> StreamingQuery:
    """Ingest each accepted `*.tsv` file exactly once, tagging its rows with `run_number`.

    The stream contains only file paths, and its checkpoint durably records which were seen.
    The files are then validated and read in splits like any other batch. Files whose names
    are hidden from the stream are logged at startup.
    """
    tsv.filter_readable_files(list_files(spark, landing_folder))

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate paths: Spark repeats a batch's files for each glob-like file name in it.
        paths = sorted({row.file_path for row in batch_df.collect()})
        uris = tsv.filter_accepted_files(spark, paths, any_line_end)
        raw_df = tsv.read_review_files(spark, uris, any_line_end=any_line_end)
        raw_table.add(batch_id, raw_df.withColumn("run_number", F.lit(run_number)))

    paths_df = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE)
        .load(landing_folder, pathGlobFilter=f"*{tsv.SUFFIX}")
        .select("_metadata.file_path")
    )
    return settings.for_each_batch(
        "file_ingest", paths_df, raw_table.folder, ingest_batch
    )


def summarize_loaded_files(raw_df: DataFrame) -> DataFrame:
    """Return the run number, row count and distinct review id count for each ingested file."""
    return raw_df.groupBy("file_name").agg(
        *named(
            run_number="max(run_number)",
            row_count="count(*)",
            review_id_count="count(DISTINCT review_id)",
        )
    )
