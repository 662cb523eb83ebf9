"""Makes WARC archives splittable by writing one gzip member per record plus an offset index.

An archive compressed as a single gzip stream can only be read sequentially, by one task.
Normalisation does that read once. Afterwards any record can be fetched by offset, and any number
of tasks can read an archive in parallel.

Tasks stream files through PyArrow, so the folders must be on a filesystem that it can access. A
file appears at its final path only once complete, and a retried task writes to the same path.
"""

import gzip
import hashlib
import io
import json
import math
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from review_trust.functions.columns import named
from review_trust.llm import warc_format
from review_trust.llm.frames import make_row_udf, utf8
from review_trust.operators.skew import HotKeys
from review_trust.runtime import files
from review_trust.runtime.scratch import spill
from review_trust.runtime.shipping import ship_package
from review_trust.runtime.task_files import create_file, open_file

INDEX_SUFFIX = ".idx"
BATCH_BYTES = 8 << 20

_STAGING_DIR = "_drafts"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, uri string"
_RECORD_SCHEMA = (
    "record_type string, record_id string, uri string, date string, refers_to string, "
    "payload binary, payload_bytes long, payload_digest string"
)
_RECORD_FIELDS = (
    "warc-type",
    "warc-record-id",
    "warc-target-uri",
    "warc-date",
    "warc-refers-to",
)


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 100,
    level: int = 6,
) -> DataFrame:
    """Write each partition of `pages` as one gzip stream of records and return each file's `path`.

    Each record has the id `<urn:page:ID>` and the page's UTF-8 encoded `html` as its payload.
    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    id is stored as a response, and the others as revisits that refer to it.

    Every row produces a record, regardless of size. Null html becomes an empty payload, a null or
    empty url becomes `about:blank`, and spaces and control characters in a url are percent-encoded.
    Pages without an id are always responses, as are duplicates of a response's row. Empty input
    produces no files.
    """
    spark = pages.sparkSession
    ship_package(spark)
    payloads = pages.select("page_id", "url", utf8("html").alias("payload"))
    payloads = payloads.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    eligible = payloads.where(
        F.isnotnull("page_id") & (F.length("payload") >= min_revisit_bytes)
    )
    digests = spill(eligible.select("page_id", "digest"))
    groups = digests.groupBy("digest").agg(
        *named(first_id="min(page_id)", copies="count(*)")
    )
    groups = spill(groups.where("copies > 1"))
    duplicates = HotKeys.from_counts(groups, ["digest"], "copies").lookup(
        digests, groups, "inner"
    )
    revisits = spill(duplicates.where("page_id > first_id").drop("copies").distinct())
    records = payloads.join(revisits, ["page_id", "digest"], "left").select(
        *named(
            record_id="concat_ws('', '<urn:page:', page_id, '>')",
            uri="make_valid_utf8(url)",
        ),
        F.lit(fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date"),
        "payload",
        *named(refers_to="concat('<urn:page:', first_id, '>')"),
    )
    write = partial(_write_partition, files.make_folder(spark, folder), level)
    return spill(records.mapInArrow(write, "path string"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every `.warc.gz` file in `folder`."""
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": True}
    return spark.read.load(folder, "binaryFile", **options).select("path")


def normalise_archives(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite the gzip files in the `path` column into `folder`, each with a sidecar index.

    Each file is decompressed once, regardless of its member boundaries, and one compressed record
    is held in memory at a time. Headers and content blocks are copied byte for byte. Returns one
    row per file with its `path`, the new `archive`, `n_records` and `damage`. For a truncated or
    corrupt file, the complete records before the error are kept and `damage` holds the error
    message. An unreadable file fails the job. Null and duplicate paths are dropped.
    """
    spark = archives.sparkSession
    normalise_udf = make_row_udf(
        spark,
        partial(_normalise_archive, files.make_folder(spark, folder), level),
        "archive string, n_records long, damage string",
    )
    paths = spill(archives.select("path").dropna().distinct())
    partitioned = paths.repartitionByRange(max(1, paths.count()), "path")
    results = partitioned.select("path", normalise_udf("path").alias("outcome"))
    return spill(results.select("path", "outcome.*"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `archive`, `offset`, `length`, `record_type`, `record_id` and `uri`."""
    entries = spark.read.json(
        folder, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    prefix = F.lit(f"{files.make_folder(spark, folder)}/")
    return entries.withColumn("archive", F.concat(prefix, "archive"))


def read_records(index: DataFrame, split_bytes: int = 64 << 20) -> DataFrame:
    """Fetch the records for any rows of `read_index`, about `split_bytes` of archive per task.

    Returns `record_type`, `record_id`, `uri`, `date`, `refers_to`, `payload` (without HTTP
    headers), `payload_bytes` and `payload_digest`. A revisit has a null payload, but reports the
    size and digest of the original.
    """
    spark = index.sparkSession
    ship_package(spark)
    n_bytes = index.agg(F.sum("length")).first()[0] or 0
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / split_bytes)
    )
    byte_ranges = index.select("archive", "offset", "length")
    partitioned = byte_ranges.repartitionByRange(n_tasks, "archive", "offset")
    schema = DataType.fromDDL(_RECORD_SCHEMA)
    fetch = partial(_fetch_records, to_arrow_schema(schema))
    return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        fetch, schema
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *((value.as_py() for value in column) for column in batch.columns)
        )


def _write_partition(
    folder: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = _rows(batches)
    if (first_row := next(rows, None)) is None:
        return
    path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    with create_file(path, f"{folder}/{_STAGING_DIR}") as archive:
        for row in chain([first_row], rows):
            archive.write(compressor.compress(warc_format.build_page_record(*row)))
        archive.write(compressor.flush())
    yield pa.record_batch({"path": [path]})


def _normalise_archive(
    folder: str, level: int, source: str
) -> tuple[str, int, str | None]:
    # The hash prefix avoids collisions between files with the same name in different folders.
    name = f"{hashlib.sha256(source.encode()).hexdigest()[:16]}-{source.rpartition('/')[2]}"
    target = f"{folder}/{name}"
    n_records = 0
    offset = 0
    error_message = None
    # The index is committed last, so it never references a missing archive.
    with (
        open_file(source) as raw,
        create_file(target + INDEX_SUFFIX, f"{folder}/{_STAGING_DIR}") as index,
        create_file(target, f"{folder}/{_STAGING_DIR}") as archive,
    ):
        try:
            for fields, member in _iter_gzip_members(
                gzip.GzipFile(fileobj=raw, mode="rb"), level
            ):
                entry = {"archive": name, "offset": offset, "length": len(member)}
                entry |= zip(
                    ("record_type", "record_id", "uri"), map(fields.get, _RECORD_FIELDS)
                )
                archive.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                n_records, offset = n_records + 1, offset + len(member)
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            error_message = str(error)
    return target, n_records, error_message


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    while header := warc_format.read_head(stream):
        fields = warc_format.parse_fields(header)
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        chunks = chain(
            [header], warc_format.read_block(stream, fields), [warc_format.RECORD_END]
        )
        yield fields, b"".join([*map(compressor.compress, chunks), compressor.flush()])


def _fetch_records(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for path, byte_ranges in groupby(_rows(batches), itemgetter(0)):
        with open_file(path) as raw:
            archive = io.BufferedReader(raw, warc_format.READ_BYTES)
            for _, offset, length in byte_ranges:
                archive.seek(offset)
                record = io.BytesIO(zlib.decompress(archive.read(length), _GZIP_WBITS))
                fields = warc_format.parse_fields(warc_format.read_head(record))
                block = b"".join(warc_format.read_block(record, fields))
                payload = warc_format.parse_payload(fields, block)
                records.append((*map(fields.get, _RECORD_FIELDS), *payload))
                if (buffered_bytes := buffered_bytes + record.tell()) >= BATCH_BYTES:
                    yield pa.record_batch(list(zip(*records)), schema)
                    records, buffered_bytes = [], 0
    if records:
        yield pa.record_batch(list(zip(*records)), schema)
