"""Utilities for reading text files with a header line, identified by the URIs Spark lists.

Spark's readers skip file names that start with `_` or `.`, and fail on names containing a colon.
Such files are still listed here so that they can be reported. When delivered under their
`landing_name`, they are read normally and their original name is restored.
"""

import logging
import re
from codecs import BOM_UTF8
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from review_trust.functions.columns import named
from review_trust.runtime import files, task_files
from review_trust.runtime.scratch import spill
from review_trust.runtime.shipping import ship_package

ESCAPE_PREFIX = "escaped~"
SPLIT_BYTES = 64 << 20

_log = logging.getLogger(__name__)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip or reject a file with this name or URI."""
    name = name.rpartition("/")[2]
    return name.startswith(("_", ".")) or name.endswith("._COPYING_") or ":" in name


def landing_name(name: str) -> str:
    """Return a Spark-readable file name that decodes back to `name`, escaping it if needed."""
    if not is_hidden(name) and not name.startswith(ESCAPE_PREFIX):
        return name
    return ESCAPE_PREFIX + re.sub(
        r"[%:]|_\Z", lambda match: f"%{ord(match[0]):02X}", name
    )


def list_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return file sizes by URI for a directory, or for all directories matching a glob pattern."""
    fs = files.get_file_system(spark, folder)
    if not (matches := fs.globStatus(files.hadoop_path(spark, folder))):
        raise FileNotFoundError(f"There is nothing at {folder}")
    statuses = (
        status for match in matches for status in fs.listStatus(match.getPath())
    )
    file_statuses = (status for status in statuses if status.isFile())
    return dict(
        sorted(
            (file.getPath().toUri().toString(), file.getLen()) for file in file_statuses
        )
    )


def file_table(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Return one row per file, with its `uri` and decoded `file_name`."""
    uris_df = spark.createDataFrame(pa.table({"uri": pa.array(uris, pa.string())}))
    return uris_df.select(
        "uri", *named(file_name=_decode_file_name("substring_index(uri, '/', -1)"))
    )


def read_lines(
    spark: SparkSession, uris: Sequence[str], any_line_end: bool = False
) -> DataFrame:
    """Read the files into one row per `line`, with `uri`, `file_name` and an `is_header` flag.

    The line separator is LF; `any_line_end` also allows CR and CRLF. Large files are read in
    splits. The text stays in the JVM, and a plan that does not use `is_header` runs no Python.
    """
    ship_package(spark)
    first_split_id = F.expr(
        "IF(_metadata.file_block_start = 0, xxhash64(_metadata.file_path), 0)"
    )
    is_header_udf = F.arrow_udf(_mark_run_starts, BooleanType()).asNondeterministic()
    return (
        spark.read.schema("line string")
        .text(
            list(map(files.literal_path, uris)), lineSep=None if any_line_end else "\n"
        )
        .select(
            "line",
            *named(
                uri="_metadata.file_path",
                file_name=_decode_file_name("_metadata.file_name"),
            ),
            is_header_udf(first_split_id).alias("is_header"),
        )
    )


def files_with_header(
    spark: SparkSession, uris: Sequence[str], header: str, any_line_end: bool = False
) -> list[str]:
    """Return the URIs of the files whose first line is exactly `header`.

    With `any_line_end`, a byte-order mark may precede the header. Executors read only the first
    bytes of each file. Files that Python workers cannot open fall back to a full Spark scan.
    """

    def check_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has_header = [
                _starts_with_header(uri, header, any_line_end)
                for uri in batch["uri"].to_pylist()
            ]
            yield batch.append_column("fits", pa.array(has_header, pa.bool_()))

    ship_package(spark)
    uris_df = file_table(spark, uris).select("uri")
    has_header = dict(
        uris_df.mapInArrow(check_headers, "uri string, fits boolean").collect()
    )
    if unreadable_uris := [uri for uri in uris if has_header[uri] is None]:
        _log.warning(
            "PyArrow cannot open %d files; Spark scans them in full",
            len(unreadable_uris),
        )
        has_header |= _scan_for_header(spark, unreadable_uris, header, any_line_end)
    return [uri for uri in uris if has_header[uri]]


def count_lines(spark: SparkSession, sizes: Mapping[str, int]) -> DataFrame:
    """Return `file_name` and `count` rows that sum to each file's line count, excluding the header.

    Executors count line feeds in the raw bytes of each split, which works for any file name or
    content. Files that Python workers cannot open fall back to Spark's text reader.
    """

    def count_split_line_feeds(*split_columns: pa.Array) -> pa.Array:
        counts = map(
            _count_line_feeds, *(column.to_pylist() for column in split_columns)
        )
        return pa.array(list(counts), pa.int64())

    ship_package(spark)
    # Skip each file's last byte, since a trailing line feed does not start a new line.
    splits = [
        {"uri": uri, "start": start, "length": min(SPLIT_BYTES, size - 1 - start)}
        for uri, size in sizes.items()
        for start in range(0, size - 1, SPLIT_BYTES)
    ]
    schema = pa.schema({"uri": pa.string(), "start": pa.int64(), "length": pa.int64()})
    splits_df = spark.createDataFrame(pa.Table.from_pylist(splits, schema))
    counts_df = spill(
        splits_df.select(
            "uri",
            F.arrow_udf(count_split_line_feeds, "long")(*splits_df).alias("count"),
        )
    )
    unreadable_uris = {row.uri for row in counts_df.filter("count IS NULL").collect()}
    fallback_lines_df = read_lines(spark, sorted(unreadable_uris)).filter(
        "NOT is_header"
    )
    valid_counts_df = counts_df.filter(~F.col("uri").isin(unreadable_uris))
    name_columns = named(file_name=_decode_file_name("substring_index(uri, '/', -1)"))
    return valid_counts_df.select(*name_columns, "count").union(
        fallback_lines_df.groupBy("file_name").count()
    )


def _count_line_feeds(uri: str, start: int, length: int) -> int | None:
    content = _read(uri, start, length)
    return None if content is None else content.count(b"\n")


def _starts_with_header(
    uri: str, header: str, any_line_end: bool = False
) -> bool | None:
    expected = header.encode()
    if (start := _read(uri, 0, len(BOM_UTF8 + expected) + 1)) is None:
        return None
    if any_line_end:
        start = start.removeprefix(BOM_UTF8).replace(b"\r", b"\n")
    return start.partition(b"\n")[0] == expected


def _read(uri: str, start: int, length: int) -> bytes | None:
    """Read a byte range from a file, or return None if it cannot be read from Python."""
    try:
        with task_files.open_file(files.uri_to_path(uri)) as stream:
            return stream.read_at(length, start)
    except (OSError, pa.ArrowException):
        return None


def _scan_for_header(
    spark: SparkSession, uris: Sequence[str], header: str, any_line_end: bool = False
) -> dict[str, bool]:
    lines_df = read_lines(spark, uris, any_line_end)
    matches_df = lines_df.filter(lines_df.is_header & (lines_df.line == header)).select(
        "uri"
    )
    matching_uris = {urlsplit(row.uri) for row in matches_df.collect()}
    return {uri: urlsplit(uri) in matching_uris for uri in uris}


def _mark_run_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag the first row of each run of equal non-zero IDs.

    Relies on each task reading its splits sequentially, in line order.
    """
    previous_id = np.zeros(1, np.int64)
    for batch in batches:
        ids = np.concatenate([previous_id, batch.to_numpy()])
        previous_id = ids[-1:]
        yield pa.array((ids[1:] != ids[:-1]) & (ids[1:] != 0))


def _decode_file_name(basename_expr: str) -> str:
    """Build a SQL expression that reverses URI encoding and then `landing_name` escaping."""
    decoded_expr = _percent_decode(basename_expr)
    unescaped_expr = _percent_decode(
        f"substring({decoded_expr}, {len(ESCAPE_PREFIX) + 1})"
    )
    return f"IF(startswith({basename_expr}, '{ESCAPE_PREFIX}'), {unescaped_expr}, {decoded_expr})"


def _percent_decode(name: str) -> str:
    """Build a SQL expression that percent-decodes `name`, preserving literal plus signs."""
    return f"IF(contains({name}, '%'), url_decode(replace({name}, '+', '%2B')), {name})"
