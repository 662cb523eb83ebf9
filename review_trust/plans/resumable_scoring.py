"""Scores a large review dataset in checkpointed work units so an interrupted run can resume."""

import logging
import math
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from review_trust.operators.cleaning import usable_reviews
from review_trust.operators.sentiment import Scorer
from review_trust.runtime import files
from review_trust.runtime.scratch import temporary_spills
from review_trust.sources.appends import AppendTable
from review_trust.sources.commits import CommitLog

UNIT_ROWS = 100_000_000

_log = logging.getLogger(__name__)


class ResumableScoring:
    """Scores uncommitted work units, using an input file manifest created on the first run.

    A unit is a contiguous range of at most `unit_rows` rows, read directly from the input files.
    No text is copied, and an interruption reprocesses at most one unit. Progress is tracked by
    row offset rather than review ID, so duplicate rows and null IDs need no special handling.
    """

    def __init__(self, spark: SparkSession, folder: str, unit_rows: int = UNIT_ROWS):
        if unit_rows < 1:
            raise ValueError("unit_rows must be at least 1")
        self._spark = spark
        self._unit_rows = unit_rows
        self._manifest = CommitLog(spark, f"{folder}/manifest")
        self._scores = AppendTable(spark, f"{folder}/scores")

    def run(
        self,
        raw_path: str,
        scorer: Scorer,
        preprocess: Callable[[DataFrame], DataFrame] = usable_reviews,
        max_units: int | None = None,
    ) -> int:
        """Score the pending units, up to `max_units` if given, and return how many remain.

        `preprocess` converts the Parquet rows at `raw_path` into reviews and must treat each row
        independently. Files that arrive after the first run are ignored, and the run fails if a
        file's size no longer matches the manifest.
        """
        manifest = self._manifest.latest()
        if not manifest["version"]:
            manifest = self._manifest.commit(manifest, **self._listed(raw_path))
        committed = set(self._scores.loads())
        pending = [
            unit for unit in range(manifest["units"]) if str(unit) not in committed
        ]
        scheduled = pending[:max_units]
        for unit in scheduled:
            with temporary_spills(self._spark):
                scored = scorer.score(preprocess(self._rows_of(manifest, unit)))
                self._scores.add(unit, scored.drop("review_body", "review_headline"))
        _log.info(
            "Saved %d units; %d remain", len(scheduled), len(pending) - len(scheduled)
        )
        return len(pending) - len(scheduled)

    def read(self) -> DataFrame:
        """Return the scored reviews from all committed units, without the review text."""
        return self._scores.read()

    def _listed(self, raw_path: str) -> dict:
        """Build the manifest of input files and row counts without reading any text columns."""
        raw = self._spark.read.parquet(raw_path)
        file_stats = sorted(
            raw.groupBy("_metadata.file_path", "_metadata.file_size").count().collect()
        )
        total_rows = sum(row_count for _, _, row_count in file_stats)
        # Use at least two units so that even a small input is checkpointed halfway.
        num_units = max(2, math.ceil(total_rows / self._unit_rows))
        schema = raw.schema.jsonValue()
        return {
            "path": raw_path,
            "schema": schema,
            "files": file_stats,
            "rows": total_rows,
            "units": num_units,
        }

    def _rows_of(self, manifest: dict, unit: int) -> DataFrame:
        start, end = (
            manifest["rows"] * index // manifest["units"] for index in (unit, unit + 1)
        )
        reader = self._spark.read.schema(StructType.fromJson(manifest["schema"]))
        if files.is_folder(self._spark, manifest["path"]):
            reader = reader.option("basePath", manifest["path"])
        whole_file_paths, dfs = [], []
        for uri, start_row, end_row, row_count in self._overlaps(
            manifest["files"], start, end
        ):
            if end_row - start_row == row_count:
                whole_file_paths.append(files.literal_path(uri))
            else:
                in_range = F.col("_metadata.row_index").between(start_row, end_row - 1)
                dfs.append(reader.parquet(files.literal_path(uri)).filter(in_range))
        if whole_file_paths or not dfs:
            dfs.append(reader.parquet(*whole_file_paths))
        return reduce(DataFrame.unionByName, dfs)

    def _overlaps(
        self, file_stats: list, start: int, end: int
    ) -> Iterator[tuple[str, int, int, int]]:
        """Yield the URI, local row range and total row count of each file overlapping [start, end)."""
        offset = 0
        for uri, size, row_count in file_stats:
            start_row = max(start - offset, 0)
            end_row = min(end - offset, row_count)
            if start_row < end_row:
                if files.size(self._spark, files.uri_to_path(uri)) != size:
                    raise RuntimeError(f"{uri} has changed since the scoring began")
                yield uri, start_row, end_row, row_count
            offset += row_count
