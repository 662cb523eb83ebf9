"""An append-only Parquet table with idempotent, exactly-once loads."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from review_trust.runtime import files
from review_trust.sources.commits import CommitLog
from review_trust.sources.stores import compact_partitions

# Force Spark to write the _SUCCESS marker even on clusters that disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def validate_load_id(load_id: str | int) -> str:
    """Validate that `load_id` is safe to use as a folder name and return it as a string."""
    if not re.fullmatch(r"[A-Za-z0-9_-]+", str(load_id)):
        raise ValueError(
            f"A load id may hold letters, digits, '-' and '_', not {load_id!r}"
        )
    return str(load_id)


@dataclass(frozen=True)
class AppendTable:
    """A table with one subfolder per load. A load is visible once its `_SUCCESS` marker exists.

    Streaming adds a load per micro-batch, so call `compact` periodically to keep reads fast.
    """

    spark: SparkSession
    folder: str
    schema: str | None = None

    def has(self, load_id: str | int) -> bool:
        """Return whether the load has been fully written."""
        return files.exists(self.spark, f"{self._path(load_id)}/_SUCCESS")

    def loads(self) -> list[str]:
        """Return the sorted IDs of all completed loads."""
        compacted_ids = self._state()["merged"]
        return sorted([*compacted_ids, *self._loads_besides(compacted_ids)])

    def add(self, load_id: str | int, df: DataFrame) -> None:
        """Write a load unless it is already complete, overwriting any partial output."""
        if not self.has(load_id):
            df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                self._path(load_id), mode="overwrite"
            )

    def read(self, load_ids: Sequence[str] | None = None) -> DataFrame:
        """Read the given loads, or all completed loads. Requires `schema` if there are none."""
        if load_ids is not None:
            return self._rows_in([*map(self._path, load_ids)])
        state = self._state()
        uncompacted_ids = self._loads_besides(state["merged"])
        return self._rows_in(
            [*map(self._log.path, state["parts"]), *map(self._path, uncompacted_ids)]
        )

    def compact(self) -> None:
        """Compact loads added since the last call into a few large files for `read` to use.

        Each row is copied only once. The original loads are left in place, so concurrent readers
        and writers are unaffected and the folder remains readable as plain Parquet.
        """
        state = self._state()
        if uncompacted_ids := self._loads_besides(state["merged"]):
            part = self._log.new_part()
            compact_partitions(self.read(uncompacted_ids)).write.parquet(
                self._log.path(part)
            )
            self._log.commit(
                state,
                parts=[*state["parts"], part],
                merged=state["merged"] + uncompacted_ids,
            )

    @cached_property
    def _log(self) -> CommitLog:
        # The underscore prefix hides the compacted copies from readers that scan the whole folder.
        return CommitLog(self.spark, f"{self.folder}/_compacted")

    def _state(self) -> dict:
        return {"parts": [], "merged": []} | self._log.latest()

    def _loads_besides(self, compacted_ids: list[str]) -> list[str]:
        folders = files.glob_paths(self.spark, f"{self.folder}/load=*")
        uncompacted_ids = {folder.rpartition("=")[2] for folder in folders}.difference(
            compacted_ids
        )
        return sorted(filter(self.has, uncompacted_ids))

    def _rows_in(self, paths: list[str]) -> DataFrame:
        if self.schema:
            return self.spark.read.schema(self.schema).parquet(*paths)
        if not paths:
            raise FileNotFoundError(f"{self.folder} holds no complete load yet")
        return self.spark.read.parquet(*paths)

    def _path(self, load_id: str | int) -> str:
        return f"{self.folder}/load={validate_load_id(load_id)}"
