"""A commit log for versioning a folder of immutable Parquet parts."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from review_trust.runtime import files


@dataclass(frozen=True)
class CommitLog:
    """A log of numbered JSON commit markers in `folder`, each describing a full snapshot.

    Writers add new parts and then commit a marker that references them. Readers use only the
    latest marker, so they never see in-progress or failed writes. Parts are never modified or
    deleted, so a DataFrame over an earlier version remains readable.
    """

    spark: SparkSession
    folder: str

    def latest(self) -> dict:
        """Return the latest committed state, or `{"version": 0}` before the first commit."""
        version, step = 0, 1
        # Versions are contiguous, so a galloping search finds the latest without listing them all.
        while step:
            if files.exists(self.spark, self._marker(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if not version:
            return {"version": 0}
        return json.loads(files.read_file(self.spark, self._marker(version)))

    def commit(self, previous_state: dict, **changes) -> dict:
        """Commit `previous_state` plus `changes` as the next version. Raise on a write conflict."""
        state = previous_state | changes | {"version": previous_state["version"] + 1}
        marker_path = self._marker(state["version"])
        staging_path = f"{marker_path}.{uuid.uuid4().hex}.draft"
        files.write_file(self.spark, staging_path, json.dumps(state).encode())
        paths = (
            files.hadoop_path(self.spark, path) for path in (staging_path, marker_path)
        )
        fs = files.get_file_system(self.spark, marker_path)
        if files.exists(self.spark, marker_path) or not fs.rename(*paths):
            raise RuntimeError(f"Another writer has changed {self.folder}")
        return state

    def new_part(self) -> str:
        """Generate a unique name for a new part."""
        return uuid.uuid4().hex

    def path(self, part: str) -> str:
        """Return the storage path of a part."""
        return f"{self.folder}/parts/{part}"

    def read(self, parts: Sequence[str], schema: StructType | str) -> DataFrame:
        """Read the given parts into a DataFrame."""
        if not parts:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins with it.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*map(self.path, parts))

    def _marker(self, version: int) -> str:
        return f"{self.folder}/commits/{version:010d}.json"
