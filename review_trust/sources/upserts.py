"""A merge-on-read Parquet table with one row per key. Upserts append only the changed rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from review_trust.runtime import files
from review_trust.sources.commits import CommitLog


@dataclass(frozen=True)
class KeyedTable:
    """Each upsert writes an immutable part, and reads return the latest version of each key.

    Readers see the last committed upsert, even while another is in progress or after one fails.
    Above `max_parts`, the newest parts are compacted. An older part is included only once their
    combined size reaches its own, so a row is rewritten about log(table size / batch size) times.
    Key comparison is null-safe. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    max_parts: int = 16

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "KeyedTable":
        """Open an existing table using the keys it was created with."""
        return cls(spark, folder, CommitLog(spark, folder).latest().get("keys", ()))

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return bool(self._state()["parts"])

    def last_mark(self) -> str | int | None:
        """Return the `mark` of the last committed upsert, which lets a restarted job resume."""
        return self._state().get("mark")

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the key values in `matching`."""
        state = self._state()
        if not state["parts"]:
            raise FileNotFoundError(f"{self.folder} holds no table yet")
        return self._resolved(state, state["parts"], matching)

    def upsert(self, updates_df: DataFrame, mark: str | int | None = None) -> None:
        """Insert or replace the rows of `updates_df`, which must have one row per key."""
        state = self._state()
        if state["parts"]:
            updates_df = updates_df.select(
                StructType.fromJson(state["schema"]).names[:-1]
            )
        state = self._commit(state, state["parts"], updates_df, mark=mark)
        if len(parts := state["parts"]) > self.max_parts:
            start = len(parts) - 2
            while start and parts[start - 1]["bytes"] <= sum(
                p["bytes"] for p in parts[start:]
            ):
                start -= 1
            self._commit(state, parts[:start], self._resolved(state, parts[start:]))

    def compact(self) -> None:
        """Rewrite the current snapshot as a single part, so that reads are a plain scan."""
        self._commit(self._state(), [], self.read())

    @cached_property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.folder)

    def _state(self) -> dict:
        state = {"keys": list(self.keys), "parts": []} | self._log.latest()
        if state["keys"] != list(self.keys):
            raise ValueError(
                f"{self.folder} is keyed by {state['keys']}, not {self.keys}"
            )
        return state

    def _commit(
        self, state: dict, retained_parts: list[dict], df: DataFrame, **metadata
    ) -> dict:
        name = self._log.new_part()
        versioned_df = df.withColumn("_version", F.lit(state["version"]))
        versioned_df.write.parquet(self._log.path(name))
        part = {"name": name, "bytes": files.size(self.spark, self._log.path(name))}
        schema = versioned_df.schema.jsonValue()
        return self._log.commit(
            state, parts=[*retained_parts, part], schema=schema, **metadata
        )

    def _resolved(
        self, state: dict, parts: list[dict], matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key. The large base part is anti-joined, not aggregated."""

        def read_parts(selected_parts: list[dict]) -> DataFrame:
            names = [part["name"] for part in selected_parts]
            df = self._log.read(names, StructType.fromJson(state["schema"]))
            return (
                df if matching is None else _filter_by_keys(df, matching, "left_semi")
            )

        base_df = read_parts(parts[:1]).drop("_version")
        if len(parts) == 1:
            return base_df
        updates_df = read_parts(parts[1:])
        value_columns = set(base_df.columns) - set(self.keys)
        latest_df = updates_df.groupBy(*self.keys).agg(
            F.max("_version"),
            *(F.max_by(name, "_version").alias(name) for name in value_columns),
        )
        unchanged_df = _filter_by_keys(
            base_df, updates_df.select(*self.keys), "left_anti"
        )
        return unchanged_df.union(latest_df.select(base_df.columns))


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    condition = F.expr(
        " AND ".join(f"stored.{key} <=> given.{key}" for key in keys_df.columns)
    )
    return df.alias("stored").join(keys_df.alias("given"), condition, how)
