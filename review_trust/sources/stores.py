"""Output table stores backed by a folder or a catalog schema, in any format Spark can write."""

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from review_trust.sources.commits import CommitLog


class TableStore(Protocol):
    """A set of tables addressed by unqualified name."""

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with `df` and return the stored table."""

    def read(self, name: str) -> DataFrame:
        """Read the stored table."""


@dataclass(frozen=True)
class FolderStore:
    """Stores each table in a subfolder of `folder`, which is created if it is missing."""

    spark: SparkSession
    folder: str
    format: str = "parquet"

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        path = self._path(name)
        df.write.save(
            path,
            self.format,
            "overwrite",
            list(partition_by) or None,
            partitionOverwriteMode="static",
        )
        reader = self.spark.read
        # Skip Parquet schema inference: it is redundant, and empty partitioned tables have no files.
        return (reader.schema(df.schema) if self.format == "parquet" else reader).load(
            path, self.format
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.read.load(self._path(name), self.format)

    def _path(self, name: str) -> str:
        if not name.isidentifier():
            raise ValueError(f"Not a table name: {name!r}")
        return f"{self.folder}/{name}"


@dataclass(frozen=True)
class CatalogStore:
    """Stores tables in `namespace`, given as `schema` or `catalog.schema`."""

    spark: SparkSession
    namespace: str
    format: str = "parquet"

    def create(self, location: str | None = None) -> "CatalogStore":
        """Create the schema if it does not exist, optionally at `location`."""
        location_clause = f"LOCATION {location!r}" if location else ""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.namespace} {location_clause}"
        )
        return self

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        table = f"{self.namespace}.{name}"
        df.write.saveAsTable(
            table, self.format, "overwrite", list(partition_by) or None
        )
        return self.spark.table(table)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{name}")


@dataclass(frozen=True)
class ReleaseStore:
    """Publishes sets of tables atomically in `folder`. Readers see the latest committed release."""

    spark: SparkSession
    folder: str
    format: str = "parquet"

    @contextmanager
    def draft(self) -> Iterator[TableStore]:
        """Yield an empty staging store and commit it as the current release on success."""
        commit_log = CommitLog(self.spark, self.folder)
        previous_state = commit_log.latest()
        part = commit_log.new_part()
        yield FolderStore(self.spark, commit_log.path(part), self.format)
        commit_log.commit(previous_state, part=part)

    def current(self) -> TableStore:
        """Return a snapshot of the current release's tables, unaffected by later releases."""
        commit_log = CommitLog(self.spark, self.folder)
        if not (part := commit_log.latest().get("part")):
            raise FileNotFoundError(f"{self.folder} holds no release yet")
        return FolderStore(self.spark, commit_log.path(part), self.format)


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance partitions to avoid writing one small file per task after a selective filter."""
    return df.hint("rebalance")


def replace_together(
    store: TableStore, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite independent tables concurrently so small writes do not leave the cluster idle."""
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(df.sparkSession)(store.replace), name, df
            )
            for name, df in tables.items()
        }
    return {name: future.result() for name, future in futures.items()}
