"""Upserts incremental loads into a table that holds only the latest version of each review."""

from pyspark.sql import DataFrame, SparkSession

from review_trust.functions.columns import fingerprint, named
from review_trust.runtime.scratch import spill, temporary_spills
from review_trust.schema import VERSION_ORDER
from review_trust.sources.appends import AppendTable
from review_trust.sources.stores import compact_partitions
from review_trust.sources.upserts import KeyedTable


class LatestReviews:
    """Stores the latest version of each review. Loads are idempotent and order-independent.

    A load writes only its new and updated reviews, without rewriting existing data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/reviews", ["review_id"])
        self.without_id = AppendTable(spark, f"{folder}/without_id")

    def merge(self, load_id: str, standardized: DataFrame) -> None:
        """Upsert new reviews and newer versions, and append rows with no ID to a separate table.

        Versions are compared by arrival time and fingerprint, so stored text is read only when
        two different versions have the same arrival time.
        """
        self.without_id.add(
            load_id, compact_partitions(standardized.filter("review_id IS NULL"))
        )
        # Use the remaining columns as tiebreakers so the result does not depend on input order.
        order_by = [
            *VERSION_ORDER,
            *sorted(set(standardized.columns) - {"review_id", *VERSION_ORDER}),
        ]
        version_expr = f"struct({', '.join(order_by)})"
        latest = (
            standardized.filter("review_id IS NOT NULL")
            .groupBy("review_id")
            .agg(*named(newest=f"max({version_expr})"))
            .select("review_id", "newest.*")
            .select("*", *named(version_key=fingerprint(order_by)))
        )
        if not self.table.exists():
            self.table.upsert(latest)
            return
        with temporary_spills(self.table.spark):
            # Materialize the IDs separately so their size estimate is small enough to broadcast.
            ids = spill(latest.select("review_id"))
            existing = self.table.read(matching=ids).select(
                "review_id", *named(known_at="arrived_at", known_key="version_key")
            )
            candidates = spill(
                latest.join(existing, "review_id", "left")
                .filter(
                    "known_key IS NULL OR known_key <> version_key AND known_at <= arrived_at"
                )
                .select(*latest.columns, *named(tied="known_at = arrived_at"))
            )
            upserts = self._without_lost_ties(candidates, version_expr)
            if not upserts.isEmpty():
                self.table.upsert(upserts.drop("tied"))

    def read(self) -> DataFrame:
        """Return the latest row for each review ID."""
        return self.table.read().drop("version_key")

    def _without_lost_ties(self, candidates: DataFrame, version_expr: str) -> DataFrame:
        """Drop candidates that tie with the stored version on arrival time but sort below it."""
        tied = candidates.filter("tied").select(
            "review_id", *named(offered=version_expr)
        )
        if tied.isEmpty():
            return candidates
        existing = self.table.read(matching=spill(tied.select("review_id")))
        version_pairs = tied.join(
            existing.select("review_id", *named(held=version_expr)), "review_id"
        )
        superseded_ids = spill(
            version_pairs.filter("offered < held").select("review_id")
        )
        return candidates.join(superseded_ids, "review_id", "left_anti")
