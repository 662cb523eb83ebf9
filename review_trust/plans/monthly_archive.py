"""A review archive partitioned by month, with cheap appends for late-arriving reviews."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from review_trust.functions.columns import named
from review_trust.functions.dates import month_start
from review_trust.sources.appends import validate_load_id


@dataclass(frozen=True)
class MonthlyArchive:
    """A Parquet archive partitioned as `month_start=DATE/load_id=ID`.

    A load writes only its own partitions, in the months it has reviews for. Other loads are never
    read or rewritten, and rerunning a load overwrites its partitions.
    """

    spark: SparkSession
    folder: str

    def add(self, load_id: str, reviews: DataFrame) -> None:
        """Write cleaned reviews, partitioned by the month of their `review_date`."""
        load_id_literal = f"'{validate_load_id(load_id)}'"
        (
            reviews.select(
                "*",
                *named(month_start=month_start("review_date"), load_id=load_id_literal),
            )
            # Rebalance to write small months as one file and split large months across tasks.
            .hint("rebalance", "month_start")
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(
                self.folder, mode="overwrite", partitionBy=["month_start", "load_id"]
            )
        )

    def read(self) -> DataFrame:
        """Read all reviews, including the `month_start` and `load_id` partition columns."""
        return self.spark.read.parquet(self.folder)

    def effect_of(self, load_id: str) -> DataFrame:
        """Return each month's row counts with and without the load, and its mean rating."""
        in_load = f"load_id = '{validate_load_id(load_id)}'"
        reader = self.spark.read.schema(
            "star_rating int, month_start date, load_id string"
        )
        return (
            reader.parquet(self.folder)
            .groupBy("month_start")
            .agg(
                *named(
                    rows_before=f"count_if(NOT {in_load})",
                    rows_after="count(*)",
                    avg_rating="avg(star_rating)",
                    touched=f"bool_or({in_load})",
                )
            )
        )
