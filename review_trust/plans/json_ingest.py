"""Ingests JSON Lines reviews into a table and quarantines invalid lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_trust.operators.catalog import with_category
from review_trust.runtime.scratch import spill, temporary_spills
from review_trust.schema import REVIEW_COLUMNS
from review_trust.sources.json_lines import parse_lines
from review_trust.sources.stores import TableStore, compact_partitions

ACCEPTED_TABLE = "json_review_master"
QUARANTINE_TABLE = "json_quarantine"


def ingest_json_reviews(
    lines: DataFrame, listings: DataFrame, store: TableStore
) -> DataFrame:
    """Parse each line once into the accepted or quarantine table, and return accepted reviews."""
    with temporary_spills(lines.sparkSession):
        rejected_text = F.expr("IF(reason IS NULL, NULL, line_text)")
        parsed = spill(parse_lines(lines).withColumn("line_text", rejected_text))
        rejected = parsed.filter("reason IS NOT NULL").select("line_text", "reason")
        store.replace(QUARANTINE_TABLE, compact_partitions(rejected))
        reviews = with_category(
            parsed.filter("reason IS NULL").drop(*rejected.columns), listings
        )
        columns = sorted(reviews.columns, key=REVIEW_COLUMNS.index)
        return store.replace(ACCEPTED_TABLE, reviews.select(*columns))
