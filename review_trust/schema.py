"""Column names and schemas shared by every job."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

# The fields of a review export, in file order.
REVIEW_COLUMNS = (
    "marketplace",
    "customer_id",
    "review_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "vine",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
)

# The columns of the published master table.
MASTER_COLUMNS = (
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "average_product_rating",
    "bert_sentiment_score",
    "final_product_score",
    "final_company_score",
)

# Sort keys for the versions of a review, in priority order; nulls sort lowest.
VERSION_ORDER = (
    "arrived_at",
    "total_votes",
    "helpful_votes",
    "star_rating",
    "review_date",
    "product_id",
    "review_body",
)

VOTE_COLUMNS = ("helpful_votes", "total_votes")
STARS = (1, 2, 3, 4, 5)

# A delivery contains the export columns as strings plus each row's UTC arrival timestamp.
DELIVERY_SCHEMA = StructType(
    [StructField(name, StringType()) for name in REVIEW_COLUMNS]
    + [StructField("arrived_at", TimestampNTZType())]
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> DataFrame:
    """Return `df` unchanged, or raise `MissingColumnsError` listing all missing columns."""
    present = df.columns
    missing = [name for name in required_columns if name not in present]
    if missing:
        raise MissingColumnsError(
            f"The input lacks the columns {missing}; it has {present}"
        )
    return df
