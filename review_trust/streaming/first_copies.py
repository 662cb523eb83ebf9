"""Streaming deduplication of reviews, regardless of how often or how late they are redelivered."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from review_trust.functions.columns import fingerprint, named
from review_trust.runtime.shipping import ship_package
from review_trust.schema import REVIEW_COLUMNS
from review_trust.streaming.deliveries import StreamSettings


def deduplicate_deliveries(
    deliveries: DataFrame, output_folder: str, settings: StreamSettings
) -> StreamingQuery:
    """Deduplicate on the 15 review columns and append the first occurrence of each review.

    The state store holds a 32-byte fingerprint per distinct review rather than its text.
    """
    ship_package(deliveries.sparkSession)
    keyed = deliveries.select(
        *REVIEW_COLUMNS, *named(copy_key=fingerprint(REVIEW_COLUMNS))
    )
    deduped = keyed.mapInArrow(_drop_local_duplicates, keyed.schema).dropDuplicates(
        ["copy_key"]
    )
    return settings.append_files(
        "first_copies", deduped.drop("copy_key"), output_folder
    )


def _drop_local_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to limit skew: the shuffle sends identical rows to one task."""
    for batch in batches:
        codes = batch["copy_key"].dictionary_encode().indices.to_numpy()
        yield batch.take(np.unique(codes, return_index=True)[1])
