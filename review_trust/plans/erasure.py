"""Erases customers' reviews from the published tables and recomputes the scores."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from review_trust.functions.columns import named
from review_trust.functions.scores import DEFAULT_WEIGHTS, Weights
from review_trust.operators.key_lists import KeyList
from review_trust.plans.publish import (
    COMPANY_TABLE,
    MASTER_TABLE,
    PRODUCT_TABLE,
    REVIEW_TABLE,
    SENTIMENT_TABLE,
    build_score_tables,
)
from review_trust.runtime.scratch import temporary_spills
from review_trust.sources.stores import TableStore, replace_together

# Contains a row while the remaining reviews are fully staged but not yet published.
_ERASURE_MARKER_TABLE = "erasure_under_way"
_STAGING_TABLES = {
    name: f"remaining_{name}" for name in (REVIEW_TABLE, SENTIMENT_TABLE)
}


def erase_customers(
    customers: DataFrame, store: TableStore, weights: Weights = DEFAULT_WEIGHTS
) -> None:
    """Delete reviews whose `customer_id` is in `customers` from tables published as `erasable`.

    Score tables are rebuilt from the stored sentiments, so no text is rescored. Tables are
    overwritten in place, which leaves no copy of an erased review in a Parquet store. The remaining
    rows are staged first, so the next run can resume an interrupted erasure. Complete any pending
    erasure before publishing again. If no customer has published reviews, this is a no-op.

    Fails before making changes if the stored sentiments do not match the published reviews, which
    happens when a later publication was not `erasable`.
    """
    with temporary_spills(customers.sparkSession):
        if _is_erasure_in_progress(store):
            _publish_staged_tables(store, weights)
        _require_same_reviews(store.read(REVIEW_TABLE), store.read(SENTIMENT_TABLE))
        ids = KeyList.of(
            customers.select(*named(customer_id="string(customer_id)")), "customer_id"
        )
        if ids.listed(store.read(SENTIMENT_TABLE)).isEmpty():
            return
        remaining = {
            staging_table: ids.unlisted(store.read(name))
            for name, staging_table in _STAGING_TABLES.items()
        }
        replace_together(store, remaining)
        store.replace(
            _ERASURE_MARKER_TABLE, customers.sparkSession.range(1, numPartitions=1)
        )
        _publish_staged_tables(store, weights)


def reconcile_scores(store: TableStore) -> DataFrame:
    """Return each published product and company score with its review and master row counts."""

    def read_row_keys(table: str, is_review: bool) -> DataFrame:
        return store.read(table).selectExpr(
            "stack(2, 'product', product_id, 'company', product_parent) AS (score_kind, scored_id)",
            f"{is_review} AS is_review",
            "double(NULL) AS score",
        )

    def read_scores(table: str, kind: str, key: str) -> DataFrame:
        return store.read(table).selectExpr(
            f"'{kind}'", key, "NULL", f"final_{kind}_score"
        )

    aggregates = named(
        review_count="count_if(is_review)",
        master_count="count_if(NOT is_review)",
        final_score="max(score)",
    )
    return (
        read_row_keys(REVIEW_TABLE, True)
        .union(read_row_keys(MASTER_TABLE, False))
        .union(read_scores(PRODUCT_TABLE, "product", "product_id"))
        .union(read_scores(COMPANY_TABLE, "company", "product_parent"))
        .groupBy("score_kind", "scored_id")
        .agg(*aggregates)
    )


def _require_same_reviews(reviews: DataFrame, sentiments: DataFrame) -> None:
    """Raise if the tables differ on shared columns, using a checksum to avoid shuffling rows."""
    shared_columns = ", ".join(
        name for name in reviews.columns if name in sentiments.columns
    )
    aggregates = "count(*)", f"sum(CAST(xxhash64({shared_columns}) AS DECIMAL(28, 0)))"
    if (
        reviews.selectExpr(*aggregates).first()
        != sentiments.selectExpr(*aggregates).first()
    ):
        raise ValueError(
            f"{SENTIMENT_TABLE} is left from other reviews; publish them as erasable"
        )


def _is_erasure_in_progress(store: TableStore) -> bool:
    try:
        return not store.read(_ERASURE_MARKER_TABLE).isEmpty()
    except AnalysisException:
        return False


def _publish_staged_tables(store: TableStore, weights: Weights) -> None:
    staged = {
        name: store.read(staging_table)
        for name, staging_table in _STAGING_TABLES.items()
    }
    score_tables, _ = build_score_tables(staged[SENTIMENT_TABLE], weights)
    replace_together(store, score_tables | staged)
    spark = score_tables[MASTER_TABLE].sparkSession
    store.replace(_ERASURE_MARKER_TABLE, spark.range(0))
    for name, staging_table in _STAGING_TABLES.items():
        store.replace(
            staging_table, spark.createDataFrame([], staged[name].schema).limit(0)
        )
