"""Queries that publish the trust tables and their reports."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from review_trust.functions.dates import is_before
from review_trust.functions.scores import DEFAULT_WEIGHTS, Weights
from review_trust.operators import cleaning
from review_trust.operators.products import product_cards
from review_trust.operators.trust import TrustScores
from review_trust.plans import publish
from review_trust.plans.report_export import export_reports, build_chart_data
from review_trust.queries.common import (
    CUTOFF,
    load_scored,
    load_scorer,
    get_or_create_store,
)
from review_trust.runtime.scratch import new_scratch_path
from review_trust.sources.inputs import raw_reviews
from review_trust.sources.stores import CatalogStore, FolderStore, TableStore


def product_trust_scores(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Overwrite `product_scores`: each product's mean rating blended with its mean sentiment."""
    return publish.publish_products(
        load_scored(spark, data_dir), get_or_create_store(spark, store), weights
    )


def company_trust_scores(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Overwrite `parent_scores`: each company's product ratings blended with its mean sentiment."""
    return publish.publish_companies(
        load_scored(spark, data_dir), get_or_create_store(spark, store), weights
    )


def master_trust_table(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Overwrite `master_trust_score`: every clean review with its product and company scores."""
    return publish.publish_master(
        load_scored(spark, data_dir), get_or_create_store(spark, store), weights
    )


def product_trust_cards(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Overwrite `product_cards`, the serving table for product lookups."""
    cards = product_cards(load_scored(spark, data_dir))
    return get_or_create_store(spark, store).replace("product_cards", cards)


def publish_trust_tables(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    earlier_version: date | None = CUTOFF,
) -> DataFrame:
    """Publish the four output tables, by default to a new catalog schema, and summarize them.

    A snapshot of the rows that arrived before `earlier_version` is published first and then
    overwritten by the current snapshot. Pass None to publish only the current snapshot.
    """
    if store is None:
        schema = f"trust_{uuid.uuid4().hex}"
        store = CatalogStore(spark, schema).create(new_scratch_path(spark, "catalog"))
    raw = raw_reviews(spark, data_dir)
    scorer = load_scorer(spark, data_dir)
    earlier_snapshots = (
        [raw.filter(is_before("arrived_at", earlier_version))]
        if earlier_version
        else []
    )
    for snapshot in [*earlier_snapshots, raw]:
        publish.publish_all(cleaning.clean_reviews(snapshot), scorer, store)
    return publish.describe_published(store)


def trust_report_export(
    spark: SparkSession, data_dir: str, report_folder: str | None = None
) -> DataFrame:
    """Export the datasets for the five standard charts and return them in long format."""
    raw = raw_reviews(spark, data_dir)
    reviews = cleaning.usable_reviews(raw)
    trust = TrustScores.of(
        load_scorer(spark, data_dir).score(reviews), detail=["product_category"]
    )
    store = FolderStore(spark, report_folder or new_scratch_path(spark, "reports"))
    return build_chart_data(
        export_reports(reviews, trust.cells, cleaning.stage_counts(raw), store)
    )
