"""Publishes the clean reviews and the three score tables for a run."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from review_trust.functions.columns import named
from review_trust.functions.scores import DEFAULT_WEIGHTS, Weights
from review_trust.operators.sentiment import Scorer
from review_trust.operators.stated_ratings import ScoreTables, score_stated_ratings
from review_trust.operators.trust import (
    TrustScores,
    materialize_scored_reviews,
    build_master_rows,
    score_products,
)
from review_trust.runtime.scratch import temporary_spills
from review_trust.schema import REVIEW_COLUMNS
from review_trust.sources.stores import ReleaseStore, TableStore, replace_together

REVIEW_TABLE = "review_master"
PRODUCT_TABLE = "product_scores"
COMPANY_TABLE = "parent_scores"
MASTER_TABLE = "master_trust_score"
SENTIMENT_TABLE = "review_sentiments"

_MEAN_COLUMNS = ("average_product_rating", "bert_sentiment_score")
_PRODUCT_COLUMNS = ("product_id", *_MEAN_COLUMNS, "final_product_score")
_COMPANY_COLUMNS = ("product_parent", *_MEAN_COLUMNS, "final_company_score")
_SCORE_COLUMN_BY_TABLE = {
    REVIEW_TABLE: "star_rating",
    PRODUCT_TABLE: "final_product_score",
    COMPANY_TABLE: "final_company_score",
    MASTER_TABLE: "final_product_score",
}


@dataclass(frozen=True)
class PublishResult:
    """Run outputs used for reporting: the stored review and master tables and aggregated master rows.

    `failed_texts` is the number of reviews given a neutral score because inference failed.
    """

    reviews: DataFrame
    master: DataFrame
    cells: DataFrame
    failed_texts: int


def publish_reviews(
    clean: DataFrame, store: TableStore, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the clean reviews table."""
    return store.replace(REVIEW_TABLE, clean.select(*REVIEW_COLUMNS), partition_by)


def publish_products(
    scored: DataFrame, store: TableStore, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Overwrite only the product scores table."""
    return store.replace(
        PRODUCT_TABLE, score_products(scored, weights).select(*_PRODUCT_COLUMNS)
    )


def publish_companies(
    scored: DataFrame, store: TableStore, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Overwrite only the company scores table."""
    companies = TrustScores.of(scored, weights).companies
    return store.replace(COMPANY_TABLE, companies.select(*_COMPANY_COLUMNS))


def publish_master(
    scored: DataFrame, store: TableStore, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Overwrite only the master table."""
    with temporary_spills(scored.sparkSession):
        materialized = materialize_scored_reviews(scored)
        return store.replace(
            MASTER_TABLE,
            build_master_rows(materialized, TrustScores.of(materialized, weights)),
        )


def publish_scores(
    scored: DataFrame, store: TableStore, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Overwrite the three tables from `build_score_tables` and return the master table."""
    with temporary_spills(scored.sparkSession):
        tables, _ = build_score_tables(materialize_scored_reviews(scored), weights)
        return replace_together(store, tables)[MASTER_TABLE]


def publish_all(
    clean: DataFrame,
    scorer: Scorer,
    store: TableStore,
    weights: Weights = DEFAULT_WEIGHTS,
    master_table: str = MASTER_TABLE,
    erasable: bool = False,
) -> PublishResult:
    """Overwrite all four tables in place, only after every text has been scored.

    `clean` is read twice, and each text is scored once. A failure during the writes requires a
    rerun; use `publish_release` to publish atomically. If `erasable` is set, each review's
    customer ID and sentiment are also stored for `erase_customers`.
    """
    extra_tables = {REVIEW_TABLE: clean.select(*REVIEW_COLUMNS)}
    return _score_and_publish(
        clean, scorer, store, weights, master_table, extra_tables, erasable
    )


def publish_release(
    clean: DataFrame,
    scorer: Scorer,
    releases: ReleaseStore,
    weights: Weights = DEFAULT_WEIGHTS,
    master_table: str = MASTER_TABLE,
) -> PublishResult:
    """Write all four tables as a new release, then atomically switch readers to it.

    `clean` is read once, since the scores are computed from the stored reviews.
    """
    with releases.draft() as store:
        rating_columns = [
            name for name in clean.columns if name == "average_product_rating"
        ]
        reviews = store.replace(
            REVIEW_TABLE, clean.select(*REVIEW_COLUMNS, *rating_columns)
        )
        return _score_and_publish(
            reviews, scorer, store, weights, master_table, {}, False
        )


def build_score_tables(
    materialized: DataFrame, weights: Weights, master_table: str = MASTER_TABLE
) -> tuple[dict[str, DataFrame], DataFrame | None]:
    """Build the product, company and master tables, keyed by table name.

    `materialized` is the output of `materialize_scored_reviews`. An existing
    `average_product_rating` column is used as is. Otherwise it is derived from the star ratings,
    and the intermediate `TrustScores.cells` aggregates are also returned.
    """
    if "average_product_rating" in materialized.columns:
        scores = score_stated_ratings(materialized, weights)
        cells = None
    else:
        trust = TrustScores.of(materialized, weights, detail=["product_category"])
        scores = ScoreTables(
            trust.products, trust.companies, build_master_rows(materialized, trust)
        )
        cells = trust.cells
    tables = {
        PRODUCT_TABLE: scores.products.select(*_PRODUCT_COLUMNS),
        COMPANY_TABLE: scores.companies.select(*_COMPANY_COLUMNS),
        master_table: scores.master,
    }
    return tables, cells


def describe_published(store: TableStore) -> DataFrame:
    """Read each published table and return its row count, distinct ID counts and mean score."""

    def describe_table(name: str, score_column: str) -> DataFrame:
        table = store.read(name)

        def count_distinct_expr(column: str) -> str:
            return (
                f"count(DISTINCT {column})"
                if column in table.columns
                else "bigint(NULL)"
            )

        return table.agg(
            *named(
                table_name=f"'{name}'",
                row_count="count(*)",
                product_count=count_distinct_expr("product_id"),
                parent_count=count_distinct_expr("product_parent"),
                mean_score=f"avg({score_column})",
            )
        )

    return reduce(
        DataFrame.unionByName,
        (describe_table(*entry) for entry in _SCORE_COLUMN_BY_TABLE.items()),
    )


def _score_and_publish(
    clean: DataFrame,
    scorer: Scorer,
    store: TableStore,
    weights: Weights,
    master_table: str,
    extra_tables: dict[str, DataFrame],
    erasable: bool,
) -> PublishResult:
    with temporary_spills(clean.sparkSession):
        extra_columns = (
            ["score_status", "customer_id"] if erasable else ["score_status"]
        )
        materialized = materialize_scored_reviews(
            scorer.score_with_status(clean), extra_columns
        )
        count_exprs = (
            f"count_if(score_status = '{status}')" for status in ("scored", "failed")
        )
        scored_count, failed_count = materialized.selectExpr(*count_exprs).first()
        if failed_count and not scored_count:
            raise ValueError(f"The model failed on all {failed_count} texts")
        tables, cells = build_score_tables(materialized, weights, master_table)
        sentiment_tables = {SENTIMENT_TABLE: materialized} if erasable else {}
        published = replace_together(store, extra_tables | tables | sentiment_tables)
    master = published[master_table]
    if cells is None:
        cells = master.select("*", *named(review_count="1L"))
    return PublishResult(
        published.get(REVIEW_TABLE, clean), master, cells, failed_count
    )
