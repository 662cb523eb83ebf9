"""CLI subcommands for batch jobs and queries."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from review_trust.cli.options import (
    add_command,
    get_model,
    get_model_settings,
    get_cleaning_rules,
    get_scorer,
    get_table_store,
    get_weights,
    cleaning_options,
    line_end_option,
    model_options,
    store_options,
    weight_options,
)
from review_trust.operators.cleaning import (
    clean_reviews,
    standardize,
    usable_reviews,
    fit_vote_fences,
)
from review_trust.operators.reports import TOP_BY_TRUST, TOP_BY_VOLUME
from review_trust.plans.erasure import erase_customers
from review_trust.plans.file_audit import audit_and_quarantine
from review_trust.plans.latest_reviews import LatestReviews
from review_trust.plans.monthly_archive import MonthlyArchive
from review_trust.plans.publish import MASTER_TABLE, publish_all
from review_trust.plans.resumable_scoring import UNIT_ROWS, ResumableScoring
from review_trust.plans.score_refresh import ScoreRefresh
from review_trust.plans.trust_job import JobSettings, run_trust_job
from review_trust.queries import available_queries
from review_trust.runtime.scratch import temporary_spills
from review_trust.sources.appends import AppendTable
from review_trust.sources.stores import ReleaseStore
from review_trust.sources.upserts import KeyedTable


def add_commands(subparsers) -> None:
    """Register the batch subcommands."""
    scoring_options = [model_options, weight_options, cleaning_options]
    parser = add_command(subparsers, run, *scoring_options, line_end_option)
    store_options(parser, releases=True)
    parser.add_argument("landing", help="the folder of *.tsv review files")
    parser.add_argument(
        "--reports", required=True, help="folder for the data of the five reports"
    )
    parser.add_argument("--master-table", default=MASTER_TABLE)
    parser.add_argument(
        "--top-by-volume", type=int, default=TOP_BY_VOLUME, metavar="CATEGORIES"
    )
    parser.add_argument(
        "--top-by-trust", type=int, default=TOP_BY_TRUST, metavar="CATEGORIES"
    )

    parser = add_command(subparsers, publish, store_options, *scoring_options)
    parser.add_argument("raw", help="Parquet files of raw review rows")
    parser.add_argument(
        "--erasable", action="store_true", help="store what `erase` needs"
    )

    parser = add_command(subparsers, erase, store_options, weight_options)
    parser.add_argument("customers", help="Parquet files with the column customer_id")

    parser = add_command(subparsers, audit, store_options)
    parser.add_argument("landing", help="the folder of *.tsv review files")

    parser = add_command(subparsers, query)
    queries = available_queries()
    summaries = (
        f"{name}: {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in queries.items()
    )
    parser.epilog = "\n".join(summaries)
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of those listed below"
    )
    parser.add_argument(
        "data_dir", help="holds raw_reviews.parquet and the other input tables"
    )
    parser.add_argument("--output", help="write the whole result to this new folder")

    add_command(subparsers, merge, _load_options)
    add_command(subparsers, refresh, _load_options, model_options, weight_options)
    parser = add_command(subparsers, backfill, _load_options)
    parser.add_argument(
        "--fences-from", required=True, help="raw rows to fit the vote fences on"
    )

    parser = add_command(subparsers, score, _table_options, model_options)
    parser.add_argument(
        "--unit-rows", type=int, default=UNIT_ROWS, help="rows between two saves"
    )
    parser.add_argument("--max-units", type=int, help="stop after this many saves")

    add_command(subparsers, compact).add_argument(
        "table", help="the folder of the table"
    )
    parser = add_command(subparsers, export)
    parser.add_argument(
        "table", help="a table kept by merge, refresh or a running-totals stream"
    )
    parser.add_argument("output", help="a new folder")


def run(spark: SparkSession, options: Namespace) -> None:
    """Build the trust tables and reports from a directory of review files."""
    settings = JobSettings(
        model=get_model_settings(options),
        weights=get_weights(options),
        rules=get_cleaning_rules(options),
        master_table=options.master_table,
        any_line_end=options.any_line_end,
        top_by_volume=options.top_by_volume,
        top_by_trust=options.top_by_trust,
    )
    release_store = options.releases and ReleaseStore(
        spark, options.releases, options.format
    )
    destination = release_store or get_table_store(spark, options)
    model = get_model(spark, options)
    run_trust_job(spark, options.landing, destination, options.reports, model, settings)


def publish(spark: SparkSession, options: Namespace) -> None:
    """Turn raw rows into the trust tables, using any average_product_rating they carry."""
    clean_df = clean_reviews(
        spark.read.parquet(options.raw), get_cleaning_rules(options)
    )
    scorer = get_scorer(spark, options)
    store = get_table_store(spark, options)
    publish_all(
        clean_df, scorer, store, get_weights(options), erasable=options.erasable
    )


def erase(spark: SparkSession, options: Namespace) -> None:
    """Delete the given customers' reviews from the published tables and update the scores."""
    customers_df = spark.read.parquet(options.customers)
    erase_customers(customers_df, get_table_store(spark, options), get_weights(options))


def audit(spark: SparkSession, options: Namespace) -> None:
    """Validate a directory of review files and quarantine malformed lines."""
    audit_and_quarantine(spark, options.landing, get_table_store(spark, options))


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query against a data directory."""
    with temporary_spills(spark):
        result_df = available_queries()[options.name](spark, options.data_dir)
        if options.output:
            result_df.write.parquet(options.output)
        else:
            result_df.show(truncate=40)


def merge(spark: SparkSession, options: Namespace) -> None:
    """Upsert an incremental load into the table holding the latest version of each review."""
    table = LatestReviews(spark, options.output)
    table.merge(options.load_id, standardize(spark.read.parquet(options.raw)))


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Update the stored product and company scores from an incremental load."""
    scorer = get_scorer(spark, options)
    weights = get_weights(options)
    refresh_job = ScoreRefresh(spark, options.output, scorer, weights)
    refresh_job.add(options.load_id, usable_reviews(spark.read.parquet(options.raw)))


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill a load into the month-partitioned review archive."""
    fences = fit_vote_fences(spark.read.parquet(options.fences_from))
    reviews_df = clean_reviews(spark.read.parquet(options.raw), fences=fences)
    MonthlyArchive(spark, options.output).add(options.load_id, reviews_df)


def score(spark: SparkSession, options: Namespace) -> None:
    """Score the text of all cleaned reviews, resuming from the last checkpoint."""
    scoring_job = ResumableScoring(spark, options.output, options.unit_rows)
    scoring_job.run(
        options.raw, get_scorer(spark, options), max_units=options.max_units
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files of a keyed or append-only table to speed up reads."""
    keyed_table = KeyedTable.open(spark, options.table)
    (
        keyed_table if keyed_table.exists() else AppendTable(spark, options.table)
    ).compact()


def export(spark: SparkSession, options: Namespace) -> None:
    """Export the current snapshot of a keyed table as plain Parquet."""
    KeyedTable.open(spark, options.table).read().write.parquet(options.output)


def _table_options(parser: ArgumentParser) -> None:
    parser.add_argument("raw", help="Parquet files of raw review rows")
    parser.add_argument("output", help="the folder that the job keeps from run to run")


def _load_options(parser: ArgumentParser) -> None:
    _table_options(parser)
    parser.add_argument(
        "--load-id", required=True, help="give the same id to repeat a load"
    )
