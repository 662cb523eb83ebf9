"""CLI subcommands for streaming jobs."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from review_trust.cli.options import (
    add_command,
    get_scorer,
    get_weights,
    line_end_option,
    model_options,
    weight_options,
)
from review_trust.operators.cleaning import fit_vote_fences
from review_trust.sources.appends import AppendTable
from review_trust.sources.upserts import KeyedTable
from review_trust.streaming import file_ingest, running_totals, scoring
from review_trust.streaming.deliveries import StreamSettings, read_deliveries
from review_trust.streaming.first_copies import deduplicate_deliveries


def add_commands(subparsers) -> None:
    """Register the streaming subcommands."""
    parser = add_command(subparsers, ingest, _stream_options, line_end_option)
    parser.add_argument(
        "--run-number", type=int, required=True, help="stored with the new rows"
    )
    parser = add_command(subparsers, stream_scores, _stream_options, model_options)
    parser.add_argument(
        "--fences-from", required=True, help="raw rows to fit the vote fences on"
    )
    parser = add_command(
        subparsers, stream_alerts, _stream_options, model_options, weight_options
    )
    parser.add_argument(
        "--published", required=True, help="the Parquet table of product scores"
    )
    parser = add_command(subparsers, stream_months, _stream_options)
    parser.add_argument("--late", required=True, help="the folder for late reviews")
    add_command(
        subparsers, stream_trust, _stream_options, model_options, weight_options
    )
    add_command(subparsers, stream_stages, _stream_options)
    add_command(subparsers, stream_distinct, _stream_options)


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Append new review files from the landing directory to the raw table."""
    query = file_ingest.ingest_new_files(
        spark,
        options.landing,
        AppendTable(spark, options.output),
        _get_schedule(options),
        options.run_number,
        any_line_end=options.any_line_end,
    )
    _await_jobs(query)


def stream_scores(spark: SparkSession, options: Namespace) -> None:
    """Clean and score incoming reviews and append them to a table."""
    stream_df = read_deliveries(spark, options.landing)
    scorer = get_scorer(spark, options)
    fences = fit_vote_fences(spark.read.parquet(options.fences_from))
    table = AppendTable(spark, options.output)
    _await_jobs(
        scoring.score_deliveries(
            stream_df, fences, scorer, table, _get_schedule(options)
        )
    )


def stream_alerts(spark: SparkSession, options: Namespace) -> None:
    """Append an alert for each incoming review that scores far below its product's published score."""
    query = scoring.raise_trust_alerts(
        read_deliveries(spark, options.landing),
        spark.read.parquet(options.published),
        get_scorer(spark, options),
        AppendTable(spark, options.output),
        _get_schedule(options),
        weights=get_weights(options),
    )
    _await_jobs(query)


def stream_months(spark: SparkSession, options: Namespace) -> None:
    """Maintain review volume and rating per category and month, writing late reviews separately."""
    table = KeyedTable(spark, options.output, running_totals.CATEGORY_MONTH_KEYS)
    stream_df = read_deliveries(spark, options.landing)
    _await_jobs(
        *running_totals.track_category_months(
            stream_df, table, options.late, _get_schedule(options)
        )
    )


def stream_trust(spark: SparkSession, options: Namespace) -> None:
    """Maintain a running trust score for each product."""
    query = running_totals.track_product_trust(
        read_deliveries(spark, options.landing),
        get_scorer(spark, options),
        KeyedTable(spark, options.output, running_totals.PRODUCT_KEYS),
        _get_schedule(options),
        get_weights(options),
    )
    _await_jobs(query)


def stream_stages(spark: SparkSession, options: Namespace) -> None:
    """Maintain daily counts of the rows that reach each cleaning stage."""
    table = KeyedTable(spark, options.output, running_totals.STAGE_COUNT_KEYS)
    stream_df = read_deliveries(spark, options.landing)
    _await_jobs(
        running_totals.track_stage_counts(stream_df, table, _get_schedule(options))
    )


def stream_distinct(spark: SparkSession, options: Namespace) -> None:
    """Write each incoming review once, dropping exact duplicates."""
    stream_df = read_deliveries(spark, options.landing)
    _await_jobs(
        deduplicate_deliveries(stream_df, options.output, _get_schedule(options))
    )


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("landing", help="the folder that is watched for new files")
    parser.add_argument("output", help="the folder of the table")
    parser.add_argument(
        "--progress", required=True, help="the job's own checkpoint folder"
    )
    parser.add_argument(
        "--interval", help="such as '5 minutes'; without it, stop when caught up"
    )


def _get_schedule(options: Namespace) -> StreamSettings:
    return StreamSettings(options.progress, options.interval)


def _await_jobs(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, polling each in turn so any failure is raised promptly."""
    active_queries = list(queries)
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]
