"""Shared CLI options and helpers that build objects from their parsed values."""

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from review_trust.functions.scores import DEFAULT_WEIGHTS, Weights
from review_trust.functions.text import MAX_CHARACTERS
from review_trust.models.base import SentimentModel
from review_trust.models.pretrained import (
    MULTILINGUAL_MODEL,
    OnnxModel,
    TransformersModel,
)
from review_trust.operators.cleaning import DEFAULT_RULES, CleaningRules
from review_trust.operators.sentiment import DEFAULT_BATCH_SIZE, Scorer
from review_trust.plans.trust_job import ModelSettings
from review_trust.sources.stores import CatalogStore, FolderStore, TableStore

Command = Callable[[SparkSession, Namespace], None]
OptionGroup = Callable[[ArgumentParser], None]


def add_command(
    subparsers, command: Command, *option_groups: OptionGroup
) -> ArgumentParser:
    """Register a function as a subcommand named after it, with its docstring as the help text."""
    parser = subparsers.add_parser(
        command.__name__.replace("_", "-"),
        help=command.__doc__,
        description=command.__doc__,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.set_defaults(command=command)
    for add_options in option_groups:
        add_options(parser)
    return parser


def store_options(parser: ArgumentParser, releases: bool = False) -> None:
    """Add the `get_table_store` options, plus `--releases` as an alternative if `releases` is set."""
    target_group = parser.add_mutually_exclusive_group(required=True)
    if releases:
        target_group.add_argument(
            "--releases", help="publish all tables at once in this folder"
        )
    target_group.add_argument("--folder", help="write the tables below this folder")
    target_group.add_argument(
        "--schema", help="or to this [catalog.]schema of a lasting catalog"
    )
    parser.add_argument(
        "--format", default="parquet", help="such as parquet, orc or delta"
    )


def get_table_store(spark: SparkSession, options: Namespace) -> TableStore:
    """Return the catalog or folder store that tables are published to."""
    if options.schema:
        return CatalogStore(spark, options.schema, options.format).create()
    return FolderStore(spark, options.folder, options.format)


def model_options(parser: ArgumentParser) -> None:
    """Add the options used by `get_scorer`."""
    model_group = parser.add_mutually_exclusive_group()
    model_group.add_argument(
        "--model", default=MULTILINGUAL_MODEL, help="a transformers model"
    )
    model_group.add_argument(
        "--onnx", help="a folder with model.onnx and tokenizer.json"
    )
    model_group.add_argument(
        "--token-weights", help="a Parquet table of token and w1 to w5"
    )
    parser.add_argument("--batch-size", type=int, default=DEFAULT_BATCH_SIZE)
    parser.add_argument(
        "--max-characters",
        type=int,
        default=MAX_CHARACTERS,
        help="the length of a model input",
    )
    parser.add_argument(
        "--whole-text", action="store_true", help="read long reviews to their end"
    )
    parser.add_argument(
        "--device", help="such as cpu or cuda:0; by default a GPU if there is one"
    )
    parser.add_argument("--on-error", choices=["neutral", "raise"], default="neutral")


def get_model(spark: SparkSession, options: Namespace) -> SentimentModel | DataFrame:
    """Return the configured sentiment model or DataFrame of token weights."""
    if options.token_weights:
        return spark.read.parquet(options.token_weights)
    if options.onnx:
        return OnnxModel.distribute(spark, options.onnx)
    return TransformersModel(options.model)


def get_model_settings(options: Namespace) -> ModelSettings:
    """Return the configured inference settings."""
    return ModelSettings(
        **{name: getattr(options, name) for name in vars(ModelSettings())}
    )


def get_scorer(spark: SparkSession, options: Namespace) -> Scorer:
    """Return the configured sentiment scorer."""
    return get_model_settings(options).scorer(get_model(spark, options))


def weight_options(parser: ArgumentParser) -> None:
    """Add the options used by `get_weights`."""
    parser.add_argument("--rating-weight", type=float, default=DEFAULT_WEIGHTS.rating)
    parser.add_argument(
        "--sentiment-weight", type=float, default=DEFAULT_WEIGHTS.sentiment
    )


def get_weights(options: Namespace) -> Weights:
    """Return the configured rating and sentiment weights."""
    return Weights(options.rating_weight, options.sentiment_weight)


def cleaning_options(parser: ArgumentParser) -> None:
    """Add the options used by `get_cleaning_rules`."""
    parser.add_argument(
        "--marketplace", default=DEFAULT_RULES.marketplace, help="the one to keep"
    )
    parser.add_argument("--date-pattern", default=DEFAULT_RULES.date_pattern)
    parser.add_argument(
        "--iqr-multiplier", type=float, default=DEFAULT_RULES.iqr_multiplier
    )


def get_cleaning_rules(options: Namespace) -> CleaningRules:
    """Return the configured review cleaning rules."""
    return CleaningRules(
        options.marketplace, options.date_pattern, options.iqr_multiplier
    )


def line_end_option(parser: ArgumentParser) -> None:
    """Add the `--any-line-end` option for commands that load review files."""
    parser.add_argument(
        "--any-line-end",
        action="store_true",
        help="also accept CR, CRLF and byte-order marks",
    )
