"""Compute product and company trust scores from star ratings and review text."""

import argparse
import logging
from collections.abc import Sequence

from review_trust.cli import batch, streams
from review_trust.runtime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in its own Spark session."""
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("review_trust").setLevel(logging.INFO)
    with build_session(options.local_cores) as spark:
        options.command(spark, options)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse command-line arguments. The result's `command` attribute is the subcommand handler."""
    parser = argparse.ArgumentParser(prog="review_trust", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, not on a cluster"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    batch.add_commands(subparsers)
    streams.add_commands(subparsers)
    return parser.parse_args(argv)
