"""Run CLI commands in the test Spark session."""

from pathlib import Path

from pyspark.sql import SparkSession

from review_trust import cli


def run_command(spark: SparkSession, base_dir: Path, command_line: str) -> None:
    """Run a CLI command, resolving arguments that start with `./` relative to `base_dir`."""
    argv = [
        str(base_dir / arg) if arg.startswith("./") else arg
        for arg in command_line.split()
    ]
    options = cli.parse_arguments(argv)
    options.command(spark, options)
