"""Run one corpus operator from the command line and write its result as Parquet."""

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from review_trust.llm import queries, warc
from review_trust.runtime.scratch import temporary_spills
from review_trust.runtime.session import build_session

QUERIES = (
    queries.exact_dedup,
    queries.simhash_groups,
    queries.line_dedup,
    queries.benchmark_contamination,
    queries.pii_surrogates,
    queries.url_verdicts,
    queries.quality_predictions,
    queries.source_mixing,
    queries.shuffled_shards,
)
NORMALISE_COMMAND = "normalise_archives"


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments."""
    summaries = {query.__name__: query.__doc__.splitlines()[0] for query in QUERIES}
    summaries[NORMALISE_COMMAND] = (
        "Rewrite a folder's *.warc.gz files with one gzip member per record."
    )
    parser = ArgumentParser(
        prog="python -m review_trust.llm",
        description=__doc__,
        epilog="\n".join(f"{name}: {summary}" for name, summary in summaries.items()),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, on so many cores"
    )
    parser.add_argument(
        "name", choices=summaries, metavar="name", help="one of those listed below"
    )
    parser.add_argument("input", help="the folder of tables, or of archives")
    parser.add_argument("output", help="a new folder")
    return parser.parse_args(argv)


def run(spark: SparkSession, options: Namespace) -> None:
    """Run the selected operator and write its output."""
    with temporary_spills(spark):
        if options.name == NORMALISE_COMMAND:
            archives = warc.list_archives(spark, options.input)
            report_df = warc.normalise_archives(archives, f"{options.output}/archives")
            report_df.write.parquet(f"{options.output}/report")
        else:
            getattr(queries, options.name)(spark, options.input).write.parquet(
                options.output
            )


if __name__ == "__main__":
    parsed = parse_arguments()
    run(build_session(parsed.local_cores), parsed)
