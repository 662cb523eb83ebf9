"""Build shuffled training shards from raw documents: filter, deduplicate, decontaminate, mix.

Each stage takes the session, the previous stage's output, and the data directory containing
`labels` and `benchmark`. All but the last return a subset of their input rows and preserve every
column, regardless of its name. No stage truncates text, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from review_trust.llm import queries
from review_trust.llm.decontamination import drop_contaminated
from review_trust.llm.quality import QualityClassifier
from review_trust.llm.sharding import shuffle_into_shards, write_shards
from review_trust.llm.simhash import drop_near_duplicates
from review_trust.runtime.scratch import spill, temporary_spills
from review_trust.runtime.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on `docs` and drop texts that it rejects or that have no words.

    Classification uses only the text, so null IDs and duplicate rows do not affect it.
    """
    classifier = QualityClassifier.train(
        docs, queries.load_trusted_documents(spark, sf_dir)
    )
    return classifier.keep(docs, queries.MIN_QUALITY)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest ID (nulls last).

    Exact duplicate rows are also removed. Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with the benchmark. Null texts never match."""
    return drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def keep_balanced_sample(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample half the tokens to match the target source, language and topic proportions.

    Null counts as a separate source or language. Duplicate rows are kept or dropped together.
    """
    packed_df = docs.select(
        "doc_id", "text", "source", "lang", F.struct("*").alias("row")
    )
    return queries.build_balanced_mixture(packed_df).filter("sampled").select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and `slot` in shuffled order, overwriting those columns if present."""
    return shuffle_into_shards(docs, queries.SHARDS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", keep_balanced_sample),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = spill(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def main() -> None:
    """Write training shards for the documents in a data directory and clean up intermediate files."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, on so many cores"
    )
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as NAME.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    options = parser.parse_args()
    spark = build_session(options.local_cores)
    with temporary_spills(spark):
        write_shards(run(spark, options.data_dir), options.output)


if __name__ == "__main__":
    main()
