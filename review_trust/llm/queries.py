"""Predefined queries that run the corpus operators on the tables in a data directory.

The directory contains `documents`, `pages`, `benchmark` and `labels`, each as `NAME.parquet`.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from review_trust.functions.columns import named
from review_trust.llm.decontamination import find_contamination
from review_trust.llm.exact_dedup import find_exact_duplicates
from review_trust.llm.frames import utf8
from review_trust.llm.line_dedup import LineIndex
from review_trust.llm.mixing import TemperatureTargets, mix, with_tokens_and_topic
from review_trust.llm.quality import compute_quality_scores
from review_trust.llm.sharding import record_size, shuffle_into_shards, write_shards
from review_trust.llm.simhash import find_near_duplicates
from review_trust.llm.surrogates import replace_with_surrogates
from review_trust.llm.url_filter import apply_url_rules, create_rule_table
from review_trust.runtime.scratch import new_scratch_path

# DuckDB reference implementations of the queries expressible in SQL, for tests to compare against.
SQL_FOLDER = Path(__file__).parent / "sql"

MIN_QUALITY = 0.3
SHARDS = 40
TOPICS = 8
# Sample half the tokens, downweighting large sources and topics more than large languages.
MIX_BUDGET = 0.5
MIX_TARGETS = {
    "source": TemperatureTargets(0.5),
    "lang": TemperatureTargets(0.7),
    "topic": TemperatureTargets(0.5),
}
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
SURROGATE_KEY_SETTING = "spark.reviewTrust.surrogateSecret"
# This key is public, so it is only suitable for demos and testing.
TRIAL_SURROGATE_KEY = "trial key"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate matching null ids and the 20% of documents held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def load_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the positively labelled ids outside the holdout set. No other labels are used."""
    return table(spark, data_dir, "labels").filter(
        (F.col("quality") == 1) & ~is_held_out()
    )


def build_balanced_mixture(documents: DataFrame) -> DataFrame:
    """Add `n_tokens`, `topic`, `probability` and `sampled` to each document using `MIX_TARGETS`."""
    return mix(
        with_tokens_and_topic(documents, TOPICS), MIX_TARGETS, MIX_BUDGET
    ).documents


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace."""
    return find_exact_duplicates(table(spark, data_dir, "documents")).drop("recipe")


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogate values.

    The key is read from the session config `spark.reviewTrust.surrogateSecret`.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY).encode()
    pseudonymised = replace_with_surrogates(table(spark, data_dir, "documents"), key)
    summary_cols = named(
        n_replaced="bigint(size(surrogates))",
        kinds="array_join(sort_array(array_distinct(surrogates.kind)), ',')",
    )
    return pseudonymised.select("doc_id", "text", *summary_cols)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-gram matches with the benchmark."""
    contamination = find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    summary_cols = named(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="n_hit > 0",
        hit_offsets="array_join(transform(spans, span -> span.start || '-' || span.end), ',')",
    )
    return contamination.select("doc_id", "n_words", "n_hit", *summary_cols)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the documents' lines and summarise the boilerplate removed from each document."""
    documents = table(spark, data_dir, "documents")
    index = LineIndex(spark, new_scratch_path(spark, "line-index"))
    index.insert(documents)
    return index.deduplicate(documents).select(
        "doc_id",
        "n_lines",
        *named(n_dropped="bigint(size(dropped_lines))"),
        F.sha2(utf8(), 256).alias("kept_sha256"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome for a balanced 50% token sample."""
    mixture = build_balanced_mixture(table(spark, data_dir, "documents"))
    return mixture.select("doc_id", *MIX_TARGETS, "n_tokens", "probability", "sampled")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 40 shuffled shards with equal row counts and list their contents."""
    sharded = shuffle_into_shards(table(spark, data_dir, "documents"), SHARDS)
    return write_shards(sharded, new_scratch_path(spark, "shards")).select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(utf8()).alias("text_crc32"),
        *named(law="'rows'"),
        "shard",
        "slot",
        *named(grown_shard="int(NULL)"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule in `URL_RULES` that matches its URL."""
    verdicts = apply_url_rules(
        table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on trusted documents outside the holdout set."""
    scores = compute_quality_scores(
        table(spark, data_dir, "documents"), load_trusted_documents(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
