"""Shuffles a corpus in two passes and splits it into shards, using only built-in Spark functions.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle within each bucket. The concatenated buckets form a uniform
permutation of the corpus, and each shard is a contiguous range of it. Records cross the network
once.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from review_trust.functions.columns import named
from review_trust.llm.frames import unique_column_name, utf8
from review_trust.runtime.scratch import spill

RECORD_OVERHEAD_BYTES = 16
# Preserves parallelism for a small corpus. Fixed so that the order is the same on every cluster.
MIN_BUCKETS = 512
MAX_BUCKET_ROWS = 1 << 20
_INDEX_BYTES = 3


def record_size() -> Column:
    """Return a document's size in a bucket: the UTF-8 bytes of its text plus a fixed overhead."""
    return F.length(utf8()).cast("long") + RECORD_OVERHEAD_BYTES


def shuffle_into_shards(
    documents: DataFrame,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = 64 << 20,
    bucket_rows: int = 16_384,
) -> DataFrame:
    """Add zero-based `shard` and `slot` (consecutive within each shard) in shuffled order.

    Shard row counts differ by at most one. The order depends on the ids, texts and arguments, not
    on the cluster or the input order. The average bucket size is at most `bucket_bytes` and
    `bucket_rows`. `documents` is read twice and must not change between reads.

    Every row gets a unique slot, including duplicates and rows with a null id or a null, empty or
    very long text. If duplicates overfill a bucket, the hash is salted with a row id and the input
    is materialised first. With fewer rows than shards, some shards are empty.
    """
    if shards < 1 or bucket_bytes < 1 or not 1 <= bucket_rows <= MAX_BUCKET_ROWS:
        raise ValueError(
            f"Sizes must be positive, and bucket_rows at most {MAX_BUCKET_ROWS}"
        )
    hash_col, bucket_col, task_col, rank_col, layout_col = (
        unique_column_name(documents, stem)
        for stem in ("draw", "bucket", "task", "rank", "layout")
    )
    records = documents.withColumn(hash_col, F.xxhash64(F.lit(seed), "doc_id", "text"))
    sizes = spill(records.select(hash_col, record_size().alias("size")))
    n_rows, n_bytes = sizes.agg(F.count("*"), F.sum("size")).first()
    required_buckets = max((n_bytes or 0) / bucket_bytes, n_rows / bucket_rows)
    n_buckets = max(MIN_BUCKETS, math.ceil(required_buckets))
    bucket_id = F.pmod(hash_col, F.lit(n_buckets))

    counts = spill(sizes.groupBy(bucket_id.alias("bucket")).count())
    # This much skew cannot arise by chance, only from rows with identical hashes.
    if not counts.filter(F.col("count") > 2 * n_rows / n_buckets + 100).isEmpty():
        salted_hash = F.xxhash64(hash_col, F.monotonically_increasing_id())
        records = spill(records.withColumn(hash_col, salted_hash))
        counts = spill(records.groupBy(bucket_id.alias("bucket")).count())

    # Each task processes one full bucket, or several consecutive buckets for a small corpus.
    shuffle_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_tasks = min(n_buckets, max(shuffle_partitions, math.ceil(required_buckets)))

    def repartition_by_bucket(df: DataFrame) -> DataFrame:
        partition_id = F.expr(f"int({bucket_col} * {n_tasks} DIV {n_buckets})")
        return df.withColumn(task_col, partition_id).repartitionById(n_tasks, task_col)

    permutation = fisher_yates(F.col("count"), F.lit(seed), F.col(bucket_col))
    layouts = repartition_by_bucket(
        _with_bucket_offsets(counts, n_buckets).withColumnRenamed("bucket", bucket_col)
    )
    layouts = layouts.select(
        task_col, bucket_col, F.struct("start", permutation).alias(layout_col)
    )
    rank = F.row_number().over(
        Window.partitionBy(task_col, bucket_col).orderBy(hash_col, "doc_id")
    )
    bucketed = repartition_by_bucket(
        records.withColumn(bucket_col, bucket_id)
    ).withColumn(rank_col, rank)
    # The hint prevents a broadcast join: Spark cannot tell that layouts grow with the row count.
    joined = bucketed.join(layouts.hint("merge"), [task_col, bucket_col], "left")
    position = F.col(layout_col)["start"] + F.element_at(
        F.col(layout_col)["places"], F.col(rank_col)
    )
    sharded = joined.withColumns(_shard_and_slot(position, n_rows, shards))
    return sharded.drop(
        hash_col, bucket_col, task_col, rank_col, layout_col
    ).sortWithinPartitions("shard", "slot")


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write each shard to `folder/shard=N` in files sorted by slot, and return the written rows."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(folder)


def fisher_yates(count: Column, *seeds: Column) -> Column:
    """Return a seeded Fisher-Yates permutation of the integers 0 to `count` - 1.

    Step i appends i and swaps it with the element at a uniformly random index from 0 to i. SQL
    values are immutable, so the elements are packed in a byte string, where a swap is a plain
    memory copy.
    """

    def get_element(buffer: Column, index: Column) -> Column:
        return F.substring(buffer, index * _INDEX_BYTES + 1, F.lit(_INDEX_BYTES))

    def append_and_swap(buffer: Column, step: Column) -> Column:
        encoded = F.unhex(F.lpad(F.hex(step), 2 * _INDEX_BYTES, "0"))
        swap_index = F.pmod(F.xxhash64(*seeds, step), step + 1).cast("int")
        return F.overlay(
            F.concat(buffer, get_element(buffer, swap_index)),
            encoded,
            swap_index * _INDEX_BYTES + 1,
        )

    def decode(buffer: Column) -> Column:
        return F.transform(
            steps, lambda i: F.conv(F.hex(get_element(buffer, i)), 16, 10).cast("int")
        )

    steps = F.sequence(F.lit(0), count.cast("int") - 1)
    return F.aggregate(steps, F.lit(b""), append_and_swap, decode).alias("places")


def _with_bucket_offsets(counts: DataFrame, n_buckets: int) -> DataFrame:
    """Add each bucket's starting row offset, limiting windows to about sqrt(n_buckets) rows."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    counts = counts.select("*", *named(block=f"bucket DIV {math.isqrt(n_buckets)}"))
    blocks = counts.groupBy("block").agg(*named(total="sum(count)"))
    blocks = blocks.select(
        "block", *named(base=f"sum(total) OVER (ORDER BY block {frame})")
    )
    offset_in_block = f"sum(count) OVER (PARTITION BY block ORDER BY bucket {frame})"
    start = named(start=f"coalesce(base, 0) + coalesce({offset_in_block}, 0)")
    return counts.join(blocks, "block").select("bucket", "count", *start)


def _shard_and_slot(position: Column, n_rows: int, shards: int) -> dict[str, Column]:
    """Map a global position to its shard and slot. Shard s starts at ceil(s * n_rows / shards)."""
    shard = F.call_function("div", position * shards, F.lit(max(n_rows, 1)))
    start = F.call_function("div", shard * n_rows + shards - 1, F.lit(shards))
    return {"shard": shard.cast("int"), "slot": position - start}
