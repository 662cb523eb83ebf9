"""Near-duplicate detection using SimHash fingerprints and a Gray-order index.

`GrayIndex` finds every edge locally within a task. So that tasks can search independently, Spark
builds the top levels of the tree: the bits that vary within a node are split into
`max_distance + 1` blocks, so any matching pair agrees on at least one whole block, and each value
of each block becomes a child node. Oversized children, such as large clusters of near duplicates,
are split recursively. No edges are lost.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_trust.functions.columns import named
from review_trust.llm.frames import (
    select_one_row_per_key,
    make_block_udf,
    row_key,
    utf8,
)
from review_trust.llm.gray_index import GrayIndex
from review_trust.llm.words import WordBuffer
from review_trust.operators.components import connected_components
from review_trust.operators.skew import HotKeys
from review_trust.runtime.scratch import spill
from review_trust.runtime.shipping import ship_package

HASH_SEED = 42
_EVERY_EIGHTH_BIT = np.uint64(0x0101010101010101)


def simhashes(texts: Sequence[bytes], shingle_words: int = 4) -> list[int]:
    """Compute the SimHash fingerprint of each text as a signed 64-bit integer.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A bit is set if it is set in the
    XXH64 of more than half the shingles, including duplicates. A text shorter than `shingle_words`
    is a single shingle, and a text without words has fingerprint 0.
    """
    words = WordBuffer([text.lower() for text in texts])
    hashes, n_shingles = words.shingle_hashes(shingle_words, HASH_SEED)
    offsets = np.concatenate([[0], n_shingles.cumsum()])
    # Each addition updates eight one-byte bit counters, so a chunk holds at most 255 hashes.
    chunk_starts = np.union1d(
        offsets[offsets < len(hashes)], np.arange(0, len(hashes), 255)
    )
    sums = [
        np.add.reduceat(hashes >> bit & _EVERY_EIGHTH_BIT, chunk_starts)
        for bit in range(8)
    ]
    chunk_counts = (
        np.stack(sums, axis=1).view(np.uint8).reshape(-1, 8, 8).transpose(0, 2, 1)
    )
    prefix_sums = np.insert(
        chunk_counts.reshape(-1, 64).cumsum(0, np.int64), 0, 0, axis=0
    )
    bit_counts = np.diff(prefix_sums[np.searchsorted(chunk_starts, offsets)], axis=0)
    majority = 2 * bit_counts > n_shingles[:, None]
    return np.packbits(majority.ravel(), bitorder="little").view(np.int64).tolist()


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    node_size: int = 1 << 16,
) -> DataFrame:
    """Group documents into connected components of fingerprints within `max_distance` bits.

    Returns one row per input row: `doc_id`, `fingerprint` (a signed long), `component_id` (the
    group's smallest id) and `component_size`. `node_size` limits how many fingerprints a task must
    search together and does not affect the result.

    Null, empty and blank texts have fingerprint 0 and are matched normally; long texts are not
    truncated. Duplicate rows are counted separately. Rows with a null id are also matched, and
    `component_id` is null only if no member has an id. Other columns are ignored, and empty input
    returns no rows.
    """
    members, groups = _group_near_duplicates(
        documents, shingle_words, max_distance, node_size
    )
    hot_keys = HotKeys.from_counts(groups, ["root"], "component_size")
    labelled = hot_keys.lookup(members.drop("key"), groups.drop("key"))
    return labelled.select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    node_size: int = 1 << 16,
) -> DataFrame:
    """Keep exactly one unchanged row per `find_near_duplicates` group, choosing the smallest id."""
    _, groups = _group_near_duplicates(
        documents, shingle_words, max_distance, node_size
    )
    return select_one_row_per_key(documents, groups)


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, node_size: int
) -> DataFrame:
    """Build edges (`node`, `root`) between distinct `fingerprint` values.

    The edges yield the same connected components as all pairs within Hamming distance
    `max_distance`. A task emits at most one edge per fingerprint rather than every pair.
    """
    if not 0 <= max_distance < 64 or node_size < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 to 63, and node_size at least 2 ** max_distance"
        )
    spark = fingerprints.sparkSession
    ship_package(spark)

    def find_edges(members: pa.Table) -> pa.Table:
        values = members["fingerprint"].to_numpy().view(np.uint64)
        index = GrayIndex(np.unique(values), members["mask"][0].as_py() % 2**64)
        endpoints = index.fingerprints.view(np.int64), index.components(
            max_distance
        ).view(np.int64)
        is_edge = endpoints[0] != endpoints[1]
        return pa.table(
            {
                "node": np.maximum(*endpoints)[is_edge],
                "root": np.minimum(*endpoints)[is_edge],
            }
        )

    members, n_members = _partition_fingerprints(
        fingerprints, max_distance + 1, node_size
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_members / node_size)
    )
    batch = F.pmod(F.xxhash64("node"), F.lit(8 * n_tasks)).alias("batch")
    batches = members.select("fingerprint", "mask", batch).repartition(
        n_tasks, "mask", "batch"
    )
    return batches.groupBy("mask", "batch").applyInArrow(
        find_edges, "node long, root long"
    )


def _group_near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int, node_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return rows with their group's `root` fingerprint, and groups with their canonical row."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    simhash_udf = make_block_udf(
        documents.sparkSession, partial(simhashes, shingle_words=shingle_words), "long"
    )
    rows = spill(
        documents.select(
            "doc_id", row_key().alias("key"), simhash_udf(utf8()).alias("fingerprint")
        )
    )
    fingerprint_counts = spill(rows.groupBy("fingerprint").count())
    edges = spill(build_fingerprint_edges(fingerprint_counts, max_distance, node_size))
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    joined = HotKeys.from_counts(fingerprint_counts, ["fingerprint"], "count").lookup(
        rows, roots
    )
    members = spill(joined.withColumn("root", F.coalesce("root", "fingerprint")))
    agg_exprs = named(
        component_id="min(doc_id)",
        component_size="count(*)",
        key="min_by(key, (doc_id IS NULL, doc_id, key))",
    )
    return members, spill(members.groupBy("root").agg(*agg_exprs))


def _partition_fingerprints(
    fingerprints: DataFrame, n_blocks: int, node_size: int
) -> tuple[DataFrame, int]:
    """Return (`node`, `mask`, `fingerprint`) rows, up to `node_size` per node, and their count."""
    root_masks = fingerprints.sparkSession.sql("SELECT -1L AS varying").selectExpr(
        _block_masks_sql(n_blocks)
    )
    blocks = F.lit(root_masks.first()[0]).cast("array<long>").alias("blocks")
    members = _assign_child_nodes(
        fingerprints.select("*", *named(node="0L", varying="-1L"), blocks)
    )
    leaf_members = []
    n_members = fingerprints.count() * n_blocks
    while True:
        nodes = members.groupBy("node").agg(
            *named(
                size="count(*)", varying="bit_or(fingerprint) ^ bit_and(fingerprint)"
            )
        )
        oversized = spill(
            nodes.filter(F.col("size") > node_size).select(
                "*", *named(blocks=_block_masks_sql(n_blocks))
            )
        )
        if not (n_rows_to_split := oversized.agg(F.sum("size")).first()[0]):
            return reduce(DataFrame.union, leaf_members, members), n_members
        joined = spill(
            HotKeys.from_counts(oversized, ["node"], "size").lookup(members, oversized)
        )
        leaf_members.append(joined.filter("size IS NULL").select(members.columns))
        members = _assign_child_nodes(joined.filter("size IS NOT NULL"))
        n_members += n_rows_to_split * (n_blocks - 1)


def _block_masks_sql(n_blocks: int) -> str:
    """Build SQL that distributes the bits of `varying` round-robin across `n_blocks` masks."""
    bits = "filter(transform(sequence(0, 63), i -> shiftleft(1L, i)), b -> (varying & b) <> 0)"
    block_bits = f"filter({bits}, (b, place) -> place % {n_blocks} = block)"
    block_mask = f"aggregate({block_bits}, 0L, (taken, b) -> taken | b)"
    return f"transform(sequence(0, {n_blocks - 1}), block -> {block_mask})"


def _assign_child_nodes(members: DataFrame) -> DataFrame:
    """Assign each fingerprint to one child node per block, keyed by its bits in that block."""
    exploded = members.select(
        "node", "varying", "fingerprint", F.explode("blocks").alias("block")
    )
    child_cols = named(
        node="xxhash64(node, block, fingerprint & block)", mask="~varying | block"
    )
    return exploded.select(*child_cols, "fingerprint")
