"""Boilerplate line removal for an incrementally updated corpus.

An index tracks the exact document frequency of each line and stores the lines that reach the
threshold in sharded cuckoo filters. The filters rule out nearly all lines without a shuffle, and
the remaining candidates are checked against the exact counts. Both support inserts and deletes,
so a line is no longer removed once it falls below the threshold.
"""

import hashlib
import math
from dataclasses import asdict, dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from review_trust.functions.columns import named
from review_trust.llm.cuckoo import CuckooFilter
from review_trust.llm.frames import (
    make_row_udf,
    row_key,
    unique_column_name,
    utf8,
    with_struct_fields,
)
from review_trust.operators.skew import HotKeys
from review_trust.runtime.scratch import new_scratch_path, spill
from review_trust.runtime.shipping import ship_package
from review_trust.sources.commits import CommitLog

MIN_SHARDS = 256
KEYS_PER_SHARD = 1_000_000
# Filters that exceed this total size are broadcast in batches of shards (the `wave` column).
BROADCAST_BYTES = 128 << 20

_SCHEMAS = {
    "documents": "doc_id long, step long",
    "holdings": "doc_id long, key binary, step long",
    "counts": "key binary, n_documents long, owner long, n_before long, step long",
    "filters": "shard int, content binary",
}


@dataclass(frozen=True)
class BoilerplateRule:
    """Defines boilerplate: lines of at least `min_chars` code points in `min_documents` or more.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z.
    """

    min_chars: int = 40
    min_documents: int = 5

    def __post_init__(self):
        if self.min_documents < 1:
            raise ValueError("min_documents must be at least 1")

    def key(self, line: bytes) -> bytes | None:
        """Return a 128-bit digest of the normalised line, or None if it is under `min_chars`."""
        line = line.strip().lower()
        if (
            len(line) < 4 * self.min_chars
            and len(line.decode(errors="replace")) < self.min_chars
        ):
            return None
        return hashlib.blake2b(line, digest_size=16).digest()

    def keys(self, text: bytes) -> list[bytes]:
        """Return the distinct line keys in `text`."""
        return list(filter(None, dict.fromkeys(map(self.key, text.split(b"\n")))))

    def remove(
        self, text: bytes, keys: list[bytes] | None
    ) -> tuple[bytes | None, int, list[int]]:
        """Remove the lines whose key is in `keys`.

        Returns the cleaned text (None if there are no keys), the original line count and the
        indices of the dropped lines.
        """
        if not keys:
            return None, text.count(b"\n") + 1, []
        keys_to_drop = set(keys)
        kept_lines = []
        dropped_indices = []
        for index, line in enumerate(text.split(b"\n")):
            if self.key(line) in keys_to_drop:
                dropped_indices.append(index)
            else:
                kept_lines.append(line)
        return (
            b"\n".join(kept_lines),
            len(kept_lines) + len(dropped_indices),
            dropped_indices,
        )


class LineIndex:
    """A line frequency index persisted in `folder`. Updates are atomic.

    An update appends rows only for the affected documents and lines. Documents are keyed by
    integer `doc_id`: rows with the same id form one document with the union of their lines, and
    rows with a null id are not indexed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: BoilerplateRule = BoilerplateRule(),
    ):
        self._spark = spark
        self._rule = rule
        self._log = CommitLog(spark, folder)
        initial_state = {"steps": [], "rule": asdict(rule), "shards": MIN_SHARDS}
        self._state = (
            initial_state | {"n_common": 0, "largest_filter": 0} | self._log.latest()
        )
        if self._state["rule"] != asdict(rule):
            raise ValueError(
                f"The index in {folder} was built with {self._state['rule']}"
            )
        ship_package(spark)

    def insert(self, documents: DataFrame) -> None:
        """Upsert documents by `doc_id`, replacing any previously indexed lines."""
        valid_documents = documents.filter("doc_id IS NOT NULL")
        self._change(
            valid_documents,
            self._lines(valid_documents).select("doc_id", "key").distinct(),
        )

    def delete(self, documents: DataFrame) -> None:
        """Delete documents from the index by `doc_id`. Unknown ids are ignored."""
        self._change(documents.filter("doc_id IS NOT NULL"), self._read("holdings", []))

    def counts(self) -> DataFrame:
        """Return the document frequency (`n_documents`) and largest id (`owner`) per line `key`."""
        return self._latest(self._read("counts")).filter("n_documents > 0")

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Drop each boilerplate line from `text`, except in its owner (the largest indexed id).

        Adds `n_lines` (the original line count) and `dropped_lines` (zero-based indices). All rows
        are returned, including duplicates and null ids. A null or empty text counts as one empty
        line and is unchanged; a text with all its lines dropped becomes empty. Texts are never
        truncated, and an empty index drops nothing.
        """
        common_lines = spill(self.counts().filter(self._is_common("n_documents")))
        candidates = self._pass_filters(self._lines(documents))
        matches = HotKeys.from_counts(common_lines, ["key"], "n_documents").lookup(
            candidates, common_lines, "inner"
        )
        row_col, keys_col, cleaned_col = (
            unique_column_name(documents, name) for name in ("row", "keys", "kept")
        )
        non_owner_groups = matches.filter("NOT doc_id <=> owner").groupBy(
            F.col("row").alias(row_col)
        )
        keys_to_drop = spill(non_owner_groups.agg(F.collect_set("key").alias(keys_col)))
        remove_lines_udf = make_row_udf(
            self._spark,
            self._rule.remove,
            f"{cleaned_col} binary, n_lines long, dropped_lines array<int>",
        )
        joined = documents.withColumn(row_col, row_key()).join(
            keys_to_drop, row_col, "left"
        )
        cleaned = with_struct_fields(joined, remove_lines_udf(utf8(), keys_col))
        text = F.coalesce(F.col(cleaned_col).cast("string"), "text")
        return cleaned.withColumn("text", text).drop(row_col, keys_col, cleaned_col)

    def compact(self) -> None:
        """Rewrite the current state as one snapshot, so reads no longer merge every update."""
        part = self._log.new_part()
        postings = self._holdings()
        self._write(
            part, "documents", self._write(part, "holdings", postings), distinct=True
        )
        self._write(
            part, "counts", self.counts().withColumn("n_before", F.col("n_documents"))
        )
        self._write(part, "filters", self._filters())
        self._state = self._log.commit(self._state, steps=[part])

    def _change(self, documents: DataFrame, postings: DataFrame) -> None:
        part = self._log.new_part()
        changed_ids = self._write(part, "documents", documents, distinct=True).select(
            "doc_id"
        )
        added_postings = self._write(part, "holdings", postings)
        counts = self._write(
            part, "counts", self._changed_counts(changed_ids, added_postings)
        )
        is_common = self._is_common("n_documents")
        threshold_crossings = counts.filter(is_common != self._is_common("n_before"))
        common_delta = (
            threshold_crossings.agg(F.sum(F.when(is_common, 1).otherwise(-1))).first()[
                0
            ]
            or 0
        )
        n_common = self._state["n_common"] + common_delta
        n_shards = self._state["shards"]
        while n_common > n_shards * KEYS_PER_SHARD:
            n_shards *= 2
        filters = self._write(
            part,
            "filters",
            self._changed_filters(counts, threshold_crossings, n_shards),
        )
        self._state = self._log.commit(
            self._state,
            steps=[*self._state["steps"], part],
            shards=n_shards,
            n_common=n_common,
            largest_filter=filters.selectExpr("max(length(content))").first()[0] or 0,
        )

    def _changed_counts(
        self, changed_ids: DataFrame, added_postings: DataFrame
    ) -> DataFrame:
        """Compute updated counts for keys in the old or new versions of the changed documents."""
        postings = self._holdings()
        removed_postings = postings.join(changed_ids, "doc_id", "left_semi")
        deltas = added_postings.selectExpr(
            "key", "doc_id AS gained", "bigint(NULL) AS lost"
        ).union(removed_postings.selectExpr("key", "NULL", "doc_id"))
        deltas = deltas.groupBy("key").agg(
            *named(
                delta="count(gained) - count(lost)",
                gained="max(gained)",
                lost="max(lost)",
            )
        )
        if not self._state["steps"]:
            return deltas.select(
                "key", *named(n_documents="delta", owner="gained", n_before="0L")
            )

        deltas = spill(deltas)
        old_counts = spill(
            self._latest(self._read("counts").join(deltas, "key", "left_semi"))
        )
        # Only lines whose owner was removed need a lookup of their remaining documents.
        orphaned_keys = spill(
            old_counts.join(deltas, "key").filter("lost = owner")[
                ["key", "n_documents"]
            ]
        )
        hot_keys = HotKeys.from_counts(orphaned_keys, ["key"], "n_documents")
        remaining = hot_keys.lookup(postings, orphaned_keys, "left_semi").join(
            changed_ids, "doc_id", "left_anti"
        )
        new_owners = remaining.groupBy("key").agg(*named(heir="max(doc_id)"))
        updated_columns = named(
            n_documents="coalesce(n_documents, 0) + delta",
            owner="greatest(gained, IF(lost = owner, heir, owner))",
            n_before="coalesce(n_documents, 0)",
        )
        return (
            deltas.join(old_counts, "key", "left")
            .join(new_owners, "key", "left")
            .select("key", *updated_columns)
        )

    def _changed_filters(
        self, counts: DataFrame, threshold_crossings: DataFrame, n_shards: int
    ) -> DataFrame:
        """Return the filters after inserting or deleting the keys in `threshold_crossings`."""
        is_common = self._is_common("n_documents")
        updated = self._read("filters", [])
        if self._state["steps"] and n_shards == self._state["shards"]:
            changes = threshold_crossings.select(
                *_shard_and_probe(n_shards), is_common.alias("joins")
            )
            cogrouped = (
                self._filters().groupBy("shard").cogroup(changes.groupBy("shard"))
            )
            updated = spill(cogrouped.applyInArrow(_update_filter, _SCHEMAS["filters"]))
            if updated.count() == n_shards:
                return updated
        # Build new or overflowed shards from the exact counts.
        unchanged = self.counts().filter(is_common).join(counts, "key", "left_anti")
        common_keys = (
            counts.filter(is_common).select("key").union(unchanged.select("key"))
        )
        missing_probes = common_keys.select(*_shard_and_probe(n_shards)).join(
            updated, "shard", "left_anti"
        )
        rebuilt = missing_probes.groupBy("shard").applyInArrow(
            _build_filter, _SCHEMAS["filters"]
        )
        return updated.union(rebuilt)

    def _pass_filters(self, lines: DataFrame) -> DataFrame:
        """Return the candidate lines that their shard's cuckoo filter may contain."""
        n_shards = self._state["shards"]
        shards_per_batch = max(
            1, BROADCAST_BYTES // max(1, self._state["largest_filter"])
        )
        shard, probe = _shard_and_probe(n_shards)
        lines = lines.withColumn("wave", F.floor(shard / shards_per_batch))
        folder = new_scratch_path(self._spark, "lines")
        lines.write.partitionBy("wave").parquet(folder)
        lines = self._spark.read.schema(lines.schema).parquet(folder)
        candidate_dfs = []
        for batch_id in range(math.ceil(n_shards / shards_per_batch)):
            filters = self._filters().filter(
                F.floor(F.col("shard") / shards_per_batch) == batch_id
            )
            batch_lines = lines.filter(lines.wave == batch_id)
            candidate_dfs.append(
                spill(batch_lines.filter(_might_contain(filters, shard, probe)))
            )
        return reduce(DataFrame.union, candidate_dfs)

    def _lines(self, documents: DataFrame) -> DataFrame:
        keys = make_row_udf(self._spark, self._rule.keys, "array<binary>")(utf8())
        with_keys = documents.select(
            "doc_id", row_key().alias("row"), keys.alias("keys")
        )
        return with_keys.select("doc_id", "row", F.explode("keys").alias("key"))

    def _is_common(self, count_col: str) -> Column:
        return F.col(count_col) >= self._rule.min_documents

    def _holdings(self) -> DataFrame:
        """Return the current (document, line) postings, excluding those superseded by updates."""
        later_updates = self._read("documents", self._state["steps"][1:]).toDF(
            "changed_id", "changed_in"
        )
        is_superseded = F.expr("doc_id = changed_id AND step < changed_in")
        return self._read("holdings").join(later_updates, is_superseded, "left_anti")

    def _latest(self, counts: DataFrame) -> DataFrame:
        if len(self._state["steps"]) > 1:
            latest_agg = named(newest="max_by((n_documents, owner), step)")
            return counts.groupBy("key").agg(*latest_agg).select("key", "newest.*")
        return counts.select("key", "n_documents", "owner")

    def _filters(self) -> DataFrame:
        return self._read("filters", self._state["steps"][-1:])

    def _read(self, table: str, steps: list[str] | None = None) -> DataFrame:
        steps = self._state["steps"] if steps is None else steps
        return self._log.read([f"{step}/{table}" for step in steps], _SCHEMAS[table])

    def _write(
        self, part: str, table: str, df: DataFrame, distinct: bool = False
    ) -> DataFrame:
        versioned = df.withColumn("step", F.lit(self._state["version"] + 1))
        conformed = versioned.to(self._read(table, []).schema)
        (conformed.distinct() if distinct else conformed).write.parquet(
            self._log.path(f"{part}/{table}")
        )
        return self._read(table, [part])


def _shard_and_probe(n_shards: int) -> tuple[Column, Column]:
    """Return a key's shard id and the independent hash used to probe that shard's filter."""
    return F.pmod(F.hash("key"), F.lit(n_shards)).alias("shard"), F.xxhash64(
        "key"
    ).alias("probe")


@dataclass
class _ShardFilters:
    """Serialized cuckoo filters, lazily deserialized once per worker."""

    stored: pa.Table

    @cached_property
    def _filters(self) -> dict[int, CuckooFilter]:
        rows = zip(self.stored["shard"], self.stored["content"])
        return {shard.as_py(): CuckooFilter(content.as_py()) for shard, content in rows}

    def contain(self, shards: np.ndarray, probes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(probes), bool)
        order = np.argsort(shards)
        shard_ids, starts = np.unique(shards[order], return_index=True)
        for shard, indices in zip(shard_ids.tolist(), np.split(order, starts[1:])):
            if shard in self._filters:
                found[indices] = self._filters[shard].contains(probes[indices])
        return found


def _might_contain(filters: DataFrame, shard: Column, probe: Column) -> Column:
    broadcast_filters = filters.sparkSession.sparkContext.broadcast(
        _ShardFilters(filters.toArrow())
    )

    def probe_filters(shards: pa.Array, probes: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_filters.value.contain(shards.to_numpy(), probes.to_numpy())
        )

    return F.arrow_udf(probe_filters, "boolean")(shard, probe)


def _serialize_filter(shard: pa.Scalar, cuckoo_filter: CuckooFilter) -> pa.Table:
    return pa.table({"shard": pa.array([shard]), "content": [cuckoo_filter.to_bytes()]})


def _build_filter(members: pa.Table) -> pa.Table:
    return _serialize_filter(
        members["shard"][0], CuckooFilter.of(np.sort(members["probe"].to_numpy()))
    )


def _update_filter(stored: pa.Table, changes: pa.Table) -> pa.Table:
    """Apply deletes and inserts to a shard's filter. Return no rows if it is missing or full."""
    if not stored.num_rows:
        return stored
    cuckoo_filter = CuckooFilter(stored["content"][0].as_py())
    probes = changes["probe"].to_numpy()
    is_insert = changes["joins"].to_numpy().astype(bool)
    cuckoo_filter.delete(probes[~is_insert])
    return (
        _serialize_filter(stored["shard"][0], cuckoo_filter)
        if cuckoo_filter.insert(probes[is_insert])
        else stored[:0]
    )
