"""Many-to-one joins that use key salting to handle data skew."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from review_trust.runtime.scratch import checkpoint

# A key is hot if its row count, estimated from a sample, is enough for at least two salts.
SAMPLE_FRACTION = 0.002
ROWS_PER_SALT = 10_000
MAX_SALTS = 10_000
# Limits the broadcast size. Any key cut off by this limit has under 1/10,000 of the rows and is
# joined without salting.
MAX_HOT_KEYS = 10_000

_INEXACT_TYPES = r"\b(float|double|map|variant)\b"
# Temporary columns, with random suffixes to avoid collisions with the caller's columns.
_KEY_HASH, _SALTS, _SALT = (
    f"_{stem}_{uuid.uuid4().hex[:8]}" for stem in ("hash", "salts", "salt")
)


@dataclass(frozen=True)
class HotKeys:
    """Skewed join key values and the number of salts for each.

    Hot keys only affect partitioning and never change the result of a join.
    """

    keys: tuple[str, ...]
    salt_counts: DataFrame | None

    @classmethod
    def find(cls, facts: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Eagerly detect hot keys from a sample. `facts` should be a scan with no shuffles."""
        if facts.rdd.getNumPartitions() <= 1:
            # Data that fits in one partition cannot overload a task.
            return cls(tuple(keys), None)
        sample_counts = (
            facts.select(*keys)
            .sample(SAMPLE_FRACTION, seed=0)
            .groupBy(_hash_keys(keys))
            .count()
        )
        num_salts = (
            f"least(count DIV {int(ROWS_PER_SALT * SAMPLE_FRACTION)}, {MAX_SALTS})"
        )
        hot_keys = (
            sample_counts.filter(f"{num_salts} > 1")
            .orderBy(F.desc("count"))
            .limit(MAX_HOT_KEYS)
        )
        rows = [
            row.asDict()
            for row in hot_keys.selectExpr(_KEY_HASH, f"{num_salts} {_SALTS}").collect()
        ]
        salt_counts = (
            facts.sparkSession.createDataFrame(pa.Table.from_pylist(rows))
            if rows
            else None
        )
        return cls(tuple(keys), salt_counts)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, keys: Sequence[str], count: str
    ) -> "HotKeys":
        """Detect hot keys from a table with one row per key and row counts in column `count`."""
        num_salts = f"int(least({count} DIV {ROWS_PER_SALT}, {MAX_SALTS}))"
        hot_keys = counts.filter(f"{count} >= {2 * ROWS_PER_SALT}").orderBy(
            F.desc(count)
        )
        if not hot_keys.select(count).take(1):
            return cls(tuple(keys), None)
        salt_counts = hot_keys.limit(MAX_HOT_KEYS).select(
            _hash_keys(keys), F.expr(num_salts).alias(_SALTS)
        )
        return cls(tuple(keys), checkpoint(salt_counts))

    @property
    def join_columns(self) -> list[str]:
        """The columns used to partition and join salted rows."""
        return list(self.keys) if self.salt_counts is None else [*self.keys, _SALT]

    def salt(self, facts: DataFrame) -> DataFrame:
        """Distribute the rows of each hot key across its salts.

        The salt is a hash of the row's values and partition ID, not its position, so exact
        duplicates are also distributed and task retries are deterministic. The hash excludes
        floating-point columns, because a recomputed sum can differ in its last digit, and types
        that Spark cannot hash.
        """
        hashable_columns = (
            name for name, dtype in facts.dtypes if not re.search(_INEXACT_TYPES, dtype)
        )
        hash_inputs = [
            "spark_partition_id()",
            *(f"`{name.replace('`', '``')}`" for name in hashable_columns),
        ]
        salt_expr = f"pmod(xxhash64({', '.join(hash_inputs)}), {_SALTS})"
        return self._with_salt(facts, f"IF({_SALTS} IS NULL, 0, {salt_expr})")

    def replicate(self, dimension: DataFrame) -> DataFrame:
        """Replicate the dimension row of each hot key once per salt."""
        return self._with_salt(
            dimension, f"explode(sequence(0, coalesce({_SALTS}, 1) - 1))"
        )

    def lookup(
        self,
        facts: DataFrame,
        dimension: DataFrame,
        how: str = "left",
        match_nulls: bool = False,
    ) -> DataFrame:
        """Join `facts` to a `dimension` that has one row per key."""
        facts = self.salt(facts)
        dimension = self.replicate(dimension)
        join_keys = self.join_columns
        if not match_nulls:
            return facts.join(dimension, join_keys, how).drop(_SALT)
        aliases = {name: f"_twin_{name}" for name in join_keys}
        condition = F.expr(
            " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
        )
        joined = facts.join(dimension.withColumnsRenamed(aliases), condition, how)
        return joined.drop(_SALT, *aliases.values())

    def _with_salt(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        if self.salt_counts is None:
            return rows
        hashed = rows.select("*", _hash_keys(self.keys))
        with_salt_counts = hashed.join(F.broadcast(self.salt_counts), _KEY_HASH, "left")
        return with_salt_counts.withColumn(_SALT, F.expr(salt_expr)).drop(
            _KEY_HASH, _SALTS
        )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `facts` to a `dimension` with one row per key, salting the hot keys of `facts`.

    The dimension has no broadcast hint; Spark broadcasts it automatically if it is small enough.
    """
    return HotKeys.find(facts, keys).lookup(facts, dimension, how, match_nulls)


def _hash_keys(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys).alias(_KEY_HASH)
