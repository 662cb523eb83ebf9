"""Samples a corpus to target token shares across several columns by iterative proportional fitting.

Targets for source, language and topic interact: downsampling a source also downsamples its
language. The corpus is therefore aggregated into cells, one per combination of values, and the
cell weights are raked: rescaled to each column's targets in turn until they converge. A cell's
weight, capped at 1, is the sampling probability of its documents.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from review_trust.functions.columns import named
from review_trust.llm.frames import (
    make_block_udf,
    unique_column_name,
    utf8,
    with_struct_fields,
)
from review_trust.llm.words import WORD_ID_BITS, WordBuffer
from review_trust.operators.skew import HotKeys, lookup
from review_trust.runtime.scratch import spill

# Up to this many cells (a few numbers each) are raked on the driver and their weights broadcast.
CELLS_IN_MEMORY = 200_000
MIN_KEYWORD_BYTES = 6
# Caps the weight of a cell with too few tokens for its target, which would otherwise diverge.
_MAX_WEIGHT = 1e6

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExplicitTargets:
    """Explicit target weights per value, on any scale. Values without a weight are excluded.

    The proportions are binding: the budget shrinks to what the scarcest value can supply.
    """

    weights: Mapping[object, float]
    binding = True

    def __post_init__(self):
        if any(weight < 0 for weight in self.weights.values()):
            raise ValueError("Target weights cannot be negative")

    def weight(self, value: Column, tokens: Column) -> Column:
        cases = (
            F.when(value.eqNullSafe(key), float(share))
            for key, share in self.weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))


@dataclass(frozen=True)
class TemperatureTargets:
    """Targets proportional to each value's token count raised to `exponent`.

    An exponent of 1 keeps the original distribution and 0 makes it uniform. A value with too few
    tokens for its target is sampled in full, and the shortfall is redistributed to the others.
    """

    exponent: float
    binding = False

    def weight(self, value: Column, tokens: Column) -> Column:
        return F.pow(tokens, self.exponent)


@dataclass(frozen=True)
class Mixture:
    """The input rows with `probability` and `sampled` columns, plus convergence statistics.

    `error` is the maximum relative difference between target and expected token counts.
    """

    documents: DataFrame
    budget_tokens: float
    sweeps: int
    error: float


def mix(
    documents: DataFrame,
    targets: Mapping[str, ExplicitTargets | TemperatureTargets],
    budget: float,
    tokens: str = "n_tokens",
    seed: int = 0,
    tolerance: float = 1e-3,
    max_sweeps: int = 200,
) -> Mixture:
    """Sample a `budget` fraction of all `tokens`, matching each column's distribution in `targets`.

    Sampling is without replacement. Targets are normalised over the values that have tokens.
    Conflicting targets log a warning and return the last sweep's weights with a large `error`.

    Null is treated as a regular value, and null or negative token counts as 0. A cell without
    tokens has probability 0. Sampling hashes the seed, id and text, so reruns and duplicate rows
    get the same result. Texts are shuffled only when the cell count exceeds `CELLS_IN_MEMORY`.
    Empty input returns no rows.
    """
    if not targets or not 0 < budget <= 1 or max_sweeps < 1:
        raise ValueError(
            "Mixing needs a target, a budget in (0, 1] and at least one sweep"
        )
    group_cols = {f"value_{i}": F.col(name) for i, name in enumerate(targets)}
    token_counts = documents.select(
        *(value.alias(name) for name, value in group_cols.items()),
        F.greatest(F.col(tokens).cast("double"), F.lit(0.0)).alias("tokens"),
    )
    cells = token_counts.groupBy(*group_cols).agg(
        *named(tokens="sum(tokens)", n_rows="count(*)")
    )
    cells = spill(
        cells.filter("tokens > 0").withColumn("cell", _hash_columns(*group_cols))
    )
    token_targets, budget_tokens = _goals(
        cells, dict(zip(group_cols, targets.values())), budget
    )

    in_memory = cells.count() <= CELLS_IN_MEMORY
    cell_table = (_InMemoryCells if in_memory else _DistributedCells)(
        cells, token_targets
    )
    for sweeps in range(1, max_sweeps + 1):
        if (
            error := max([cell_table.rake(name) for name in token_targets])
        ) <= tolerance:
            break
    else:
        _log.warning(
            "The targets are missed by up to %.1f%% after %d sweeps",
            100 * error,
            sweeps,
        )

    cell_col = unique_column_name(documents, "cell")
    weights = cell_table.weights().select(
        F.col("cell").alias(cell_col), *named(probability="least(weight, 1D)")
    )
    keyed = documents.withColumn(cell_col, _hash_columns(*targets)).drop("probability")
    if in_memory:
        weighted = keyed.join(F.broadcast(weights), cell_col, "left")
    else:
        hot_keys = HotKeys.from_counts(
            cells.withColumnRenamed("cell", cell_col), [cell_col], "n_rows"
        )
        weighted = hot_keys.lookup(keyed, weights)
    probability = F.coalesce("probability", F.lit(0.0))
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(f"mix {seed}"), "doc_id", "text"), 11)
        / 2.0**53
    )
    result = weighted.withColumns(
        {"probability": probability, "sampled": uniform < probability}
    )
    return Mixture(result.drop(cell_col), budget_tokens, sweeps, error)


def with_tokens_and_topic(documents: DataFrame, n_topics: int) -> DataFrame:
    """Add `n_tokens` and `topic` to a corpus that has no token counts or topic labels.

    Tokens are whitespace-delimited words, excluding standalone punctuation. The topic is a rough
    heuristic: a text's most frequent long word is mapped to one of `n_topics` buckets. It is
    null for texts without long words, including null and empty texts.
    """
    profile_udf = make_block_udf(
        documents.sparkSession,
        partial(_profile_texts, n_topics),
        "n_tokens long, topic int",
    )
    return with_struct_fields(documents, profile_udf(utf8()))


def _profile_texts(
    n_topics: int, texts: Sequence[bytes]
) -> list[tuple[int, int | None]]:
    words = WordBuffer([text.lower().translate(None, b".,;:!?") for text in texts])
    text_indices, word_ids, frequencies = words.uses(words.owners, MIN_KEYWORD_BYTES)
    max_keys = np.zeros(len(texts), np.int64)
    np.maximum.at(
        max_keys, text_indices, frequencies.clip(max=2**22) << WORD_ID_BITS | word_ids
    )
    topics = [
        key % 2**WORD_ID_BITS % n_topics if key else None for key in max_keys.tolist()
    ]
    return list(zip(words.counts.tolist(), topics))


def _hash_columns(*columns: str) -> Column:
    """Return a null-safe 64-bit hash of the given columns."""
    return F.xxhash64(
        *(part for name in columns for part in (F.isnull(name), F.col(name)))
    )


def _goals(
    cells: DataFrame,
    targets: Mapping[str, ExplicitTargets | TemperatureTargets],
    budget: float,
) -> tuple[dict[str, DataFrame], float]:
    """Return each column's target token count (`goal`) per `level`, and the total token budget."""
    level_stats, limits = {}, []
    for name, target in targets.items():
        levels = cells.groupBy(name).agg(*named(tokens="sum(tokens)"))
        share = target.weight(F.col(name), F.col("tokens")).alias("share")
        level_stats[name] = levels.select(
            _hash_columns(name).alias("level"), "tokens", share
        )
        agg_exprs = "sum(tokens)", "sum(share) * min(try_divide(tokens, share))"
        total, feasible = (
            value or 0.0 for value in level_stats[name].selectExpr(*agg_exprs).first()
        )
        limits.append(min(budget * total, feasible if target.binding else total))
    return {
        name: _allocate_budget(levels, min(limits))
        for name, levels in level_stats.items()
    }, min(limits)


def _allocate_budget(levels: DataFrame, budget_tokens: float) -> DataFrame:
    """Allocate the budget by `share`, redistributing the shortfall of exhausted levels."""
    rate = 0.0
    while True:
        is_exhausted = F.col("share") * rate >= F.col("tokens")
        allocated, remaining_share = levels.agg(
            F.sum(F.when(is_exhausted, F.col("tokens"))),
            F.sum(F.when(~is_exhausted, F.col("share"))),
        ).first()
        next_rate = (
            (budget_tokens - (allocated or 0)) / remaining_share
            if remaining_share
            else rate
        )
        if next_rate <= rate * (1 + 1e-9):
            return levels.select(
                "level", F.least(F.col("share") * rate, "tokens").alias("goal")
            )
        rate = next_rate


class _InMemoryCells:
    def __init__(self, cells: DataFrame, token_targets: Mapping[str, DataFrame]):
        self._spark = cells.sparkSession
        levels = (_hash_columns(name).alias(name) for name in token_targets)
        self._cells = cells.select("cell", "tokens", *levels).toArrow().sort_by("cell")
        self._goals = {
            name: df.toArrow().sort_by("level") for name, df in token_targets.items()
        }
        self._weights = np.ones(self._cells.num_rows)

    def rake(self, name: str) -> float:
        """Rescale weights to one column's targets and return the pre-update max relative error."""
        levels, targets = (column.to_numpy() for column in self._goals[name])
        level_indices = np.searchsorted(levels, self._cells[name].to_numpy())
        weighted_tokens = self._cells["tokens"].to_numpy() * self._weights.clip(max=1)
        expected = np.bincount(level_indices, weighted_tokens, len(targets))
        factors = targets / np.where(expected > 0, expected, 1)
        self._weights = (self._weights * factors[level_indices]).clip(max=_MAX_WEIGHT)
        return float((abs(expected - targets) / targets.clip(min=1)).max(initial=0))

    def weights(self) -> DataFrame:
        columns = {"cell": self._cells["cell"], "weight": self._weights}
        return self._spark.createDataFrame(pa.table(columns))


class _DistributedCells:
    def __init__(self, cells: DataFrame, token_targets: Mapping[str, DataFrame]):
        levels = (_hash_columns(name).alias(name) for name in token_targets)
        self._cells = cells.select("cell", "tokens", *levels, *named(weight="1D"))
        self._goals = {
            name: spill(df.toDF(name, "goal")) for name, df in token_targets.items()
        }

    def rake(self, name: str) -> float:
        """Rescale weights to one column's targets and return the pre-update max relative error."""
        marginals = self._cells.groupBy(name).agg(
            *named(expected="sum(tokens * least(weight, 1))")
        )
        levels = spill(marginals.join(self._goals[name], name))
        weight = F.expr(
            f"least(weight * goal / IF(expected > 0, expected, 1), {_MAX_WEIGHT}D)"
        )
        raked = lookup(self._cells, levels, [name]).withColumn("weight", weight)
        self._cells = spill(raked.drop("expected", "goal"))
        return (
            levels.selectExpr("max(abs(expected - goal) / greatest(goal, 1))").first()[
                0
            ]
            or 0.0
        )

    def weights(self) -> DataFrame:
        return self._cells
