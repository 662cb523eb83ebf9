"""Incrementally updates product and company scores without rescoring earlier reviews."""

from pyspark.sql import DataFrame, SparkSession

from review_trust.functions.columns import named
from review_trust.functions.scores import DEFAULT_WEIGHTS, Weights
from review_trust.operators.sentiment import Scorer
from review_trust.operators.skew import lookup
from review_trust.operators.trust import (
    PRODUCT_AND_PARENT,
    TOTAL_COLUMNS,
    rollup_totals,
    aggregate_review_totals,
)
from review_trust.runtime import files
from review_trust.runtime.scratch import spill, temporary_spills
from review_trust.sources.appends import AppendTable
from review_trust.sources.upserts import KeyedTable

_SCORE_KEYS = ("score_kind", "scored_id")


class ScoreRefresh:
    """Maintains scores incrementally so that they match a full rebuild after every load.

    Each score is stored with its running totals, and each load applies a delta to them. Only the
    totals for products in that load are joined and aggregated.

    A load's totals are saved first, and both tables commit the load ID along with their rows, so
    an interrupted load is safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scorer: Scorer,
        weights: Weights = DEFAULT_WEIGHTS,
    ):
        self._spark = spark
        self._scorer = scorer
        self._weights = weights
        self._begun = f"{folder}/last_begun_load"
        self._loads = AppendTable(spark, f"{folder}/load_totals")
        self._totals = KeyedTable(spark, f"{folder}/totals", PRODUCT_AND_PARENT)
        self._scores = KeyedTable(spark, f"{folder}/scores", _SCORE_KEYS)

    def add(self, load_id: str, reviews: DataFrame) -> None:
        """Ingest a load of clean reviews. Idempotent for a given `load_id`."""
        # An interrupted load must be completed before another load updates the totals.
        if files.is_nonempty_file(self._spark, self._begun):
            self._merge(files.read_file(self._spark, self._begun).decode())
        if not self._loads.has(load_id):
            files.write_file(self._spark, self._begun, load_id.encode())
            self._loads.add(
                load_id,
                aggregate_review_totals(
                    self._scorer.score(reviews), PRODUCT_AND_PARENT
                ),
            )
            self._merge(load_id)

    def read(self) -> DataFrame:
        """Return the `review_count` and `final_score` for each `score_kind` and `scored_id`."""
        return self._scores.read().select(*_SCORE_KEYS, "review_count", "final_score")

    def _merge(self, load_id: str) -> None:
        if self._totals.last_mark() == load_id or not self._loads.has(load_id):
            return
        with temporary_spills(self._spark):
            merged_totals = spill(self._totals_with(self._loads.read([load_id])))
            # Commit the scores first, because computing the deltas requires the pre-load totals.
            if self._scores.last_mark() != load_id:
                self._scores.upsert(
                    self._scores_with(_compute_deltas(merged_totals)), load_id
                )
            changed_totals = merged_totals.filter("new_review_count > 0").select(
                *PRODUCT_AND_PARENT, *TOTAL_COLUMNS
            )
            self._totals.upsert(changed_totals, load_id)

    def _totals_with(self, load_totals: DataFrame) -> DataFrame:
        """Return all updated totals for the load's products, with its contribution in `new_*`."""
        totals = load_totals.select(
            "*", *named(**{f"new_{name}": name for name in TOTAL_COLUMNS})
        )
        if self._totals.exists():
            existing_totals = self._totals.read(
                matching=load_totals.select("product_id")
            )
            totals = totals.unionByName(existing_totals, allowMissingColumns=True)
        sum_columns = [*TOTAL_COLUMNS, *(f"new_{name}" for name in TOTAL_COLUMNS)]
        sum_exprs = named(**{name: f"coalesce(sum({name}), 0)" for name in sum_columns})
        return totals.groupBy(*PRODUCT_AND_PARENT).agg(*sum_exprs)

    def _scores_with(self, deltas: DataFrame) -> DataFrame:
        if self._scores.exists():
            deltas = spill(deltas)
            existing_scores = self._scores.read(matching=deltas.select(*_SCORE_KEYS))
            deltas = deltas.unionByName(existing_scores.drop("final_score"))
        score_expr = self._weights.blend(
            "rating_sum / review_count", "sentiment_sum / review_count"
        )
        return rollup_totals(deltas, _SCORE_KEYS).select(
            "*", *named(final_score=score_expr)
        )


def _compute_deltas(merged_totals: DataFrame) -> DataFrame:
    """Compute a load's deltas to the totals of its products and all their parent companies.

    Each review contributes its product's mean rating to the company total, so a change in that
    mean also changes the contribution of earlier reviews.
    """
    old_mean_expr = "try_divide(sum(rating_sum - new_rating_sum), sum(review_count - new_review_count))"
    product_means = merged_totals.groupBy("product_id").agg(
        *named(
            mean="sum(rating_sum) / sum(review_count)",
            old_mean=f"coalesce({old_mean_expr}, 0)",
        )
    )
    stack_expr = f"""stack(2,
        'product', product_id, new_review_count, double(new_rating_sum), new_sentiment_sum,
        'company', product_parent, new_review_count,
            review_count * mean - (review_count - new_review_count) * old_mean, new_sentiment_sum
    ) AS ({", ".join([*_SCORE_KEYS, *TOTAL_COLUMNS])})"""
    return rollup_totals(
        lookup(merged_totals, product_means, ["product_id"]).selectExpr(stack_expr),
        _SCORE_KEYS,
    )
