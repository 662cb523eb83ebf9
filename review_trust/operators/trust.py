"""Product and company trust scores, and the master rows that include both.

Scores are derived from review totals: `review_count`, `rating_sum` and `sentiment_sum` per key.
Totals are additive, so they are pre-aggregated before any shuffle and text is scored only once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from review_trust.functions.columns import named
from review_trust.functions.scores import DEFAULT_WEIGHTS, Weights
from review_trust.operators.skew import HotKeys, lookup
from review_trust.runtime.scratch import checkpoint, spill
from review_trust.schema import MASTER_COLUMNS

PRODUCT_AND_PARENT = ("product_id", "product_parent")
TOTAL_COLUMNS = ("review_count", "rating_sum", "sentiment_sum")

_MEAN_SENTIMENT = "sum(sentiment_sum) / sum(review_count)"


def aggregate_review_totals(
    scored: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Aggregate scored reviews into totals per key, plus any extra named aggregates."""
    return scored.groupBy(*keys).agg(
        *named(
            review_count="count(*)",
            rating_sum="sum(star_rating)",
            sentiment_sum="sum(bert_sentiment_score)",
            **extra_aggs,
        )
    )


def rollup_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up totals to a coarser grain."""
    return totals.groupBy(*keys).agg(
        *named(**{name: f"sum({name})" for name in TOTAL_COLUMNS})
    )


def product_scores(
    totals: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    within: Sequence[str] = (),
    **extra_aggs: str,
) -> DataFrame:
    """Per product its review count, mean rating, mean sentiment and `final_product_score`."""
    return totals.groupBy(*within, "product_id").agg(
        *named(
            review_count="sum(review_count)",
            average_product_rating="sum(rating_sum) / sum(review_count)",
            bert_sentiment_score=_MEAN_SENTIMENT,
            final_product_score=weights.of_totals(),
            **extra_aggs,
        )
    )


def score_products(
    scored: DataFrame, weights: Weights = DEFAULT_WEIGHTS, **extra_aggs: str
) -> DataFrame:
    """Compute `product_scores` from scored reviews in one streaming-compatible aggregation."""
    return scored.groupBy("product_id").agg(
        *named(
            review_count="count(*)",
            **extra_aggs,
            average_product_rating="avg(star_rating)",
            bert_sentiment_score="avg(bert_sentiment_score)",
            final_product_score=weights.of_reviews(),
        )
    )


def compute_company_scores(
    rated_totals: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    within: Sequence[str] = (),
    **extra_aggs: str,
) -> DataFrame:
    """Compute review count, means and `final_company_score` per `product_parent`, including null.

    `rated_totals` holds totals with their product's `average_product_rating`. The company rating
    averages that column, weighted by review count, rather than the reviews' own star ratings.
    """
    weighted_rating = "sum(review_count * average_product_rating) / sum(review_count)"
    return rated_totals.groupBy(*within, "product_parent").agg(
        *named(
            review_count="sum(review_count)",
            average_product_rating=weighted_rating,
            bert_sentiment_score=_MEAN_SENTIMENT,
            final_company_score=weights.blend(weighted_rating, _MEAN_SENTIMENT),
            **extra_aggs,
        )
    )


@dataclass(frozen=True)
class TrustScores:
    """Score tables derived from materialized totals per product, parent and any extra keys.

    If `within` is set, each group of those columns is scored independently.
    """

    totals: DataFrame
    weights: Weights = DEFAULT_WEIGHTS
    within: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        scored: DataFrame,
        weights: Weights = DEFAULT_WEIGHTS,
        detail: Sequence[str] = (),
        within: Sequence[str] = (),
    ) -> "TrustScores":
        """Eagerly aggregate scored reviews, keeping the `detail` columns for later breakdowns."""
        totals = aggregate_review_totals(
            scored, [*within, *PRODUCT_AND_PARENT, *detail]
        )
        return cls(checkpoint(totals), weights, within)

    @cached_property
    def products(self) -> DataFrame:
        """Product scores, one row per product."""
        return product_scores(self.totals, self.weights, self.within)

    @cached_property
    def rated(self) -> DataFrame:
        """Totals joined to their product's mean rating and score. Computed on first access."""
        join_keys = [*self.within, "product_id"]
        products = self.products.select(
            *join_keys, "average_product_rating", "final_product_score"
        )
        return checkpoint(lookup(self.totals, products, join_keys))

    @cached_property
    def companies(self) -> DataFrame:
        """Company scores, one row per `product_parent`, including null."""
        return compute_company_scores(self.rated, self.weights, self.within)

    @cached_property
    def cells(self) -> DataFrame:
        """Totals joined to product and company scores: the master rows in aggregated form.

        A null `product_parent` matches no company, so its `final_company_score` is null.
        """
        join_keys = [*self.within, "product_parent"]
        companies = self.companies.select(*join_keys, "final_company_score")
        return lookup(self.rated, companies, join_keys)


def materialize_scored_reviews(
    scored: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Run the model eagerly and materialize the columns that master rows need, without the text."""
    input_columns = (name for name in MASTER_COLUMNS if not name.startswith("final_"))
    required_columns = {*input_columns, "star_rating", *extra_columns}
    return spill(
        scored.select(*(name for name in scored.columns if name in required_columns))
    )


def build_master_rows(scored: DataFrame, trust: TrustScores) -> DataFrame:
    """Join product and company scores to the output of `materialize_scored_reviews`.

    `trust` must be aggregated from the same reviews. Both scores are joined to the totals first,
    so the reviews need only one join. The totals also give exact counts for hot key detection.
    """
    join_keys = [name for name in trust.totals.columns if name not in TOTAL_COLUMNS]
    reviews = scored.select(
        *(name for name in scored.columns if name in (*MASTER_COLUMNS, *join_keys))
    )
    hot_keys = HotKeys.from_counts(trust.totals, join_keys, "review_count")
    return hot_keys.lookup(reviews, trust.cells, match_nulls=True).select(
        *MASTER_COLUMNS
    )
