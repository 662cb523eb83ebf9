"""Scoring for inputs that state each review's `average_product_rating`, say from a catalog.

Where the rating is to be derived from the reviews' own stars, `TrustScores` is cheaper.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from review_trust.functions.columns import named
from review_trust.functions.scores import DEFAULT_WEIGHTS, Weights
from review_trust.operators.skew import HotKeys, lookup
from review_trust.schema import MASTER_COLUMNS, require_columns

_MEAN_COLUMNS = ("average_product_rating", "bert_sentiment_score")


def with_product_rating(reviews: DataFrame) -> DataFrame:
    """Give every review an `average_product_rating`: the stated one, or else its product's mean."""
    if "average_product_rating" in reviews.columns:
        return reviews
    means = reviews.groupBy("product_id").agg(
        *named(average_product_rating="avg(star_rating)")
    )
    return lookup(reviews, means, ["product_id"]).select(
        *reviews.columns, "average_product_rating"
    )


@dataclass(frozen=True)
class ScoreTables:
    """The product, company and master score tables for a set of reviews."""

    products: DataFrame
    companies: DataFrame
    master: DataFrame


def score_stated_ratings(
    scored: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> ScoreTables:
    """Compute weighted product and company scores from mean stated rating and mean sentiment.

    The means ignore null ratings. `scored` is read several times, so materialize it first.
    """
    columns = [name for name in MASTER_COLUMNS if not name.startswith("final_")]
    reviews = require_columns(scored, columns).select(*columns)

    def aggregate_scores(key: str, score_column: str) -> DataFrame:
        means = reviews.groupBy(key).agg(
            *named(**{name: f"avg({name})" for name in _MEAN_COLUMNS})
        )
        return means.select(
            "*", *named(**{score_column: weights.blend(*_MEAN_COLUMNS)})
        )

    products = aggregate_scores("product_id", "final_product_score")
    companies = aggregate_scores("product_parent", "final_company_score")
    with_product_score = lookup(reviews, products.drop(*_MEAN_COLUMNS), ["product_id"])
    master = HotKeys.find(reviews, ["product_parent"]).lookup(
        with_product_score, companies.drop(*_MEAN_COLUMNS)
    )
    return ScoreTables(products, companies, master.select(*MASTER_COLUMNS))
