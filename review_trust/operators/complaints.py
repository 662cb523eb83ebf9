"""Distinctive terms in each category's complaints (one- and two-star reviews)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from review_trust.functions.columns import named
from review_trust.functions.scores import round_score
from review_trust.functions.text import distinct_terms
from review_trust.operators.ordering import get_top_rows
from review_trust.operators.skew import HotKeys, lookup
from review_trust.runtime.scratch import checkpoint

IS_COMPLAINT = "star_rating <= 2"


def count_terms(reviews: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Eagerly count the reviews containing each `term`. The null term counts all reviews."""
    terms = f"explode(array_append({distinct_terms()}, string(NULL)))"
    return checkpoint(
        reviews.select(*keys, *named(term=terms)).groupBy(*keys, "term").count()
    )


def count_category_terms(reviews: DataFrame) -> DataFrame:
    """Compute `complaint_count` and the count `expected` by chance per category and term.

    Also adds `term_count` (the term's complaints across categories) and `all_count` (total
    complaints).
    """
    counts = count_terms(reviews.filter(IS_COMPLAINT), ["product_category"])
    observed = counts.filter("term IS NOT NULL").withColumnRenamed(
        "count", "complaint_count"
    )
    category_totals = counts.filter("term IS NULL").selectExpr(
        "product_category", "count AS category_count"
    )
    term_totals = observed.groupBy("term").agg(
        *named(term_count="sum(complaint_count)")
    )
    return (
        HotKeys.find(observed, ["product_category"])
        .lookup(lookup(observed, term_totals, ["term"]), category_totals)
        .withColumn(
            "all_count", category_totals.selectExpr("sum(category_count)").scalar()
        )
        .select("*", *named(expected="category_count * (term_count / all_count)"))
    )


def find_distinctive_terms(reviews: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each category's `top_n` complaint terms that most exceed their expected count."""
    excess = round_score("excess")
    terms = count_category_terms(reviews).select(
        "*", *named(excess="complaint_count - expected")
    )
    return get_top_rows(
        terms.filter(f"{excess} > 0"),
        top_n,
        f"{excess} DESC, term",
        within=["product_category"],
    ).select("product_category", "place", "term", "complaint_count", "excess")
