"""Fits IQR outlier fences for vote counts, clips votes to them and reports the impact.

The upper fence is Q3 + multiplier * (Q3 - Q1). Quartiles are observed values, never interpolated.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from review_trust.functions.columns import double, named
from review_trust.operators.ordering import with_running_total
from review_trust.operators.skew import lookup
from review_trust.runtime.scratch import checkpoint
from review_trust.schema import VOTE_COLUMNS

IQR_MULTIPLIER = 1.5

# Maps each vote column to its upper fence, or None if the column has no values.
Fences = Mapping[str, float | None]

# Targets half the documented rank error, leaving headroom for merging many sketches.
_SKETCH_ACCURACY = 20_000


def fit_fences(
    reviews: DataFrame, multiplier: float = IQR_MULTIPLIER, exact: bool = True
) -> Fences:
    """Fit the fences of both vote columns in one scan."""
    if exact:
        fence_stats = _exact_fences(_vote_histogram(reviews), multiplier)
    else:
        fence_stats = approximate_fences(reviews, multiplier)
    return {
        name: row.fence for name, row in _collect_by_vote_column(fence_stats).items()
    }


def clip_votes(reviews: DataFrame, fences: Fences) -> DataFrame:
    """Clip each vote column to its fence as a double, preserving nulls and lower values."""
    limits = {name: double(fences[name]) for name in VOTE_COLUMNS}
    return reviews.withColumns(
        {
            name: F.expr(f"IF({name} > {limit}, {limit}, {name})")
            for name, limit in limits.items()
        }
    )


def approximate_fences(
    reviews: DataFrame, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return approximate quartiles (within 0.01% rank error) and the fence for each vote column."""
    summary_exprs = ", ".join(f"""struct(
            '{name}' AS vote_column,
            count({name}) AS value_count,
            percentile_approx({name}, array(0.25, 0.75), {_SKETCH_ACCURACY}) AS quartiles
        )""" for name in VOTE_COLUMNS)
    return (
        reviews.selectExpr(f"inline(array({summary_exprs}))")
        .select(
            "vote_column", "value_count", *named(q1="quartiles[0]", q3="quartiles[1]")
        )
        .select("*", *named(fence=_upper_fence_expr(multiplier)))
    )


def clipping_report(
    reviews: DataFrame, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the exact fence, clipped value count and votes removed for each vote column."""
    histogram = checkpoint(_vote_histogram(reviews))
    summary_exprs = []
    for name, stats in _collect_by_vote_column(
        _exact_fences(histogram, multiplier)
    ).items():
        fence = double(stats.fence)
        column_filter = f"FILTER (WHERE vote_column = '{name}')"
        outlier_filter = f"FILTER (WHERE vote_column = '{name}' AND votes > {fence})"
        summary_exprs.append(f"""struct(
                '{name}' AS vote_column,
                coalesce(sum(count) {column_filter}, 0) AS value_count,
                CAST({double(stats.q1)} AS INT) AS q1,
                CAST({double(stats.q3)} AS INT) AS q3,
                {fence} AS fence,
                coalesce(sum(count) {outlier_filter}, 0) AS clipped_count,
                coalesce(sum(count * (votes - {fence})) {outlier_filter}, 0) AS votes_removed,
                max(votes) {column_filter} AS max_value
            )""")
    return histogram.selectExpr(f"inline(array({', '.join(summary_exprs)}))")


def category_fences(
    reviews: DataFrame, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return exact fences per category, with outlier counts for the category and global fences."""
    keys = ["product_category", "vote_column"]
    histogram = checkpoint(_vote_histogram(reviews, ["product_category"]))
    global_histogram = histogram.groupBy("vote_column", "votes").agg(
        *named(count="sum(count)")
    )
    global_fence_cases = " ".join(
        f"WHEN '{name}' THEN {double(stats.fence)}"
        for name, stats in _collect_by_vote_column(
            _exact_fences(global_histogram, multiplier)
        ).items()
    )
    return (
        lookup(
            histogram, _exact_fences(histogram, multiplier, ["product_category"]), keys
        )
        .groupBy(*keys, "q1", "q3", "fence")
        .agg(
            *named(
                above_own="sum(IF(votes > fence, count, 0))",
                above_global=f"sum(IF(votes > CASE vote_column {global_fence_cases} END, count, 0))",
            )
        )
    )


def _vote_histogram(reviews: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Count each vote value. Votes have low cardinality, so only a small histogram is shuffled."""
    return (
        reviews.unpivot(list(within), list(VOTE_COLUMNS), "vote_column", "votes")
        .filter("votes IS NOT NULL")
        .groupBy(*within, "vote_column", "votes")
        .count()
    )


def _exact_fences(
    histogram: DataFrame, multiplier: float, within: Sequence[str] = ()
) -> DataFrame:
    keys = [*within, "vote_column"]
    # Split the 32-bit vote range into 65,536 buckets of 65,536 values each.
    return (
        with_running_total(
            histogram, keys, "votes", "count", band="shiftright(votes, 16)"
        )
        .groupBy(*keys)
        .agg(
            *named(
                q1="min(votes) FILTER (WHERE 4 * at_or_below >= total)",
                q3="min(votes) FILTER (WHERE 4 * at_or_below >= 3 * total)",
            )
        )
        .select("*", *named(fence=_upper_fence_expr(multiplier)))
    )


def _upper_fence_expr(multiplier: float) -> str:
    return f"q3 + {double(multiplier)} * (CAST(q3 AS BIGINT) - q1)"


def _collect_by_vote_column(fence_stats: DataFrame) -> dict[str, Row]:
    """Collect a table with at most one row per vote column, using nulls for missing rows."""
    rows = {row.vote_column: row for row in fence_stats.collect()}
    return {
        name: rows.get(name, Row(q1=None, q3=None, fence=None)) for name in VOTE_COLUMNS
    }
