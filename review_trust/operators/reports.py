"""Aggregations for the standard charts and the dashboard."""

from pyspark.sql import DataFrame

from review_trust.functions.columns import double, named
from review_trust.functions.scores import round_score
from review_trust.operators.ordering import get_top_rows
from review_trust.operators.trust import TOTAL_COLUMNS, aggregate_review_totals
from review_trust.schema import STARS

TOP_BY_VOLUME = 10
TOP_BY_TRUST = 15
HISTOGRAM_BINS = 16


def get_top_categories_by_volume(
    reviews: DataFrame, limit: int = TOP_BY_VOLUME, weight: str = "1"
) -> DataFrame:
    """Return the categories with the most reviews, breaking ties by name.

    Pass `weight="review_count"` for pre-aggregated totals instead of individual reviews.
    """
    volumes = reviews.groupBy("product_category").agg(
        *named(review_count=f"sum({weight})")
    )
    return get_top_rows(volumes, limit, "review_count DESC, product_category")


def compute_rating_distribution(reviews: DataFrame) -> DataFrame:
    """Compute each observed rating's count and percentage, rounded half-even to one decimal."""
    count_structs = ", ".join(
        f"struct({stars} AS star_rating, count_if(star_rating = {stars}) AS review_count)"
        for stars in STARS
    )
    return (
        reviews.agg(*named(counts=f"array({count_structs})", total_reviews="count(*)"))
        .selectExpr("inline(counts)", "total_reviews")
        .filter("review_count > 0")
        .select(
            "*", *named(percentage="rint(1000 * review_count / total_reviews) / 10")
        )
    )


def compute_score_histograms(
    scores: DataFrame,
    bins: int = HISTOGRAM_BINS,
    min_score: float = STARS[0],
    max_score: float = STARS[-1],
    weight: str = "review_count",
) -> DataFrame:
    """Count reviews per product score bin and per company score bin.

    Bins are 1-indexed and left-closed; out-of-range scores are clamped to the first or last bin.
    Pass `weight="1"` to read a master table instead of `TrustScores.cells`.
    """
    start = double(min_score)
    width = double((max_score - min_score) / bins)
    raw_bin = f"floor(({round_score('score')} - {start}) / {width}) + 1"
    return (
        scores.selectExpr(
            f"{weight} AS weight",
            """stack(2, 'product', final_product_score, 'company', final_company_score)
                AS (score_kind, score)""",
        )
        .filter("score IS NOT NULL")
        .groupBy(
            "score_kind",
            *named(bin=f"CAST(greatest(1, least({bins:d}, {raw_bin})) AS INT)"),
        )
        .agg(*named(review_count="sum(weight)"))
        .select(
            "score_kind",
            "bin",
            *named(
                lower_edge=f"{start} + (bin - 1) * {width}",
                upper_edge=f"{start} + bin * {width}",
            ),
            "review_count",
        )
    )


def get_top_categories_by_trust(
    scores: DataFrame, limit: int = TOP_BY_TRUST, weight: str = "review_count"
) -> DataFrame:
    """Return the categories with the highest review-weighted mean product score.

    Pass `weight="1"` to read a master table instead of `TrustScores.cells`.
    """

    def weighted_mean(score: str) -> str:
        return f"sum({weight} * {score}) / sum({weight}) FILTER (WHERE {score} IS NOT NULL)"

    means = scores.groupBy("product_category").agg(
        *named(
            avg_product_score=weighted_mean("final_product_score"),
            avg_company_score=weighted_mean("final_company_score"),
        )
    )
    return get_top_rows(
        means, limit, f"{round_score('avg_product_score')} DESC, product_category"
    )


def aggregate_ratings(reviews: DataFrame, **keys: str) -> DataFrame:
    """Compute review count and mean rating, grouped by the named expressions."""
    return reviews.groupBy(*named(**keys)).agg(
        *named(review_count="count(*)", avg_rating="avg(star_rating)")
    )


def aggregate_sentiment(scored: DataFrame, **keys: str) -> DataFrame:
    """Compute review count and mean sentiment, grouped by the named expressions."""
    return scored.groupBy(*named(**keys)).agg(
        *named(review_count="count(*)", avg_sentiment="avg(bert_sentiment_score)")
    )


def build_dashboard_cube(scored: DataFrame) -> DataFrame:
    """Build a cube of review and customer counts and means by category, year and verified purchase.

    A null dimension means "all". A plain cube with a distinct count would replicate every
    customer's totals eight times. Instead, each customer is counted in exactly one base cell per
    rollup group, so the distinct counts are additive and only the base cells are replicated.
    """
    dimensions = ["product_category", "review_year", "verified"]
    enriched = scored.select(
        "*",
        *named(review_year="year(review_date)", verified="verified_purchase <=> 'Y'"),
    )
    grouping_exprs = {
        name: f"IF(getbit(subset, {bit}) = 1, {name}, NULL)"
        for bit, name in enumerate(dimensions)
    }
    return (
        _aggregate_cube_cells(
            aggregate_review_totals(enriched, [*dimensions, "customer_id"]), dimensions
        )
        .selectExpr("*", "posexplode(customers) AS (subset, customer_count)")
        .groupBy(*named(**grouping_exprs))
        .agg(
            *named(
                review_count="sum(review_count)",
                customer_count="sum(customer_count)",
                avg_rating="sum(rating_sum) / sum(review_count)",
                avg_sentiment="sum(sentiment_sum) / sum(review_count)",
            )
        )
    )


def compute_free_product_effect(reviews: DataFrame) -> DataFrame:
    """Compare mean ratings of Vine (free product) and non-Vine reviews per category.

    Only products with both kinds of review are included, and each is weighted equally.
    """
    return (
        reviews.filter("vine IN ('Y', 'N')")
        .groupBy("product_category", "product_id")
        .agg(
            *named(
                free_count="count_if(vine = 'Y')",
                paid_count="count_if(vine = 'N')",
                free_rating="avg(star_rating) FILTER (WHERE vine = 'Y')",
                paid_rating="avg(star_rating) FILTER (WHERE vine = 'N')",
            )
        )
        .filter("free_count > 0 AND paid_count > 0")
        .groupBy("product_category")
        .agg(
            *named(
                product_count="count(*)",
                vine_reviews="sum(free_count)",
                other_reviews="sum(paid_count)",
                vine_rating="avg(free_rating)",
                other_rating="avg(paid_rating)",
            )
        )
    )


def _aggregate_cube_cells(totals: DataFrame, dimensions: list[str]) -> DataFrame:
    """Aggregate per-customer totals into the base cells of a three-dimensional cube.

    `customers` holds one count per grouping set, indexed by bitmask. Each customer is counted
    only in their first cell within each group of that set. Every grouping set is a prefix of
    some rotation of the dimensions, so three sorts are enough to make each group's cells adjacent.
    """
    counts = {}
    for rotation in range(len(dimensions)):
        sort_columns = dimensions[rotation:] + dimensions[:rotation]
        keys, change_col = ["customer_id", *sort_columns], f"first_change_{rotation}"
        window = f"OVER (PARTITION BY customer_id ORDER BY {', '.join(sort_columns)})"
        when_clauses = " ".join(
            f"WHEN {key} IS DISTINCT FROM lag({key}) {window} THEN {index}"
            for index, key in enumerate(keys)
        )
        totals = totals.selectExpr("*", f"CASE {when_clauses} END AS {change_col}")
        for prefix_len in range(len(keys)):
            mask = sum(
                1 << dimensions.index(name) for name in sort_columns[:prefix_len]
            )
            count_args = ", ".join(keys[: prefix_len + 1])
            counts[mask] = (
                f"count({count_args}) FILTER (WHERE {change_col} <= {prefix_len})"
            )
    customer_counts = (
        f"array({', '.join(counts[mask] for mask in range(2 ** len(dimensions)))})"
    )
    sums = {name: f"sum({name})" for name in TOTAL_COLUMNS}
    return totals.groupBy(*dimensions).agg(*named(**sums, customers=customer_counts))
