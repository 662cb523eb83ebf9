"""Cleaning pipeline for the raw, all-string review export.

The stages are, in order: require a product id and cast the columns; filter to one marketplace;
clip votes to IQR fences fitted on those rows; require a date and a rating. Rows are not
deduplicated.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_trust.functions.columns import named
from review_trust.functions.parsing import (
    ISO_DATE,
    parse_int_lenient,
    parse_date_strict,
)
from review_trust.functions.scores import clamp_score
from review_trust.operators.votes import IQR_MULTIPLIER, Fences, clip_votes, fit_fences
from review_trust.schema import VOTE_COLUMNS, require_columns

# Placeholder values for non-home marketplaces and missing categories.
OTHER_MARKETPLACE = "OTHER"
UNKNOWN_CATEGORY = "unknown"

_ID_COLUMNS = ("customer_id", "review_id", "product_id", "product_parent")
_IS_COMPLETE = "review_date IS NOT NULL AND star_rating IS NOT NULL"


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for the cleaning stages."""

    marketplace: str = "US"
    date_pattern: str = ISO_DATE
    iqr_multiplier: float = IQR_MULTIPLIER
    exact_quartiles: bool = True

    def __post_init__(self) -> None:
        if not self.marketplace.isalnum():
            raise ValueError(f"Not a marketplace code: {self.marketplace!r}")


DEFAULT_RULES = CleaningRules()


def standardize(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Drop rows without a product id and cast columns to their target types.

    Invalid values become null; other columns pass through.
    """
    home_sql = f"'{rules.marketplace}'"
    column_exprs = {
        "marketplace": f"IF(marketplace = {home_sql}, {home_sql}, '{OTHER_MARKETPLACE}')",
        **{name: f"CAST({name} AS STRING)" for name in _ID_COLUMNS},
        "product_title": "trim(product_title)",
        "product_category": f"coalesce(trim(product_category), '{UNKNOWN_CATEGORY}')",
        "star_rating": clamp_score(parse_int_lenient("star_rating")),
        **{
            name: f"IF({name} IS NULL, 0, {parse_int_lenient(name)})"
            for name in VOTE_COLUMNS
        },
        "review_date": parse_date_strict("review_date", rules.date_pattern),
    }
    return (
        require_columns(raw, column_exprs)
        .filter("product_id IS NOT NULL")
        .withColumns({name: F.expr(sql) for name, sql in column_exprs.items()})
    )


def get_home_marketplace_reviews(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the standardized home marketplace rows, which the IQR fences are fitted on."""
    # Filter on the raw value to enable predicate pushdown.
    filtered = require_columns(raw, ["marketplace"]).filter(
        f"marketplace = '{rules.marketplace}'"
    )
    return standardize(filtered, rules)


def usable_reviews(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return clean reviews with unclipped votes. Needs no extra pass, so it supports streaming."""
    return get_home_marketplace_reviews(raw, rules).filter(_IS_COMPLETE)


def get_all_marketplace_reviews(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Like `usable_reviews`, but keep all marketplaces and their original `marketplace` values."""
    typed = standardize(raw.withColumn("_delivered", F.col("marketplace")), rules)
    restored = typed.withColumn("marketplace", F.col("_delivered")).drop("_delivered")
    return restored.filter(_IS_COMPLETE)


def fit_vote_fences(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> Fences:
    """Fit the IQR fences used to clip the vote counts in `raw`."""
    return fit_fences(
        get_home_marketplace_reviews(raw, rules),
        rules.iqr_multiplier,
        rules.exact_quartiles,
    )


def clean_reviews(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, fences: Fences | None = None
) -> DataFrame:
    """Run every cleaning stage, fitting `fences` on `raw` if they are not provided."""
    return clip_votes(usable_reviews(raw, rules), fences or fit_vote_fences(raw, rules))


def with_rejection_reason(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add a `reason` column with the first check each raw row fails, or null for valid rows."""
    reason = f"""CASE
        WHEN product_id IS NULL THEN 'no_product'
        WHEN marketplace IS DISTINCT FROM '{rules.marketplace}'
            THEN 'not_{rules.marketplace.lower()}'
        WHEN {parse_date_strict("review_date", rules.date_pattern)} IS NULL THEN 'bad_date'
        WHEN {parse_int_lenient("star_rating")} IS NULL THEN 'bad_rating'
    END"""
    return raw.select("*", *named(reason=reason))


def get_rejected_rows(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the unmodified raw rows that cleaning rejects, each with its `reason`."""
    return with_rejection_reason(raw, rules).filter("reason IS NOT NULL")


def count_rows_by_stage(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, **group_keys: str
) -> DataFrame:
    """Count the rows reaching each stage in a single scan, grouped by the named expressions."""
    is_home_marketplace = f"marketplace = '{rules.marketplace}'"
    return (
        with_rejection_reason(raw, rules)
        .groupBy(*named(**group_keys))
        .agg(
            *named(
                raw_count="count(*)",
                standardized_count="count(product_id)",
                us_count=f"count(product_id) FILTER (WHERE {is_home_marketplace})",
                clean_count="count_if(reason IS NULL)",
            )
        )
    )


def stage_counts(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    master_count: int | None = None,
) -> DataFrame:
    """Return the `row_count` after each `stage`.

    `master_count` defaults to the clean row count, since every clean review produces one
    master row.
    """
    master_count_expr = "clean_count" if master_count is None else f"{master_count:d}L"
    return count_rows_by_stage(raw, rules).selectExpr(f"""stack(4,
            'raw', raw_count,
            'standardized', standardized_count,
            'clean', clean_count,
            'master', {master_count_expr}
        ) AS (stage, row_count)""")
