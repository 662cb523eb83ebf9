"""Data quality checks: column profiles, rule violations, duplicates and delivery metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from review_trust.functions.columns import fingerprint, named
from review_trust.functions.dates import LATE_AFTER_DAYS, is_late_arrival, month_start
from review_trust.functions.parsing import parse_date_strict
from review_trust.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    with_rejection_reason,
)
from review_trust.operators.skew import lookup
from review_trust.runtime.scratch import spill
from review_trust.schema import REVIEW_COLUMNS

# Maps each row-level rule to the SQL predicate that identifies a violation.
_VIOLATION_PREDICATES = {
    "review_id_present": "review_id IS NULL",
    "parent_present": "product_parent IS NULL",
    "votes_valid": "(helpful_votes >= 0 AND total_votes >= 0) IS NOT TRUE",
    "helpful_within_total": "helpful_votes > total_votes",
    "flags_valid": "(vine IN ('Y', 'N') AND verified_purchase IN ('Y', 'N')) IS NOT TRUE",
    "date_not_future": "review_date > CAST(arrived_at AS DATE)",
}


def profile_columns(
    df: DataFrame, columns: Sequence[str] = REVIEW_COLUMNS
) -> DataFrame:
    """Compute null, blank and distinct counts, maximum length and mode per string column.

    Distinct counts are exact.
    """
    grouped = df.unpivot([], list(columns), "column_name", "value").groupBy(
        "column_name", "value"
    )
    # Add a zero-count row per column so that every column is profiled even if the table is empty.
    names = ", ".join(f"'{name}'" for name in columns)
    placeholders = df.sparkSession.sql(
        f"SELECT explode(array({names})), string(NULL), 0L"
    )
    return (
        grouped.count()
        .union(placeholders)
        .groupBy("column_name")
        .agg(
            *named(
                null_count="sum(IF(value IS NULL, count, 0))",
                blank_count="sum(IF(trim(value) = '', count, 0))",
                distinct_count="count(value)",
                max_length="max(length(value))",
                top_value="min_by(value, struct(-count, value)) FILTER (WHERE value IS NOT NULL)",
                top_count="max(count) FILTER (WHERE value IS NOT NULL)",
            )
        )
    )


def count_rule_violations(standardized: DataFrame) -> DataFrame:
    """Count the rows that violate each rule that cleaning assumes but does not enforce."""
    failures = ", ".join(
        f"'{rule}', count_if({predicate})"
        for rule, predicate in _VIOLATION_PREDICATES.items()
    )
    row_checks = standardized.agg(
        *named(checked_rows="count(*)", failures=f"map({failures})")
    )
    duplicate_count = (
        "coalesce(sum(count) FILTER (WHERE count > 1 AND review_id IS NOT NULL), 0)"
    )
    uniqueness_check = (
        standardized.groupBy("review_id")
        .count()
        .agg(
            *named(
                checked_rows="coalesce(sum(count), 0)",
                failures=f"map('review_id_unique', {duplicate_count})",
            )
        )
    )
    return (
        row_checks.unionByName(uniqueness_check)
        .selectExpr("checked_rows", "explode(failures) AS (rule_name, failed_rows)")
        .select(
            "rule_name", "checked_rows", "failed_rows", *named(passed="failed_rows = 0")
        )
    )


def find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return duplicate review IDs with their row, version and delivery counts.

    IDs are counted first so that the distinct counts run only on the few duplicates.
    Versions are compared by fingerprint to avoid shuffling review text.
    """
    rows_with_id = raw.filter("review_id IS NOT NULL")
    duplicates = spill(
        rows_with_id.groupBy("review_id").count().filter("count > 1").drop("count")
    )
    versions = rows_with_id.select(
        "review_id", "arrived_at", *named(version=fingerprint(REVIEW_COLUMNS))
    )
    return (
        lookup(versions, duplicates, ["review_id"], "inner")
        .groupBy("review_id")
        .agg(
            *named(
                row_count="count(*)",
                version_count="count(DISTINCT version)",
                delivery_count="count(DISTINCT arrived_at)",
                first_arrival="CAST(min(arrived_at) AS DATE)",
                last_arrival="CAST(max(arrived_at) AS DATE)",
            )
        )
    )


def compute_delivery_quality(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    late_after_days: int = LATE_AFTER_DAYS,
    lookback_months: int = 6,
) -> DataFrame:
    """Count rejected and late rows per arrival month.

    `jumped` flags a rejection rate more than twice that of the preceding `lookback_months`.
    """
    is_late = is_late_arrival(
        late_after_days, parse_date_strict("review_date", rules.date_pattern)
    )
    monthly_counts = (
        with_rejection_reason(raw, rules)
        .groupBy(*named(month=month_start("arrived_at")))
        .agg(
            *named(
                delivered="count(*)",
                rejected="count(reason)",
                late=f"count_if(reason IS NULL AND {is_late})",
            )
        )
    )
    # Explode each month by offset (`age`) so it contributes to the following months' baselines.
    trend = (
        monthly_counts.select(
            "*", *named(age=f"explode(sequence(0, {lookback_months:d}))")
        )
        .groupBy(*named(month_start="add_months(month, age)"))
        .agg(
            *named(
                row_count="sum(delivered) FILTER (WHERE age = 0)",
                rejected_count="sum(rejected) FILTER (WHERE age = 0)",
                late_count="sum(late) FILTER (WHERE age = 0)",
                prior_rows="sum(delivered) FILTER (WHERE age > 0)",
                prior_rejected="sum(rejected) FILTER (WHERE age > 0)",
            )
        )
        .filter("row_count IS NOT NULL")
    )
    is_rejection_spike = """CAST(rejected_count AS DECIMAL(19)) * prior_rows
        > CAST(2 * prior_rejected AS DECIMAL(19)) * row_count"""
    return trend.select(
        "*",
        *named(
            rejected_share="rejected_count / row_count",
            prior_share="prior_rejected / prior_rows",
            jumped=f"({is_rejection_spike}) IS TRUE",
        ),
    ).drop("prior_rows", "prior_rejected")
