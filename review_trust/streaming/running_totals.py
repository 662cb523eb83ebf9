"""Running aggregate tables, maintained by upserting the rows that each micro-batch changes.

Each batch is partially aggregated before the shuffle, so hot keys do not cause skew. Replays are
idempotent: a replayed batch either upserts the same totals or is skipped based on its batch id.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from review_trust.functions.columns import named
from review_trust.functions.dates import LATE_AFTER_DAYS, is_late_arrival, month_start
from review_trust.functions.scores import DEFAULT_WEIGHTS, Weights
from review_trust.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    count_rows_by_stage,
    usable_reviews,
)
from review_trust.operators.sentiment import Scorer
from review_trust.operators.trust import product_scores, aggregate_review_totals
from review_trust.runtime.scratch import spill
from review_trust.sources.upserts import KeyedTable
from review_trust.streaming.deliveries import StreamSettings

PRODUCT_KEYS = ("product_id",)
CATEGORY_MONTH_KEYS = ("product_category", "month_start")
STAGE_COUNT_KEYS = ("arrival_date",)

_PRODUCT_COLUMNS = (
    "product_id",
    "review_count",
    "last_review_date",
    "average_product_rating",
    "bert_sentiment_score",
    "final_product_score",
)
_STORED_TOTALS = {
    "review_count": "review_count",
    "rating_sum": "bigint(round(review_count * average_product_rating))",
    "sentiment_sum": "review_count * bert_sentiment_score",
    "latest": "last_review_date",
}


def track_product_trust(
    deliveries: DataFrame,
    scorer: Scorer,
    table: KeyedTable,
    settings: StreamSettings,
    weights: Weights = DEFAULT_WEIGHTS,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Incrementally update each product's review count, latest review date and trust score.

    State lives in the target table: each batch's totals are added to its products' stored totals.
    """
    _require_keys(table, PRODUCT_KEYS)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_mark() == batch_id:
            return
        totals = aggregate_review_totals(
            scorer.score(batch_df), PRODUCT_KEYS, latest="max(review_date)"
        )
        if table.exists():
            totals = spill(totals)
            existing = table.read(matching=totals.select(*PRODUCT_KEYS))
            totals = totals.unionByName(
                existing.select(*PRODUCT_KEYS, *named(**_STORED_TOTALS))
            )
        scores = product_scores(totals, weights, last_review_date="max(latest)")
        table.upsert(scores.select(*_PRODUCT_COLUMNS), batch_id)

    required_columns = ("product_id", "star_rating", "review_date", "review_body")
    reviews = usable_reviews(deliveries, rules).select(*required_columns)
    return settings.for_each_batch("product_trust", reviews, table.folder, upsert_batch)


def track_category_months(
    deliveries: DataFrame,
    table: KeyedTable,
    late_folder: str,
    settings: StreamSettings,
    late_after_days: int = LATE_AFTER_DAYS,
    rules: CleaningRules = DEFAULT_RULES,
) -> list[StreamingQuery]:
    """Maintain counts and mean on-time rating per category and month; append late reviews to a folder.

    Lateness depends only on a review's own two dates, so an outlier cannot make other reviews late.
    """
    is_late = is_late_arrival(late_after_days)
    reviews = usable_reviews(deliveries, rules)
    month_key = named(month_start=month_start("review_date"))
    monthly_stats = reviews.groupBy("product_category", *month_key).agg(
        *named(
            on_time_count=f"count_if(NOT {is_late})",
            late_count=f"count_if({is_late})",
            avg_rating=f"avg(star_rating) FILTER (WHERE NOT {is_late})",
        )
    )
    return [
        _start_upsert_stream(
            "category_months", monthly_stats, CATEGORY_MONTH_KEYS, table, settings
        ),
        settings.append_files("late_reviews", reviews.filter(is_late), late_folder),
    ]


def track_stage_counts(
    deliveries: DataFrame,
    table: KeyedTable,
    settings: StreamSettings,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain the number of rows that reach each cleaning stage, per arrival date."""
    counts = count_rows_by_stage(
        deliveries, rules, arrival_date="CAST(arrived_at AS DATE)"
    )
    return _start_upsert_stream(
        "stage_counts", counts, STAGE_COUNT_KEYS, table, settings
    )


def _start_upsert_stream(
    name: str,
    agg_df: DataFrame,
    keys: tuple[str, ...],
    table: KeyedTable,
    settings: StreamSettings,
) -> StreamingQuery:
    """Upsert the aggregates that each batch updates. Spark's state store holds the totals."""
    _require_keys(table, keys)
    return settings.for_each_batch(name, agg_df, table.folder, table.upsert)


def _require_keys(table: KeyedTable, keys: tuple[str, ...]) -> None:
    if tuple(table.keys) != keys:
        raise ValueError(f"The table must be keyed by {keys}, not {table.keys}")
