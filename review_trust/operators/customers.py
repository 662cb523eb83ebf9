"""Customer rating profiles, and product ratings adjusted for customer bias."""

from pyspark.sql import DataFrame

from review_trust.functions.columns import double, named
from review_trust.functions.scores import DEFAULT_WEIGHTS, Weights, clamp_score
from review_trust.operators.skew import HotKeys, lookup
from review_trust.operators.trust import rollup_totals, aggregate_review_totals
from review_trust.runtime.scratch import checkpoint
from review_trust.schema import STARS

_PASSES_PER_CHECKPOINT = 2
_PARTITION_HEADROOM = 8


def build_customer_profiles(reviews: DataFrame) -> DataFrame:
    """Compute each customer's activity and mean absolute deviation from others' mean rating.

    The leave-one-out mean subtracts the customer's contribution from the product totals, which
    avoids a self-join on reviews.
    """
    pairs = checkpoint(
        reviews.groupBy("customer_id", "product_id").agg(
            *named(
                own_count="count(*)",
                own_sum="sum(star_rating)",
                verified="count_if(verified_purchase = 'Y')",
                **{
                    f"stars_{stars}": f"count_if(star_rating = {stars})"
                    for stars in STARS
                },
            )
        )
    )
    product_totals = pairs.groupBy("product_id").agg(
        *named(all_count="sum(own_count)", all_sum="sum(own_sum)")
    )
    distance = " + ".join(f"stars_{stars} * abs({stars} - others)" for stars in STARS)
    customer_stats = (
        lookup(pairs.filter("customer_id IS NOT NULL"), product_totals, ["product_id"])
        .select(
            "*", *named(others="try_divide(all_sum - own_sum, all_count - own_count)")
        )
        .groupBy("customer_id")
        .agg(
            *named(
                review_count="sum(own_count)",
                product_count="count(*)",
                verified_count="sum(verified)",
                avg_rating="sum(own_sum) / sum(own_count)",
                avg_distance=f"sum({distance}) / sum(own_count) FILTER (WHERE others IS NOT NULL)",
            )
        )
    )
    max_daily_counts = (
        reviews.groupBy("customer_id", "review_date")
        .count()
        .groupBy("customer_id")
        .agg(*named(busiest_day_count="max(count)"))
    )
    return customer_stats.join(max_daily_counts, "customer_id").select(
        "customer_id",
        "review_count",
        "product_count",
        "verified_count",
        "avg_rating",
        "busiest_day_count",
        "avg_distance",
    )


def compute_leniency_adjusted_scores(
    scored: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    passes: int = 10,
    damping: float = 5,
) -> DataFrame:
    """Compute each product's rating and score, adjusted for customer leniency bias.

    Fits `stars = global mean + product offset + customer offset` by alternating least squares.
    `damping` shrinks the offsets of products and customers with few reviews toward zero.
    """
    if passes < 1:
        raise ValueError(f"passes must be at least 1, not {passes}")
    totals = checkpoint(aggregate_review_totals(scored, ["product_id", "customer_id"]))
    global_mean = double(
        totals.selectExpr("sum(rating_sum) / sum(review_count)").first()[0]
    )
    pairs = totals.select(
        "product_id",
        "customer_id",
        "review_count",
        *named(surplus=f"rating_sum - {global_mean} * review_count"),
    )
    offsets = _update_offsets(
        pairs.select("*", *named(shift="0D")), "product_id", damping
    )
    with (
        _PairsByKey(
            pairs.filter("customer_id IS NOT NULL"), "product_id"
        ) as by_product,
        _PairsByKey(pairs, "customer_id") as by_customer,
    ):
        for remaining_passes in reversed(range(passes - 1)):
            customer_offsets = _update_offsets(
                by_product.joined(offsets), "customer_id", damping
            )
            offsets = _update_offsets(
                by_customer.joined(customer_offsets), "product_id", damping
            )
            if remaining_passes % _PASSES_PER_CHECKPOINT == 0:
                offsets = checkpoint(offsets)
    adjusted_rating = clamp_score(f"{global_mean} + shift")
    return (
        rollup_totals(totals, ["product_id"])
        .join(offsets, "product_id")
        .select(
            "product_id",
            "review_count",
            *named(
                adjusted_rating=adjusted_rating,
                adjusted_score=weights.blend(
                    adjusted_rating, "sentiment_sum / review_count"
                ),
            ),
        )
    )


def _update_offsets(pairs: DataFrame, key: str, damping: float) -> DataFrame:
    """Recompute the offset (`shift`) per `key`, holding the other side's offsets fixed."""
    residual_sum = "sum(surplus - review_count * coalesce(shift, 0))"
    return pairs.groupBy(key).agg(
        *named(shift=f"{residual_sum} / (sum(review_count) + {double(damping)})")
    )


class _PairsByKey:
    """Caches salted, partitioned and sorted pairs, so that each join shuffles only the offsets.

    Cached blocks lost to executor failure are recomputed from the upstream checkpoint.
    """

    def __init__(self, pairs: DataFrame, key: str):
        self._hot = HotKeys.find(pairs, [key])
        join_keys = self._hot.join_columns
        # AQE does not coalesce cached partitions, so request fewer for small inputs.
        max_partitions = int(
            pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitions = min(
            max_partitions, _PARTITION_HEADROOM * max(pairs.rdd.getNumPartitions(), 1)
        )
        salted = self._hot.salt(pairs)
        self._rows = salted.repartition(partitions, *join_keys).sortWithinPartitions(
            *join_keys
        )

    def __enter__(self) -> "_PairsByKey":
        self._rows.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._rows.unpersist()

    def joined(self, offsets: DataFrame) -> DataFrame:
        return self._rows.join(
            self._hot.replicate(offsets), self._hot.join_columns, "left"
        )
