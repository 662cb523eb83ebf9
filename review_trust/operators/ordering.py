"""Top-N, rank and quantile operators that avoid sorting an entire group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from review_trust.functions.columns import double, named
from review_trust.functions.scores import round_score
from review_trust.operators.skew import lookup

_SCORE_BANDS_PER_POINT = 1000
_SKETCH_SHARDS = 256
_SKETCH_SLOTS = 2000


def get_top_rows(
    df: DataFrame, limit: int, order_by: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top `limit` rows by `order_by`, overall or per `within` group, ranked in `place`.

    Spark pushes the row number filter down as a per-task limit before the shuffle, provided
    `limit` is below `spark.sql.optimizer.windowGroupLimitThreshold`. The window itself
    processes only the top `limit` rows.
    """
    row_number = (
        f"row_number() OVER ({_partition_by_clause(within)} ORDER BY {order_by})"
    )
    return df.select(*named(place=row_number), "*").filter(f"place <= {limit:d}")


def with_running_total(
    histogram: DataFrame, keys: Sequence[str], value: str, weight: str, band: str
) -> DataFrame:
    """Add cumulative (`at_or_below`) and `total` weights to a histogram of `value` per `keys`.

    `band` must be a non-decreasing step function of the value. Running sums are computed within
    each band and across band totals, so no window exceeds one band's size or the band count.
    """
    banded = histogram.select("*", *named(_band=band))
    band_keys = [*keys, "_band"]
    offsets = (
        banded.groupBy(*band_keys)
        .agg(*named(_weight=f"sum({weight})"))
        .select(
            *band_keys,
            *named(
                _below=f"sum(_weight) OVER ({_partition_by_clause(keys)} ORDER BY _band) - _weight",
                total=f"sum(_weight) OVER ({_partition_by_clause(keys)})",
            ),
        )
    )
    band_running_sum = (
        f"sum({weight}) OVER ({_partition_by_clause(band_keys)} ORDER BY {value})"
    )
    return banded.join(offsets, band_keys, "left").select(
        *histogram.columns, "total", *named(at_or_below=f"_below + {band_running_sum}")
    )


def with_rank_and_cume_dist(
    df: DataFrame, score: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add the descending rank (`place`) and cumulative distribution (`share_at_or_below`).

    Only distinct scores are ranked, so ties share a rank. At six decimal places, a band holds at
    most 1,000 scores and there are about 4,000 bands, regardless of row count. `df` is read more
    than once.
    """
    keys = [*within, "_score"]
    keyed = df.select("*", *named(_score=round_score(score)))
    histogram = keyed.groupBy(*keys).count()
    band = f"floor(_score * {_SCORE_BANDS_PER_POINT})"
    ranks = with_running_total(histogram, within, "_score", "count", band).select(
        *keys,
        *named(
            place="total - at_or_below + 1", share_at_or_below="at_or_below / total"
        ),
    )
    return lookup(keyed, ranks, keys).drop("_score")


def estimate_weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    item: str,
    value: str,
    weight: str,
    shares: Mapping[str, float],
) -> DataFrame:
    """Estimate weighted quantiles per group, with a relative rank error within 1/2,000.

    Expects one row per `item` in each group. Returns the group's total `weight` and one column
    per entry in `shares`, which maps column names to quantile probabilities.

    Each group is sharded, and each shard is compressed into equal-weight buckets represented by
    their minimum value. The rank error per shard is less than one bucket, so the merged sketch,
    whose size per group is bounded, has the same relative error.
    """
    by_shard = _partition_by_clause([*keys, "_shard"])
    shard_cdf = f"sum({weight}) OVER ({by_shard} ORDER BY {value}) / sum({weight}) OVER ({by_shard})"
    sketch = (
        df.select("*", *named(_shard=f"pmod(xxhash64({item}), {_SKETCH_SHARDS})"))
        .select("*", *named(_slot=f"ceil({shard_cdf} * {_SKETCH_SLOTS})"))
        .groupBy(*keys, "_shard", "_slot")
        .agg(*named(_value=f"min({value})", _weight=f"sum({weight})"))
    )
    by_group = _partition_by_clause(keys)
    group_cdf = f"sum(_weight) OVER ({by_group} ORDER BY _value) / sum(_weight) OVER ({by_group})"
    quantiles = {
        name: f"min(_value) FILTER (WHERE _reached >= {double(probability)})"
        for name, probability in shares.items()
    }
    return (
        sketch.select("*", *named(_reached=group_cdf))
        .groupBy(*keys)
        .agg(*named(**{weight: "sum(_weight)"}, **quantiles))
    )


def _partition_by_clause(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)}" if keys else ""
