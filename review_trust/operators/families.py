"""Product families: connected components of parent ids linked by shared products."""

from pyspark.sql import DataFrame

from review_trust.functions.columns import named
from review_trust.functions.scores import DEFAULT_WEIGHTS, Weights
from review_trust.operators.components import connected_components
from review_trust.operators.skew import lookup
from review_trust.operators.trust import (
    PRODUCT_AND_PARENT,
    TOTAL_COLUMNS,
    rollup_totals,
    aggregate_review_totals,
)
from review_trust.runtime.scratch import checkpoint


def compute_family_scores(
    scored: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return each parent's family id (the smallest member id) and the family's size and score."""
    totals = checkpoint(
        aggregate_review_totals(scored, PRODUCT_AND_PARENT).filter(
            "product_parent IS NOT NULL"
        )
    )
    # Link each product's parents to the smallest one to connect them without generating all pairs.
    min_parents = totals.groupBy("product_id").agg(*named(root="min(product_parent)"))
    links = (
        lookup(totals, min_parents, ["product_id"])
        .select(*named(node="product_parent"), "root")
        .filter("root < node")
        .distinct()
    )
    roots = connected_components(links).withColumnRenamed("node", "product_parent")
    members = checkpoint(
        rollup_totals(totals, ["product_parent"])
        .join(roots, "product_parent", "left")
        .select(
            "product_parent",
            *named(family_id="coalesce(root, product_parent)"),
            *TOTAL_COLUMNS
        )
    )
    families = members.groupBy("family_id").agg(
        *named(
            family_parents="count(*)",
            family_reviews="sum(review_count)",
            family_score=weights.of_totals(),
        )
    )
    return lookup(members, families, ["family_id"]).select(
        "product_parent", *families.columns
    )
