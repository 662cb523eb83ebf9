"""Extracts recurring complaint themes without language-specific word lists.

1. Cue terms are terms that are far more frequent in complaints than in other reviews.
   Category-specific cues ("rust") rank above generic ones ("awful").
2. A complaint's lead cue is the highest-ranked cue it contains.
3. A cue that mostly occurs in complaints with one other lead cue is merged into that cue's theme.
"""

from pyspark.sql import DataFrame

from review_trust.functions.columns import double, named
from review_trust.functions.scores import DEFAULT_WEIGHTS, Weights, round_score
from review_trust.functions.text import distinct_terms
from review_trust.operators.complaints import (
    IS_COMPLAINT,
    count_category_terms,
    count_terms,
)
from review_trust.operators.components import connected_components
from review_trust.operators.ordering import get_top_rows
from review_trust.operators.skew import lookup
from review_trust.runtime.scratch import spill

NO_THEME = "(none)"

_MIN_COMPLAINTS = 3
_MIN_LIFT = 3
# A term's category distribution is smoothed toward that of all complaints with _PRIOR_COMPLAINTS
# pseudo-counts. It must gain _MIN_GAIN nats over that baseline to count as category-specific.
_PRIOR_COMPLAINTS = 5
_MIN_GAIN = 4
_MERGE_SHARE = 0.5


def find_cue_terms(reviews: DataFrame) -> DataFrame:
    """Return each cue `term` with a `rank` sort key that puts the strongest cues first."""
    non_complaint_terms = count_terms(reviews.filter(f"NOT ({IS_COMPLAINT})"))
    non_complaint_count = (
        non_complaint_terms.filter("term IS NULL")
        .selectExpr("coalesce(max(count), 0)")
        .scalar()
    )
    # Use a leave-one-out estimate so that rare terms do not appear category-specific by chance.
    gain_expr = f"""complaint_count * ln(
        ((complaint_count - 1) * (term_count / expected) + {_PRIOR_COMPLAINTS})
        / (term_count - 1 + {_PRIOR_COMPLAINTS})
    )"""
    return (
        count_category_terms(reviews)
        .filter(f"term_count >= {_MIN_COMPLAINTS}")
        .groupBy("term", "term_count", "all_count")
        .agg(*named(gain=round_score(f"greatest(sum({gain_expr}), {_MIN_GAIN})")))
        .join(non_complaint_terms, "term", "left")
        .withColumn("other_reviews", non_complaint_count)
        .filter(
            f"term_count / all_count >= {_MIN_LIFT} * coalesce(count / other_reviews, 0)"
        )
        .select("term", *named(rank="struct(-gain AS gain, -term_count AS uses, term)"))
    )


def find_complaint_themes(
    reviews: DataFrame, max_label_terms: int = 20, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return complaint counts and their impact on the trust score, per category and theme.

    Each complaint is assigned exactly one theme, or `NO_THEME` if it has no cue. `trust_drag` is
    how much the rating component of the category's score would rise without those complaints. A
    theme can have any number of cues; `topic_terms` lists the top `max_label_terms` of them.
    """
    cues = spill(find_cue_terms(reviews))
    complaints = _with_cues(reviews.filter(IS_COMPLAINT), cues)
    themes = _group_cues(cues, complaints, max_label_terms)
    category_totals = reviews.groupBy("product_category").agg(
        *named(all_reviews="count(*)", all_stars="sum(star_rating)")
    )
    rating_without_theme = (
        "try_divide(all_stars - stars, all_reviews - complaint_count)"
    )
    rating_delta = f"{rating_without_theme} - all_stars / all_reviews"
    partition_clause = "PARTITION BY product_category"
    return (
        lookup(complaints, themes, ["lead"])
        .groupBy(
            "product_category",
            *named(topic=f"coalesce(topic, '{NO_THEME}')"),
            "topic_terms",
        )
        .agg(*named(complaint_count="count(*)", stars="sum(star_rating)"))
        .join(category_totals, "product_category")
        .select("*", *named(trust_drag=f"{double(weights.rating)} * ({rating_delta})"))
        .select(
            "product_category",
            *named(
                place=f"row_number() OVER ({partition_clause} ORDER BY trust_drag DESC, topic)"
            ),
            "topic",
            "topic_terms",
            "complaint_count",
            *named(
                complaint_share=f"complaint_count / sum(complaint_count) OVER ({partition_clause})"
            ),
            "trust_drag",
        )
    )


def _with_cues(complaints: DataFrame, cues: DataFrame) -> DataFrame:
    """Return each complaint's category, rating, `cues` in rank order, and top cue as `lead`."""
    columns = ["product_category", "star_rating"]
    # Materializing the generated IDs keeps them stable across downstream task retries.
    with_ids = complaints.select(
        *columns, *named(number="monotonically_increasing_id()", terms=distinct_terms())
    )
    terms = spill(
        with_ids.select(*columns, "number", *named(term="explode_outer(terms)"))
    )
    complaint_cues = (
        lookup(terms, cues, ["term"])
        .groupBy("number", *columns)
        .agg(*named(cues="sort_array(collect_list(rank)).term"))
    )
    return spill(complaint_cues.select(*columns, "cues", *named(lead="get(cues, 0)")))


def _group_cues(
    cues: DataFrame, complaints: DataFrame, max_label_terms: int
) -> DataFrame:
    """Cluster the cues and return each one as `lead`, with its `topic` and the top topic terms."""
    edges = (
        complaints.selectExpr("lead", "explode(cues) AS cue")
        .groupBy("cue", "lead")
        .count()
        .groupBy("cue")
        .agg(
            *named(
                uses="sum(count)",
                best="max(struct(count, lead)) FILTER (WHERE lead <> cue)",
            )
        )
        .filter(f"best.count >= {double(_MERGE_SHARE)} * uses")
        .select(*named(node="greatest(cue, best.lead)", root="least(cue, best.lead)"))
    )
    components = connected_components(edges).withColumnRenamed("node", "term")
    theme_cues = spill(
        cues.join(components, "term", "left").select(
            "rank", *named(theme="coalesce(root, term)")
        )
    )
    ranked_terms = "sort_array(collect_list(rank)).term"
    labels = (
        get_top_rows(theme_cues, max_label_terms, "rank", within=["theme"])
        .groupBy("theme")
        .agg(
            *named(
                topic="min(rank).term", topic_terms=f"array_join({ranked_terms}, ', ')"
            )
        )
    )
    labelled = lookup(theme_cues, labels, ["theme"])
    return labelled.select(*named(lead="rank.term"), "topic", "topic_terms")
