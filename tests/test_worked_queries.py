"""Query edge-case tests on small synthetic datasets with hand-calculated expected results."""

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime

import pyarrow as pa
import pytest

from review_trust.models.token_weights import WEIGHT_COLUMNS
from review_trust.queries import available_queries
from tests.support.compare import assert_rows
from tests.support.tables import SCHEMAS, raw_table, make_review, write_tables

# The test model gives each word a sentiment score exactly equal to the number it spells.
WORDS = ["one", "two", "three", "four", "five"]


def rated(stars: int, product: str = "P1", parent: str | None = "A", **fields) -> dict:
    """Build a review whose default body matches its star rating, so that it scores `stars`."""
    fields = {"review_body": WORDS[stars - 1]} | fields
    return make_review(
        star_rating=stars, product_id=product, product_parent=parent, **fields
    )


def json_line(stars: int, product: str, parent: str) -> dict:
    fields = {
        "asin": product,
        "parent_asin": parent,
        "rating": stars,
        "text": WORDS[stars - 1],
    }
    return {"line_text": json.dumps(fields | {"timestamp": 0})}


@dataclass(frozen=True)
class Case:
    reviews: list[dict]
    expected: list[tuple]
    where: str = "true"


OTHER_TABLES = {
    "sentiment_model": [
        {"token": word}
        | {column: 99.0 * (column == target_column) for column in WEIGHT_COLUMNS}
        for word, target_column in zip(WORDS, WEIGHT_COLUMNS)
    ],
    "json_reviews": [
        json_line(1, "P1", "G1"),
        json_line(3, "P1", "G1"),
        json_line(5, "P2", "G2"),
        json_line(4, "P3", "unlisted"),
    ],
    "product_listings": [
        {"listing_id": 1, "parent_asin": "G1", "store": "Old", "categories": ["Old"]},
        {
            "listing_id": 2,
            "parent_asin": "G1",
            "store": "Acme ",
            "categories": ["Home", "Pans"],
        },
        {
            "listing_id": 3,
            "parent_asin": "G2",
            "store": "ACME",
            "categories": ["Home", None, "X"],
        },
    ],
}

MULTI_YEAR_REVIEWS = [
    rated(5, review_date="2013-12-31"),
    *[rated(2, review_date="2014-01-01")] * 2,
    rated(5, review_date="2014-12-31"),
    rated(1, review_date="1970-01-01"),
    rated(1, marketplace="UK"),
]
# The two spikes in review volume are 30 days apart for P1 and 31 days apart for P2.
BURST_REVIEWS = [
    *[rated(5, review_date="2014-03-01")] * 5,
    *[rated(1, review_date="2014-03-31")] * 5,
    *[rated(2, "P2", review_date="2014-03-01")] * 5,
    *[rated(4, "P2", review_date="2014-04-01", verified_purchase="y")] * 5,
    *[rated(3, "P3")] * 4,
]
REVIEWS_WITH_VOTES = [
    *(rated(5, helpful_votes=votes, total_votes="x") for votes in (0, 0, 0, 4)),
    *(
        rated(5, helpful_votes=votes, total_votes="x", product_category="Toys")
        for votes in (2, 4, 10, 30)
    ),
]
MISMATCHED_REVIEWS = [
    rated(5),
    rated(5, review_body="two three"),
    rated(5, review_body="three"),
    rated(1, review_body="two"),
    rated(1, review_body=""),
]

CASES = {
    "yearly_review_trend": Case(
        MULTI_YEAR_REVIEWS, [(1970, 1, 1.0), (2013, 1, 5.0), (2014, 3, 3.0)]
    ),
    "monthly_review_trend": Case(
        MULTI_YEAR_REVIEWS,
        [(1970, 1, 1, 1.0), (2013, 12, 1, 5.0), (2014, 1, 2, 2.0), (2014, 12, 1, 5.0)],
    ),
    "verified_rating_comparison": Case(
        [
            rated(5),
            rated(4),
            rated(1, verified_purchase="y"),
            rated(2, verified_purchase=None),
        ],
        [("Y", 2, 4.5), ("y", 1, 1.0), (None, 1, 2.0)],
    ),
    "category_sentiment_trend": Case(
        [
            rated(5),
            rated(5, review_body=None),
            rated(2, product_category=" "),
            rated(1, product_category=None),
        ],
        [("Home", 2014, 2, 4.0), ("", 2014, 1, 2.0), ("unknown", 2014, 1, 1.0)],
    ),
    "dashboard_totals": Case(
        [rated(5), rated(5), rated(2, customer_id=None, verified_purchase=None)],
        [
            (category, year, *metrics)
            for category in ("Home", None)
            for year in (2014, None)
            for metrics in [
                (True, 2, 1, 5.0, 5.0),
                (False, 1, 0, 2.0, 2.0),
                (None, 3, 1, 4.0, 4.0),
            ]
        ],
    ),
    "vine_rating_comparison": Case(
        [
            *(rated(5, vine="Y"), rated(1), rated(3)),
            *(rated(3, "P2", vine="Y"), rated(3, "P2", vine="Y"), rated(4, "P2")),
            *(rated(1, "P3", vine="Y"), rated(1, "P3", vine="n")),
        ],
        [("Home", 2, 3, 3, 4.0, 3.0)],
    ),
    "product_trust_history": Case(
        [
            rated(1, review_date="2013-01-31"),
            rated(3, review_date="2013-12-01"),
            rated(5, review_date="2014-01-01"),
        ],
        [
            ("P1", date(2013, 1, 1), 1, 1, 1.0, 1.0),
            ("P1", date(2013, 12, 1), 1, 2, 2.0, 2.0),
            ("P1", date(2014, 1, 1), 1, 3, 3.0, 4.0),
        ],
    ),
    "company_trust_by_year": Case(
        [
            rated(4, review_date="2010-05-05"),
            rated(5, review_date="2011-05-05"),
            rated(1, parent=None, review_date="2011-05-05"),
            rated(2, review_date="2013-05-05"),
            rated(2),
        ],
        [
            ("A", 2010, 1, 4.0, None, None),
            ("A", 2011, 1, 3.6, 4.0, "down"),
            ("A", 2013, 1, 2.0, None, None),
            ("A", 2014, 1, 2.0, 2.0, "same"),
        ],
    ),
    "review_bursts": Case(
        BURST_REVIEWS,
        [
            ("P1", date(2014, 3, 1), 5, 0, 5.0, 5),
            ("P2", date(2014, 3, 1), 5, 0, 2.0, 5),
            ("P2", date(2014, 4, 1), 5, 0, 4.0, 0),
        ],
    ),
    "burst_free_trust": Case(
        BURST_REVIEWS, [("P1", 1, 5, 10, 3.0, 1.0), ("P2", 2, 10, 10, 3.0, None)]
    ),
    "published_score_changes": Case(
        [
            *(rated(5), rated(1, arrived_at=datetime(2015, 1, 1))),
            *(rated(3, "P2"), rated(3, "P2", arrived_at=datetime(2015, 1, 1))),
            rated(4, "P3", arrived_at=datetime(2015, 1, 1)),
            rated(4, "P4", arrived_at=datetime(2014, 12, 31, 23, 59)),
        ],
        [("P1", 5.0, 3.0, "down", 1), ("P3", None, 4.0, "new", 1)],
    ),
    "two_source_product_trust": Case(
        [rated(5), rated(2, "P0")],
        [
            ("P0", 1, 0, 2.0, None, 2.0),
            ("P1", 1, 2, 5.0, 2.0, 3.0),
            ("P2", 0, 1, None, 5.0, 5.0),
            ("P3", 0, 1, None, 4.0, 4.0),
        ],
    ),
    "brand_trust_scores": Case(
        [], [("acme", 3, 2, 3.0, 3.0, 3.0), (None, 1, 1, 4.0, 4.0, 4.0)]
    ),
    "category_tree_trust": Case([], [("Home", 1, 3, 3.0), ("Home > Pans", 2, 2, 2.0)]),
    "raw_column_profile": Case(
        [
            make_review(vine=None, product_title=title)
            for title in ("b", "b", "Z", "Z", "", "   ", None)
        ],
        [("vine", 7, 0, 0, None, None, None), ("product_title", 1, 2, 4, 3, "Z", 2)],
        where="column_name IN ('vine', 'product_title')",
    ),
    "review_rule_validation": Case(
        [
            make_review(review_id=None, helpful_votes=1, review_date="2014-06-02"),
            make_review(review_id=None, total_votes="x", review_date="2014-06-03"),
            make_review(helpful_votes=-1, vine="n"),
            make_review(marketplace="UK"),
            make_review(product_id=None, product_parent=None),
        ],
        [
            ("review_id_present", 4, 2, False),
            ("parent_present", 4, 0, True),
            ("review_id_unique", 4, 2, False),
            ("votes_valid", 4, 2, False),
            ("helpful_within_total", 4, 1, False),
            ("flags_valid", 4, 1, False),
            ("date_not_future", 4, 1, False),
        ],
    ),
    "repeated_review_ids": Case(
        [
            *(
                make_review(vine=None),
                make_review(vine=""),
                make_review(vine="", arrived_at=datetime(2015, 1, 1)),
            ),
            *(
                make_review(review_id=None),
                make_review(review_id=None),
                make_review(review_id="r1"),
            ),
        ],
        [("R1", 3, 2, 2, date(2014, 6, 2), date(2015, 1, 1))],
    ),
    "product_attribute_conflicts": Case(
        [
            *(
                rated(5, parent=parent, product_title=None)
                for parent in ("a", "B", None, None)
            ),
            *(
                rated(5, "P2"),
                rated(5, "P2", product_category=None, product_title=" Kettle"),
            ),
        ],
        [("P1", 2, 0, 1, "B", None, "Home")],
    ),
    "vote_clipping_report": Case(
        REVIEWS_WITH_VOTES,
        [
            ("helpful_votes", 8, 0, 4, 10.0, 1, 20.0, 30),
            ("total_votes", 0, None, None, None, 0, 0.0, None),
        ],
    ),
    "category_vote_fences": Case(
        REVIEWS_WITH_VOTES,
        [
            ("Home", "helpful_votes", 0, 0, 0.0, 1, 0),
            ("Toys", "helpful_votes", 2, 10, 22.0, 1, 1),
        ],
    ),
    "delivery_quality_trend": Case(
        [
            *(make_review(arrived_at=datetime(2014, 6, day)) for day in (2, 8, 9)),
            make_review(arrived_at=datetime(2014, 6, 30), marketplace="UK"),
            *(
                make_review(arrived_at=datetime(2014, 12, 1), star_rating=stars)
                for stars in (5, None)
            ),
            make_review(arrived_at=datetime(2015, 7, 1)),
            make_review(arrived_at=datetime(2015, 8, 1), product_id=None),
        ],
        [
            (date(2014, 6, 1), 4, 1, 1, 0.25, None, False),
            (date(2014, 12, 1), 2, 1, 1, 0.5, 0.25, False),
            (date(2015, 7, 1), 1, 0, 1, 0.0, None, False),
            (date(2015, 8, 1), 1, 1, 0, 1.0, 0.0, True),
        ],
    ),
    "sentiment_rating_confusion": Case(
        MISMATCHED_REVIEWS, [(5, 5, 1, 1 / 3), (5, 3, 2, 2 / 3), (1, 2, 1, 1.0)]
    ),
    "sentiment_rating_agreement": Case(
        [
            *(
                rated(5, review_body="two"),
                rated(2, review_body="three"),
                rated(1, review_body=""),
            ),
            *(
                rated(stars, product_category="Toys", review_body="four")
                for stars in (4, 5)
            ),
        ],
        [("Home", 2, 2.0, 1, -1.0), ("Toys", 2, 0.5, 2, None)],
    ),
    "overrated_products": Case(
        [
            *[rated(5, review_body="three")] * 5,
            *[rated(5, "gap of 1", review_body="four")] * 5,
            *[rated(5, "four texts", review_body="one")] * 4,
            rated(5, "four texts", review_body=None),
        ],
        [("P1", 5, 5.0, 3.0, 2.0)],
    ),
    "truncation_effect": Case(
        [
            make_review(review_body=body)
            for body in ("five".ljust(1000) + "one".ljust(250), "é" * 1000)
        ],
        [("R1", "P1", 1250, 2, 5.0, 4.2)],
    ),
    "whole_text_trust": Case(
        [
            rated(5, review_body="?" * 600 + " one"),
            rated(5, "P2", review_body=" " * 1000 + "two " * 250),
        ],
        [("P1", 1, 5.0, 1.0, 3.8), ("P2", 1, 5.0, 2.5, 4.25)],
    ),
    "model_vocabulary_gaps": Case(
        [rated(5, review_body="Café café five!"), rated(2, review_body="CAFÉ cafe")],
        [("café", 3, 2, 3.5), ("!", 1, 1, 5.0), ("cafe", 1, 1, 2.0)],
    ),
    "category_complaint_terms": Case(
        [
            rated(1, review_body="Rust, rust2 bad"),
            rated(2, review_body="dent"),
            rated(1, review_body="bad", product_category="Toys"),
            rated(1, review_body=None, product_category="Toys"),
            rated(3, review_body="rust"),
        ],
        [("Home", 1, "dent", 1, 0.5), ("Home", 2, "rust", 1, 0.5)],
    ),
    "weight_sensitivity": Case(
        [rated(5, review_body="one"), rated(3, "P2")],
        [
            *(("P1", 0, 1.0, 2, -1), ("P1", 30, 2.2, 2, -1), ("P1", 50, 3.0, 1, 0)),
            *(("P1", 70, 3.8, 1, 0), ("P1", 100, 5.0, 1, 0)),
            *(("P2", 0, 3.0, 1, 1), ("P2", 30, 3.0, 1, 1), ("P2", 50, 3.0, 1, 1)),
            *(("P2", 70, 3.0, 2, 0), ("P2", 100, 3.0, 2, 0)),
        ],
    ),
    "top_products_per_category": Case(
        [
            *[rated(4, "a"), rated(4, "B"), rated(4, "c"), rated(5, "d")] * 5,
            rated(4, "c"),
            *[rated(5, "e")] * 4,
            *[rated(1, "d", product_category="Toys")] * 3,
        ],
        [
            ("Home", 1, "c", 6, 4.0),
            ("Home", 2, "B", 5, 4.0),
            ("Home", 3, "a", 5, 4.0),
            ("Home", 4, "d", 5, 3.5),
        ],
    ),
    "company_leaderboard": Case(
        [
            rated(5),
            rated(3, "P2"),
            rated(4, "P3", "B"),
            rated(1, "P4", "C"),
            rated(5, "P5", None),
        ],
        [
            ("A", 2, 2, 4.0, 1, 1.0),
            ("B", 1, 1, 4.0, 1, 1.0),
            ("C", 1, 1, 1.0, 3, 1 / 3),
        ],
    ),
    "company_weakest_product": Case(
        [rated(5), rated(2, "p2"), rated(2, "P3"), rated(1, "P4", "B")],
        [("A", 3.0, "P3", 1, 3.5)],
    ),
    "product_trust_cards": Case(
        [
            rated(5, review_id=None, helpful_votes=99),
            rated(5, review_id="older", helpful_votes=9, review_date="2014-01-01"),
            rated(2, review_id="newer", helpful_votes=9, product_title="Pot"),
            rated(1, "P2", None, review_id=None, product_title=None),
        ],
        [
            ("P1", "Kettle", "A", 4.0, 4.0, [0, 1, 0, 0, 2], "newer"),
            ("P2", None, None, 1.0, None, [1, 0, 0, 0, 0], None),
        ],
    ),
    "verified_only_trust": Case(
        [
            rated(5),
            rated(1, verified_purchase=None),
            rated(2, "P2", verified_purchase="y"),
        ],
        [("P1", 2, 1, 3.0, 5.0, 1.0), ("P2", 1, 0, 2.0, None, 2.0)],
    ),
    # The quartiles of -3, 0, 2, 2 and 50 are 0 and 2, so votes are capped at 5.
    "helpful_weighted_trust": Case(
        [
            *(
                rated(1, helpful_votes=-3),
                rated(1, helpful_votes="x"),
                rated(5, helpful_votes=50),
            ),
            *(rated(3, "P2", helpful_votes=votes) for votes in (0, 2, 2)),
        ],
        [("P1", 8.0, 4.0, 4.0, 4.0), ("P2", 7.0, 3.0, 3.0, 3.0)],
    ),
    "one_voice_per_customer_trust": Case(
        [rated(5), rated(5), rated(2), *[rated(1, customer_id=None)] * 2],
        [("P1", 5, 3, 2.0)],
    ),
    # The future date is capped at the arrival date, exactly one half-life after the oldest review.
    "recency_weighted_trust": Case(
        [
            *[rated(2, review_date="2014-06-02")] * 1000,
            rated(5, review_date="2037-01-01"),
            *[rated(1, review_date="2013-06-02")] * 2,
        ],
        [("P1", 1003, 1002.0, 2007 / 1003, 2006 / 1002)],
    ),
    "trust_score_confidence": Case(
        [rated(3), rated(5), rated(1, "P2")],
        [("P1", 2, 4.0, 2.04, 5.0, 38 / 12), ("P2", 1, 1.0, None, None, 31 / 11)],
    ),
    "reviewer_profiles": Case(
        [
            *(
                rated(5),
                rated(4),
                rated(3, "P2", review_date="2014-01-01", verified_purchase="N"),
            ),
            *(rated(1, customer_id=None), rated(2, "P3", customer_id="C2")),
        ],
        [("C1", 3, 2, 2, 4.0, 2, 3.5), ("C2", 1, 1, 1, 2.0, 1, None)],
    ),
    "product_family_trust": Case(
        [
            *(
                rated(5, "P1", "c"),
                rated(5, "P1", "B"),
                rated(1, "P2", "B"),
                rated(1, "P2", "a"),
            ),
            *(rated(2, "P3", "D"), rated(5, "P3", None), rated(5, "P1", None)),
        ],
        [*((parent, "B", 3, 4, 3.0) for parent in "aBc"), ("D", "D", 1, 1, 2.0)],
    ),
    "latest_version_trust": Case(
        [
            *(rated(1, "P0"), rated(5, arrived_at=datetime(2015, 1, 1))),
            rated(1, arrived_at=datetime(2016, 1, 1), review_date=None),
            *(
                rated(2, review_id="R2", review_body=body)
                for body in ("two", "five", None)
            ),
            *[rated(1, review_id=None)] * 2,
        ],
        [("P0", 1, 0, 1.0, None), ("P1", 6, 4, 14.2 / 6, 2.25)],
    ),
    "marketplace_trust": Case(
        [
            *(rated(5), rated(5), rated(2, marketplace="us")),
            rated(1, "P2", marketplace=None, review_body="five"),
        ],
        [
            ("P1", "US", 2, 5.0, 5.0, 5.0, 5.0, 4.0),
            ("P1", "us", 1, 2.0, 2.0, 2.0, 5.0, 4.0),
            ("P2", None, 1, 1.0, 5.0, 2.2, None, 2.2),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    shared_tables = {
        key: pa.Table.from_pylist(rows, SCHEMAS[key])
        for key, rows in OTHER_TABLES.items()
    }
    queries = available_queries()

    def run_query(name: str, data_dir) -> list:
        data = write_tables(
            data_dir, shared_tables | {"raw_reviews": raw_table(CASES[name].reviews)}
        )
        return queries[name](spark, data).filter(CASES[name].where).collect()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert_rows(results[name].result(), CASES[name].expected)
