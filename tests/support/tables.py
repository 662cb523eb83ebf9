"""Test data builders. All reviews, names and malformed texts are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from review_trust.models.token_weights import WEIGHT_COLUMNS
from review_trust.operators.cleaning import usable_reviews
from review_trust.schema import REVIEW_COLUMNS
from review_trust.sources.tsv import HEADER

SCHEMAS = {
    "raw_reviews": pa.schema(
        [
            *((name, pa.string()) for name in REVIEW_COLUMNS),
            ("arrived_at", pa.timestamp("us")),
        ]
    ),
    "json_reviews": pa.schema({"line_id": pa.int64(), "line_text": pa.string()}),
    "product_listings": pa.schema(
        {
            "listing_id": pa.int64(),
            "parent_asin": pa.string(),
            "main_category": pa.string(),
            "categories": pa.list_(pa.string()),
            "store": pa.string(),
        }
    ),
    "sentiment_model": pa.schema(
        {"token": pa.string()} | dict.fromkeys(WEIGHT_COLUMNS, pa.float64())
    ),
}

TOKEN_WEIGHTS = {
    "good": (-1.0, -0.5, 0.0, 0.5, 1.0),
    "bad": (1.5, 0.5, 0.0, -0.5, -1.0),
    "fine": (-0.5, 0.0, 1.0, 0.25, -0.5),
    "größe": (0.0, 0.25, 0.0, 0.125, 0.0),
    "最高": (-2.0, -1.0, 0.0, 1.0, 2.0),
    "👍": (0.0, 0.0, 0.0, 0.5, 0.75),
    "!": (0.125, 0.0, -0.125, 0.0, 0.25),
    "_": (0.25, 0.0, 0.0, 0.0, 0.0),
    "superb": (-900.0, 0.0, 0.0, 0.0, 900.0),
}

EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "\t\u00a0\u2003",
    "GOOD, good_bad!",
    "Größe\u00a0fine\nbad",
    "最高。👍👍",
    "cafe\u0301 3½ x² \x1f",
    "bad \ufffd bad",
    "superb " * 5,
    "?" * 512 + " bad",
    "👍" + " " * 997 + "badly \ufffd",
    "good " * 200 + "bad\n" * 300 + "fine",
    "bad " * 500,
]


def make_review(**fields) -> dict:
    """Build a raw review that passes cleaning by default, overriding the given fields."""
    defaults = {
        "marketplace": "US",
        "customer_id": "C1",
        "review_id": "R1",
        "product_id": "P1",
        "product_parent": "A",
        "product_title": "Kettle",
        "product_category": "Home",
        "star_rating": "5",
        "helpful_votes": "0",
        "total_votes": "0",
        "vine": "N",
        "verified_purchase": "Y",
        "review_headline": "Headline",
        "review_body": "good",
        "review_date": "2014-06-01",
        "arrived_at": datetime(2014, 6, 2, 23, 30),
    }
    return defaults | {
        name: str(value) if type(value) is int else value
        for name, value in fields.items()
    }


def raw_table(rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), SCHEMAS["raw_reviews"])


def make_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    schema = ", ".join(
        [*(f"{name} string" for name in REVIEW_COLUMNS), "arrived_at timestamp_ntz"]
    )
    return spark.createDataFrame(raw_table(rows), schema)


def make_clean_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return usable_reviews(make_raw_df(spark, rows))


def weight_table(*extra_tokens: str) -> pa.Table:
    weights = TOKEN_WEIGHTS | dict.fromkeys(extra_tokens, TOKEN_WEIGHTS["good"])
    rows = [
        {"token": token, **dict(zip(WEIGHT_COLUMNS, row))}
        for token, row in weights.items()
    ]
    return pa.Table.from_pylist(rows, SCHEMAS["sentiment_model"])


def tsv_line(**fields) -> str:
    row = make_review(**fields)
    return "\t".join(row[name] or "" for name in REVIEW_COLUMNS)


def write_tsv(path: Path, lines: Iterable[str], header: str = HEADER) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\n".join([header, *lines]).encode())


def write_tables(output_dir: Path, tables: Mapping[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def empty_tables() -> dict[str, pa.Table]:
    return {name: schema.empty_table() for name, schema in SCHEMAS.items()}


def edge_case_tables(seed: int = 7) -> dict[str, pa.Table]:
    """Generate tables with dirty values across columns and low cardinality to force ties."""
    rng = random.Random(seed)
    reviews = [_random_review(rng) for _ in range(700)]
    reviews += rng.choices(reviews, k=80)
    reviews += [
        make_review(product_id="P3", review_date="2015-03-03", star_rating=1)
    ] * 9
    lines = [_random_json_line(rng) for _ in range(250)]
    rows = {
        "raw_reviews": reviews,
        "json_reviews": [
            {"line_id": i, "line_text": line}
            for i, line in enumerate(lines + lines[:20])
        ],
        "product_listings": [
            _random_listing(rng, listing_id) for listing_id in rng.sample(range(99), 20)
        ],
    }
    tables = {name: pa.Table.from_pylist(rows[name], SCHEMAS[name]) for name in rows}
    return tables | {"sentiment_model": weight_table()}


def _sample_with_edge_cases(rng: random.Random, typical_value, *edge_cases):
    return typical_value if rng.random() < 0.8 else rng.choice(edge_cases)


def _random_body(rng: random.Random) -> str | None:
    words = rng.choices(
        ["good", "bad", "fine", "lid", "Leak", "!"], k=rng.randint(1, 3)
    )
    return _sample_with_edge_cases(rng, " ".join(words), *EDGE_CASE_BODIES)


def _random_product_id(rng: random.Random) -> str | None:
    typical_id = "HOT" if rng.random() < 0.4 else f"P{rng.randrange(40)}"
    return _sample_with_edge_cases(
        rng, typical_id, None, "", "p1", "P1 ", "007", "Ｐ", "😀"
    )


def _random_review(rng: random.Random) -> dict:
    review_date = date(2013, 1, 1) + timedelta(rng.randrange(0, 960, 5))
    arrival_delay = timedelta(
        rng.choice([-2, 0, 1, 7, 8, 400]), rng.choice([0, 86_399])
    )
    edge_case_numbers = (
        None,
        "",
        "x",
        "-2",
        "4.7",
        ".5",
        " 3\t",
        "+2",
        "1e1",
        "4,5",
        "2147483648",
    )
    edge_case_dates = (
        None,
        "2015-02-30",
        "2015-8-3",
        " 2015-08-03",
        "0000-01-01",
        "1970-01-01",
        "2037-01-01",
    )
    return make_review(
        marketplace=_sample_with_edge_cases(
            rng, "US", "US", "US", "us", "US ", "UK", None
        ),
        customer_id=_sample_with_edge_cases(
            rng, f"C{rng.randrange(60)}", None, "", "HOT", "HOT"
        ),
        review_id=_sample_with_edge_cases(
            rng, f"R{rng.randrange(600)}", None, "", "r1", "HOT"
        ),
        product_id=(product_id := _random_product_id(rng)),
        product_parent=_sample_with_edge_cases(
            rng, f"A{sum(map(ord, product_id or '')) % 25}", None, None, "", "A1"
        ),
        product_title=_sample_with_edge_cases(
            rng, f"Title {product_id}", None, " Lamp ", "Lamp", "\tLamp\u00a0"
        ),
        product_category=_sample_with_edge_cases(
            rng, f"Cat{rng.randrange(14)}", None, "  ", " Cat1", "cat1", "unknown"
        ),
        star_rating=_sample_with_edge_cases(
            rng, rng.randint(1, 5), "0", "7", *edge_case_numbers
        ),
        helpful_votes=_sample_with_edge_cases(
            rng, rng.randrange(4), "70000", "-2147483648", *edge_case_numbers
        ),
        total_votes=_sample_with_edge_cases(
            rng, rng.randrange(7), "2147483647", *edge_case_numbers
        ),
        vine=_sample_with_edge_cases(rng, rng.choice("YNN"), None, "y"),
        verified_purchase=_sample_with_edge_cases(
            rng, rng.choice("YN"), None, "y", "true"
        ),
        review_headline=_sample_with_edge_cases(rng, "Headline", None, ""),
        review_body=_random_body(rng),
        review_date=_sample_with_edge_cases(
            rng, review_date.isoformat(), *edge_case_dates
        ),
        arrived_at=datetime.combine(review_date, datetime.min.time()) + arrival_delay,
    )


def _random_json_line(rng: random.Random) -> str:
    fields = {
        "rating": _sample_with_edge_cases(
            rng, float(rng.randint(1, 5)), None, "5", 0, 4.9, 11, -1.5, True
        ),
        "title": _sample_with_edge_cases(rng, "Headline", None, 3),
        "text": _random_body(rng),
        "asin": _sample_with_edge_cases(rng, _random_product_id(rng), "NEW", 7, ["P1"]),
        "parent_asin": _sample_with_edge_cases(
            rng, f"G{rng.randrange(12)}", None, "", "unlisted"
        ),
        "user_id": _sample_with_edge_cases(
            rng, f"U{rng.randrange(30)}", None, {"id": "U1"}
        ),
        "timestamp": _sample_with_edge_cases(
            rng, rng.randrange(10**12, 2 * 10**12), "1", 1.5, -1, 10**9, 10**18
        ),
        "helpful_vote": _sample_with_edge_cases(
            rng, rng.randrange(3), None, "2", 2.5, 2**40
        ),
        "verified_purchase": _sample_with_edge_cases(
            rng, rng.random() < 0.5, None, "Y", 1
        ),
        "device": {"rating": 1, "asin": "nested"},
    }
    line = json.dumps(
        {name: value for name, value in fields.items() if rng.random() < 0.97}
    )
    return _sample_with_edge_cases(
        rng, line, line, line, "", "null", "[]", line[:-9], f"{line} x", f"[{line}]"
    )


def _random_listing(rng: random.Random, listing_id: int) -> dict:
    category_paths = [
        None,
        [],
        [None, "B"],
        ["A", None, "C"],
        ["A", "A"],
        ["A > B"],
        ["A", "B", ""],
        ["A", "B"],
    ]
    return {
        "listing_id": listing_id,
        "parent_asin": _sample_with_edge_cases(rng, f"G{rng.randrange(12)}", None, ""),
        "main_category": rng.choice([None, " Home ", "Home", "  "]),
        "categories": rng.choice(category_paths),
        "store": rng.choice([None, "", " ", "Émile", "ÉMILE ", "Other"]),
    }
