"""Test parsing and ingestion of the JSON Lines source. The malformed lines are synthetic."""

import json
from datetime import date

import pytest

from review_trust.plans.json_ingest import QUARANTINE_TABLE
from review_trust.queries.second_source import json_review_ingest
from review_trust.sources import inputs
from review_trust.sources.json_lines import json_reviews, parse_lines, read_json_lines
from review_trust.sources.stores import FolderStore

VALID_LINE = json.dumps({"asin": "P1", "rating": 4.0, "timestamp": 0})


def with_field(field_json: str) -> str:
    """Append a field to `VALID_LINE`, overriding any earlier field with the same name."""
    return f"{VALID_LINE[:-1]}, {field_json}}}"


NOT_ONE_OBJECT = [
    "",
    "null",
    "[]",
    "7",
    VALID_LINE[:-1],
    VALID_LINE.replace('"', "'"),
    f"[{VALID_LINE}]",
    f"{VALID_LINE} x",
    f"{VALID_LINE}]",
    f"{VALID_LINE}{VALID_LINE}",
    f"{VALID_LINE},{VALID_LINE}",
    f'{VALID_LINE},{{"line_hash": 1}}]',
    with_field(""),
    with_field('"other": NaN'),
    with_field('"other": 01'),
    with_field('"other": "\\q"'),
]
CASES = [
    *((line, "reason", "not_one_object") for line in NOT_ONE_OBJECT),
    (f" \t{VALID_LINE} ", "reason", None),
    (with_field('"other": {"a": 1, "a": 2, "rating": 1}'), "star_rating", 4),
    (with_field('"title": {"a": 1, "a": 2}'), "reason", None),
    (with_field('"ASIN": "other"'), "product_id", "P1"),
    (with_field('"\\u0061sin": " p2"'), "product_id", " p2"),
    (with_field('"asin": 7'), "reason", "no_product"),
    (with_field('"asin": null'), "reason", "no_product"),
    (with_field('"rating": "5"'), "reason", "bad_rating"),
    (with_field('"rating": 2.9'), "star_rating", 2),
    (with_field('"rating": 4.99999999999999999999'), "star_rating", 4),
    (with_field('"rating": 0.00000000000000000009'), "star_rating", 1),
    (with_field('"rating": {"a": 1, "a": 2}'), "reason", "bad_rating"),
    (with_field('"text": "a", "text": {"a": 1, "a": 2}'), "review_body", None),
    (with_field('"text": {"a": 1, "a": 2}, "text": "a"'), "review_body", "a"),
    (with_field('"text": "{braces} are text"'), "review_body", "{braces} are text"),
    (with_field('"rating": -3'), "star_rating", 1),
    (with_field('"rating": 1e400'), "star_rating", 5),
    (with_field('"timestamp": 1.0'), "reason", "bad_date"),
    (with_field('"timestamp": -9223372036854775808'), "reason", "bad_date"),
    (with_field('"timestamp": -1'), "review_date", date(1969, 12, 31)),
    (with_field('"timestamp": 1500000000'), "review_date", date(1970, 1, 18)),
    (with_field('"timestamp": 1704067199999'), "review_date", date(2023, 12, 31)),
    (with_field('"helpful_vote": "3"'), "helpful_votes", 0),
    (with_field('"helpful_vote": 5000000000'), "helpful_votes", 5_000_000_000),
    (with_field('"verified_purchase": false'), "verified_purchase", "N"),
    (with_field('"verified_purchase": "true"'), "verified_purchase", None),
    (with_field('"text": ["a"]'), "review_body", None),
    (with_field('"text": ""'), "review_body", ""),
    (with_field('"text": "\\ud83d\\udc4d\\n\\""'), "review_body", '👍\n"'),
]


@pytest.fixture(scope="module")
def parsed(spark):
    lines_df = spark.createDataFrame([case[:1] for case in CASES], "line_text string")
    return {row.line_text: row for row in parse_lines(lines_df).collect()}


@pytest.mark.parametrize(("line", "column", "value"), CASES)
def test_parses_line(parsed, line, column, value):
    assert parsed[line][column] == value


def test_every_line_is_accepted_or_quarantined(spark, odd_dir, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    accepted_count = json_review_ingest(spark, odd_dir, store).count()
    quarantined_count = store.read(QUARANTINE_TABLE).dropna().count()
    assert (
        accepted_count
        and quarantined_count
        and accepted_count + quarantined_count
        == inputs.load_json_lines(spark, odd_dir).count()
    )


def test_reads_json_lines_from_files(spark, tmp_path):
    (tmp_path / "reviews.jsonl").write_text(f"{VALID_LINE}\n\n{VALID_LINE}\n")
    assert json_reviews(read_json_lines(spark, str(tmp_path))).count() == 2
