"""Test that malformed numbers and dates parse identically with ANSI mode on or off."""

import itertools
import re
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest

from review_trust.functions.columns import fingerprint
from review_trust.functions.parsing import parse_int_lenient, parse_date_strict
from review_trust.functions.scores import clamp_score


def evaluate(spark, expression: str, values: list) -> dict:
    df = spark.createDataFrame(pa.table({"value": pa.array(values, pa.string())}))
    return dict(df.selectExpr("value", expression).collect())


def reference_parse_int(text: str) -> int | None:
    trimmed = text.strip(" \t")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", trimmed):
        return None
    int_value = int(Decimal(trimmed))
    return int_value if -(2**31) <= int_value < 2**31 else None


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_ansi_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def test_parse_int_matches_reference_on_all_short_strings(spark, any_ansi_mode):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("07+-. \t\ne", repeat=length)
    ]
    texts += [
        "2147483647.9",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "0" * 40 + "3",
        "٣",
        "4,5",
        ":",
    ]
    assert evaluate(spark, parse_int_lenient("value"), texts) == {
        text: reference_parse_int(text) for text in texts
    }


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark, any_ansi_mode):
    valid_dates = ["2015-08-31", "2012-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid_dates = [
        "2015-02-30",
        "2015-8-3",
        " 2015-08-31",
        "2015-08-31\n",
        "2015-08-31 10:00:00",
        "0000-01-01",
    ]
    invalid_dates += ["08/31/2015", "+2015-08-31", "2015-13-01", "2015", "", None]
    expected = {text: date.fromisoformat(text) for text in valid_dates} | dict.fromkeys(
        invalid_dates
    )
    assert (
        evaluate(spark, parse_date_strict("value"), valid_dates + invalid_dates)
        == expected
    )


def test_parse_date_supports_custom_format(spark, any_ansi_mode):
    actual = evaluate(
        spark, parse_date_strict("value", "MM/dd/yyyy"), ["08/31/2015", "2015-08-31"]
    )
    assert actual == {"08/31/2015": date(2015, 8, 31), "2015-08-31": None}


def test_clamp_score_preserves_null(spark):
    actual = evaluate(spark, clamp_score("int(value)"), ["0", "3", "9", None])
    assert actual == {"0": 1, "3": 3, "9": 5, None: None}


def test_fingerprints_are_unique_across_value_combinations(spark):
    values = [None, "", ":", "a", "a:", ":a", "1:a", "-1", "0:", "0"]
    df = spark.createDataFrame(
        itertools.product(values, repeat=3), "a string, b string, c string"
    )
    assert df.selectExpr(fingerprint(df.columns)).distinct().count() == len(values) ** 3
