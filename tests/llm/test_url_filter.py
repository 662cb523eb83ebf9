"""Tests for indexed URL rule matching against a brute-force reference. All URLs are synthetic."""

import itertools
import re

import pytest

from review_trust.llm.url_filter import (
    index_rules,
    apply_url_rules,
    create_rule_table,
    count_url_tokens,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_df,
    with_colliding_columns,
)
from tests.support.compare import assert_rows

PAGE_SCHEMA = "page_id long, url string"
RULES = [
    ("allow", "com", "/"),
    ("block", "Example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("allow", "net", "/es/"),
    ("block", "net", "/es/"),
    ("block", "net", "/es/"),
    ("block", "org", "/ad"),
    ("block", "ad*.org", None),
    ("block", "*", "/*.exe"),
    ("allow", "*", "/*/a+b(c)/"),
    ("block", "bücher.example", ""),
    ("block", None, "/"),
]
HOSTS = """example.com WWW.Example.COM notexample.com exampleXcom com example.com:80 a.net net.a
    ads.x.org x.adverts.org bad.org BÜCHER.example bücher.example""".split()
PATHS = ["", *"/ /en/ /EN/x /en /es/1?q#f /adverts /d/x.exe /1/a+b(c)/ ?/en/".split()]
URLS = [f"https://{host}{path}" for host, path in itertools.product(HOSTS, PATHS)] + [
    None,
    "",
    "example.com/en/",
    "a://b://example.com/en/",
    "http://a.net/es/\nline",
    "http://a.org/" + "x/" * 50_000 + "y.exe",
    *["http://a.net/es/"] * 9,
]


def reference_verdict(url: str | None, default: str) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()

    def wildcard_to_regex(pattern: str) -> str:
        return ".*".join(map(re.escape, pattern.split("*")))

    matches = [
        (rule_host.lower() + (rule_path or ""), verdict)
        for verdict, rule_host, rule_path in RULES
        if rule_host
        and re.fullmatch(
            rf"(.*\.)?{wildcard_to_regex(rule_host.lower())}", host, re.DOTALL
        )
        and re.match(wildcard_to_regex(rule_path or ""), path, re.DOTALL)
    ]
    best_match = min(
        matches,
        key=lambda r: (-len(r[0]), r[1] != "block", r[0]),
        default=(None, default),
    )
    return host, path, *best_match


def test_verdicts_match_brute_force(spark, everything_is_hot):
    rows = [(n % 100 or None, url) for n, url in enumerate(URLS)]
    pages = with_colliding_columns(
        make_df(spark, rows, PAGE_SCHEMA), "host", "Rule", "address"
    )
    result = apply_url_rules(pages, create_rule_table(spark, RULES)).collect()
    assert_colliding_columns_preserved(result)
    assert_rows(
        [(row.page_id, row.host, row.path, row.rule, row.verdict) for row in result],
        [(page_id, *reference_verdict(url, "allow")) for page_id, url in rows],
    )


def test_rule_is_indexed_by_least_frequent_complete_token(spark):
    addresses = ["a.com/en/", "example.com/en/", "b.com/", "a.org/"]
    rules = [
        ("block", "example.com", "/en/"),
        ("block", "org", "/ad"),
        ("block", "*", "/*.exe"),
    ]
    token_counts = count_url_tokens(make_df(spark, zip(addresses), "address string"))
    index = index_rules(create_rule_table(spark, rules), token_counts)
    expected = [
        ("example.com/en/", "example", 1),
        ("org/ad", "org", 1),
        ("*/*.exe", "", 4),
    ]
    assert_rows(index.select("rule", "token", "n_addresses"), expected)
    assert "Python" not in index._jdf.queryExecution().executedPlan().toString()


def test_empty_rule_table_uses_default_verdict(spark):
    result = apply_url_rules(
        make_df(spark, [(1, "x://a/b")], PAGE_SCHEMA),
        create_rule_table(spark, []),
        "block",
    )
    assert_rows(result, [(1, "x://a/b", "a", "/b", None, "block")])


@pytest.mark.parametrize("verdict", ["deny", None])
def test_invalid_verdict_raises(spark, verdict):
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(
            make_df(spark, [], PAGE_SCHEMA),
            create_rule_table(spark, [(verdict, "com", "/")]),
        )
