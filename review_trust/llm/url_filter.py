"""Allows or blocks URLs by pattern rules, using only built-in Spark functions.

Testing every rule against every URL does not scale to real blocklists. Instead, each rule is
indexed by one token that every matching URL must contain, choosing the rarest among the input
URLs. URLs are joined to this index on their tokens, and only the few candidate rules have their
regex evaluated.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from review_trust.functions.columns import named
from review_trust.llm.frames import unique_column_name
from review_trust.operators.skew import HotKeys
from review_trust.runtime.scratch import spill

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = r"[0-9A-Za-z]+"
# Exclude tokens adjacent to a wildcard, since they may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = r"(?<![0-9A-Za-z*])[0-9A-Za-z]++(?!\*)"
# Added to every URL's tokens as the join key for rules that have no whole token.
_CATCH_ALL_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the DataFrame for `apply_url_rules` from a short list of (verdict, host, path)."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_array = rule_array.cast(
        "array<struct<verdict string, host string, path string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` of each page's `url`, the best matching `rule` and the `verdict`.

    `rules` has `verdict`, `host` and `path` columns and may be of any size. A rule matches its
    host and all subdomains if its path is a prefix of the URL's. `*` matches any characters within
    the host or within the path. Hosts are ASCII case-insensitive; paths are case-sensitive. The
    longest matching rule takes precedence, with ties broken in favour of block rules and then by
    code point order. If no rule matches, `rule` is null and the verdict is `default`.

    The host is everything between the first `://` and the next `/`, `?` or `#`. A null URL, or one
    without `://`, has an empty host and path. Every row gets a verdict, including duplicates and
    rows with very long URLs. A rule with a null path matches all paths, a rule without a host is
    skipped, and any verdict other than allow or block raises ValueError. Either input may be empty.
    """
    is_valid_verdict = F.coalesce(F.col("verdict").isin(*VERDICTS), F.lit(False))
    if default not in VERDICTS or not rules.filter(~is_valid_verdict).isEmpty():
        raise ValueError(f"A verdict must be one of {VERDICTS}")
    url = F.coalesce("url", F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    parsed = pages.withColumns(
        {"host": host, "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)}
    )
    address_col = unique_column_name(parsed, "address")
    decision_col = unique_column_name(parsed, "decision")
    parsed = parsed.withColumn(address_col, F.concat("host", "path"))

    addresses = spill(parsed.groupBy(F.col(address_col).alias("address")).count())
    decisions = _match_rules(addresses, rules)
    decisions = spill(
        decisions.withColumnsRenamed({"address": address_col, "decision": decision_col})
    )
    hot_keys = HotKeys.from_counts(decisions, [address_col], "count")
    joined = hot_keys.lookup(parsed, decisions.drop("count"))
    verdict = F.coalesce(F.col(decision_col)["verdict"], F.lit(default))
    output_columns = {"rule": F.col(decision_col)["rule"], "verdict": verdict}
    return joined.withColumns(output_columns).drop(address_col, decision_col)


def count_url_tokens(addresses: DataFrame) -> DataFrame:
    """Count the `address` values (host and path) that contain each `token`, as `n_addresses`."""
    return (
        _explode_tokens(addresses).groupBy("token").agg(*named(n_addresses="count(*)"))
    )


def index_rules(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Return one row per rule with `rule`, `verdict`, `regex` and its index key, `token`.

    The key is the rule's whole token with the lowest `n_addresses` from `count_url_tokens`.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    # Paths match by prefix, so append a wildcard. The slash terminates the last host token.
    tokens = F.regexp_extract_all(
        F.concat(host, F.lit("/"), path, F.lit("*")), F.lit(_WHOLE_TOKEN_PATTERN), 0
    )
    regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        F.lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, ".*"),
    )
    rule_tokens = rules.filter("host <> ''").select(
        F.concat(host, path).alias("rule"),
        "verdict",
        regex.alias("regex"),
        F.explode(F.array_append(tokens, _CATCH_ALL_TOKEN)).alias("token"),
    )
    hot_keys = HotKeys.from_counts(
        rule_tokens.groupBy("token").count(), ["token"], "count"
    )
    with_counts = hot_keys.lookup(rule_tokens, token_counts).fillna(0, ["n_addresses"])
    rarest = named(
        rarest="min_by((token, n_addresses), (n_addresses, -length(token), token))"
    )
    indexed = with_counts.groupBy("rule", "verdict", "regex").agg(*rarest)
    return indexed.select("rule", "verdict", "regex", "rarest.*")


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence rule for each address that matches at least one."""
    token_counts = spill(count_url_tokens(addresses))
    # Tokens such as "com" occur in most URLs and skew the join, even if they index no rule.
    hot_keys = HotKeys.from_counts(token_counts, ["token"], "n_addresses")
    # Materialise the salted index so that Spark knows its size and broadcasts it when small.
    index = spill(
        hot_keys.replicate(index_rules(rules, token_counts).filter("n_addresses > 0"))
    )
    candidates = hot_keys.salt(_explode_tokens(addresses)).join(
        index, hot_keys.join_columns
    )
    matches = candidates.filter(F.regexp_like("address", "regex"))
    best_match_sql = (
        "min_by((rule, verdict), (-length(rule), verdict <> 'block', rule))"
    )
    return matches.groupBy("address", "count").agg(*named(decision=best_match_sql))


def _explode_tokens(addresses: DataFrame) -> DataFrame:
    tokens = F.array_distinct(F.regexp_extract_all("address", F.lit(_TOKEN_PATTERN), 0))
    return addresses.withColumn(
        "token", F.explode(F.array_append(tokens, _CATCH_ALL_TOKEN))
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", wildcard_regex)
