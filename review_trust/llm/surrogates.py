"""Replaces PII with synthetic values of the same type, using only built-in Spark functions.

Masks such as `[EMAIL]` make entities indistinguishable. Surrogates keep the text natural and
preserve referential integrity: across the corpus, all mentions of an entity map to the same
surrogate regardless of formatting, and distinct entities map to distinct surrogates. Intermediate
tables store keyed digests and formats, never the original values.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from review_trust.functions.columns import named
from review_trust.llm import surrogate_values as values
from review_trust.llm.entities import (
    DEFAULT_LEXICON,
    SURNAME,
    WORD_END,
    WORD_START,
    NameLexicon,
)
from review_trust.llm.frames import row_key, unique_column_name
from review_trust.operators.skew import HotKeys
from review_trust.runtime.scratch import spill

ATTEMPTS_PER_PASS = 8
MAX_ATTEMPTS = 200


def replace_with_surrogates(
    documents: DataFrame, key: bytes, lexicon: NameLexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Replace PII in `text` and add `surrogates`, an ordered array of (`kind`, `value`) structs.

    Detects email addresses, secrets, access keys, IBANs, card, social security and phone numbers,
    IP addresses, the given names in `lexicon`, and surnames. Up to three capitalised words after a
    given name or title are treated as surnames, skipping initials and particles such as "van".
    These surnames are then matched throughout that document, including in upper case.

    A surrogate preserves the mention's separators, case, digit positions and script, as well as
    its type markers: country code, top-level domain, card network or key prefix. Check digits are
    valid. Given names are permuted within their script and gender; surnames keep a gendered
    suffix. No other surrogate collides with a real entity in the corpus. Anyone with access to
    `key`, or to the query plans that embed it, can test guesses of the original values.

    Texts without entities, including null and empty ones, are unchanged and get an empty array.
    Long texts are not truncated. All rows are returned, including duplicates and rows without an
    id, and empty input produces empty output. Only texts that may contain an entity are shuffled,
    and only once.
    """
    if not key:
        raise ValueError("Surrogates need a secret key")
    may_have_pii = F.coalesce(
        F.col("text").rlike(lexicon.may_have_mention), F.lit(False)
    )
    candidate_docs = documents.filter(may_have_pii)
    pattern = _build_mention_pattern(lexicon)
    mentions = spill(
        _parse_mentions(_extract_mentions(candidate_docs, pattern), key, lexicon)
    )
    entities = spill(mentions.groupBy("entity", "kind", "scope", "shape").count())
    mapping = assign_surrogates(entities.drop("count"), key)
    matched = HotKeys.from_counts(entities, ["entity"], "count").lookup(
        mentions, mapping, "inner"
    )
    formatted = values.apply_original_format(
        F.col("kind"), F.col("format"), F.col("body")
    )
    replacements = matched.withColumn("value", F.concat("prefix", formatted, "suffix"))

    row_col = unique_column_name(documents, "row")
    found_col = unique_column_name(documents, "found")
    sorted_sql = "sort_array(collect_set((position, kind, value)))"
    surrogates = F.expr(
        f"transform({sorted_sql}, s -> named_struct('kind', s.kind, 'value', s.value))"
    )
    row_surrogates = spill(
        replacements.groupBy(F.col("row").alias(row_col)).agg(
            surrogates.alias(found_col)
        )
    )
    # This table grows with the corpus, so use a sort-merge join regardless of its size.
    joined = candidate_docs.withColumn(row_col, row_key()).join(
        row_surrogates.hint("merge"), row_col, "left"
    )
    replaced_text = values.interleave(
        F.split("text", pattern), F.col(found_col)["value"]
    )
    output_columns = {
        "text": F.when(F.isnull(found_col), F.col("text")).otherwise(replaced_text),
        "surrogates": F.coalesce(found_col, F.array()),
    }
    unchanged_docs = documents.filter(~may_have_pii).withColumn("surrogates", F.array())
    return (
        joined.withColumns(output_columns)
        .drop(row_col, found_col)
        .union(unchanged_docs)
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each `entity` a surrogate `body` that collides with no other surrogate or entity.

    If several entities generate the same candidate, ties are broken by earliest attempt, then by
    lowest digest. The rest retry with several candidates per pass until all are assigned.
    """
    # Given names are permuted among themselves, so they stay distinct without a collision check.
    reserved = [
        entities.filter("kind <> 'given_name'").select(F.col("entity").alias("claim"))
    ]
    pending = entities
    assigned = []
    attempts = range(1)
    while attempts.start < MAX_ATTEMPTS:
        exploded = pending.withColumn("attempt", F.explode(F.lit(list(attempts))))
        body = values.draw(*map(F.col, ("kind", "shape", "scope", "entity", "attempt")))
        candidates = exploded.withColumn("body", body).withColumn(
            "claim", _identity(key)
        )
        candidates = spill(candidates.select("claim", "attempt", "entity", "body"))
        available = candidates.join(
            reduce(DataFrame.union, reserved), "claim", "left_anti"
        )
        deduplicated = available.groupBy("claim").agg(
            *named(first="min((attempt, entity, body))")
        )
        by_entity = deduplicated.select("claim", "first.*").groupBy("entity")
        selected = spill(by_entity.agg(*named(best="min((attempt, claim, body))")))
        assigned.append(selected.select("entity", "best.body"))
        reserved.append(selected.select("best.claim"))
        if selected.count() == pending.count():
            return reduce(DataFrame.union, assigned)
        pending = spill(pending.join(selected, "entity", "left_anti"))
        attempts = range(attempts.stop, attempts.stop + ATTEMPTS_PER_PASS)
    raise RuntimeError("The corpus leaves no free values for some entities")


def _build_mention_pattern(lexicon: NameLexicon) -> Column:
    """Build a per-row regex for all mentions in `text`, including the surnames detected in it."""
    surname_spans = F.array_join(
        F.regexp_extract_all("text", F.lit(lexicon.introduction), 1), ""
    )
    surnames = F.regexp_extract_all(surname_spans, F.lit(SURNAME.pattern), 0)
    variants = F.array_union(
        surnames, F.transform(surnames, lambda name: F.upper(name))
    )
    base_pattern = F.lit("|".join(kind.pattern for kind in lexicon.kinds))
    # Sort descending so that a compound surname is tried before its prefix.
    alternatives = F.concat_ws("|", base_pattern, F.sort_array(variants, asc=False))
    return F.concat(F.lit(f"{WORD_START}(?:"), alternatives, F.lit(f"){WORD_END}"))


def _extract_mentions(documents: DataFrame, pattern: Column) -> DataFrame:
    matches = F.regexp_extract_all("text", pattern, 0)
    keyed = documents.select(row_key().alias("row"), "text")
    return keyed.select("row", F.posexplode(matches).alias("position", "mention"))


def _parse_mentions(mentions: DataFrame, key: bytes, lexicon: NameLexicon) -> DataFrame:
    """Parse each mention into the format to preserve and the digest of its entity."""
    mention, kind = F.col("mention"), F.col("kind")

    def extract_parts(spec) -> Column:
        prefix = F.regexp_extract(mention, rf"\A(?:{spec.prefix})", 0).alias("prefix")
        suffix = F.regexp_extract(mention, rf"(?:{spec.suffix})\z", 0).alias("suffix")
        return F.struct(F.lit(spec.name).alias("kind"), prefix, suffix)

    cases = (
        F.when(mention.rlike(rf"\A(?:{spec.pattern})\z"), extract_parts(spec))
        for spec in lexicon.kinds
    )
    parsed = mentions.withColumn(
        "parts", F.coalesce(*cases, extract_parts(SURNAME))
    ).select("*", "parts.*")
    inner_sql = "substring(mention, length(prefix) + 1, length(mention) - length(prefix || suffix))"
    parsed = parsed.withColumn("inner", F.expr(inner_sql))
    normalised = F.regexp_replace(F.lower("inner"), values.NON_ALPHANUMERIC, "")
    # The preserved parts of a mention also identify its entity, unless they are labels or optional.
    scope = (
        F.when(kind.isin("secret", "phone"), "")
        .when(
            kind == "email",
            F.concat(F.regexp_replace("inner", values.ALPHANUMERIC, "a"), "suffix"),
        )
        .otherwise(F.concat("prefix", "suffix"))
    )
    body = F.when(kind == "ipv4", mention).otherwise(normalised)
    upper_masked = F.regexp_replace("inner", r"\p{Lu}", "A")
    return parsed.withColumns({"body": body, "scope": F.lower(scope)}).select(
        *("row", "position", "kind", "scope", "prefix", "suffix"),
        F.regexp_replace(
            F.regexp_replace(upper_masked, r"[\p{L}&&[^A]]", "a"), r"\p{N}", "9"
        ).alias("format"),
        values.extract_shape(key, lexicon, kind, F.col("body")).alias("shape"),
        _identity(key).alias("entity"),
    )


def _identity(key: bytes) -> Column:
    return values.hmac_sha256(key, F.concat_ws(" ", "kind", "scope", "body"))
