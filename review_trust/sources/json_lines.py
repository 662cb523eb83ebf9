"""Parses the second source's JSON Lines reviews and maps them to the first source's columns."""

from pyspark.sql import DataFrame, SparkSession

from review_trust.functions.columns import named
from review_trust.functions.scores import clamp_score

# Use VARIANT to preserve each field's JSON type; a string column would accept any value.
LINE_SCHEMA = """
    user_id VARIANT, asin VARIANT, parent_asin VARIANT, rating VARIANT, helpful_vote VARIANT,
    verified_purchase VARIANT, title VARIANT, text VARIANT, timestamp VARIANT
"""

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_MILLISECONDS_PER_DAY = 86_400_000


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as raw text into a `line_text` column."""
    return spark.read.schema("line_text string").text(path)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line_text` into review fields and a rejection `reason` (null for valid lines).

    Only top-level fields are read, and duplicate keys resolve to the last value. Fields that are
    missing or have the wrong JSON type are null.
    """
    # Spark's parser stops after the first value. To detect trailing content, parse the line as the
    # first element of a two-element array, with the line's hash as a sentinel second element.
    parsed_expr = f"""from_json(
        '[' || line_text || ',{{"line_hash":' || string(xxhash64(line_text)) || '}}]',
        'ARRAY<STRUCT<{LINE_SCHEMA}, line_hash VARIANT>>',
        {_STRICT_JSON_OPTIONS}
    )"""
    # A nested object with duplicate keys is not a valid VARIANT, so the parser keeps the field's
    # earlier value. Parsing as STRING accepts any value, which reveals the actual last one.
    string_fields_expr = f"""IF(
        locate('{{', line_text, 2) > 0,
        from_json(line_text, '{LINE_SCHEMA.replace("VARIANT", "STRING")}'),
        NULL
    )"""
    is_object = """size(parsed) = 2 AND get(parsed, 0) IS NOT NULL
        AND try_cast(get(parsed, 1).line_hash AS BIGINT) = xxhash64(line_text)"""
    epoch_day = (
        f"(millis - pmod(millis, {_MILLISECONDS_PER_DAY})) DIV {_MILLISECONDS_PER_DAY}"
    )
    in_date_range = """millis >= unix_millis(TIMESTAMP '0001-01-01 00:00:00Z')
        AND millis <= unix_millis(TIMESTAMP '9999-12-31 23:59:59.999Z')"""
    rejection_reason = """CASE
        WHEN is_object IS NOT TRUE THEN 'not_one_object'
        WHEN product_id IS NULL THEN 'no_product'
        WHEN star_rating IS NULL THEN 'bad_rating'
        WHEN review_date IS NULL THEN 'bad_date'
    END"""
    # Truncate decimals as strings, since 4.99999999999999999999 would round to 5 as a double.
    integer_part = f"substring_index({_typed_field_expr('rating', 'DECIMAL', read_as='STRING')}, '.', 1)"
    validation_fields = f"""struct(
        {is_object} AS is_object,
        {_typed_field_expr("asin", "STRING")} AS product_id,
        coalesce(double({integer_part}), {_typed_field_expr("rating", "DOUBLE", "BIGINT")}) AS rating,
        {_typed_field_expr("timestamp", "BIGINT")} AS millis
    )"""
    is_verified = _typed_field_expr("verified_purchase", "BOOLEAN")
    return (
        # Generators block predicate pushdown, so these two projections run only once per line.
        lines.selectExpr(
            "line_text",
            f"inline(array(({parsed_expr} AS parsed, {string_fields_expr} AS texts)))",
        )
        .selectExpr("*", f"inline(array({validation_fields}))")
        .select(
            "line_text",
            *named(
                customer_id=_typed_field_expr("user_id", "STRING"),
                product_id="product_id",
                product_parent=_typed_field_expr("parent_asin", "STRING"),
                star_rating=f"CAST({clamp_score('rating')} AS INT)",
                helpful_votes=f"coalesce({_typed_field_expr('helpful_vote', 'BIGINT')}, 0)",
                verified_purchase=f"map(true, 'Y', false, 'N')[{is_verified}]",
                review_headline=_typed_field_expr("title", "STRING"),
                review_body=_typed_field_expr("text", "STRING"),
                review_date=f"IF({in_date_range}, date_from_unix_date(int({epoch_day})), NULL)",
                reason=rejection_reason,
            ),
        )
    )


def json_reviews(lines: DataFrame) -> DataFrame:
    """Parse JSON lines and return only the valid reviews."""
    return parse_lines(lines).filter("reason IS NULL").drop("line_text", "reason")


def _typed_field_expr(name: str, *types: str, read_as: str | None = None) -> str:
    """Build SQL casting a field to `read_as` or `types[0]`; null if its type is not in `types`."""
    value = f"get(parsed, 0).{name}"
    allowed_types = ", ".join(f"'{type_name}'" for type_name in types)
    actual_type = f"substring_index(schema_of_variant({value}), '(', 1)"
    is_stale = (
        f"left(texts.{name}, 1) IN ('{{', '[') AND texts.{name} <> string({value})"
    )
    is_valid = f"{actual_type} IN ({allowed_types}) AND ({is_stale}) IS NOT TRUE"
    return f"IF({is_valid}, CAST({value} AS {read_as or types[0]}), NULL)"
