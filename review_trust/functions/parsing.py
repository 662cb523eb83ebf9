"""Parsers for dirty string columns. Invalid input yields null, with ANSI mode on or off."""

ISO_DATE = "yyyy-MM-dd"

_NUMBER_PATTERN = r"\A[ \t]*[+-]?[0-9]+([.][0-9]*)?[ \t]*\z"
_BARE_FRACTION_PATTERN = r"\A[ \t]*[+-]?[.][0-9]+[ \t]*\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_int_lenient(column: str) -> str:
    """Parse a plain decimal as INT, truncating toward zero; null on other input or 32-bit overflow.

    Nearly all ratings and vote counts are a single digit, so a fast path skips the regexes for them.
    """
    text = f"CAST({column} AS STRING)"
    return f"""CASE
        WHEN octet_length({text}) = 1 AND {text} >= '0' AND {text} <= '9' THEN CAST({text} AS INT)
        WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast(substring_index({text}, '.', 1) AS INT)
        WHEN {text} RLIKE r'{_BARE_FRACTION_PATTERN}' THEN 0
    END"""


def parse_date_strict(column: str, pattern: str = ISO_DATE) -> str:
    """Parse a date, returning null unless it is valid and matches `pattern` exactly."""
    text = f"CAST({column} AS STRING)"
    if pattern == ISO_DATE:
        return f"CASE WHEN {text} RLIKE r'{_ISO_DATE_PATTERN}' THEN try_cast({text} AS DATE) END"
    escaped_pattern = pattern.replace("'", r"\'")
    return f"try_to_date({text}, '{escaped_pattern}')"
