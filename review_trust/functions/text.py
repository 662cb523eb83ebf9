"""SQL expressions for review text."""

# Length limits for a single sentiment model input.
MAX_CHARACTERS = 1000
MAX_TOKENS = 512

_TERM_PATTERN = r"\p{L}++"


def has_text(column: str = "review_body") -> str:
    """Check that the text is neither null nor empty. Whitespace counts as text."""
    return f"({column} IS NOT NULL AND {column} <> '')"


def truncate_model_input(
    column: str = "review_body", size: int = MAX_CHARACTERS
) -> str:
    """Truncate text to `size` characters. Text within `size` bytes skips the code point count."""
    text = f"CAST({column} AS STRING)"
    return f"IF(octet_length({text}) > {size:d}, left({text}, {size:d}), {text})"


def chunk_model_input(column: str = "review_body") -> str:
    """Split the full text into an array of consecutive chunks that each fit in one model input."""
    return f"regexp_extract_all({column}, '(?s).{{1,{MAX_CHARACTERS}}}', 0)"


def distinct_terms(column: str = "review_body") -> str:
    """Extract distinct lowercase alphabetic tokens from the full text; null yields an empty array."""
    return f"array_distinct(regexp_extract_all(lower(coalesce({column}, '')), r'{_TERM_PATTERN}', 0))"
