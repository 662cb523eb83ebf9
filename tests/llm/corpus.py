"""Helpers for building small test corpora. All texts, names and addresses are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENT_SCHEMA = "doc_id long, text string"
# The operators' internal column names, including case variants, and names that need quoting.
COLLIDING_NAMES = (
    "key _key _KEY_ row _row _keys _kept _found _fields _earlier _draw _bucket _rank _layout _cell "
    "_address _decision _score _salt _salts _key_hash count tokens weight a.b c`d"
).split()
_SYLLABLES = "ka lo mi ne ru sa te vo zu bi dé ñu".split()


def generate_text(seed: int, n_words: int, words_per_line: int = 40) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng, words = random.Random(seed), []
    for position in range(1, n_words + 1):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = word.capitalize() if not words or "." in words[-1] else word
        words.append(
            word + "." * (rng.random() < 0.1) + " \n"[position % words_per_line == 0]
        )
    return "".join(words).strip()


LONG_TEXT = generate_text(-1, 60_000)
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f"),
    (903, "\u00a0"),
    (904, "ÉTÉ Straße İ 👍 \0 最高"),
    (905, LONG_TEXT),
    (906, "x" * 300_000),
    (907, "this row is delivered twice"),
    (907, "this row is delivered twice"),
    (907, "and its id is used again"),
    (None, "a text without an id"),
    (None, None),
]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame via Arrow, so that it can be read without Python workers."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def with_colliding_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a literal column for each colliding name, with the name as its value."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in (*COLLIDING_NAMES, *extra_names))
    )


def assert_colliding_columns_preserved(rows: list) -> None:
    """Assert that every collected row has the `with_colliding_columns` columns unchanged."""
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_NAMES)
