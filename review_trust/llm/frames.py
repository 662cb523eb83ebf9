"""Shared helpers for corpus operators: row keys, temporary columns and Arrow UDFs over text."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from review_trust.runtime.shipping import ship_package

BLOCK_BYTES = 128 << 10


def utf8(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def row_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same `doc_id`."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already used in `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def select_one_row_per_key(documents: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one unchanged row of `documents` for each `row_key` in `selected_keys.key`."""
    key_col = unique_column_name(documents, "key")
    # Deduplicate first, starting map-side, so that repeated keys cannot skew the join.
    deduplicated = documents.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return deduplicated.join(
        selected_keys.select(F.col("key").alias(key_col)), key_col, "left_semi"
    ).drop(key_col)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any existing column of that name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def make_row_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on each row. `func` returns structs as tuples.

    Only the argument columns are sent to Python, and rows are copied out of Arrow one at a time.
    """

    def process_batch(*columns: pa.Array) -> list:
        return list(
            map(func, *((value.as_py() for value in column) for column in columns))
        )

    return _make_arrow_udf(spark, process_batch, return_type)


def make_block_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on blocks (lists) of whole texts, one result per text.

    A block is flushed once it reaches `BLOCK_BYTES`, to keep NumPy's working arrays in CPU cache.
    """

    def process_batch(texts: pa.Array) -> list:
        results, block, block_size = [], [], 0
        for text in texts:
            block.append(text.as_py())
            block_size += len(block[-1]) + 1
            if block_size >= BLOCK_BYTES:
                results += func(block)
                block, block_size = [], 0
        return results + func(block) if block else results

    return _make_arrow_udf(spark, process_batch, return_type)


def _make_arrow_udf(
    spark: SparkSession, process_batch: Callable, return_type: str
) -> Callable[..., Column]:
    ship_package(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(process_batch(*columns), arrow_type)

    # Marked nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return F.arrow_udf(apply, spark_type).asNondeterministic()
