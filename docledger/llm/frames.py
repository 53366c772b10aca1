"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    transform,
    unhex,
)

from docledger.llm.texts import CHUNK_BYTES, Texts
from docledger.operators.joins import lookup_join
from docledger.session import materialize_to_scratch, scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the `text` column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce("text", lit("")))


def digest(value: Column) -> Column:
    """Return a 16-byte truncated SHA-256 hash for use as a compact shuffle key."""
    return unhex(substring(sha2(value, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda in `body` refers to it."""
    return transform(array(value), lambda bound: body(bound))[0]


def map_text(
    func: Callable[[Texts], pa.Array],
    return_type: str,
    text: Column | None = None,
    *,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF in chunks of `chunk_bytes`, producing one value per text."""

    def compute_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, Texts.of(batch).chunks(chunk_bytes))

    return arrow_udf(compute_chunks, return_type)(
        text_or_empty() if text is None else text
    )


def temp_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not a substring of any column name in `df`."""
    name = f"_{base_name}"
    existing_names = " ".join(df.columns).lower()
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, replacing any of the same name."""
    temp_col = temp_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_lookup(
    df: DataFrame, output_col: str, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Join `lookup_df` on its `key` and add its `value` as `output_col`. Handles skewed keys."""
    key_col = temp_column_name(df, "key")
    value_col = temp_column_name(df, "value")
    lookup_df = lookup_df.select(
        col("key").alias(key_col), col("value").alias(value_col)
    )
    joined_df = lookup_join(df.withColumn(key_col, join_key), lookup_df, [key_col])
    return joined_df.withColumn(output_col, col(value_col)).drop(key_col, value_col)


def materialize_step(df: DataFrame, label: str) -> DataFrame:
    """Write a step's result to the shared scratch directory and clean up its shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_to_scratch(df, label)


def materialize_stage(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize `compute()` like `materialize_step`, then delete its intermediate tables."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        df = compute()
        with _shuffle_cleanup_enabled(spark):
            df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable eager cleanup of shuffle files, which Spark otherwise keeps until GC runs."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
