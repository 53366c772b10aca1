"""Readers for Parquet tables stored as `<table>.parquet` in a shared directory."""

from pyspark.sql import DataFrame, SparkSession

from docledger.schemas import NOTE_PAGES, PAGE_KEY, Table
from docledger.session import ensure_min_parallelism

# By default, a file stream ignores files more than a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"


def table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return spark.read.schema(table.schema).parquet(table_path(folder, table))


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, folder, table) for table in tables]


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read page text, repartitioning if needed: one highly compressed split can hold work for every core."""
    return ensure_min_parallelism(read_table(spark, folder, NOTE_PAGES), *PAGE_KEY)


def stream_table(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files that arrive under `path`."""
    reader = spark.readStream.schema(table.schema).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
