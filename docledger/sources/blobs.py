"""List, read and write whole files as DataFrame rows."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, nullcontext
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docledger.session import SMALL_BATCHES, default_settings, fan_out, scratch_path
from docledger.sources.files import (
    is_mounted,
    list_folder,
    list_remote_folder,
    make_folder,
    publisher,
    qualify_path,
    read_file,
)

LISTING = "path string, source string, size_bytes bigint, modified_at timestamp"
_BATCH_BYTES, _BATCH_ROWS = 1 << 20, 10_000


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """List a folder's non-empty files with the `LISTING` schema (top level only by default).

    Spark's file sources traverse subfolders, skip names starting with a dot or underscore, fail on
    names containing a colon, and keep the full listing on the driver. Here each process holds at
    most one batch: mounted folders are listed in a task, remote ones paged into a scratch table.
    """
    folder = qualify_path(spark, folder)
    if is_mounted(folder):
        single_row = spark.range(1, numPartitions=1)
        return flat_map(single_row, lambda _: list_folder(folder, recursive), LISTING)
    listing_path = make_folder(spark, scratch_path(spark, "listing"))
    entries = list_remote_folder(spark, folder, recursive)
    schema = to_arrow_schema(StructType.fromDDL(LISTING))
    while batch := list(islice(entries, _BATCH_ROWS)):
        rows = spark.createDataFrame(pa.table(_to_record_batch(batch, schema)), LISTING)
        rows.coalesce(1).write.mode("append").parquet(listing_path)
    return spark.read.schema(LISTING).parquet(listing_path)


def read_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """Add `content` to `list_files`, read in parallel. It is null if the file no longer exists."""
    listing = fan_out(list_files(spark, folder, recursive), "source")
    return flat_map(
        listing,
        lambda *entry: [(*entry, read_file(entry[0]))],
        f"{LISTING}, content binary",
    )


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row's `content` to the file `name` on the executors and return the file count."""
    folder = make_folder(files.sparkSession, folder)

    def write(publish: Callable, name: str, content: bytes) -> list[tuple]:
        with publish(name) as file:
            file.write(content)
        return [(name,)]

    files = files.select("name", "content")
    with default_settings(files.sparkSession, SMALL_BATCHES):
        return flat_map(files, write, "name string", partial(publisher, folder)).count()


def arrow_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as Python tuples, converting large Arrow batches one slice at a time."""
    for batch in batches:
        step = max(len(batch) * _BATCH_BYTES // max(batch.nbytes, 1), 1)
        for start in range(0, len(batch), step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)


def flat_map(
    rows: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    context_factory: Callable[[], AbstractContextManager] | None = None,
) -> DataFrame:
    """Apply `func` to each row's values and flatten the results into a DataFrame.

    File sizes vary by orders of magnitude, so output batches are flushed by size or row count.
    If given, `context_factory()` is entered once per task and its value is passed first to `func`.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def iter_results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        with (context_factory or nullcontext)() as resource:
            row_func = partial(func, resource) if context_factory else func
            for values in arrow_rows(batches):
                yield from row_func(*values)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, size = [], 0
        for result in iter_results(batches):
            results.append(result)
            size += sum(len(v) if isinstance(v, (str, bytes)) else 8 for v in result)
            if size >= _BATCH_BYTES or len(results) >= _BATCH_ROWS:
                yield _to_record_batch(results, arrow_schema)
                results, size = [], 0
        if results:
            yield _to_record_batch(results, arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)
