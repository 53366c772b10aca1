"""Indexes on historical deliveries that let a run avoid a full table scan.

These tables are derived from the deliveries. Readers account for rows appended since the last
refresh and treat an index as invalid once a job has updated or deleted rows, so writers do not
need to maintain them.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, lit

from docledger.operators.duplicates import (
    NOTE_COPIES,
    StoredKeys,
    count_note_copies,
    with_year,
)
from docledger.operators.gaps import recorded_bitmaps
from docledger.schemas import DELIVERIES, PAGE_KEY, SOURCE_BUCKET, Table
from docledger.session import get_shuffle_partitions
from docledger.sources.bucketed import BucketedFolder
from docledger.sources.store import Store

RECORDED_PAGES = Table(
    "recorded_pages",
    {
        name: DELIVERIES.types[name]
        for name in (*PAGE_KEY, "id", "doc_number", "doc_type")
    }
    | {"year": "int"},
    key=(*PAGE_KEY, "id"),
    partitions={"bucket": SOURCE_BUCKET},
)
RECORDED_NUMBERS = Table(
    "recorded_numbers",
    {"year": "int", "word": "int", "bits": "bigint"},
    key=("year", "word"),
)
# Single-row table pointing to the latest `bucket_notes` output within the store.
NOTE_BUCKETS = Table(
    "note_buckets", {"folder": "string", "buckets": "int"}, key=("folder",)
)


def load_recorded_keys(store: Store) -> StoredKeys:
    """Load all delivery keys, using the `bucket_pages` and `bucket_notes` indexes where valid."""
    scanned = StoredKeys.of(store.read_partitioned(DELIVERIES))
    pages = scanned.pages
    if unindexed := _load_unindexed_keys(store, RECORDED_PAGES):
        indexed = store.read_partitioned(RECORDED_PAGES)
        pages = indexed.union(unindexed.pages.selectExpr(*indexed.columns))
    if unindexed := _load_unindexed_keys(store, NOTE_BUCKETS):
        folder = _note_folder(store, *store.read(NOTE_BUCKETS).first())
        return StoredKeys(
            pages, unindexed.notes, [folder.read(store.spark, NOTE_COPIES.schema)]
        )
    return StoredKeys(pages, scanned.notes)


def recorded_numbers(store: Store) -> DataFrame:
    """Refresh and return the document numbers per `year`, in `build_number_bitmaps` format."""
    _refresh_incrementally(store, RECORDED_NUMBERS, recorded_bitmaps)
    words = store.read(RECORDED_NUMBERS).groupBy(*RECORDED_NUMBERS.key)
    return words.agg(bit_or("bits").alias("bits"))


def bucket_pages(store: Store) -> None:
    """Refresh the page key index, which is partitioned by file name bucket.

    An adopted table is read in place, so it is scanned rather than indexed until it is compacted.
    """
    if not store.is_adopted(DELIVERIES):
        _refresh_incrementally(
            store, RECORDED_PAGES, lambda df: with_year(df).dropna(subset=PAGE_KEY)
        )


def bucket_notes(store: Store) -> None:
    """Bucket the stored note keys so a run shuffles only its own keys and those added since."""
    bucket_spec = f"{NOTE_COPIES.name}/{uuid.uuid4().hex}", get_shuffle_partitions(
        store.spark
    )
    _note_folder(store, *bucket_spec).write(
        count_note_copies(store.read_partitioned(DELIVERIES))
    )
    metadata = store.spark.range(1, numPartitions=1).select(*map(lit, bucket_spec))
    store.replace(NOTE_BUCKETS, metadata.toDF(*NOTE_BUCKETS.columns))


def _load_unindexed_keys(store: Store, table: Table) -> StoredKeys | None:
    """Return the keys not yet in an index table, or None if the index is missing or invalid."""
    appended = (
        store.appended_after(DELIVERIES, table) if store.has_table(table) else None
    )
    return appended and StoredKeys.of(with_year(appended[0]))


def _note_folder(store: Store, folder: str, num_buckets: int) -> BucketedFolder:
    return BucketedFolder(f"{store.location}/{folder}", NOTE_COPIES.key, num_buckets)


def _refresh_incrementally(
    store: Store, table: Table, transform: Callable[[DataFrame], DataFrame]
) -> None:
    appended = store.appended_after(DELIVERIES, table)
    if appended is None:
        store.copy((table, transform(store.read(DELIVERIES))))
        return
    new_rows, row_count = appended
    if row_count:
        store.append(table, transform(new_rows))
