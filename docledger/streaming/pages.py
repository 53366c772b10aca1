"""Streaming jobs over page text: note deduplication and hourly error rates."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit
from pyspark.sql.streaming import StreamingQuery

from docledger import presets
from docledger.operators.duplicates import with_year
from docledger.operators.extraction import (
    filter_accepted_sources,
    deduplicate_pages,
    parse_pages,
)
from docledger.schemas import DELIVERIES, NOTE_KEY, PAGE_KEY, Table
from docledger.sources import files
from docledger.sources.store import Store
from docledger.sources.tables import UNLIMITED_FILE_AGE
from docledger.streaming.runner import start_transactional_stream, start_upsert_stream
from docledger.streaming.seen import (
    SEED_SCHEMA,
    NUM_SHARDS,
    deduplicate_stream,
    build_seed_bitmaps,
)

NEW_NOTES = Table(
    "new_notes",
    {
        "doc_number": "int",
        "doc_type": "string",
        "year": "int",
        "source": "string",
        "page": "int",
        "company": "string",
        "quantity": "int",
    },
    key=NOTE_KEY,
    partitions={"year": "year"},
)
# One row each time the state is seeded with stored keys. Later deliveries still need seeding.
_SEED_FOLDERS = Table("seedings", {"folder": "string"}, key=("folder",))
# Each deduplication key as (name columns, number column). Pages are deduplicated first, so an
# already stored page does not mark its note's key as seen.
_DEDUP_KEYS = {
    "page": (["source"], "page"),
    "note": (["year", "doc_type"], "doc_number"),
}

_ERROR_COUNTS = {
    "header_errors": presets.HEADER_ERROR,
    "consignee_errors": presets.CONSIGNEE_ERROR,
    "quantity_errors": presets.QUANTITY_ERROR,
    "plate_errors": presets.PLATE_ERROR,
    "limit_errors": presets.LIMIT_ERROR,
}
ERROR_RATES = Table(
    "error_rates",
    {
        "hour_start": "timestamp_ntz",
        "pages": "bigint",
        **dict.fromkeys(_ERROR_COUNTS, "bigint"),
        "failure_rate": "double",
    },
    key=("hour_start",),
)


def pass_on_new_notes(
    store: Store,
    pages: DataFrame,
    checkpoint: str,
    every: str | None = None,
    shards: int = NUM_SHARDS,
) -> StreamingQuery:
    """Append each note that is not already in `DELIVERIES` to `NEW_NOTES` exactly once.

    The streaming state holds the keys of both tables, so duplicates are detected however late they
    arrive, without scanning the tables in each micro-batch. The state is seeded from files in the
    checkpoint: all stored keys on the first start, then only those that other jobs have added.
    Changing `shards` requires a new checkpoint (see `deduplicate_stream`).
    """
    spark = store.spark
    seed_dir = f"{checkpoint}/seeds"

    def write_seeds(stored_df: DataFrame) -> None:
        bitmaps = [
            build_seed_bitmaps(stored_df, *_DEDUP_KEYS[key]).withColumn("key", lit(key))
            for key in _DEDUP_KEYS
        ]
        bitmaps[0].union(bitmaps[1]).write.mode("append").parquet(seed_dir)
        store.append(
            _SEED_FOLDERS,
            spark.range(1, numPartitions=1).withColumn("folder", lit(seed_dir)),
        )

    def write_incremental_seeds() -> None:
        appended = store.appended_after(DELIVERIES, _SEED_FOLDERS)
        if appended is None or appended[1]:
            write_seeds(with_year(appended[0] if appended else store.read(DELIVERIES)))

    def append_batch(batch_df: DataFrame) -> None:
        write_incremental_seeds()
        store.append(NEW_NOTES, batch_df)

    if files.exists(spark, f"{seed_dir}/_SUCCESS"):
        write_incremental_seeds()
    else:
        stored_df = store.read_partitioned(DELIVERIES).select(NEW_NOTES.columns)
        write_seeds(stored_df.union(store.read(NEW_NOTES)))

    reader = spark.readStream.schema(f"{SEED_SCHEMA}, key string").option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    seeds = reader.parquet(seed_dir)
    notes = with_year(
        parse_pages(filter_accepted_sources(pages)).filter("error is null")
    )
    notes = notes.select(NEW_NOTES.columns)
    for key, (name_cols, number_col) in _DEDUP_KEYS.items():
        key_seeds = seeds.filter(col("key") == key).drop("key")
        notes = deduplicate_stream(notes, name_cols, number_col, key_seeds, shards)
    return start_transactional_stream(notes, store, append_batch, checkpoint, every)


def track_error_rates(
    store: Store, pages: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert `ERROR_RATES` with distinct page counts by first error, per hour of `received_at`."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.column_names).aggregate(
                []
            ).to_batches()

    # Avoid `date_trunc`, which would convert through the session time zone.
    hour = expr(
        "timestampadd(hour, hour(received_at), cast(date(received_at) as timestamp_ntz))"
    )
    parse_results = parse_pages(pages).select(
        *PAGE_KEY, hour.alias("hour_start"), "error"
    )
    # Streaming deduplication has no map-side combine. Deduplicate each Arrow batch before the
    # shuffle so that a heavily duplicated page does not skew a single task.
    parse_results = deduplicate_pages(
        parse_results.mapInArrow(deduplicate_batches, parse_results.schema)
    )
    rates = parse_results.groupBy("hour_start").agg(
        count("*").alias("pages"),
        *(
            count_if(col("error") == code).alias(name)
            for name, code in _ERROR_COUNTS.items()
        ),
        (count("error") / count("*")).alias("failure_rate"),
    )
    return start_upsert_stream(rates, store, ERROR_RATES, checkpoint, every)
