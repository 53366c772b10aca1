"""Streaming jobs for monthly delivery totals and document number gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count
from pyspark.sql.streaming import StreamingQuery

from docledger.functions.periods import month_start
from docledger.operators.duplicates import with_year
from docledger.operators.sequences import find_missing_ranges, build_number_bitmaps
from docledger.schemas import Table
from docledger.sources.store import Store
from docledger.streaming.runner import start_transactional_stream, start_upsert_stream

MONTHLY_TOTALS = Table(
    "monthly_totals",
    {
        "month_start": "date",
        "plate": "string",
        "trips": "bigint",
        "total_quantity": "bigint",
        "last_recorded_at": "timestamp_ntz",
    },
    key=("month_start", "plate"),
)
SEEN_NUMBERS = Table(
    "seen_numbers",
    {"year": "int", "word": "int", "bits": "bigint"},
    key=("year", "word"),
)
NUMBER_GAPS = Table(
    "holes",
    {"year": "int", "first_missing": "int", "last_missing": "int", "missing": "bigint"},
    key=("year", "first_missing"),
)


def track_monthly_totals(
    store: Store, deliveries: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert running totals into `MONTHLY_TOTALS`. The state has one row per month and vehicle."""
    totals_df = deliveries.groupBy(
        month_start("delivery_date").alias("month_start"), "plate"
    ).agg(
        count("*").alias("trips"),
        F.sum("quantity").alias("total_quantity"),
        F.max("recorded_at").alias("last_recorded_at"),
    )
    return start_upsert_stream(totals_df, store, MONTHLY_TOTALS, checkpoint, every)


def track_holes(
    store: Store, deliveries: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `NUMBER_GAPS`, the ranges of document numbers still missing from each year.

    Seen numbers are stored as bitmaps, one bit per number, which can be merged in any order. Each
    micro-batch appends its own bitmaps and recomputes the gaps for the years it contains.
    """

    def process_batch(batch_df: DataFrame) -> None:
        new_bitmaps_df = store.append(
            SEEN_NUMBERS, build_number_bitmaps(batch_df, "year", "doc_number")
        )
        years = [row.year for row in new_bitmaps_df.select("year").distinct().collect()]
        is_affected_year = col("year").isin(years)
        grouped_bitmaps = (
            store.read(SEEN_NUMBERS).filter(is_affected_year).groupBy("year", "word")
        )
        gaps_df = find_missing_ranges(
            grouped_bitmaps.agg(bit_or("bits").alias("bits")), "year"
        )
        store.replace(
            NUMBER_GAPS,
            store.read(NUMBER_GAPS).filter(~is_affected_year).unionByName(gaps_df),
        )

    doc_numbers_df = with_year(deliveries).select("year", "doc_number")
    return start_transactional_stream(
        doc_numbers_df, store, process_batch, checkpoint, every
    )
