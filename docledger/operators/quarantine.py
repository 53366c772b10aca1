"""Quarantine operators for partially extracted pages awaiting manual correction."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    least,
    max_by,
    struct,
    when,
)

from docledger.functions.names import canonical_name
from docledger.operators.constraints import violates_any_limit, is_complete
from docledger.operators.duplicates import with_year
from docledger.operators.joins import flag_matches, lookup_join, aggregate_matching_keys
from docledger.presets import DISCARD
from docledger.schemas import NOTE_FIELDS, NOTE_KEY


def get_pending_pages(quarantine: DataFrame) -> DataFrame:
    """Select one open row per `page_file` for a run, preferring complete rows, then the lowest id.

    A page that failed repeatedly has multiple rows whose sources share a canonical name.
    """
    page_file = coalesce(canonical_name(col("source")), "source").alias("page_file")
    row = struct(
        (~is_complete()).alias("incomplete"),
        col("id").alias("quarantine_id"),
        "message_id",
        *NOTE_FIELDS,
    )
    return (
        quarantine.filter("is_open")
        .groupBy(page_file)
        .agg(count("*").alias("open_rows"), F.min(row).alias("row"))
        .select("page_file", "open_rows", "row.*")
    )


def build_repair_worklist(quarantine: DataFrame, deliveries: DataFrame) -> DataFrame:
    """List each quarantined page's missing fields and whether resubmitting it would succeed."""
    stored_keys = aggregate_matching_keys(
        with_year(deliveries), with_year(quarantine.filter("is_open")), NOTE_KEY
    )
    pages = flag_matches(
        with_year(get_pending_pages(quarantine)), stored_keys, NOTE_KEY, "stored"
    )
    missing_fields = (when(col(field).isNull(), field) for field in NOTE_FIELDS)
    status = when(col("incomplete"), "incomplete").when(col("stored"), "duplicate")
    return pages.select(
        "page_file",
        "quarantine_id",
        "open_rows",
        concat_ws(",", *missing_fields).alias("missing_fields"),
        status.otherwise("ready").alias("status"),
    )


def find_already_recorded_rows(
    quarantine: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return the open quarantine rows whose page file or note already exists in `deliveries`."""
    page_file = canonical_name(col("source")).alias("page_file")
    open_rows = with_year(quarantine.filter("is_open"))
    open_rows = open_rows.select("id", "message_id", page_file, *NOTE_KEY)
    # Aggregate first so that names are canonicalized once per file rather than per delivery.
    files = deliveries.groupBy("source").agg(F.min("id").alias("id"))
    by_file = files.groupBy(page_file).agg(F.min("id").alias("first_by_file"))
    by_note = aggregate_matching_keys(
        with_year(deliveries), open_rows, NOTE_KEY, F.min("id").alias("first_by_note")
    )
    return (
        lookup_join(lookup_join(open_rows, by_file, ["page_file"]), by_note, NOTE_KEY)
        .select(
            col("id").alias("quarantine_id"),
            "message_id",
            col("first_by_file").isNotNull().alias("by_file"),
            col("first_by_note").isNotNull().alias("by_note"),
            least("first_by_file", "first_by_note").alias("delivery_id"),
        )
        .filter("by_file or by_note")
    )


def split_corrections(corrections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate corrections and split them into valid rows and rows that violate store limits."""
    deduplicated = corrections.distinct()
    is_invalid = violates_any_limit()
    return deduplicated.filter(~is_invalid), deduplicated.filter(is_invalid)


def merge_corrections(
    corrections: DataFrame, key: str, fields: Iterable[str] = NOTE_FIELDS
) -> DataFrame:
    """Merge corrections by `key` into an `edit` struct of each field's latest non-null value.

    `edits` counts the merged corrections. A null in a correction means no change.
    """
    sort_key = struct("corrected_at", "correction_id")
    latest_values = (
        max_by(f, when(col(f).isNotNull(), sort_key)).alias(f) for f in fields
    )
    return corrections.groupBy(key).agg(
        struct(*latest_values).alias("edit"), count("*").alias("edits")
    )


def get_corrected_rows(quarantine: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply valid corrections to open rows and return the affected rows with an `edits` count."""
    valid_corrections, _ = split_corrections(corrections)
    edits = merge_corrections(valid_corrections, "source")
    return (
        lookup_join(quarantine.filter("is_open"), edits, ["source"], "inner")
        .withColumns({field: coalesce(f"edit.{field}", field) for field in NOTE_FIELDS})
        .drop("edit")
    )


def find_status_mismatches(quarantine: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the rows whose `is_open` differs from their discard message's, updated to match it."""
    message_statuses = messages.filter(col("kind") == DISCARD).selectExpr(
        "id as message_id", "is_open as message_open"
    )
    return (
        quarantine.join(message_statuses, "message_id")
        .filter("is_open != message_open")
        .withColumn("is_open", col("message_open"))
        .select(*quarantine.columns)
    )
