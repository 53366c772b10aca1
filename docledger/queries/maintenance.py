"""Queries that preview the store repair, backup and restore jobs."""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    sha2,
    substring,
    unhex,
)

from docledger.operators.alerts import parse_gap_messages
from docledger.operators.duplicates import with_year
from docledger.plans import editing, housekeeping, publishing, upkeep
from docledger.plans.ingest import ingest
from docledger.queries.ingest import PREVIEW_TIME
from docledger.schemas import (
    CORRECTIONS,
    DELIVERIES,
    MESSAGES,
    NOTE_FIELDS,
    QUARANTINE,
    RECORDED_TABLES,
    Table,
)
from docledger.session import scratch_path
from docledger.sources.store import Store
from docledger.sources.tables import read_pages, read_table


def close_stranded_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close quarantine rows for already recorded notes and return them with message status."""
    store = Store.preview(spark, data_dir)
    before = store.read(MESSAGES).selectExpr("id as message_id", "is_open as was_open")
    closed = upkeep.close_stranded_rows(store)
    quarantine = store.read(QUARANTINE).selectExpr("id as quarantine_id", "is_open")
    after = store.read(MESSAGES).selectExpr(
        "id as message_id", "is_open as message_open"
    )
    closed = closed.join(quarantine, "quarantine_id").join(
        before.join(after, "message_id"), "message_id", "left"
    )
    id_columns = "quarantine_id", "message_id", "delivery_id"
    message_closed = "coalesce(was_open and not message_open, false) as message_closed"
    return closed.selectExpr(*id_columns, "is_open", "message_open", message_closed)


def correct_stored_deliveries(
    spark: SparkSession, data_dir: str, run_time: datetime = PREVIEW_TIME
) -> DataFrame:
    """Apply manual corrections and return the outcome for each targeted delivery.

    Publishes the monthly overviews first, then republishes those for the changed months.
    """
    store = Store.preview(spark, data_dir)
    corrections = read_table(spark, data_dir, CORRECTIONS)
    publish = partial(
        publishing.publish_overviews, folder=scratch_path(spark, "reports")
    )
    publish(store.read(DELIVERIES))
    run = editing.correct_deliveries(store, corrections, run_time, publish)
    outcomes = run.added(editing.EDIT_LOG).select("id", "edits", "outcome")
    return outcomes.join(store.read(DELIVERIES).select("id", *NOTE_FIELDS), "id")


def renumber_misread_notes(
    spark: SparkSession, data_dir: str, run_time: datetime = PREVIEW_TIME
) -> DataFrame:
    """Renumber misread notes and return the updated deliveries and resolved gap alerts."""
    store = Store.preview(spark, data_dir)
    old_numbers = store.read(DELIVERIES).selectExpr("id", "doc_number as old_number")
    old_ids = store.read(MESSAGES).selectExpr("id", "id as stored_id")
    run = editing.renumber_misread_notes(store, run_time)
    notes = with_year(run.updated(DELIVERIES)).join(old_numbers, "id")
    notes = notes.selectExpr(
        "'renumbered' as change", "id as stored_id", "year", "doc_number", "old_number"
    )
    alerts = parse_gap_messages(run.updated(MESSAGES)).join(old_ids, "id", "left")
    return notes.union(
        alerts.selectExpr("'alert_closed'", "stored_id", "year", "doc_number", "null")
    )


def row_digest(table: Table) -> Column:
    """Return a row's SHA-256 truncated to 128 bits, to compare rows without shuffling them.

    Strings are length-prefixed so that different rows never produce the same hash input.
    """
    fields = (
        (
            f"concat(octet_length({name}), ':', {name})"
            if dtype == "string"
            else f"string({name})"
        )
        for name, dtype in table.types.items()
    )
    serialized = concat_ws("|", *(expr(f"coalesce({field}, '')") for field in fields))
    return unhex(substring(sha2(serialized, 256), 1, 32))


def backup_and_restore_store(
    spark: SparkSession, data_dir: str, run_time: datetime = PREVIEW_TIME
) -> DataFrame:
    """Restore backups taken before and after an ingest run and compare them to the input tables."""
    store = Store.preview(spark, data_dir)
    folder = scratch_path(spark, "backups")
    day_before = run_time.date() - timedelta(days=1)
    run_day = run_time.date()
    backups = {day_before: housekeeping.back_up(store, folder, day_before)}
    ingest(store, read_pages(spark, data_dir), run_time)
    backups[run_day] = housekeeping.back_up(store, folder, run_day)

    summaries = []
    for day, backup in backups.items():
        restored = housekeeping.restore(spark, backup, scratch_path(spark, "store"))
        for table in RECORDED_TABLES:
            digest = row_digest(table)
            restored_df = restored.read(table).withColumn("held", digest)
            input_df = read_table(spark, data_dir, table).select(
                "id", digest.alias("given")
            )
            open_count = count_if("is_open") if "is_open" in table.types else lit(None)
            metrics = (
                lit(day).alias("backup_date"),
                lit(table.name).alias("table_name"),
                count("*").alias("total_rows"),
                count_distinct("id").alias("distinct_ids"),
                open_count.cast("bigint").alias("open_rows"),
                count_if(col("held") == col("given")).alias("unchanged_rows"),
            )
            summaries.append(restored_df.join(input_df, "id", "left").agg(*metrics))
    return reduce(DataFrame.union, summaries)
