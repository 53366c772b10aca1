"""Queries that preview the page outcomes and table changes from ingesting `note_pages`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, to_date, when

from docledger.operators import duplicates, routing
from docledger.operators.extraction import filter_accepted_sources
from docledger.plans import repair
from docledger.plans.ingest import PAGE_LOG, Run, backfill, ingest
from docledger.queries.extraction import extract_header, parse_note_pages
from docledger.schemas import (
    CORRECTIONS,
    DELIVERIES,
    FLEET,
    HEADER_FIELDS,
    MESSAGES,
    NOTE_FIELDS,
    PAGE_KEY,
    QUARANTINE,
    Table,
)
from docledger.sources.store import Store
from docledger.sources.tables import read_pages, read_table, read_tables

# Default start time for preview runs, fixed so that results are reproducible.
PREVIEW_TIME = datetime(2025, 3, 10, 6)


def _load_stored_keys(spark: SparkSession, data_dir: str) -> duplicates.StoredKeys:
    return duplicates.StoredKeys.of(
        duplicates.with_year(read_table(spark, data_dir, DELIVERIES))
    )


def _route_input_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    quarantine, fleet = read_tables(spark, data_dir, QUARANTINE, FLEET)
    notes = routing.read_notes(
        filter_accepted_sources(read_pages(spark, data_dir)), fleet
    )
    return routing.route_pages(notes, _load_stored_keys(spark, data_dir), quarantine)


def _preview_ingest(spark: SparkSession, data_dir: str, run_time: datetime) -> Run:
    return ingest(Store.preview(spark, data_dir), read_pages(spark, data_dir), run_time)


def _read_table_after_run(run: Run, table: Table) -> DataFrame:
    """Read a table after the run, replacing `id` with `stored_id` (null for inserted rows)."""
    first_new_id = run.added(table).agg(F.min("id")).scalar()
    stored_id = when(col("id") >= first_new_id, None).otherwise(col("id"))
    return run.store.read(table).select(
        stored_id.alias("stored_id"), *table.columns[1:]
    )


def ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as recorded, repaired, duplicate, quarantined or pending repair."""
    routed_pages = _route_input_pages(spark, data_dir)
    return routed_pages.selectExpr(
        *PAGE_KEY,
        "outcome",
        "quarantine_id",
        *routing.candidate_field_exprs(HEADER_FIELDS)
    )


def ingest_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's pages by outcome."""
    return routing.compute_file_stats(_route_input_pages(spark, data_dir))


def ingest_deliveries_table(
    spark: SparkSession, data_dir: str, run_time: datetime = PREVIEW_TIME
) -> DataFrame:
    """Return the deliveries table after the ingestion run."""
    return _read_table_after_run(_preview_ingest(spark, data_dir, run_time), DELIVERIES)


def ingest_quarantine_table(
    spark: SparkSession, data_dir: str, run_time: datetime = PREVIEW_TIME
) -> DataFrame:
    """Return the quarantine table after the ingestion run."""
    quarantine = _read_table_after_run(
        _preview_ingest(spark, data_dir, run_time), QUARANTINE
    )
    return quarantine.select("stored_id", *NOTE_FIELDS, "source", "is_open")


def ingest_new_messages(
    spark: SparkSession, data_dir: str, run_time: datetime = PREVIEW_TIME
) -> DataFrame:
    """Return the discard messages and plate warnings logged by the run, with their source pages."""
    run = _preview_ingest(spark, data_dir, run_time)
    message_ids = array_compact(array("discard_id", "warning_id"))
    pages = run.pages.select(*PAGE_KEY, explode(message_ids).alias("id"))
    return pages.join(run.added(MESSAGES), "id").select(
        *PAGE_KEY, "kind", "text", "is_open"
    )


def ingest_closed_messages(
    spark: SparkSession, data_dir: str, run_time: datetime = PREVIEW_TIME
) -> DataFrame:
    """Return the messages closed by the run, each with the page that resolved it."""
    run = _preview_ingest(spark, data_dir, run_time)
    resolved_messages = routing.close_resolved_messages(
        run.pages, read_table(spark, data_dir, MESSAGES)
    )
    closed_ids = run.store.read(MESSAGES).filter("not is_open").select("id")
    return closed_ids.join(resolved_messages, "id").selectExpr(
        "id as message_id", "kind", *PAGE_KEY
    )


def correct_and_replay(
    spark: SparkSession, data_dir: str, run_time: datetime = PREVIEW_TIME
) -> DataFrame:
    """Apply manual corrections, replay the resubmitted pages and return their outcomes."""
    store = Store.preview(spark, data_dir)
    corrections = read_table(spark, data_dir, CORRECTIONS)
    run = repair.correct_and_replay(
        store, corrections, read_pages(spark, data_dir), run_time
    )
    return run.pages_with_deliveries()


def backfill_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill with one run per arrival date and return each page's outcome."""
    store = Store.preview(spark, data_dir)
    backfill(store, read_pages(spark, data_dir), backlog=data_dir)
    pages = store.read(PAGE_LOG).withColumn("run_date", to_date("run_time"))
    return pages.selectExpr(
        *PAGE_KEY, "run_date", "outcome", *routing.candidate_field_exprs(HEADER_FIELDS)
    )


def duplicate_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page with a header, count the stored deliveries that it duplicates."""
    headers = extract_header(spark, data_dir)
    return duplicates.count_duplicates(headers, _load_stored_keys(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find field conflicts between incoming and stored notes that deduplication would hide."""
    deliveries = read_table(spark, data_dir, DELIVERIES)
    return duplicates.find_field_conflicts(
        parse_note_pages(spark, data_dir), deliveries
    )
