"""Store-wide maintenance jobs: compaction, backup and restore."""

from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from docledger.plans import (
    editing,
    history,
    ingest,
    intake,
    publishing,
    recording,
    repair,
    upkeep,
)
from docledger.schemas import DELIVERIES, LEDGER_TABLES, MESSAGES, QUARANTINE, Table
from docledger.session import run_concurrently
from docledger.sources.store import REPLACE, Store
from docledger.streaming import alerts, deliveries, pages

# All tables that jobs persist in a store.
STORED_TABLES = (
    *LEDGER_TABLES,
    ingest.PAGE_LOG,
    recording.FILE_LOG,
    recording.UNWRITTEN_PAGES,
    intake.CLAIMS,
    intake.FILE_MARKS,
    intake.MOVES,
    intake.ARCHIVE_LOG,
    publishing.REPORT_LOG,
    upkeep.MESSAGE_STATUS,
    repair.APPLIED_CORRECTIONS,
    repair.REJECTED_CORRECTIONS,
    repair.PLATE_SUGGESTIONS,
    editing.EDIT_LOG,
    editing.REJECTED_EDITS,
    editing.PROCESSED_EDITS,
    alerts.ARRIVALS,
    alerts.RESOLUTIONS,
    deliveries.MONTHLY_TOTALS,
    deliveries.SEEN_NUMBERS,
    deliveries.NUMBER_GAPS,
    pages.NEW_NOTES,
    pages.ERROR_RATES,
)
# Sort orders that enable data skipping for common filters. Other tables are sorted by their key.
_SORT_COLUMNS = {
    DELIVERIES.name: ("doc_date", "doc_number", "id"),
    MESSAGES.name: ("is_open", "kind", "id"),
    QUARANTINE.name: ("is_open", "id"),
}
_BACKUP = "backup"


class IncompleteBackup(Exception):
    """Raised when a backup was never committed or is missing files."""


def compact(store: Store) -> None:
    """Compact each table's per-run directories into one, sorting deliveries by date.

    Also rebuilds the delivery indexes so the next run does not have to.
    """
    with store.transaction():
        for table in _list_existing_tables(store):
            store.compact(table, *_SORT_COLUMNS.get(table.name, ()))
        index_steps = (
            history.bucket_pages,
            history.bucket_notes,
            history.recorded_numbers,
        )
        run_concurrently(store.spark, *(partial(step, store) for step in index_steps))


def back_up(store: Store, folder: str, backup_date: date) -> str:
    """Copy all tables, as of the last commit that `store` has seen, to `folder/<backup_date>`.

    The backup is itself a store, written atomically in a single commit. A completed backup is never
    overwritten: a second one for the same date raises FileExistsError. Returns the backup location.
    """
    backup = Store(store.spark, f"{folder}/{backup_date.isoformat()}")
    if not backup.is_new:
        raise FileExistsError(backup.location)
    with backup.transaction(_BACKUP):
        backup.copy(
            *((table, store.read(table)) for table in _list_existing_tables(store))
        )
    return backup.location


def restore(spark: SparkSession, backup_location: str, target_location: str) -> Store:
    """Restore a backup to a location with no existing store. The original store is not needed."""
    backup = Store(spark, backup_location)
    store = Store(spark, target_location)
    if not store.is_new:
        raise FileExistsError(store.location)
    if not backup.has_committed(_BACKUP):
        raise IncompleteBackup(f"{backup.location} was never finished")
    try:
        snapshots = [
            (table, *backup.written(table, _BACKUP, REPLACE))
            for table in _list_existing_tables(backup)
        ]
    except AnalysisException as error:
        raise IncompleteBackup(f"{backup.location} lacks a table") from error
    with store.transaction():
        copies = store.copy(*((table, df) for table, df, _ in snapshots))
        for (table, _, expected_count), copy in zip(snapshots, copies):
            if copy.count() != expected_count:
                raise IncompleteBackup(f"{backup.location} lacks rows of {table.name}")
    return store


def _list_existing_tables(store: Store) -> list[Table]:
    return [table for table in STORED_TABLES if store.has_table(table)]
