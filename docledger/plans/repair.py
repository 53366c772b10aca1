"""Repair workflow for quarantined pages: users correct the rows, then resubmit the page files."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from docledger.functions.names import suffix_count
from docledger.models.plates import PlateModel
from docledger.operators.joins import semi_join
from docledger.operators.quarantine import get_corrected_rows, split_corrections
from docledger.plans.ingest import Run, record_pages
from docledger.schemas import CORRECTIONS, QUARANTINE, Table
from docledger.sources.store import UPSERT, Change, Store

# Valid corrections are persisted so that a late-arriving older one cannot overwrite a newer one.
APPLIED_CORRECTIONS = Table("applied_corrections", CORRECTIONS.types, CORRECTIONS.key)
REJECTED_CORRECTIONS = Table("rejected_corrections", CORRECTIONS.types, CORRECTIONS.key)
PLATE_SUGGESTIONS = Table(
    "plate_suggestions",
    {
        "quarantine_id": "bigint",
        "source": "string",
        "suggested_plate": "string",
        "confidence": "double",
    },
    key=("quarantine_id",),
)


def apply_corrections(store: Store, corrections: DataFrame) -> None:
    """Merge corrections into open quarantine rows, and log invalid ones in `REJECTED_CORRECTIONS`.

    Handles late-arriving and duplicate corrections, both within and across calls.
    """
    valid, invalid = split_corrections(corrections)
    history = semi_join(store.read(APPLIED_CORRECTIONS), corrections, ["source"])
    corrected = get_corrected_rows(
        store.read(QUARANTINE), corrections.unionByName(history)
    )
    store.write(
        Change(UPSERT, QUARANTINE, corrected),
        Change(UPSERT, APPLIED_CORRECTIONS, valid),
        Change(UPSERT, REJECTED_CORRECTIONS, invalid),
    )


def correct_and_replay(
    store: Store, corrections: DataFrame, pages: DataFrame, run_time: datetime
) -> Run:
    """Apply corrections, then record the resubmitted files in `pages`, in one transaction."""
    run = Run(store, f"repair {run_time.isoformat()}")
    if not store.has_committed(run.name):
        with store.transaction(run.name):
            apply_corrections(store, corrections)
            record_pages(store, pages.filter(suffix_count(col("source")) > 0), run_time)
    return run


def suggest_missing_plates(store: Store, model: PlateModel) -> DataFrame:
    """Store a suggestion for each open quarantine row without a plate, for manual confirmation."""
    missing_plates = store.read(QUARANTINE).filter("is_open and plate is null")
    suggestions = model.suggest(missing_plates.withColumnRenamed("id", "quarantine_id"))
    return store.replace(PLATE_SUGGESTIONS, suggestions)
