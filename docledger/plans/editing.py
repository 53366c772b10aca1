"""Jobs that correct recorded deliveries.

Each job is one idempotent transaction, identified by its `run_time`: resubmitting a committed job
is a no-op, as is submitting the same corrections with another `run_time`. Each job marks the
affected monthly reports as stale and republishes them if `publish` is provided.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, struct, to_json, when

from docledger.functions.names import suffix_count
from docledger.functions.periods import local_time
from docledger.operators.constraints import violates_any_limit
from docledger.operators.edits import UPDATED, evaluate_edits
from docledger.operators.gaps import find_valid_gap_alerts
from docledger.operators.quarantine import merge_corrections, split_corrections
from docledger.operators.renumbering import renumber_deliveries
from docledger.plans.ingest import Run
from docledger.plans.publishing import (
    Publisher,
    mark_reports_stale,
    publish_stale_reports,
)
from docledger.plans.repair import REJECTED_CORRECTIONS
from docledger.plans.upkeep import close_referenced_rows, raise_gap_alerts
from docledger.schemas import (
    DELIVERIES,
    DELIVERY_EDITS,
    EDITABLE_TYPES,
    MESSAGES,
    Table,
)
from docledger.sources.store import UPSERT, Change, Store

# Audit log of the requested values and outcome per job and delivery, including refused edits.
EDIT_LOG = Table(
    "edit_log",
    {
        "run_time": "timestamp_ntz",
        **DELIVERIES.types,
        "old_date": "date",
        "edits": "bigint",
        "outcome": "string",
    },
    key=("run_time", "id"),
)
REJECTED_EDITS = Table("rejected_edits", DELIVERY_EDITS.types, DELIVERY_EDITS.key)
# The content hash of each processed correction, with the last delivery id at processing time.
PROCESSED_EDITS = Table(
    "judged_edits", {"digest": "string", "last_id": "bigint"}, key=("digest",)
)


def edit_deliveries(
    store: Store, edits: DataFrame, run_time: datetime, publish: Publisher | None = None
) -> Run:
    """Apply `DELIVERY_EDITS`, which update a delivery's business fields or `driver` by `id`.

    The latest value wins for each field, and null means no change. Edits that violate a limit are
    written to `REJECTED_EDITS`; the outcomes of the rest are logged in `EDIT_LOG`.
    A delivery is evaluated only if it has a new edit. A refused edit is therefore not retried, even
    if the requested document number becomes available, until it is submitted as a new edit.
    """

    def apply_changes() -> None:
        distinct_edits = edits.distinct()
        is_invalid = violates_any_limit(DELIVERY_EDITS.limits)
        store.upsert(REJECTED_EDITS, distinct_edits.filter(is_invalid))
        _apply_edits(store, distinct_edits.filter(~is_invalid), "id", run_time)

    return _run_once(Run(store, f"edit {run_time.isoformat()}"), apply_changes, publish)


def correct_deliveries(
    store: Store,
    corrections: DataFrame,
    run_time: datetime,
    publish: Publisher | None = None,
) -> Run:
    """Apply clerks' corrections like `edit_deliveries`, matching on the note's source page file.

    Corrections that reference a whole batch file are ignored. Invalid ones are written to
    `REJECTED_CORRECTIONS`.
    """

    def apply_changes() -> None:
        valid, invalid = split_corrections(corrections)
        store.upsert(REJECTED_CORRECTIONS, invalid)
        page_edits = valid.filter(suffix_count(col("source")) > 0)
        _apply_edits(
            store,
            page_edits.selectExpr("*", "string(null) as driver"),
            "source",
            run_time,
        )

    return _run_once(
        Run(store, f"correct {run_time.isoformat()}"), apply_changes, publish
    )


def renumber_misread_notes(
    store: Store, run_time: datetime, publish: Publisher | None = None
) -> Run:
    """Correct misread document numbers and close the gap alerts this resolves.

    These are the alerts for the corrected number and for the gap caused by the misread one.
    Outstanding alerts are raised first, so the log covers every number that was ever missing.
    Alerts are raised again afterwards for the numbers freed by renumbering.
    """

    def apply_changes() -> None:
        raise_gap_alerts(store, run_time)
        old_deliveries = store.read(DELIVERIES)
        messages = store.read(MESSAGES)
        (renumbered,) = store.write(
            Change(UPSERT, DELIVERIES, renumber_deliveries(old_deliveries))
        )
        valid_alerts = find_valid_gap_alerts(messages, store.read(DELIVERIES))
        resolved = find_valid_gap_alerts(messages, old_deliveries).join(
            valid_alerts, "id", "left_anti"
        )
        store.upsert(MESSAGES, close_referenced_rows(messages, resolved, "id"))
        raise_gap_alerts(store, run_time)
        mark_reports_stale(store, renumbered, run_time)

    return _run_once(
        Run(store, f"renumber {run_time.isoformat()}"), apply_changes, publish
    )


def _apply_edits(
    store: Store, edits: DataFrame, join_key: str, run_time: datetime
) -> None:
    content = struct("correction_id", join_key, *EDITABLE_TYPES, "corrected_at")
    edits = edits.withColumn("digest", sha2(to_json(content), 256))
    processed_up_to = when(count("last_id") == count("*"), F.min("last_id")).alias(
        "judged_up_to"
    )
    watermarks = (
        edits.join(store.read(PROCESSED_EDITS), "digest", "left")
        .groupBy(join_key)
        .agg(processed_up_to)
    )
    merged = merge_corrections(edits, join_key, EDITABLE_TYPES).join(
        watermarks, join_key
    )

    evaluated = evaluate_edits(store.read(DELIVERIES), merged, join_key)
    logged = store.append(
        EDIT_LOG, evaluated.withColumn("run_time", local_time(run_time))
    )
    updated = logged.filter(col("outcome") == UPDATED)
    store.write(
        Change(UPSERT, DELIVERIES, updated),
        Change(
            UPSERT,
            PROCESSED_EDITS,
            edits.withColumn("last_id", lit(store.last_id(DELIVERIES))),
        ),
    )
    affected_dates = updated.selectExpr(
        "explode(array(old_date, delivery_date)) as delivery_date"
    )
    mark_reports_stale(store, affected_dates, run_time)


def _run_once(
    run: Run, apply_changes: Callable[[], None], publish: Publisher | None
) -> Run:
    if not run.store.has_committed(run.name):
        with run.store.transaction(run.name):
            apply_changes()
    if publish:
        publish_stale_reports(run.store, publish)
    return run
