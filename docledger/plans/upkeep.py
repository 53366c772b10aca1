"""Store maintenance jobs. Each is idempotent and runs in a single transaction."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from docledger.functions.periods import local_time
from docledger.operators import alerts, constraints, gaps
from docledger.operators.duplicates import find_redundant_deliveries
from docledger.operators.joins import semi_join
from docledger.operators.ordering import with_surrogate_key
from docledger.operators.plates import suggest_plate_repairs
from docledger.operators.quarantine import (
    find_status_mismatches,
    find_already_recorded_rows,
)
from docledger.plans.history import recorded_numbers
from docledger.presets import DISCARD, GAP
from docledger.schemas import (
    DELIVERIES,
    FLEET,
    FOREIGN_KEYS,
    MESSAGES,
    NUMBER_KEY,
    QUARANTINE,
    RECORDED_TABLES,
    STATUS_EVENTS,
    Table,
)
from docledger.session import materialize_to_scratch
from docledger.sources.store import UPSERT, Change, Store

# Latest status event per message, persisted so a late-arriving older event cannot overwrite it.
MESSAGE_STATUS = Table("message_status", STATUS_EVENTS.types, key=("message_id",))


def raise_gap_alerts(store: Store, now: datetime) -> DataFrame:
    """Log an alert for each unexplained missing document number, and return the new messages."""
    missing = gaps.find_unalerted_gaps(recorded_numbers(store), store.read(MESSAGES))
    metadata_columns = {
        "id": col("serial") + store.last_id(MESSAGES),
        "now": local_time(now),
    }
    missing = with_surrogate_key(missing, NUMBER_KEY).withColumns(metadata_columns)
    return store.append(MESSAGES, alerts.build_messages(missing, GAP, "id", "now"))


def close_referenced_rows(
    df: DataFrame, references: DataFrame, id_column: str
) -> DataFrame:
    """Return the open rows whose id is in `references[id_column]`, with `is_open` set to false."""
    ids = references.select(col(id_column).alias("id"))
    return (
        df.filter("is_open")
        .join(ids, "id", "left_semi")
        .withColumn("is_open", lit(False))
    )


def close_filled_gaps(store: Store) -> DataFrame:
    """Close gap alerts whose note has been recorded, and return them with the matching delivery."""
    messages = store.read(MESSAGES)
    filled = materialize_to_scratch(
        gaps.find_filled_gaps(messages, store.read(DELIVERIES)), "filled"
    )
    store.upsert(MESSAGES, close_referenced_rows(messages, filled, "message_id"))
    return filled


def close_stranded_rows(store: Store) -> DataFrame:
    """Close and return the quarantine rows whose note has already been recorded.

    The related discard message is also closed, unless another open row still references it.
    """
    quarantine = store.read(QUARANTINE)
    already_recorded = materialize_to_scratch(
        find_already_recorded_rows(quarantine, store.read(DELIVERIES)), "stranded"
    )
    with store.transaction():
        store.upsert(
            QUARANTINE,
            close_referenced_rows(quarantine, already_recorded, "quarantine_id"),
        )
        referenced_ids = (
            store.read(QUARANTINE).filter("is_open").select("message_id").distinct()
        )
        resolved_ids = (
            already_recorded.select("message_id")
            .distinct()
            .join(referenced_ids, "message_id", "left_anti")
        )
        discards = store.read(MESSAGES).filter(col("kind") == DISCARD)
        store.upsert(
            MESSAGES, close_referenced_rows(discards, resolved_ids, "message_id")
        )
    return already_recorded


def apply_status_events(store: Store, events: DataFrame) -> None:
    """Set each message's `is_open` from its latest event, and propagate it to its quarantine rows.

    Handles late-arriving and duplicate events, both within and across calls. Events for unknown
    messages are ignored.
    """
    stored_status = semi_join(store.read(MESSAGE_STATUS), events, ["message_id"])
    latest = alerts.get_latest_status(events.unionByName(stored_status))
    messages = store.read(MESSAGES).drop("is_open")
    updates = materialize_to_scratch(
        messages.join(latest, col("id") == col("message_id")), "status"
    )
    store.write(
        Change(UPSERT, MESSAGE_STATUS, updates),
        Change(UPSERT, MESSAGES, updates),
        Change(
            UPSERT, QUARANTINE, find_status_mismatches(store.read(QUARANTINE), updates)
        ),
    )


def sync_quarantine(store: Store) -> None:
    """Sync each quarantine row's `is_open` flag with its discard message."""
    store.upsert(
        QUARANTINE, find_status_mismatches(store.read(QUARANTINE), store.read(MESSAGES))
    )


def rematch_plates(store: Store) -> DataFrame:
    """Correct stored plates by fuzzy-matching them against the fleet.

    Returns the match result for each delivery whose plate was not in the fleet.
    """
    deliveries = store.read(DELIVERIES)
    repairs = materialize_to_scratch(
        suggest_plate_repairs(deliveries, store.read(FLEET)), "plates"
    )
    plates = repairs.filter("changed").select("id", col("new_plate").alias("plate"))
    store.upsert(DELIVERIES, deliveries.drop("plate").join(plates, "id"))
    return repairs


def remove_duplicates(store: Store) -> DataFrame:
    """Deduplicate deliveries, keeping the first record per note, and return the removed rows."""
    deliveries = store.read(DELIVERIES)
    duplicates = materialize_to_scratch(
        find_redundant_deliveries(deliveries), "surplus"
    )
    store.replace(
        DELIVERIES, deliveries.join(duplicates.select("id"), "id", "left_anti")
    )
    return duplicates


def audit(store: Store) -> DataFrame:
    """Return column limit and key constraint violations, with the offending id or key value.

    The jobs already enforce the limits, so this is for imported or externally modified tables.
    """
    tables = {table.name: store.read(table) for table in RECORDED_TABLES}
    foreign_keys = [key for key in FOREIGN_KEYS if key.table in tables]
    violations = constraints.find_key_violations(
        tables, dict.fromkeys(tables, "id"), foreign_keys
    )
    violations = violations.drop("row_count")
    for table in RECORDED_TABLES:
        limit_violations = constraints.find_limit_violations(
            tables[table.name], table.limits
        ).selectExpr(
            f"'{table.name}' as table_name",
            "concat(column_name, ' ', rule) as problem",
            "string(id) as key_value",
        )
        violations = violations.unionByName(limit_violations)
    return violations
