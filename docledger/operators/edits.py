"""Evaluate edits to existing deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, when

from docledger.operators.duplicates import with_year
from docledger.operators.joins import flag_matches, lookup_join, aggregate_matching_keys
from docledger.schemas import EDITABLE_TYPES, NOTE_KEY
from docledger.session import materialize_to_scratch

UPDATED = "updated"
UNCHANGED = "unchanged"
REFUSED = "refused"


def evaluate_edits(deliveries: DataFrame, edits: DataFrame, join_key: str) -> DataFrame:
    """Return the proposed row and `outcome` for each delivery matching a merged edit on `join_key`.

    An edit is refused if it would create a duplicate: its new note key is already stored or is also
    requested for a delivery with a lower id. `old_date` is the previous delivery date. If an edit
    has `judged_up_to` set, ids up to that value have already been evaluated and are skipped.
    """
    updates = {field: coalesce(f"edit.{field}", field) for field in EDITABLE_TYPES}
    snapshot_columns = {
        "old_key": struct(*NOTE_KEY),
        "old_values": struct(*EDITABLE_TYPES),
        "old_date": col("delivery_date"),
    }
    proposed = lookup_join(deliveries, edits, [join_key], "inner").filter(
        "(id <= judged_up_to) is not true"
    )
    proposed = with_year(proposed).withColumns(snapshot_columns)
    proposed = with_year(proposed.withColumns(updates)).withColumn(
        "moves", snapshot_columns["old_key"] != col("old_key")
    )
    proposed = materialize_to_scratch(proposed, "edits")

    key_changes = proposed.filter("moves")
    existing_keys = aggregate_matching_keys(
        with_year(deliveries), key_changes, NOTE_KEY
    )
    first_ids = key_changes.groupBy(*NOTE_KEY).agg(F.min("id").alias("first_id"))
    outcome = (
        when(expr("moves and (is_held or first_id < id)"), REFUSED)
        .when(snapshot_columns["old_values"].eqNullSafe(col("old_values")), UNCHANGED)
        .otherwise(UPDATED)
    )
    flagged = lookup_join(
        flag_matches(proposed, existing_keys, NOTE_KEY, "is_held"), first_ids, NOTE_KEY
    )
    return flagged.select(
        *deliveries.columns, "old_date", "edits", outcome.alias("outcome")
    )
