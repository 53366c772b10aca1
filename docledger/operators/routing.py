"""Assign an outcome to each page of a run and build the resulting table rows.

| Parsing   | Open quarantine row     | New note       | Duplicate note        |
|-----------|-------------------------|----------------|-----------------------|
| succeeds  | any or none             | recorded       | duplicate             |
| fails     | complete                | repaired       | repair_duplicate      |
| fails     | incomplete              | repair_pending | repair_pending        |
| fails     | none                    | quarantined    | quarantined           |
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    year,
)

from docledger.functions.names import canonical_name, page_file_name
from docledger.operators.alerts import build_messages, parse_gap_messages
from docledger.operators.duplicates import StoredKeys, select_new_note_keys, with_year
from docledger.operators.extraction import deduplicate_pages, parse_pages
from docledger.operators.joins import lookup_join, semi_join
from docledger.operators.ordering import with_surrogate_key
from docledger.operators.plates import resolve_plates
from docledger.operators.quarantine import get_pending_pages
from docledger.presets import (
    DELIVERY_NOTE,
    DISCARD,
    DUPLICATE_ERROR,
    WARNING,
    PageRules,
)
from docledger.schemas import HEADER_FIELDS, NOTE_FIELDS, NUMBER_KEY, PAGE_KEY

RECORDED, REPAIRED = "recorded", "repaired"
DUPLICATE = "duplicate"
REPAIR_DUPLICATE = "repair_duplicate"
QUARANTINED = "quarantined"
REPAIR_PENDING = "repair_pending"
ACCEPTED = (RECORDED, REPAIRED)
DISCARDED = (DUPLICATE, REPAIR_DUPLICATE, QUARANTINED)
OUTCOMES = (*ACCEPTED, *DISCARDED, REPAIR_PENDING)


def has_outcome(*outcomes: str) -> Column:
    return col("outcome").isin(*outcomes)


def read_notes(
    pages: DataFrame, fleet: DataFrame, rules: PageRules = DELIVERY_NOTE
) -> DataFrame:
    """Parse and deduplicate pages, then resolve their plates against the fleet."""
    return resolve_plates(deduplicate_pages(parse_pages(pages, rules)), fleet)


def route_pages(
    notes: DataFrame, stored: StoredKeys, quarantine: DataFrame
) -> DataFrame:
    """Assign an `outcome` to each page from `read_notes`, based on the pre-run table state.

    Also adds `quarantine_id` and `message_id` from the page's open quarantine row. If parsing
    failed and that row is complete, its business fields are added as the `repair` struct.
    Reads of the stored keys are pruned to the years and buckets present in this run.
    """
    repair = when(~col("incomplete"), struct(*NOTE_FIELDS)).alias("repair")
    pending = get_pending_pages(quarantine).select(
        "page_file", "quarantine_id", "message_id", repair
    )
    is_parsed = col("error").isNull()
    pages = notes.withColumn("page_file", canonical_name(col("source")))
    pages = lookup_join(pages, pending, ["page_file"]).drop("page_file")
    pages = pages.withColumn("repair", when(~is_parsed, col("repair")))
    stored, pages = stored.narrowed_to(
        pages, year(coalesce("repair.doc_date", "doc_date"))
    )

    is_candidate = is_parsed | col("repair").isNotNull()
    candidates = with_year(
        pages.filter(is_candidate).selectExpr(
            *PAGE_KEY, *candidate_field_exprs(HEADER_FIELDS)
        )
    )
    new_keys = select_new_note_keys(candidates, stored)
    new_keys = new_keys.select(*PAGE_KEY, lit(True).alias("wins"))
    outcome = (
        when(col("wins"), when(is_parsed, RECORDED).otherwise(REPAIRED))
        .when(is_candidate, when(is_parsed, DUPLICATE).otherwise(REPAIR_DUPLICATE))
        .when(col("quarantine_id").isNotNull(), REPAIR_PENDING)
        .otherwise(QUARANTINED)
    )
    return (
        pages.join(new_keys, list(PAGE_KEY), "left")
        .withColumn("outcome", outcome)
        .drop("wins")
    )


def candidate_field_exprs(fields: Sequence[str]) -> list[str]:
    """Return SQL expressions that take each field from `repair`, or else from the parsed page."""
    return [f"coalesce(repair.{field}, {field}) as {field}" for field in fields]


def compute_file_stats(routed: DataFrame) -> DataFrame:
    """Count each file's pages by outcome. Pages pending repair do not count as discarded again."""
    return routed.groupBy("source").agg(
        count("*").alias("pages"),
        count_if(has_outcome(*DISCARDED)).alias("discarded"),
        *(count_if(has_outcome(outcome)).alias(outcome) for outcome in OUTCOMES),
    )


def with_new_ids(
    routed: DataFrame, last_delivery_id: int, last_message_id: int, last_row: int
) -> DataFrame:
    """Assign ids above each table's last id to the rows a page adds, or null if it adds none.

    Assigning ids up front lets a quarantine row reference its message without a join, and allows
    the three tables to be written concurrently.
    """
    serial = col("serial")
    is_unknown_plate = col("plate").isNotNull() & ~col("in_fleet")
    id_columns = {
        "delivery_id": when(has_outcome(*ACCEPTED), last_delivery_id + serial),
        "discard_id": when(has_outcome(*DISCARDED), last_message_id + 2 * serial - 1),
        "warning_id": when(is_unknown_plate, last_message_id + 2 * serial),
        "new_row_id": when(has_outcome(QUARANTINED), last_row + serial),
    }
    return with_surrogate_key(routed, PAGE_KEY).withColumns(id_columns).drop("serial")


def build_new_deliveries(routed: DataFrame) -> DataFrame:
    """Build a delivery row for each accepted page, keeping its page key and `run_time`."""
    return routed.filter("delivery_id is not null").selectExpr(
        "delivery_id as id",
        *candidate_field_exprs(NOTE_FIELDS),
        "string(null) as driver",
        *PAGE_KEY,
        "run_time as recorded_at",
    )


def new_messages(routed: DataFrame) -> DataFrame:
    """Build a message for each discarded page and a warning for each plate not in the fleet."""
    reason = when(has_outcome(QUARANTINED), col("error")).otherwise(DUPLICATE_ERROR)
    discards = build_messages(
        routed.withColumn("error", reason), DISCARD, "discard_id", "run_time"
    )
    return discards.union(build_messages(routed, WARNING, "warning_id", "run_time"))


def build_new_quarantine_rows(routed: DataFrame) -> DataFrame:
    """Build quarantine rows from partially parsed pages, with the single-page file as `source`."""
    pages = routed.filter("new_row_id is not null")
    return pages.withColumn(
        "source", page_file_name(col("source"), col("page"))
    ).selectExpr(
        "new_row_id as id",
        "discard_id as message_id",
        *NOTE_FIELDS,
        "string(null) as driver",
        "source",
        "true as is_open",
    )


def close_resolved_messages(routed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return newly resolved messages, marked closed, with the key of the first resolving page.

    An accepted page resolves the gap alerts for its document number and the discard message of its
    quarantine row.
    """
    accepted = routed.filter(has_outcome(*ACCEPTED))
    accepted = accepted.selectExpr(
        *PAGE_KEY, "message_id", *candidate_field_exprs(HEADER_FIELDS)
    )
    first_page = F.min(struct(*PAGE_KEY)).alias("first_page")
    numbers = with_year(accepted).groupBy(*NUMBER_KEY).agg(first_page)
    repairs = accepted.groupBy(col("message_id").alias("id")).agg(first_page)

    open_messages = messages.filter("is_open")
    gaps = lookup_join(
        parse_gap_messages(open_messages), numbers, NUMBER_KEY, "inner"
    ).drop(*NUMBER_KEY)
    discards = open_messages.filter(col("kind") == DISCARD).join(repairs, "id")
    resolved = gaps.unionByName(discards).withColumn("is_open", lit(False))
    return resolved.select(*messages.columns, "first_page.*")


def close_resolved_quarantine_rows(
    routed: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Return open quarantine rows that match an accepted page on `message_id`, marked closed."""
    accepted = routed.filter(has_outcome(*ACCEPTED))
    resolved = semi_join(quarantine.filter("is_open"), accepted, ["message_id"])
    return resolved.withColumn("is_open", lit(False))
