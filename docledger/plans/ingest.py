"""Ingest page text and atomically update the deliveries, messages and quarantine tables."""

from dataclasses import dataclass
from datetime import date, datetime, time
from functools import partial
from itertools import chain, count, filterfalse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from docledger.functions.periods import local_time
from docledger.operators import routing
from docledger.operators.extraction import filter_accepted_sources
from docledger.plans.history import bucket_pages, load_recorded_keys
from docledger.presets import DELIVERY_NOTE, PageRules
from docledger.schemas import (
    DELIVERIES,
    FLEET,
    MESSAGES,
    NOTE_TYPES,
    PAGE_KEY,
    QUARANTINE,
    Table,
    to_ddl,
)
from docledger.session import run_concurrently, scratch_path
from docledger.sources.store import APPEND, UPSERT, Change, Store

# Audit log of the parsed fields, routing outcome and new row ids per run and page.
PAGE_LOG = Table(
    "page_log",
    {
        "run_time": "timestamp_ntz",
        "source": "string",
        "page": "int",
        "outcome": "string",
        **NOTE_TYPES,
        "error": "string",
        "in_fleet": "boolean",
        "quarantine_id": "bigint",
        "message_id": "bigint",
        "repair": f"struct<{to_ddl(NOTE_TYPES)}>",
        "delivery_id": "bigint",
        "discard_id": "bigint",
        "warning_id": "bigint",
        "new_row_id": "bigint",
    },
    key=("run_time", *PAGE_KEY),
)


@dataclass(frozen=True)
class Run:
    """Read-only view of the changes that a committed run wrote to the store."""

    store: Store
    name: str

    def added(self, table: Table) -> DataFrame:
        return self.store.written(table, self.name)[0]

    def added_count(self, table: Table) -> int:
        return self.store.written(table, self.name)[1]

    def updated(self, table: Table) -> DataFrame:
        return self.store.written(table, self.name, UPSERT)[0]

    @property
    def pages(self) -> DataFrame:
        return self.added(PAGE_LOG)

    def pages_with_deliveries(self) -> DataFrame:
        """Return each page's outcome with the business fields of its stored delivery, if any."""
        deliveries = self.added(DELIVERIES).select(*PAGE_KEY, *NOTE_TYPES)
        pages = self.pages.select(*PAGE_KEY, "outcome", "quarantine_id")
        return pages.join(deliveries, list(PAGE_KEY), "left")


def ingest(
    store: Store, pages: DataFrame, run_time: datetime, rules: PageRules = DELIVERY_NOTE
) -> Run:
    """Ingest pages (`source`, `page`, `text`) in one transaction, skipping unsupported file names.

    `run_time` is the idempotency key. An interrupted run commits nothing and can be resubmitted;
    resubmitting a committed run is a no-op.
    """
    run = Run(store, f"ingest {run_time.isoformat()}")
    if not store.has_committed(run.name):
        with store.transaction(run.name):
            record_pages(store, pages, run_time, rules)
    return run


def record_pages(
    store: Store, pages: DataFrame, run_time: datetime, rules: PageRules = DELIVERY_NOTE
) -> DataFrame:
    """Run the `ingest` steps, for jobs that manage their own transaction. Returns routed pages."""
    notes = routing.read_notes(filter_accepted_sources(pages), store.read(FLEET), rules)
    return record_notes(store, notes, run_time)


def record_notes(store: Store, notes: DataFrame, run_time: datetime) -> DataFrame:
    """Route parsed pages and write the resulting table changes. Returns the routed pages."""
    with store.transaction():
        routed = log_decisions(store, notes, run_time)
        apply_decisions(store, routed)
    return routed


def log_decisions(store: Store, notes: DataFrame, run_time: datetime) -> DataFrame:
    """Route parsed pages, assign ids to their new rows and append the result to `PAGE_LOG`."""
    quarantine = store.read(QUARANTINE)

    def get_last_message_id() -> int:
        # Include ids referenced by orphaned quarantine rows so a new message never reuses one.
        return max(
            store.last_id(MESSAGES), quarantine.agg(F.max("message_id")).first()[0] or 0
        )

    routed, *last_ids = run_concurrently(
        store.spark,
        lambda: routing.route_pages(notes, load_recorded_keys(store), quarantine),
        partial(store.last_id, DELIVERIES),
        get_last_message_id,
        partial(store.last_id, QUARANTINE),
    )
    decisions = routing.with_new_ids(routed, *last_ids).withColumn(
        "run_time", local_time(run_time)
    )
    return store.append(PAGE_LOG, decisions)


def apply_decisions(store: Store, routed: DataFrame) -> None:
    """Apply the output of `log_decisions` to the deliveries, messages and quarantine tables."""

    def append_deliveries() -> None:
        store.write(Change(APPEND, DELIVERIES, routing.build_new_deliveries(routed)))
        bucket_pages(store)

    messages = store.read(MESSAGES)
    quarantine = store.read(QUARANTINE)
    with store.transaction():
        run_concurrently(
            store.spark,
            append_deliveries,
            lambda: store.write(
                Change(APPEND, MESSAGES, routing.new_messages(routed)),
                Change(
                    UPSERT, MESSAGES, routing.close_resolved_messages(routed, messages)
                ),
            ),
            lambda: store.write(
                Change(APPEND, QUARANTINE, routing.build_new_quarantine_rows(routed)),
                Change(
                    UPSERT,
                    QUARANTINE,
                    routing.close_resolved_quarantine_rows(routed, quarantine),
                ),
            ),
        )


def make_unique_transaction_name(store: Store, name: str) -> str:
    """Return `name`, with a numeric suffix if a committed transaction already uses it."""
    candidates = chain([name], (f"{name} ({suffix})" for suffix in count(2)))
    return next(filterfalse(store.has_committed, candidates))


def partition_by_day(notes: DataFrame) -> DataFrame:
    """Stage parsed pages in a scratch table partitioned by `day`, so a run reads one partition."""
    path = scratch_path(notes.sparkSession, "days")
    notes.write.partitionBy("day").parquet(path)
    return notes.sparkSession.read.schema(notes.schema).parquet(path)


def list_days(rows: DataFrame) -> list[date]:
    return sorted(row.day for row in rows.select("day").distinct().collect())


def backfill(store: Store, pages: DataFrame, backlog: str) -> list[Run]:
    """Backfill pages with one run per calendar day of `received_at`, in date order.

    Each run is named after `backlog`, commits separately and sees the earlier runs' results. Pages
    already logged for their day are skipped, so a restarted job resumes at the first unfinished
    day, and late-arriving pages for a finished day get an additional run. Returns the new runs.
    """
    processed = store.read(PAGE_LOG).select(*PAGE_LOG.key)
    pages = filter_accepted_sources(pages).withColumn("day", to_date("received_at"))
    pages = pages.withColumn("run_time", col("day").cast("timestamp_ntz"))
    pending = pages.join(processed, list(PAGE_LOG.key), "left_anti").drop("run_time")
    notes = partition_by_day(routing.read_notes(pending, store.read(FLEET)))
    runs = []
    for day in list_days(notes):
        runs.append(Run(store, make_unique_transaction_name(store, f"{backlog} {day}")))
        with store.transaction(runs[-1].name):
            record_notes(
                store, notes.filter(col("day") == day), datetime.combine(day, time.min)
            )
    return runs
