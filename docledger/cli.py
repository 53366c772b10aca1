"""The command line. Every command works on the store named by its first argument."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from docledger.operators.duplicates import count_duplicates
from docledger.operators.extraction import deduplicate_pages, extract_header
from docledger.plans import (
    editing,
    housekeeping,
    publishing,
    recording,
    repair,
    upkeep,
    views,
)
from docledger.plans.archive_audit import audit_archive
from docledger.plans.database_runs import load_from_database, record_into_database
from docledger.plans.history import load_recorded_keys
from docledger.plans.ingest import Run, backfill
from docledger.plans.manual_sheets import SkippedWorkbooks
from docledger.schemas import (
    CORRECTIONS,
    DELIVERIES,
    DELIVERY_EDITS,
    DELIVERY_PRICES,
    FLEET,
    NOTE_PAGES,
    STATUS_EVENTS,
    Table,
)
from docledger.session import build_session
from docledger.sources.database import Database
from docledger.sources.inbox import DISCARD_FOLDER
from docledger.sources.pdf_file import PdfiumPdf, PlainPdf
from docledger.sources.store import Store
from docledger.sources.workbooks import export_workbooks
from docledger.streaming.inbox import watch_inbox

_PDF_READERS = {"plain": PlainPdf, "pdfium": PdfiumPdf}
_DATABASE_HELP = (
    "JSON file with url, and optionally options (user, password), connections, tables"
)
_MAINTENANCE_JOBS = {
    "raise-gap-alerts": lambda store: upkeep.raise_gap_alerts(store, datetime.now()),
    "close-filled-gaps": upkeep.close_filled_gaps,
    "close-stranded-rows": upkeep.close_stranded_rows,
    "sync-quarantine": upkeep.sync_quarantine,
    "rematch-plates": upkeep.rematch_plates,
    "remove-duplicates": upkeep.remove_duplicates,
    "renumber-misread-notes": lambda store: editing.renumber_misread_notes(
        store, datetime.now()
    ),
    "compact": housekeeping.compact,
}


def _read(store: Store, path: str, table: Table) -> DataFrame:
    return store.spark.read.schema(table.schema).parquet(path)


def _read_prices(store: Store, options: argparse.Namespace) -> DataFrame | None:
    return _read(store, options.prices, DELIVERY_PRICES) if options.prices else None


def _build_workbook_publisher(
    store: Store, options: argparse.Namespace
) -> publishing.Publisher:
    folder = options.reports or f"{store.location}/reports"
    prices = _read_prices(store, options)
    return partial(publishing.publish_overview_workbooks, folder=folder, prices=prices)


def _load_database_config(path: str) -> tuple[Database, dict | None]:
    """Settings come from a file, since a password on a command line is there for all to see."""
    settings = json.loads(Path(path).read_text())
    names = settings.pop("tables", None)
    return Database(**settings), names


def _init(store: Store, options: argparse.Namespace) -> None:
    """Start from existing Parquet or database tables, set the fleet, or both."""
    with store.transaction():
        if options.tables:
            store.adopt(options.tables)
        if options.database:
            load_from_database(store, *_load_database_config(options.database))
        if options.fleet:
            vehicles = [
                (plate, n) for n, plate in enumerate(dict.fromkeys(options.fleet), 1)
            ]
            store.replace(
                FLEET, store.spark.createDataFrame(vehicles, FLEET.schema).coalesce(1)
            )


def _record(store: Store, options: argparse.Namespace) -> None:
    """Record the PDF files waiting in an inbox."""
    run_time = options.run_time or datetime.now()
    reader = _PDF_READERS[options.pdf]
    extras = {
        "prices": _read_prices(store, options),
        "archive": options.archive,
        "claim": options.claim,
    }
    run = recording.record_inbox(
        store, options.inbox, run_time, options.reports, reader, **extras
    )
    totals = run.added(recording.FILE_LOG).agg(
        F.count("*").alias("files"),
        count_if(~col("readable")).alias("unreadable"),
        *(
            F.sum(pages).alias(pages)
            for pages in ("pages", "stored", "discarded", "pending")
        ),
    )
    print(
        ", ".join(
            f"{count or 0} {name}" for name, count in totals.first().asDict().items()
        )
    )


def _watch(store: Store, options: argparse.Namespace) -> None:
    """Make a recording run for the PDF files that arrive in an inbox, as they arrive."""
    watch_inbox(
        store,
        options.inbox,
        options.checkpoint,
        options.every,
        f"{options.inbox}/{DISCARD_FOLDER}",
        _PDF_READERS[options.pdf],
        gap_alerts=not options.record_only,
        publish=(
            None if options.record_only else _build_workbook_publisher(store, options)
        ),
        archive=options.archive,
        claim=options.claim,
    ).awaitTermination()


def _database(store: Store, options: argparse.Namespace) -> None:
    """Record a table of page texts against a database's tables, and write the changes back."""
    (database, names), pages = _load_database_config(options.settings), _read(
        store, options.pages, NOTE_PAGES
    )
    run = record_into_database(
        store, database, pages, options.run_time or datetime.now(), names
    )
    print(f"{run.name}: {run.added_count(DELIVERIES)} stored")


def _backfill(store: Store, options: argparse.Namespace) -> None:
    """Record a table of page texts, in one run per day of arrival."""
    for run in backfill(
        store, _read(store, options.pages, NOTE_PAGES), backlog=options.pages
    ):
        print(f"{run.name}: {run.added_count(DELIVERIES)} stored")


def _probe(store: Store, options: argparse.Namespace) -> None:
    """Count the pages in a table of page texts that a run would find stored already."""
    headers = deduplicate_pages(
        extract_header(_read(store, options.pages, NOTE_PAGES)).drop("text")
    )
    counts = count_duplicates(headers, load_recorded_keys(store))
    _print_counts(
        counts.selectExpr("if(matches > 0, 'stored', 'new') as state"), "state"
    )


def _correct(store: Store, options: argparse.Namespace) -> None:
    """Apply a table of clerks' corrections to the quarantine, or to recorded deliveries."""
    corrections = _read(store, options.corrections, CORRECTIONS)
    if options.recorded:
        publish = _build_workbook_publisher(store, options)
        _print_outcomes(
            editing.correct_deliveries(store, corrections, datetime.now(), publish)
        )
    else:
        repair.apply_corrections(store, corrections)


def _edit(store: Store, options: argparse.Namespace) -> None:
    """Apply a table of edits to recorded deliveries, and rewrite their months' workbooks."""
    edits = _read(store, options.edits, DELIVERY_EDITS)
    publish = _build_workbook_publisher(store, options)
    _print_outcomes(
        editing.edit_deliveries(
            store, edits, options.run_time or datetime.now(), publish
        )
    )


def _print_outcomes(run: Run) -> None:
    _print_counts(run.added(editing.EDIT_LOG), "outcome")


def _print_counts(rows: DataFrame, column: str) -> None:
    counts = sorted(rows.groupBy(column).count().collect())
    print(", ".join(f"{count} {value}" for value, count in counts) or "nothing to do")


def _backup(store: Store, options: argparse.Namespace) -> None:
    """Copy all tables to a backup named by its date."""
    print(housekeeping.back_up(store, options.folder, options.day or date.today()))


def _restore(store: Store, options: argparse.Namespace) -> None:
    """Create the store from a backup."""
    housekeeping.restore(store.spark, options.backup, store.location)


def _status(store: Store, options: argparse.Namespace) -> None:
    """Apply a table of closings and reopenings to the messages."""
    upkeep.apply_status_events(store, _read(store, options.events, STATUS_EVENTS))


def _upkeep(store: Store, options: argparse.Namespace) -> None:
    """Run maintenance jobs, one after the other."""
    for job in options.jobs:
        _MAINTENANCE_JOBS[job](store)


def _audit(store: Store, options: argparse.Namespace) -> None:
    """Count the stored rows that break a limit or a key."""
    problems = upkeep.audit(store).groupBy("table_name", "problem")
    figures = F.count("*").alias("findings"), F.min("key_value").alias("example")
    problems.agg(*figures).orderBy("table_name", "problem").show(100, truncate=False)


def _verify(store: Store, options: argparse.Namespace) -> None:
    """Read the archived PDF files again, and count the pages whose note is missing or differs."""
    pages = audit_archive(store, options.folder, _PDF_READERS[options.pdf])
    if options.save:
        pages.write.parquet(options.save)
        pages = store.spark.read.parquet(options.save)
    _print_counts(pages, "status")


def _report(store: Store, options: argparse.Namespace) -> None:
    """Write the workbooks of the current month and year."""
    prices = _read_prices(store, options)
    print(
        publishing.publish_current_reports(
            store, options.reports, options.today, prices
        ),
        "written",
    )


def _refresh(store: Store, options: argparse.Namespace) -> None:
    """Rewrite the workbooks of the months that a day's runs added to, and of any left stale."""
    deliveries = store.read_partitioned(DELIVERIES)
    day = options.day or date.today()
    prices = _read_prices(store, options)
    stale = publishing.publish_stale_reports(
        store, _build_workbook_publisher(store, options)
    )
    touched = publishing.refresh_overview_workbooks(
        deliveries, options.reports, day, prices
    )
    print(len({*stale, *touched}), "written")


def _sql(store: Store, options: argparse.Namespace) -> None:
    """Show the first rows of a SELECT over the tables and views, or save all of them."""
    result = views.select(store, options.statement, options.values)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)


def _export(store: Store, options: argparse.Namespace) -> None:
    """Write the result of a SELECT as one workbook per group."""
    result = views.select(store, options.statement)
    export_workbooks(
        result, options.folder, options.group, options.order, sheet_name=options.sheet
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="docledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, *arguments: str) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        purpose = action.__doc__
        added = commands.add_parser(name, help=purpose, description=purpose)
        added.set_defaults(action=action)
        for argument in ("store", *arguments):
            added.add_argument(argument)
        return added

    init = command(_init)
    init.add_argument(
        "--tables", help="folder with deliveries.parquet and the like, used in place"
    )
    init.add_argument("--database", metavar="SETTINGS", help=_DATABASE_HELP)
    init.add_argument("--fleet", nargs="+", metavar="PLATE", help="main vehicles first")

    record = command(_record, "inbox")
    watch = command(_watch, "inbox", "checkpoint")
    watch.add_argument(
        "--every", help="such as '1 minute'; default: stop when caught up"
    )
    watch.add_argument(
        "--record-only", action="store_true", help="no gap alerts and no workbooks"
    )
    for taking in (record, watch):
        taking.add_argument(
            "--archive", action="store_true", help="claim files, then move them"
        )
        taking.add_argument(
            "--no-claim", dest="claim", action="store_false", help="only move them"
        )
    verify = command(_verify, "folder")
    verify.add_argument(
        "--save", metavar="PATH", help="write each page's finding as Parquet"
    )
    for reading in (record, watch, verify):
        reading.add_argument("--pdf", choices=_PDF_READERS, default="plain")
    database = command(_database, "pages")
    database.add_argument("settings", help=_DATABASE_HELP)
    command(_backfill, "pages")
    command(_probe, "pages")

    correct = command(_correct, "corrections")
    edit = command(_edit, "edits")
    correct.add_argument(
        "--recorded", action="store_true", help="correct deliveries instead"
    )
    command(_status, "events")
    command(_upkeep).add_argument("jobs", nargs="+", choices=_MAINTENANCE_JOBS)
    command(_audit)
    command(_backup, "folder").add_argument("--day", type=date.fromisoformat)
    command(_restore, "backup")

    report = command(_report, "reports")
    refresh = command(_refresh, "reports")
    report.add_argument("--today", type=date.fromisoformat)
    refresh.add_argument("--day", type=date.fromisoformat)
    for timed in (record, database, edit):
        timed.add_argument(
            "--run-time", type=datetime.fromisoformat, help="default: now"
        )
    for changing in (record, watch, correct, edit):
        changing.add_argument("--reports", help="default: the store's reports folder")
    for reporting in (record, watch, correct, edit, report, refresh):
        reporting.add_argument(
            "--prices", help="table of units and prices, for the daily figures"
        )

    sql = command(_sql, "statement")
    sql.add_argument("values", nargs="*", help="one for each ? in the statement")
    sql.add_argument("--rows", type=int, default=50)
    sql.add_argument("--save", metavar="PATH", help="write the whole result as Parquet")

    export = command(_export, "statement", "folder")
    export.add_argument(
        "--group", nargs="+", default=[], help="default: a single workbook"
    )
    export.add_argument("--order", nargs="+", required=True)
    export.add_argument("--sheet", default="Sheet1")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    store = Store(build_session(), options.store)
    if store.is_new and options.action not in (_init, _restore):
        raise SystemExit(
            f"{store.location} is not a store; create it with the init command"
        )
    try:
        options.action(store, options)
    except SkippedWorkbooks as error:
        raise SystemExit(str(error)) from error
