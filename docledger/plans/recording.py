"""End-to-end recording pipeline, from a folder of PDF batches to tables, page files and reports."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, sha2

from docledger.functions.names import page_file_name
from docledger.functions.periods import local_time
from docledger.operators import routing
from docledger.operators.extraction import filter_accepted_sources, parse_pages
from docledger.operators.joins import flag_matches
from docledger.operators.plates import resolve_plates
from docledger.plans.ingest import Run, apply_decisions, log_decisions
from docledger.plans.intake import ARCHIVE_LOG, ARRIVAL_COLUMNS, FILE_MARKS, Intake
from docledger.plans.publishing import (
    publish_added_deliveries,
    publish_overview_workbooks,
)
from docledger.plans.upkeep import raise_gap_alerts
from docledger.schemas import DELIVERIES, FLEET, PAGE_KEY, Table
from docledger.session import (
    SMALL_BATCHES,
    run_concurrently,
    default_settings,
    fan_out,
    materialize_to_scratch,
)
from docledger.sources.blobs import flat_map, list_files, read_files
from docledger.sources.files import file_digest, qualify_path
from docledger.sources.inbox import DISCARD_FOLDER
from docledger.sources.pdf import decode_pages, write_page_files
from docledger.sources.pdf_file import PdfReader, PlainPdf
from docledger.sources.store import Store

# Every file processed by a run, with its page counts by outcome.
FILE_LOG = Table(
    "file_log",
    {
        **FILE_MARKS.types,
        "run_time": "timestamp_ntz",
        "pages": "bigint",
        "stored": "bigint",
        "discarded": "bigint",
        "pending": "bigint",
    },
    key=("run_time", *ARRIVAL_COLUMNS),
)
# Discarded pages whose page file could not be written.
UNWRITTEN_PAGES = Table(
    "unwritten_pages",
    {"source": "string", "page": "int", "problem": "string"},
    key=PAGE_KEY,
)


def record_inbox(
    store: Store,
    inbox: str,
    run_time: datetime,
    report_folder: str | None = None,
    reader: PdfReader = PlainPdf,
    prices: DataFrame | None = None,
    archive: bool = False,
    claim: bool = True,
) -> Run:
    """Record the pending files in an inbox.

    Besides updating the tables, the run writes each discarded page to the inbox's `discarded`
    folder, raises gap alerts, and rewrites the workbook of each affected month, by default in the
    store's `reports` folder. File writes are idempotent and precede the commit, so a run interrupted
    at any point is completed by the next. With `prices`, the workbooks include daily totals. With
    `archive`, the input files are claimed first and archived afterwards (see `Intake`).
    """
    run = Run(store, f"record {run_time.isoformat()}")
    intake = Intake(store, inbox, archive, claim)
    folder = report_folder or f"{store.location}/reports"
    discard_folder = f"{inbox}/{DISCARD_FOLDER}"
    publish = partial(publish_overview_workbooks, folder=folder, prices=prices)

    def update_tables(routed: DataFrame) -> None:
        apply_decisions(store, routed)
        raise_gap_alerts(store, run_time)

    intake.resume()
    if not store.has_committed(run.name):
        files = intake.take(list_files(store.spark, inbox))
        with store.transaction(run.name):
            routed = log_decisions(
                store, read_notes_from_files(store, files, reader), run_time
            )
            existing = store.read_partitioned(DELIVERIES)
            added = routing.build_new_deliveries(routed)
            run_concurrently(
                store.spark,
                lambda: publish_added_deliveries(
                    store, existing, added, run_time, publish
                ),
                lambda: update_tables(routed),
                lambda: write_discarded_pages(
                    store, files, routed, discard_folder, reader
                ),
                lambda: log_files(store, files, routed, run_time),
            )
    intake.put_away()
    return run


def summarize_run(run: Run) -> DataFrame:
    """Return one row per page of a run. Unreadable files get page 0 and outcome `unreadable`."""
    unreadable = run.added(FILE_LOG).filter("not readable")
    unreadable = unreadable.selectExpr("source", "0 as page", "'unreadable' as outcome")
    pages = run.pages_with_deliveries().drop("quarantine_id")
    return pages.unionByName(unreadable, allowMissingColumns=True)


def trace_files(run: Run, inbox: str, reader: PdfReader = PlainPdf) -> DataFrame:
    """Return each page's `outcome` with the current state of its files, read from storage.

    This includes the `page_text` of the page file written by the run, the digest of the archived
    file, and the digest of any file now in the inbox under the original name.
    """

    def compute_digests(files: DataFrame, output_column: str) -> DataFrame:
        files = fan_out(files.select("source", "path"), "source")
        schema = f"source string, {output_column} string"
        return flat_map(
            files, lambda source, path: [(source, file_digest(path))], schema
        )

    processed = run.added(FILE_LOG)
    folder = qualify_path(run.store.spark, f"{inbox}/{DISCARD_FOLDER}")
    archived = run.store.read(ARCHIVE_LOG).join(
        processed, ["source", "sha256"], "left_semi"
    )
    archived = archived.groupBy("source").agg(F.max("target").alias("path"))
    inbox_files = processed.selectExpr("source", "origin as path")
    discarded = run.pages.filter(routing.has_outcome(*routing.DISCARDED))
    discarded = discarded.join(run.added(UNWRITTEN_PAGES), list(PAGE_KEY), "left_anti")
    discarded = discarded.select(
        *PAGE_KEY, page_file_name(*map(col, PAGE_KEY)).alias("page_file")
    )
    page_files = list_files(run.store.spark, folder)
    page_files = materialize_to_scratch(
        page_files.join(discarded.selectExpr("page_file as source"), "source"), "files"
    )
    page_texts = decode_pages(page_files, reader).selectExpr(
        "source as page_file", "text as page_text"
    )
    return (
        summarize_run(run)
        .join(discarded.join(page_texts, "page_file"), list(PAGE_KEY), "left")
        .join(compute_digests(archived, "archived_sha256"), "source", "left")
        .join(compute_digests(inbox_files, "waiting_sha256"), "source", "left")
        .select(*PAGE_KEY, "outcome", "page_text", "archived_sha256", "waiting_sha256")
    )


def list_inbox_contents(run: Run, inbox: str) -> DataFrame:
    """List the inbox recursively, returning each file's relative `path`, `state` and `sha256`.

    The state is `archived`, `discarded` (a page file from this run) or `untouched`. Page files have
    no digest, since their bytes depend on the PDF reader.
    """
    page_file = concat(lit(f"{DISCARD_FOLDER}/"), page_file_name(*map(col, PAGE_KEY)))
    discarded = run.pages.filter(routing.has_outcome(*routing.DISCARDED))
    discarded = discarded.select(page_file.alias("source"))
    archived = run.store.read(ARCHIVE_LOG).selectExpr("target as path")
    files = read_files(run.store.spark, inbox, recursive=True)
    files = files.select("path", "source", sha2("content", 256).alias("sha256"))
    files = flag_matches(files, discarded, ["source"], "cut")
    return flag_matches(files, archived, ["path"], "moved").selectExpr(
        "source as path",
        "case when moved then 'archived' when cut then 'discarded' else 'untouched' end as state",
        "if(cut, null, sha256) as sha256",
    )


def decode_readable_pages(files: DataFrame, reader: PdfReader = PlainPdf) -> DataFrame:
    return decode_pages(files, reader).filter("readable").drop("readable")


def read_notes_from_files(
    store: Store, files: DataFrame, reader: PdfReader = PlainPdf
) -> DataFrame:
    """Read notes from distinct files. Unlike `read_notes`, this needs no deduplication shuffle."""
    return resolve_plates(
        parse_pages(decode_readable_pages(files, reader)), store.read(FLEET)
    )


def log_files(
    store: Store, files: DataFrame, routed: DataFrame, run_time: datetime
) -> None:
    """Log the files from `Intake.take` and mark them processed, in the recording transaction."""
    stats = files.join(routing.compute_file_stats(routed), "source", "left").fillna(0)
    unrepaired_count = col(routing.QUARANTINED) + col(routing.REPAIR_PENDING)
    log_columns = {
        "run_time": local_time(run_time),
        "readable": col("pages") > 0,
        "stored": col(routing.RECORDED) + col(routing.REPAIRED),
        "pending": col(routing.REPAIR_PENDING),
        "awaits_repair": (unrepaired_count > 0) & (unrepaired_count == col("pages")),
    }
    store.upsert(FILE_MARKS, store.append(FILE_LOG, stats.withColumns(log_columns)))


def write_discarded_pages(
    store: Store,
    files: DataFrame,
    routed: DataFrame,
    folder: str,
    reader: PdfReader = PlainPdf,
) -> None:
    """Write a file for each discarded page, and log write failures in `UNWRITTEN_PAGES`."""
    discarded = routed.filter(routing.has_outcome(*routing.DISCARDED))
    store.append(UNWRITTEN_PAGES, write_page_files(files, discarded, folder, reader))


def split_failed_pages(
    files: DataFrame, folder: str, reader: PdfReader = PlainPdf
) -> DataFrame:
    """Write each page that fails extraction as a separate PDF, and return those pages.

    Each row has its extraction `error`, and a `problem` if its file could not be written. No store
    is required, so this can preview the pages needing manual review before anything is recorded.
    """
    files = filter_accepted_sources(files)
    failed = parse_pages(decode_readable_pages(files, reader)).filter(
        "error is not null"
    )
    with default_settings(files.sparkSession, SMALL_BATCHES):
        failed = materialize_to_scratch(failed.select(*PAGE_KEY, "error"), "failed")
        write_errors = materialize_to_scratch(
            write_page_files(files, failed, folder, reader), "problems"
        )
    return failed.join(write_errors, list(PAGE_KEY), "left")
