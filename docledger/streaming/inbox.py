"""Streaming ingestion of PDF files from an inbox folder."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from docledger.operators.routing import build_new_deliveries
from docledger.plans import recording
from docledger.plans.ingest import (
    apply_decisions,
    list_days,
    log_decisions,
    partition_by_day,
    make_unique_transaction_name,
)
from docledger.plans.intake import Intake
from docledger.plans.publishing import (
    Publisher,
    mark_reports_stale,
    publish_stale_reports,
)
from docledger.plans.upkeep import raise_gap_alerts
from docledger.session import run_concurrently
from docledger.sources.folder_stream import stream_listings
from docledger.sources.pdf_file import PdfReader, PlainPdf
from docledger.sources.store import Store
from docledger.streaming.runner import start_batch_stream


def watch_inbox(
    store: Store,
    inbox: str,
    checkpoint: str,
    every: str | None = None,
    discard_folder: str | None = None,
    reader: PdfReader = PlainPdf,
    *,
    gap_alerts: bool = False,
    publish: Publisher | None = None,
    archive: bool = False,
    claim: bool = True,
    arrival_day: date | None = None,
) -> StreamingQuery:
    """Ingest each file that arrives in a folder exactly once, even if it reuses a file name.

    Each micro-batch runs one ingestion per arrival date, in date order, so catching up after
    downtime produces the same store as running continuously. The arrival date comes from the file's
    modification time unless `arrival_day` overrides it. Each run marks its files as processed in
    its own transaction, so replaying a micro-batch is idempotent.

    Each run can also raise gap alerts (`gap_alerts`), republish the affected monthly reports
    (`publish`) and archive its files (`archive`) after claiming them (`claim`, see `Intake`).
    Interrupted publishing and file moves are completed on restart.
    """
    intake = Intake(store, inbox, archive, claim)

    def publish_pending_reports() -> None:
        if publish:
            publish_stale_reports(store, publish)

    def ingest_day(files: DataFrame, notes: DataFrame, run_time: datetime) -> None:
        def update_tables() -> None:
            apply_decisions(store, routed)
            if gap_alerts:
                raise_gap_alerts(store, run_time)

        routed = log_decisions(store, notes, run_time)
        steps = [
            update_tables,
            lambda: recording.log_files(store, files, routed, run_time),
        ]
        if discard_folder:
            steps.append(
                lambda: recording.write_discarded_pages(
                    store, files, routed, discard_folder, reader
                )
            )
        if publish:
            steps.append(
                lambda: mark_reports_stale(
                    store, build_new_deliveries(routed), run_time
                )
            )
        run_concurrently(store.spark, *steps)

    def process_batch(listing: DataFrame, batch_name: str) -> None:
        intake.resume()
        publish_pending_reports()
        arrival_day_col = lit(arrival_day) if arrival_day else to_date("modified_at")
        files = intake.take(listing).withColumn("day", arrival_day_col)
        if days := list_days(files):
            notes = recording.read_notes_from_files(store, files, reader)
            if len(days) > 1:
                notes = partition_by_day(
                    notes.join(files.select("source", "day"), "source")
                )
            else:
                notes = notes.withColumn("day", lit(days[0]))
            for day in days:
                day_filter = col("day") == day
                with store.transaction(
                    make_unique_transaction_name(store, f"{batch_name} {day}")
                ):
                    ingest_day(
                        files.filter(day_filter),
                        notes.filter(day_filter),
                        datetime.combine(day, time.min),
                    )
                publish_pending_reports()
        intake.put_away()

    return start_batch_stream(
        stream_listings(store, inbox), store, process_batch, checkpoint, every
    )
