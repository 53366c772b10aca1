"""Tests for ingesting a folder of PDF files in batch mode, in streaming mode and via the CLI."""

import os
import threading
from datetime import datetime, timedelta

import pytest

from docledger.cli import main
from docledger.plans import recording
from docledger.plans.intake import Intake
from docledger.plans.recording import (
    FILE_LOG,
    UNWRITTEN_PAGES,
    record_inbox,
    summarize_run,
)
from docledger.schemas import CORRECTIONS, DELIVERIES, MESSAGES, QUARANTINE
from docledger.sources.blobs import LISTING, list_files
from docledger.sources.pdf_file import PlainPdf
from docledger.sources.store import Store
from docledger.streaming.inbox import watch_inbox
from tests.support import (
    NOW,
    batch_file_name,
    make_delivery,
    drop,
    read_file_tree,
    make_df,
    make_store,
    make_page_text,
    make_pdf,
    collect_rows,
    make_quarantine_row,
)

PAGE_WITHOUT_PLATE = make_page_text("2", plate=None)


def test_run_executes_all_steps_and_rerun_is_idempotent(spark, inbox, tmp_path):
    existing_delivery = make_delivery(1, 1, doc_date=datetime(2020, 5, 1).date())
    store = make_store(spark, tmp_path / "store", [existing_delivery])
    content = make_pdf(
        make_page_text("1"),
        PAGE_WITHOUT_PLATE,
        make_page_text("4"),
        make_page_text("4"),
    )
    drop(inbox, batch_file_name(1), content)
    drop(inbox, batch_file_name(2), content[:100])
    drop(inbox, "notes.pdf", make_pdf(make_page_text("3")))

    run = record_inbox(store, str(inbox), NOW)
    assert collect_rows(
        summarize_run(run), "source", "page", "outcome", "doc_number"
    ) == [
        (batch_file_name(1), 1, "recorded", 1),
        (batch_file_name(1), 2, "quarantined", None),
        (batch_file_name(1), 3, "recorded", 4),
        (batch_file_name(1), 4, "duplicate", None),
        (batch_file_name(2), 0, "unreadable", None),
    ]
    discarded = {
        p.name: PlainPdf(p.read_bytes()).texts()
        for p in (inbox / "discarded").iterdir()
    }
    assert discarded == {
        batch_file_name(1, 2): [PAGE_WITHOUT_PLATE],
        batch_file_name(1, 4): [make_page_text("4")],
    }
    gap_alerts = collect_rows(store.read(MESSAGES).filter("kind = 'GAP'"), "text")
    assert gap_alerts == [("Found gap for doc number 3 of year 2024",)]
    assert os.listdir(tmp_path / "store" / "reports") == ["2024_01.xlsx"]
    assert (inbox / batch_file_name(1)).read_bytes() == content

    rerun = record_inbox(
        Store(spark, store.location), str(inbox), NOW + timedelta(days=1)
    )
    assert summarize_run(rerun).isEmpty()
    assert [rerun.store.read(table).count() for table in (DELIVERIES, MESSAGES)] == [
        3,
        3,
    ]


def test_stream_ingests_each_file_exactly_once_after_mid_batch_failure(
    spark, inbox, tmp_path
):
    class FailOnSecondDayStore(Store):
        def transaction(self, name=None):
            if name and name.endswith(str(NOW.date())):
                raise InterruptedError
            return super().transaction(name)

    def run_stream(store_cls):
        store = store_cls(spark, location)
        checkpoint = str(tmp_path / "checkpoint")
        discard_folder = str(inbox / "discarded")
        watch_inbox(
            store, str(inbox), checkpoint, discard_folder=discard_folder
        ).awaitTermination()
        return store

    location = make_store(spark, tmp_path / "store").location
    old_mtime = NOW - timedelta(days=400)
    drop(
        inbox,
        batch_file_name(2),
        make_pdf(make_page_text("1"), PAGE_WITHOUT_PLATE),
        old_mtime,
    )
    drop(inbox, batch_file_name(1), make_pdf(make_page_text("1")))
    drop(inbox, batch_file_name(2, 2), make_pdf(PAGE_WITHOUT_PLATE))
    drop(inbox, batch_file_name(3), b"not a PDF")
    with pytest.raises(Exception, match="InterruptedError"):
        run_stream(FailOnSecondDayStore)

    store = run_stream(Store)
    log_columns = (
        "source",
        "date(run_time)",
        "readable",
        "pages",
        "stored",
        "discarded",
        "pending",
    )
    assert collect_rows(store.read(FILE_LOG), *log_columns) == [
        (batch_file_name(1), NOW.date(), True, 1, 0, 1, 0),
        (batch_file_name(2), old_mtime.date(), True, 2, 1, 1, 0),
        (batch_file_name(2, 2), NOW.date(), True, 1, 0, 0, 1),
        (batch_file_name(3), NOW.date(), False, 0, 0, 0, 0),
    ]
    assert collect_rows(store.read(DELIVERIES), "source") == [(batch_file_name(2),)]
    assert sorted(os.listdir(inbox / "discarded")) == [
        batch_file_name(1, 1),
        batch_file_name(2, 2),
    ]


def test_stream_ingests_resubmitted_file_and_resumes_interrupted_run(
    spark, inbox, tmp_path
):
    def run_stream(publish):
        options = {"gap_alerts": True, "publish": publish, "archive": True}
        watch_inbox(
            store, str(inbox), str(tmp_path / "checkpoint"), **options
        ).awaitTermination()

    def fail_publish(deliveries, emptied):
        raise InterruptedError

    store = make_store(spark, tmp_path / "store")
    published = []
    content = make_pdf(make_page_text("1"), make_page_text("3"))
    drop(inbox, batch_file_name(1), content[:100])
    run_stream(fail_publish)
    drop(inbox, batch_file_name(1), content)
    with pytest.raises(Exception, match="InterruptedError"):
        run_stream(fail_publish)
    run_stream(
        lambda deliveries, emptied: published.append(
            collect_rows(deliveries, "doc_number")
        )
    )

    assert published == [[(1,), (3,)]]
    assert collect_rows(store.read(FILE_LOG), "readable", "stored") == [
        (False, 0),
        (True, 2),
    ]
    assert collect_rows(store.read(MESSAGES), "text") == [
        ("Found gap for doc number 2 of year 2024",)
    ]
    assert os.listdir(inbox) == ["recorded"]


def test_archiving_resumes_after_interruption_without_overwriting(
    spark, inbox, tmp_path
):
    store = make_store(spark, tmp_path / "store")
    content = make_pdf(make_page_text("1"))
    archived_files = {
        f"recorded/{batch_file_name(1)}.recorded{suffix}": b"earlier"
        for suffix in ("", ".1", ".3")
    }
    unchanged_files = {
        batch_file_name(2): b"not a PDF",
        "other.pdf": content,
        **archived_files,
    }
    (inbox / "recorded").mkdir()
    for name, body in (unchanged_files | {batch_file_name(1): content}).items():
        drop(inbox, name, body)

    record_inbox(store, str(inbox), NOW)
    drop(inbox, batch_file_name(1), content, next_day := NOW + timedelta(days=1))
    assert summarize_run(
        record_inbox(store, str(inbox), next_day, archive=True)
    ).isEmpty()
    assert store.read(MESSAGES).isEmpty()
    intake = Intake(store, str(inbox), archive=True)
    assert intake.put_away().isEmpty()
    assert read_file_tree(inbox) == unchanged_files | {
        f"recorded/{batch_file_name(1)}.recorded.2": content
    }

    # Archiving clears the file's processed marker, so an identical resubmission is ingested again.
    drop(inbox, batch_file_name(1), content, next_day)
    assert collect_rows(intake.take(list_files(spark, str(inbox))), "source") == [
        (batch_file_name(1),)
    ]


def test_stream_repairs_page_resubmitted_with_same_mtime(spark, inbox, tmp_path):
    def submit_and_ingest_page():
        drop(inbox, batch_file_name(1, 2), make_pdf(PAGE_WITHOUT_PLATE))
        checkpoint = str(tmp_path / "checkpoint")
        watch_inbox(store, str(inbox), checkpoint, archive=True).awaitTermination()

    store = make_store(
        spark,
        tmp_path / "store",
        quarantine=[make_quarantine_row(1, batch_file_name(1, 2), None)],
    )
    submit_and_ingest_page()
    store.upsert(
        QUARANTINE,
        make_df(spark, QUARANTINE, [make_quarantine_row(1, batch_file_name(1, 2), 2)]),
    )
    submit_and_ingest_page()
    assert collect_rows(store.read(FILE_LOG), "stored", "pending") == [(0, 1), (1, 0)]
    assert os.listdir(inbox) == ["recorded"]


def test_running_stream_goes_idle_without_pending_work(spark, inbox, tmp_path):
    store = make_store(spark, tmp_path / "store")
    drop(inbox, "notes.pdf", b"not taken")
    query = watch_inbox(
        store, str(inbox), str(tmp_path / "checkpoint"), "1 second", archive=True
    )
    timeout_timer = threading.Timer(120, query.stop)
    timeout_timer.start()
    query.processAllAvailable()
    timeout_timer.cancel()
    query.stop()
    assert store.commits == 1


def test_run_tolerates_long_file_name_and_missing_file(
    spark, inbox, tmp_path, monkeypatch
):
    store = make_store(spark, tmp_path / "store")
    max_length_name = batch_file_name(1, 10**227)
    drop(inbox, max_length_name, make_pdf(make_page_text("1"), PAGE_WITHOUT_PLATE))
    missing_file_df = make_df(
        spark,
        LISTING,
        [(f"file:{inbox}/{batch_file_name(2)}", batch_file_name(2), 9, NOW)],
    )
    monkeypatch.setattr(
        recording, "list_files", lambda *args: list_files(*args).union(missing_file_df)
    )
    run = record_inbox(store, str(inbox), NOW)
    assert len(max_length_name) == 255
    assert collect_rows(summarize_run(run), "outcome") == [
        ("quarantined",),
        ("recorded",),
        ("unreadable",),
    ]
    assert collect_rows(store.read(UNWRITTEN_PAGES), "source", "page") == [
        (max_length_name, 2)
    ]


def test_cli_repairs_quarantined_page(spark, inbox, tmp_path, capsys):
    def run_cli(command, *args):
        main([command, str(tmp_path / "store"), *map(str, args)])
        return capsys.readouterr().out

    with pytest.raises(SystemExit, match="not a store"):
        run_cli("record", inbox)
    run_cli("init", "--fleet", "AB123CD", "EF456GH")
    drop(inbox, batch_file_name(1), make_pdf(make_page_text("1"), PAGE_WITHOUT_PLATE))
    assert "2 pages, 1 stored, 1 discarded" in run_cli("record", inbox)

    correction = {
        "correction_id": 1,
        "source": batch_file_name(1, 2),
        "plate": "EF458GH",
        "corrected_at": NOW,
    }
    make_df(spark, CORRECTIONS, [correction]).write.parquet(str(tmp_path / "edits"))
    run_cli("correct", tmp_path / "edits")
    drop(
        inbox,
        batch_file_name(1, 2),
        (inbox / "discarded" / batch_file_name(1, 2)).read_bytes(),
    )
    assert "1 pages, 1 stored, 0 discarded" in run_cli("record", inbox)

    run_cli("upkeep", "rematch-plates", "compact")
    assert "EF456GH" in run_cli(
        "sql", "SELECT plate FROM deliveries WHERE doc_number = ?", 2
    )
    assert (
        run_cli("report", tmp_path / "reports", "--today", "2024-01-20")
        == "2 written\n"
    )
