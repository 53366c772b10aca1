"""Tests for claiming, marking and archiving inbox files. File contents are synthetic."""

import os
import tracemalloc
from datetime import timedelta
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from docledger.plans.intake import ARCHIVE_LOG, CLAIMS, FILE_MARKS, MOVES, Intake
from docledger.plans.recording import FILE_LOG, log_files
from docledger.schemas import QUARANTINE
from docledger.sources import blobs, files
from docledger.sources.blobs import list_files
from docledger.sources.folder_stream import ListingReader
from docledger.sources.pdf import decode_pages, write_page_files
from docledger.sources.store import Store
from tests.support import (
    NOW,
    batch_file_name,
    drop,
    read_file_tree,
    make_df,
    make_pdf,
    collect_rows,
    make_quarantine_row,
)

LATER = NOW + timedelta(days=1)


@pytest.fixture
def intake(spark, inbox, tmp_path):
    """Return a factory for Intake jobs that start from persisted state only."""
    return lambda **options: Intake(
        Store(spark, str(tmp_path / "store")), str(inbox), **options
    )


def take(intake: Intake):
    intake.resume()
    return intake.take(list_files(intake.store.spark, intake.inbox))


def simulate_run(intake: Intake, batch_df, outcome: str = "recorded") -> None:
    """Simulate a run in which each file larger than three bytes has one page."""
    routed_df = batch_df.filter("size_bytes > 3").select(
        "source", lit(outcome).alias("outcome")
    )
    with intake.store.transaction():
        log_files(intake.store, batch_df, routed_df, NOW)


def run(intake: Intake, outcome: str = "recorded") -> list[str]:
    batch_df = take(intake)
    simulate_run(intake, batch_df, outcome)
    intake.put_away()
    return [source for (source,) in collect_rows(batch_df, "source")]


def archive_path(name: str, suffix: str = "") -> str:
    return f"recorded/{name}.recorded{suffix}"


def test_preserves_concurrent_uploads_and_other_jobs_claims(intake, inbox):
    other_job_files = {
        batch_file_name(3): b"blocked",
        f"{batch_file_name(3)}.recording": b"theirs",
    }
    other_job_files[f"{batch_file_name(4)}.recording"] = b"abandoned"
    input_files = {
        batch_file_name(1): b"first",
        batch_file_name(2): b"bad",
        batch_file_name(5): b"bad",
    }
    for name, content in (other_job_files | input_files).items():
        drop(inbox, name, content)
    job = intake(archive=True)
    batch_df = take(job)
    assert set(read_file_tree(inbox)) == {
        *other_job_files,
        *(f"{batch_file_name(n)}.recording" for n in (1, 2, 5)),
    }

    uploads = {batch_file_name(1): b"again", batch_file_name(2): b"mended"}
    for name, content in uploads.items():
        drop(inbox, name, content)
    simulate_run(job, batch_df)
    job.put_away()
    processed_files = {
        archive_path(batch_file_name(1)): b"first",
        f"{batch_file_name(2)}.displaced": b"bad",
        batch_file_name(5): b"bad",
    }
    assert read_file_tree(inbox) == other_job_files | processed_files | uploads

    # The first upload has the same name, size and modification time as the file it replaces.
    assert run(intake(archive=True)) == [batch_file_name(1), batch_file_name(2)]
    archived_uploads = {
        archive_path(batch_file_name(1), ".1"): b"again",
        archive_path(batch_file_name(2)): b"mended",
    }
    assert read_file_tree(inbox) == other_job_files | processed_files | archived_uploads


@pytest.mark.parametrize(
    ("claim", "commit", "is_published"),
    [
        (True, 0, True),
        (True, 1, False),
        (True, 1, True),
        (True, 2, True),
        (False, 0, True),
    ],
)
def test_records_each_file_exactly_once_after_failure_at_any_commit(
    intake, inbox, monkeypatch, claim, commit, is_published
):
    original_create_file = files.create_small_file

    def fail_at_commit(spark, path, content):
        is_target_commit = path.endswith(f"{commit}.json")
        if is_published or not is_target_commit:
            original_create_file(spark, path, content)
        if is_target_commit:
            raise InterruptedError

    drop(inbox, batch_file_name(1), b"whole")
    drop(inbox, batch_file_name(2), b"bad")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_small_file", fail_at_commit)
        run(intake(archive=True, claim=claim))
    for path in inbox.rglob("*"):
        os.utime(path, (0, 0))

    run(job := intake(archive=True, claim=claim))
    assert collect_rows(job.store.read(FILE_LOG).filter("readable"), "source") == [
        (batch_file_name(1),)
    ]
    assert read_file_tree(inbox) == {
        archive_path(batch_file_name(1)): b"whole",
        batch_file_name(2): b"bad",
    }
    assert collect_rows(job.store.read(ARCHIVE_LOG), "sha256") == [
        (sha256(b"whole").hexdigest(),)
    ]
    assert collect_rows(job.store.read(FILE_MARKS), "source") == [(batch_file_name(2),)]
    assert job.store.is_empty(CLAIMS) and job.store.is_empty(MOVES)


@pytest.mark.parametrize("claim", [True, False])
def test_processes_file_reuploaded_after_uncommitted_move(
    intake, inbox, monkeypatch, claim
):
    original_create_file = files.create_small_file

    def fail_after_move(spark, path, content):
        if ARCHIVE_LOG.name.encode() in content:
            raise InterruptedError
        original_create_file(spark, path, content)

    drop(inbox, batch_file_name(1), b"whole")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_small_file", fail_after_move)
        run(intake(archive=True, claim=claim))
    drop(inbox, batch_file_name(1), b"whole")
    assert run(intake(archive=True, claim=claim)) == [batch_file_name(1)]
    assert set(read_file_tree(inbox)) == {
        archive_path(batch_file_name(1)),
        archive_path(batch_file_name(1), ".1"),
    }


def test_changed_mtime_reprocesses_only_retryable_files(spark, intake, inbox):
    def upload_and_run(modified_at):
        drop(inbox, batch_file_name(2), b"bad", modified_at)
        for name in (batch_file_name(1, 1), batch_file_name(1, 2)):
            drop(inbox, name, b"failed page", modified_at)
        return run(intake(), "repair_pending")

    assert upload_and_run(NOW) == [
        batch_file_name(1, 1),
        batch_file_name(1, 2),
        batch_file_name(2),
    ]
    rows = [
        make_quarantine_row(1, batch_file_name(1, 1), 7),
        make_quarantine_row(2, batch_file_name(1, 2), None),
    ]
    intake().store.append(QUARANTINE, make_df(spark, QUARANTINE, rows))
    assert upload_and_run(NOW) == []
    assert upload_and_run(LATER) == [batch_file_name(1, 1), batch_file_name(2)]


def test_unclaimed_file_modified_mid_run_is_not_read_split_or_archived(
    spark, intake, inbox
):
    drop(inbox, batch_file_name(1), make_pdf("judged\r\n"))
    batch_df = take(job := intake(archive=True, claim=False))
    drop(inbox, batch_file_name(1), make_pdf("others\r\n"))
    assert collect_rows(decode_pages(batch_df), "page", "readable") == [(0, False)]
    page_df = make_df(spark, "source string, page int", [(batch_file_name(1), 1)])
    assert write_page_files(batch_df, page_df, str(inbox / "discarded")).count() == 1
    simulate_run(job, batch_df)
    assert job.put_away().isEmpty() and list(read_file_tree(inbox)) == [
        batch_file_name(1)
    ]
    assert collect_rows(take(job), "source") == [(batch_file_name(1),)]


def test_file_with_name_too_long_to_rename_is_recorded_once_in_place(intake, inbox):
    drop(inbox, long_name := batch_file_name(1, 10**227), b"whole")
    assert [run(intake(archive=True)) for _ in range(2)] == [[long_name], []]
    assert read_file_tree(inbox) == {long_name: b"whole"}


def test_offsets_are_unique_and_advance_only_on_change(spark, inbox, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    reader, restarted_reader = (
        ListingReader(f"file:{inbox}", store.location) for _ in range(2)
    )
    offsets = [reader.initialOffset(), reader.latestOffset()]
    assert reader.latestOffset() == offsets[-1]
    for content in (b"one", b"other", b"one"):
        drop(inbox, "file", content)
        offsets.append(reader.latestOffset())
    with store.transaction("a run that archived the file, which was then put back"):
        pass
    offsets += [reader.latestOffset(), restarted_reader.latestOffset()]
    assert len(set(map(str, offsets))) == 7


def test_mounted_folder_listing_uses_bounded_memory(inbox):
    for index in range(3000):
        (inbox / f"{index:0200d}").write_bytes(b"x")
    tracemalloc.start()
    count = sum(1 for _ in files.list_folder(f"file:{inbox}"))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == 3000 and peak_bytes < 60_000


@pytest.mark.parametrize("recursive", [False, True])
def test_remote_folder_is_listed_in_batches(spark, inbox, monkeypatch, recursive):
    (inbox / "old").mkdir()
    for name in ("_a", ".b", "c d", "old/e"):
        drop(inbox, name, b"abc")
    drop(inbox, "empty", b"")
    mount = f"inbox{int(recursive)}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./in", inbox.as_uri()
    )
    monkeypatch.setattr(blobs, "_BATCH_ROWS", 2)
    remote_df = list_files(spark, f"viewfs://{mount}/in", recursive)
    local_df = list_files(spark, str(inbox), recursive)
    assert collect_rows(remote_df.drop("path")) == collect_rows(local_df.drop("path"))
    assert (remote_df.count(), len(remote_df.inputFiles())) == (3 + recursive, 2)
