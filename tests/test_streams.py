from datetime import date, datetime
from pathlib import Path

import pytest

from docledger.schemas import (
    DELIVERIES,
    MESSAGES,
    NOTE_PAGES,
    QUARANTINE,
    STATUS_EVENTS,
)
from docledger.session import scratch_path
from docledger.sources import files
from docledger.sources.store import Store
from docledger.sources.tables import stream_table
from docledger.streaming import alerts, deliveries, pages
from tests.support import (
    NOW,
    batch_file_name,
    make_delivery,
    discard,
    make_df,
    make_gap_alert,
    make_store,
    make_page_text,
    collect_rows,
    corrupt_parquet_files,
    make_quarantine_row,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Append rows to each input, run the job from its checkpoint, and return the store."""

    def run(job, *inputs):
        streams = []
        for table, rows in inputs:
            path = str(tmp_path / table.name)
            make_df(spark, table, rows).coalesce(1).write.mode("append").parquet(path)
            streams.append(stream_table(spark, path, table))
        store = Store(spark, str(tmp_path / "store"))
        job(store, *streams, str(tmp_path / "checkpoint")).awaitTermination()
        return store

    return run


def test_number_gaps_open_split_and_close(feed):
    def get_gaps_after(*numbers, year=2024):
        notes = [make_delivery(n, n, doc_date=date(year, 1, 1)) for n in numbers]
        return collect_rows(
            feed(deliveries.track_holes, (DELIVERIES, notes)).read(
                deliveries.NUMBER_GAPS
            )
        )

    assert get_gaps_after(1, 3, 200) == [(2024, 2, 2, 1), (2024, 4, 199, 196)]
    split_gaps = [(2024, 4, 63, 60), (2024, 65, 199, 135)]
    assert get_gaps_after(2, 3, 64) == split_gaps
    assert get_gaps_after(5, 7, year=1999) == [(1999, 6, 6, 1), *split_gaps]


def test_replaying_committed_batch_is_idempotent(feed, monkeypatch):
    original_create_file = files.create_small_file

    def fail_after_commit(*args):
        original_create_file(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(files, "create_small_file", fail_after_commit)
        feed(
            deliveries.track_monthly_totals,
            (DELIVERIES, [make_delivery(1, 1, recorded_at=NOW)]),
        )
    store = feed(
        deliveries.track_monthly_totals, (DELIVERIES, [make_delivery(2, 1, quantity=5)])
    )
    totals = collect_rows(store.read(deliveries.MONTHLY_TOTALS))
    assert totals == [(date(2024, 1, 1), "AB123CD", 2, 1505, NOW)]


def test_deduplicates_notes_across_batches(spark, feed, tmp_path):
    make_store(
        spark,
        tmp_path / "store",
        [make_delivery(1, 1, source=batch_file_name(1), page=1)],
    )
    first_batch = [
        (batch_file_name(1), 1, "2"),
        (batch_file_name(1), 2, "1"),
        (batch_file_name(3), 1, "3"),
        ("x.pdf", 1, "4"),
    ]
    second_batch = [
        (batch_file_name(2), 1, "3"),
        (batch_file_name(3), 1, "3"),
        (batch_file_name(4), 1, "2"),
        (batch_file_name(4), 1, "2"),
    ]
    for batch in (first_batch, second_batch):
        rows = [
            (source, page, make_page_text(number), NOW)
            for source, page, number in batch
        ]
        store = feed(pages.pass_on_new_notes, (NOTE_PAGES, rows))
    new_notes = collect_rows(store.read(pages.NEW_NOTES), "doc_number", "source")
    assert new_notes == [(2, batch_file_name(4)), (3, batch_file_name(3))]


def test_later_batches_see_external_appends_without_rescanning_history(
    spark, feed, tmp_path
):
    def run_batch(file_number, *numbers):
        rows = [
            (batch_file_name(file_number), page, make_page_text(str(n)), NOW)
            for page, n in enumerate(numbers, 1)
        ]
        return feed(pages.pass_on_new_notes, (NOTE_PAGES, rows))

    make_store(
        spark,
        tmp_path / "store",
        [make_delivery(1, 63, source=batch_file_name(2), page=1)],
    )
    store = run_batch(1, 64, 127, 64)
    assert corrupt_parquet_files(
        tmp_path / "store" / DELIVERIES.name
    ) and corrupt_parquet_files(tmp_path / "checkpoint")
    store.append(DELIVERIES, make_df(spark, DELIVERIES, [make_delivery(2, 5)]))
    new_notes_df = run_batch(2, 9, 63, 127, 5, 62).read(pages.NEW_NOTES)
    assert collect_rows(new_notes_df, "doc_number", "page") == [
        (62, 5),
        (64, 1),
        (127, 2),
    ]


@pytest.mark.parametrize("is_published", [False, True])
def test_emits_notes_exactly_once_after_crash_at_commit(
    feed, monkeypatch, is_published
):
    def run_batch(file_number, *numbers):
        rows = [
            (batch_file_name(file_number), n, make_page_text(str(n)), NOW)
            for n in numbers
        ]
        return feed(pages.pass_on_new_notes, (NOTE_PAGES, rows))

    def fail_at_commit(spark, path, content):
        is_batch_commit = pages.NEW_NOTES.name.encode() in content
        if is_published or not is_batch_commit:
            original_create_file(spark, path, content)
        if is_batch_commit:
            raise InterruptedError

    original_create_file = files.create_small_file
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(files, "create_small_file", fail_at_commit)
        run_batch(1, 7)
    new_notes = collect_rows(
        run_batch(2, 7, 8).read(pages.NEW_NOTES), "doc_number", "source"
    )
    assert new_notes == [(7, batch_file_name(1)), (8, batch_file_name(2))]


def test_new_checkpoint_initializes_state_from_emitted_notes(spark, feed, tmp_path):
    store = feed(
        pages.pass_on_new_notes,
        (NOTE_PAGES, [(batch_file_name(1), 1, make_page_text(), NOW)]),
    )
    replay_df = stream_table(spark, str(tmp_path / NOTE_PAGES.name), NOTE_PAGES)
    pages.pass_on_new_notes(
        store, replay_df, str(tmp_path / "other")
    ).awaitTermination()
    assert store.read(pages.NEW_NOTES).count() == 1


def test_deduplicates_against_compacted_deliveries(spark, feed):
    store = feed(
        pages.pass_on_new_notes,
        (NOTE_PAGES, [(batch_file_name(1), 1, make_page_text("1"), NOW)]),
    )
    store.append(DELIVERIES, make_df(spark, DELIVERIES, [make_delivery(1, 2)]))
    for table in (DELIVERIES, pages.NEW_NOTES):
        store.compact(table)
    store = feed(
        pages.pass_on_new_notes,
        (NOTE_PAGES, [(batch_file_name(2), 1, make_page_text("2"), NOW)]),
    )
    assert collect_rows(store.read(pages.NEW_NOTES), "doc_number") == [(1,)]


def test_error_rates_include_late_pages_and_exclude_duplicates(feed):
    hour = datetime(2020, 3, 29, 2)
    valid_page = ("x", 1, make_page_text(), hour.replace(minute=59))
    blank_page = ("y", 1, None, NOW)
    feed(pages.track_error_rates, (NOTE_PAGES, [valid_page, valid_page, blank_page]))
    late_page = ("x", 2, make_page_text(plate=None), hour)
    store = feed(pages.track_error_rates, (NOTE_PAGES, [valid_page, late_page]))
    assert collect_rows(store.read(pages.ERROR_RATES)) == [
        (hour, 2, 0, 0, 0, 1, 0, 0.5),
        (NOW, 1, 1, 0, 0, 0, 0, 1.0),
    ]


def test_joins_alerts_to_deliveries_once_in_any_arrival_order(feed):
    def run_batch(messages, notes):
        return feed(alerts.track_resolutions, (MESSAGES, messages), (DELIVERIES, notes))

    earlier = datetime(2024, 1, 31, 23)
    later = datetime(2024, 2, 4)
    run_batch(
        [make_gap_alert(1, 7), make_gap_alert(2, 9)],
        [make_delivery(1, 7), make_delivery(2, 8, recorded_at=earlier)],
    )
    store = run_batch(
        [
            make_gap_alert(3, 8, is_open=False),
            make_gap_alert(4, 7),
            make_gap_alert(5, "?"),
        ],
        [make_delivery(3, 7, recorded_at=later)],
    )
    pairs = collect_rows(
        store.read(alerts.RESOLUTIONS), "message_id", "delivery_id", "wait_days"
    )
    assert pairs == [(1, 1, 0), (1, 3, 3), (3, 2, -1), (4, 1, 0), (4, 3, 3)]


def test_batch_cleans_up_scratch_tables(spark, feed):
    scratch_dir = Path(scratch_path(spark, "any").removeprefix("file:")).parent
    paths_before = set(scratch_dir.iterdir())
    feed(
        pages.pass_on_new_notes,
        (NOTE_PAGES, [(batch_file_name(1), 1, make_page_text(), NOW)]),
    )
    assert set(scratch_dir.iterdir()) == paths_before


def test_ignores_stale_status_event_in_later_batch(spark, feed, tmp_path):
    make_store(
        spark,
        tmp_path / "store",
        [],
        [discard(1)],
        [make_quarantine_row(1, "x.pdf", 7)],
    )
    for event in [(1, 1, False, NOW), (2, 1, True, datetime(2024, 1, 1))]:
        store = feed(alerts.follow_status_events, (STATUS_EVENTS, [event]))
    assert [collect_rows(store.read(t), "is_open") for t in (MESSAGES, QUARANTINE)] == [
        [(False,)]
    ] * 2


def test_state_rows_are_bounded_by_shard_count(spark, feed, tmp_path):
    def start_job(*args):
        queries.append(pages.pass_on_new_notes(*args, shards=4))
        return queries[-1]

    queries = []
    make_store(
        spark,
        tmp_path / "store",
        [make_delivery(1, 63, source=batch_file_name(5), page=1)],
    )
    rows = [
        (batch_file_name(n), 1, make_page_text(str(n % 400)), NOW)
        for n in range(1, 500)
        if n != 400
    ]
    store = feed(start_job, (NOTE_PAGES, rows))
    expected = [
        (n, batch_file_name(405 if n == 5 else n)) for n in range(1, 400) if n != 63
    ]
    assert collect_rows(store.read(pages.NEW_NOTES), "doc_number", "source") == expected
    update_counts = [
        operator.numRowsUpdated
        for operator in queries[0].recentProgress[0].stateOperators
    ]
    assert len(update_counts) == 2 and all(0 < count <= 4 for count in update_counts)
