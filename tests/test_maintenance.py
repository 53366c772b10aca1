"""Tests for correcting stored deliveries, backup and restore, and compaction."""

import random
import shutil
from datetime import date, datetime, timedelta
from functools import partial

import pyarrow.parquet
import pytest

from docledger.operators.renumbering import renumber_deliveries
from docledger.plans import editing, housekeeping, publishing, upkeep
from docledger.plans.ingest import ingest
from docledger.queries import maintenance, maintenance_sql
from docledger.schemas import (
    CORRECTIONS,
    DELIVERIES,
    DELIVERY_EDITS,
    MESSAGES,
    QUARANTINE,
    RECORDED_TABLES,
)
from docledger.sources import files
from docledger.sources.store import Store
from tests.support import (
    NOW,
    PAGE_SCHEMA,
    make_arrow_table,
    assert_same_table,
    batch_file_name,
    make_delivery,
    make_df,
    make_gap_alert,
    make_store,
    open_duckdb,
    make_page_text,
    collect_rows,
    make_quarantine_row,
)


def snapshot_tables(store):
    return [collect_rows(store.read(table)) for table in RECORDED_TABLES]


def test_edits_create_no_duplicates_and_refresh_affected_months(spark, tmp_path):
    march, may = date(2024, 3, 5), date(2024, 5, 5)
    deliveries = [make_delivery(n, n) for n in range(1, 7)]
    deliveries += [
        make_delivery(7, 7, doc_date=march),
        make_delivery(8, 8, doc_date=may),
    ]
    store = make_store(spark, tmp_path / "store", deliveries)
    publish = partial(publishing.publish_overviews, folder=str(tmp_path / "reports"))
    published = publish(store.read(DELIVERIES))
    may_files = set((tmp_path / "reports" / "report_name=2024_05").iterdir())
    requested_edits = [
        {"id": 1, "doc_number": 20, "driver": "Ada", "corrected_at": NOW},
        {"id": 1, "doc_number": 21, "quantity": 9},
        {"id": 2, "doc_number": 20},
        {"id": 3, "doc_number": 1, "quantity": 9},
        {"id": 4, "site": "PARMA"},
        {"id": 5, "quantity": 0, "site": "COMO"},
        {"id": 7, "delivery_date": date(2024, 4, 1)},
        {"id": 99, "quantity": 9},
    ]
    rows = [
        {"correction_id": n, "corrected_at": datetime(2025, 1, 1)} | edit
        for n, edit in enumerate(requested_edits)
    ]
    edits_df = make_df(spark, DELIVERY_EDITS, rows * 2)

    run = editing.edit_deliveries(store, edits_df, NOW, publish)
    assert collect_rows(run.added(editing.EDIT_LOG), "id", "edits", "outcome") == [
        (1, 2, "updated"),
        (2, 1, "refused"),
        (3, 1, "refused"),
        (4, 1, "unchanged"),
        (7, 1, "updated"),
    ]
    stored_rows = collect_rows(
        store.read(DELIVERIES), "doc_number", "quantity", "driver"
    )
    assert stored_rows == [*((n, 1500, None) for n in range(2, 9)), (20, 9, "Ada")]
    assert collect_rows(store.read(editing.REJECTED_EDITS), "id") == [(5,)]
    rebuilt = publishing.publish_overviews(
        store.read(DELIVERIES), str(tmp_path / "rebuilt")
    )
    assert collect_rows(published.read(spark)) == collect_rows(rebuilt.read(spark))
    assert set((tmp_path / "reports" / "report_name=2024_05").iterdir()) == may_files

    before = snapshot_tables(store)
    assert (
        snapshot_tables(
            editing.edit_deliveries(Store(spark, store.location), edits_df, NOW).store
        )
        == before
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (editing.edit_deliveries, DELIVERY_EDITS),
        (editing.correct_deliveries, CORRECTIONS),
    ],
)
def test_corrections_are_idempotent_across_run_times(spark, tmp_path, job, table):
    def submit(minute, *requested_edits):
        rows = [
            {
                "correction_id": n,
                "id": delivery_id,
                "source": batch_file_name(1, delivery_id),
                "doc_number": number,
            }
            | {"corrected_at": NOW}
            for n, (delivery_id, number) in enumerate(requested_edits)
        ]
        run = job(store, make_df(spark, table, rows), NOW + timedelta(minutes=minute))
        doc_numbers = [
            number
            for _, number in collect_rows(store.read(DELIVERIES), "id", "doc_number")
        ]
        return collect_rows(run.added(editing.EDIT_LOG), "id", "outcome"), doc_numbers

    store = make_store(
        spark,
        tmp_path,
        [make_delivery(n, n, source=batch_file_name(1, n)) for n in (1, 2)],
    )
    assert submit(0, (1, 5), (2, 1)) == ([(1, "updated"), (2, "refused")], [5, 2])
    assert submit(1, (1, 5), (2, 1)) == ([], [5, 2])
    assert submit(2, (1, 5), (2, 1), (2, 1)) == ([(2, "updated")], [5, 1])


def make_deliveries_for_files(*files):
    pages = [
        (file_index, *page)
        for file_index, numbers_by_page in enumerate(files)
        for page in numbers_by_page.items()
    ]
    return [
        make_delivery(n, number, source=batch_file_name(f), page=p)
        for n, (f, p, number) in enumerate(pages)
    ]


def test_renumbering_iterates_until_convergence(spark):
    deliveries = make_deliveries_for_files(
        # Page 4 needs the number that is freed by renumbering the next file.
        {1: 1, 2: 2, 3: 3, 4: 900},
        {1: 4, 2: 102, 3: 103, 4: 104},
        # Not renumbered: a higher-id candidate for 101, a number just within tolerance, too few pages.
        {8190: 98, 8191: 99, 8192: 100, 8193: 700},
        {1: 201, 2: 202, 3: 203, 4: 223},
        {1: 301, 2: 302, 3: 800, 4: 304, 5: 305},
    )
    renumbered_df = renumber_deliveries(make_df(spark, DELIVERIES, deliveries))
    assert collect_rows(renumbered_df, "id", "doc_number") == [(3, 4), (4, 101)]


def test_renumbering_matches_reference_sql_on_random_conflicts(spark, tmp_path):
    rng = random.Random(2)

    def make_random_file(first_number: int) -> dict:
        pages = rng.sample(range(8186, 8198), 9)
        return {
            p: rng.randint(1, 700) if rng.random() < 0.2 else first_number + p - 8187
            for p in pages
        }

    deliveries = make_deliveries_for_files(*map(make_random_file, range(0, 660, 11)))
    deliveries += [
        delivery | {"id": 1000 + n}
        for n, delivery in enumerate(rng.sample(deliveries, 30))
    ]
    for table, rows in {
        DELIVERIES.name: deliveries,
        MESSAGES.name: [make_gap_alert(1, 5)],
    }.items():
        schema = DELIVERIES if table == DELIVERIES.name else MESSAGES
        pyarrow.parquet.write_table(
            make_arrow_table(schema, rows), tmp_path / f"{table}.parquet"
        )
    changes_df = maintenance.renumber_misread_notes(spark, str(tmp_path))
    assert_same_table(
        changes_df, open_duckdb(str(tmp_path)), maintenance_sql.RENUMBERING
    )
    assert changes_df.filter("change = 'renumbered'").count() > 40


def test_renumbering_closes_gap_alerts_caused_by_misread_number(spark, tmp_path):
    doc_numbers = [1, 2, 40, 4, 5, None, 7]
    deliveries = [
        make_delivery(p, n, source=batch_file_name(1), page=p)
        for p, n in enumerate(doc_numbers, 1)
        if n
    ]
    messages = [
        make_gap_alert(1, 3),
        make_gap_alert(2, 3),
        make_gap_alert(3, 20),
        make_gap_alert(4, 99),
        make_gap_alert(5, 2),
    ]
    store = make_store(spark, tmp_path, deliveries, messages)
    for run_time in (NOW, NOW, NOW + timedelta(days=1)):
        editing.renumber_misread_notes(store, run_time)
        assert collect_rows(store.read(DELIVERIES), "id", "doc_number") == [
            (n, n) for n in (1, 2, 3, 4, 5, 7)
        ]
        open_alerts = collect_rows(store.read(MESSAGES).filter("is_open"), "text")
        assert open_alerts == [
            (make_gap_alert(0, number)["text"],) for number in (2, 6, 99)
        ]


def test_backup_is_self_contained_and_restored_store_accepts_new_runs(spark, tmp_path):
    def ingest_page(store, number, run_time):
        ingest(
            store,
            make_df(
                spark,
                PAGE_SCHEMA,
                [(batch_file_name(number), 1, make_page_text(str(number)))],
            ),
            run_time,
        )

    rows = (
        [make_delivery(5, 1), make_delivery(6, 1)],
        [make_gap_alert(1, 2)],
        [make_quarantine_row(1, batch_file_name(9, 1), None)],
    )
    store = make_store(spark, tmp_path / "store", *rows)
    folder = str(tmp_path / "backups")
    before_run = snapshot_tables(store)
    backup = housekeeping.back_up(store, folder, NOW.date())
    ingest_page(store, 2, NOW)
    after_run = snapshot_tables(store)
    with pytest.raises(FileExistsError):
        housekeeping.back_up(store, folder, NOW.date())
    with pytest.raises(FileExistsError):
        housekeeping.restore(spark, backup, store.location)

    restored = housekeeping.restore(spark, backup, str(tmp_path / "restored"))
    assert snapshot_tables(restored) == before_run != after_run
    assert all("/restored/" in path for path in restored.read(DELIVERIES).inputFiles())
    ingest_page(restored, 2, NOW)
    assert snapshot_tables(restored) == after_run

    for index, missing_pattern in enumerate(["_commits", "messages", "*.parquet"]):
        source = tmp_path / "backups" / str(NOW.date())
        ignore = shutil.ignore_patterns(missing_pattern)
        incomplete_backup = shutil.copytree(
            source, tmp_path / f"damaged{index}", ignore=ignore
        )
        with pytest.raises(housekeeping.IncompleteBackup):
            housekeeping.restore(spark, str(incomplete_backup), str(tmp_path / "empty"))


def test_compaction_merges_files_and_preserves_table_contents(spark, tmp_path):
    store = make_store(
        spark,
        tmp_path,
        [make_delivery(1, 1)],
        [make_gap_alert(1, 2), make_gap_alert(2, 3)],
    )
    for message_id in (1, 2):
        upkeep.apply_status_events(
            store, make_df(spark, upkeep.MESSAGE_STATUS, [(1, message_id, False, NOW)])
        )
    before = snapshot_tables(store), collect_rows(store.read(upkeep.MESSAGE_STATUS))
    housekeeping.compact(store)
    assert (
        snapshot_tables(store),
        collect_rows(store.read(upkeep.MESSAGE_STATUS)),
    ) == before
    paths = store.read(upkeep.MESSAGE_STATUS).inputFiles()
    assert len({path.rpartition("/")[0] for path in paths}) == 1
