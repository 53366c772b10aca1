import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from docledger.operators import routing
from docledger.plans import ingest as ingest_job
from docledger.plans import repair, upkeep
from docledger.plans.ingest import PAGE_LOG, backfill, ingest
from docledger.schemas import (
    CORRECTIONS,
    DELIVERIES,
    MESSAGES,
    NOTE_FIELDS,
    NOTE_PAGES,
    QUARANTINE,
)
from docledger.sources.store import Store
from tests.plain_ledger import ReferenceLedger, page_file
from tests.support import (
    NOW,
    PAGE_SCHEMA,
    PLATES,
    batch_file_name,
    make_delivery,
    discard,
    make_df,
    make_gap_alert,
    make_store,
    make_page_text,
    collect_rows,
    make_quarantine_row,
)

INVALID_PAGE = make_page_text(number=None)
# Input pages and their expected outcomes, given the store set up by the `run` fixture.
PAGES = [
    (batch_file_name(1), 1, make_page_text("11"), "duplicate"),
    (batch_file_name(2), 1, make_page_text("10", plate="ZZ999ZZ"), "duplicate"),
    (
        batch_file_name(2),
        2,
        make_page_text("10", doc_type="DF", plate="AB128CD"),
        "recorded",
    ),
    (batch_file_name(2), 3, make_page_text("10", day="15/01/1500"), "recorded"),
    (batch_file_name(2), 4, make_page_text("11"), "recorded"),
    (batch_file_name(2), 10, make_page_text("11"), "duplicate"),
    (batch_file_name(2), 11, INVALID_PAGE, "quarantined"),
    (batch_file_name(3, 1, 1), 1, INVALID_PAGE, "repaired"),
    (batch_file_name(3, 2), 1, INVALID_PAGE, "repair_pending"),
    (batch_file_name(3, 3), 1, make_page_text("99", plate=None), "repair_duplicate"),
    (batch_file_name(3, 4), 1, make_page_text("23"), "recorded"),
    (
        batch_file_name(3, 5),
        1,
        make_page_text("24", goods="Gasolio L 0,000"),
        "quarantined",
    ),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    store = make_store(
        spark,
        tmp_path_factory.mktemp("store"),
        deliveries=[make_delivery(900, 10, source=batch_file_name(1), page=1)],
        messages=[
            *map(discard, range(1, 7)),
            make_gap_alert(11, 11),
            make_gap_alert(12, 11),
            make_gap_alert(13, 20),
            make_gap_alert(14, 11, year=2023),
        ],
        quarantine=[
            make_quarantine_row(1, batch_file_name(3, 1), None),
            make_quarantine_row(2, batch_file_name(3, 1, 1, 1), 20, plate="ab128cd"),
            make_quarantine_row(3, batch_file_name(3, 2), 21, site=None),
            make_quarantine_row(4, batch_file_name(3, 3), 10),
            make_quarantine_row(5, batch_file_name(3, 4), None),
            make_quarantine_row(6, batch_file_name(3, 5), 24, is_open=False),
        ],
    )
    pages = [*PAGES, PAGES[4], ("notes.pdf", 1, make_page_text("50"))]
    return ingest(store, make_df(spark, PAGE_SCHEMA, pages), NOW)


def test_assigns_outcome_to_each_distinct_page_of_accepted_files(run):
    expected = [(source, page, outcome) for source, page, _, outcome in PAGES]
    assert collect_rows(run.pages, "source", "page", "outcome") == expected


def test_fuzzy_matches_parsed_plates_and_stores_repairs_verbatim(run):
    assert run.added_count(DELIVERIES) == 5
    added_df = run.added(DELIVERIES)
    assert collect_rows(
        added_df, "source", "page", "doc_number", "plate", "recorded_at"
    ) == [
        (batch_file_name(2), 2, 10, "AB123CD", NOW),
        (batch_file_name(2), 3, 10, "AB123CD", NOW),
        (batch_file_name(2), 4, 11, "AB123CD", NOW),
        (batch_file_name(3, 1, 1), 1, 20, "ab128cd", NOW),
        (batch_file_name(3, 4), 1, 23, "AB123CD", NOW),
    ]


def test_messages_include_page_and_parsed_header(run):
    def discard_message(source, page, error, header):
        return f"Page {page} of doc {source} discarded for error on {error} [numero: {header}]"

    type_and_date = "genere: DV, data: 2024-01-15"
    assert {text for (text,) in collect_rows(run.added(MESSAGES), "text")} == {
        discard_message(
            batch_file_name(1), 1, "QUERY_CHK_DUPLICATE", f"11, {type_and_date}"
        ),
        discard_message(
            batch_file_name(2), 1, "QUERY_CHK_DUPLICATE", f"10, {type_and_date}"
        ),
        discard_message(
            batch_file_name(2), 10, "QUERY_CHK_DUPLICATE", f"11, {type_and_date}"
        ),
        discard_message(
            batch_file_name(2),
            11,
            "PATTERN_NUMERO_DATA",
            "None, genere: None, data: None",
        ),
        discard_message(
            batch_file_name(3, 3), 1, "QUERY_CHK_DUPLICATE", f"99, {type_and_date}"
        ),
        discard_message(
            batch_file_name(3, 5), 1, "QUERY_INSERT_CONSEGNE", f"24, {type_and_date}"
        ),
        f"Had similarity crash for ZZ999ZZ on page 1 of doc {batch_file_name(2)}",
    }


def test_accepted_pages_close_their_alerts_and_quarantine_rows(run):
    closed_ids = [
        collect_rows(run.store.read(t).filter("not is_open"), "id")
        for t in (MESSAGES, QUARANTINE)
    ]
    assert closed_ids == [[(2,), (5,), (11,), (12,), (13,)], [(2,), (5,), (6,)]]


def test_new_quarantine_row_references_page_file_and_message(run):
    text_by_id = dict(collect_rows(run.added(MESSAGES), "id", "text"))
    rows = collect_rows(run.added(QUARANTINE), "source", "quantity", "message_id")
    assert [row[:2] for row in rows] == [
        (batch_file_name(2, 11), 1500),
        (batch_file_name(3, 5, 1), None),
    ]
    assert text_by_id[rows[0][2]].startswith(f"Page 11 of doc {batch_file_name(2)} ")
    assert text_by_id[rows[1][2]].startswith(f"Page 1 of doc {batch_file_name(3, 5)} ")


@pytest.mark.parametrize(
    "table", [DELIVERIES, MESSAGES, QUARANTINE], ids=lambda table: table.name
)
def test_ids_stay_unique(run, table):
    ids = collect_rows(run.store.read(table), "id")
    assert len(ids) == len(set(ids))


def test_page_pending_repair_is_not_counted_as_discarded(run):
    stats = collect_rows(
        routing.compute_file_stats(run.pages), "source", "pages", "discarded"
    )
    assert {
        (batch_file_name(2), 6, 3),
        (batch_file_name(3, 2), 1, 0),
        (batch_file_name(3, 3), 1, 1),
    } <= set(stats)


def test_quarantined_page_becomes_delivery_after_correction(spark, tmp_path):
    store = make_store(spark, tmp_path)
    no_plate_text = make_page_text("2", plate=None)
    initial_pages = [
        (batch_file_name(1), 1, make_page_text("1")),
        (batch_file_name(1), 2, no_plate_text),
        (batch_file_name(1), 3, make_page_text("4")),
    ]
    ingest(store, make_df(spark, PAGE_SCHEMA, initial_pages), NOW)
    assert collect_rows(upkeep.raise_gap_alerts(store, NOW), "text") == [
        (make_gap_alert(0, 3)["text"],)
    ]

    correction = {
        "correction_id": 1,
        "source": batch_file_name(1, 2),
        "plate": "EF456GH",
        "corrected_at": NOW,
    }
    replay_pages = [
        (batch_file_name(1, 2), 1, no_plate_text),
        (batch_file_name(1, 2, 1), 1, no_plate_text),
        (batch_file_name(9), 1, make_page_text()),
    ]
    replay = repair.correct_and_replay(
        store,
        make_df(spark, CORRECTIONS, [correction]),
        make_df(spark, PAGE_SCHEMA, replay_pages),
        NOW,
    )
    assert collect_rows(
        replay.pages_with_deliveries(), "source", "outcome", "doc_number", "plate"
    ) == [
        (batch_file_name(1, 2), "repaired", 2, "EF456GH"),
        (batch_file_name(1, 2, 1), "repair_duplicate", None, None),
    ]
    assert collect_rows(store.read(QUARANTINE), "plate", "is_open") == [
        ("EF456GH", False)
    ]


def test_failed_run_commits_nothing_and_retry_is_idempotent(
    spark, tmp_path, monkeypatch
):
    location = make_store(spark, tmp_path).location
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [
            (batch_file_name(1), 1, make_page_text()),
            (batch_file_name(1), 2, INVALID_PAGE),
        ],
    )

    def count_rows():
        return [
            Store(spark, location).read(t).count()
            for t in (DELIVERIES, MESSAGES, QUARANTINE)
        ]

    with monkeypatch.context() as patch:
        patch.setattr(routing, "new_messages", lambda routed: routed.select("source"))
        with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
            ingest(Store(spark, location), pages_df, NOW)
    assert list(tmp_path.glob("deliveries/*/year=*/delivery_month=*/*.parquet"))
    assert count_rows() == [0, 0, 0]

    for _ in range(2):
        run = ingest(Store(spark, location), pages_df, NOW)
        assert collect_rows(run.pages, "outcome") == [("quarantined",), ("recorded",)]
        assert count_rows() == [1, 1, 1]


def test_resumed_backfill_matches_sequential_reference(spark, tmp_path, monkeypatch):
    rng = random.Random(7)

    def random_source():
        suffixes = [rng.randint(1, 6), 1][: rng.randint(0, 2)]
        return batch_file_name(rng.randint(1, 8), *suffixes)

    def random_doc_number():
        return rng.randint(1, 90)

    deliveries = [
        make_delivery(
            n, random_doc_number(), source=random_source(), page=rng.randint(1, 6)
        )
        for n in range(15)
    ]
    quarantine_rows = [
        make_quarantine_row(
            n,
            random_source(),
            rng.choice([None, random_doc_number()]),
            message_id=n // 2,
        )
        for n in range(25)
    ]
    days = [datetime(2025, 1, 6, 9) + timedelta(days=n) for n in range(3)]
    pages = {
        (random_source(), rng.randint(1, 6)): (
            make_page_text(
                str(random_doc_number()), plate=rng.choice([None, "AB123CD", "EF458GH"])
            ),
            rng.choice(days),
        )
        for _ in range(300)
    }
    ledger, expected = (
        ReferenceLedger(deliveries, quarantine_rows, [plate for plate, _ in PLATES]),
        {},
    )
    for day in days:
        expected |= ledger.run(
            {key: text for key, (text, timestamp) in pages.items() if timestamp == day}
        )
    assert {outcome for outcome, _ in expected.values()} == set(routing.OUTCOMES)

    location = make_store(
        spark, tmp_path, deliveries, quarantine=quarantine_rows
    ).location
    backlog_df = make_df(
        spark, NOTE_PAGES, [(*key, *value) for key, value in pages.items()]
    )
    original_record_notes = ingest_job.record_notes
    attempted_dates = []

    def fail_on_second_call(store, notes, run_time):
        attempted_dates.append(run_time.date())
        if len(attempted_dates) == 2:
            raise InterruptedError
        return original_record_notes(store, notes, run_time)

    monkeypatch.setattr(ingest_job, "record_notes", fail_on_second_call)
    with pytest.raises(InterruptedError):
        backfill(Store(spark, location), backlog_df, "january")
    store = Store(spark, location)
    backfill(store, backlog_df, "january")

    assert attempted_dates == [date(2025, 1, day) for day in (6, 7, 7, 8)]
    candidate_exprs = routing.candidate_field_exprs(NOTE_FIELDS)
    assert collect_rows(
        store.read(PAGE_LOG), "source", "page", "outcome", *candidate_exprs
    ) == sorted(
        (*key, outcome, *fields.values()) for key, (outcome, fields) in expected.items()
    )
    open_sources = collect_rows(store.read(QUARANTINE).filter("is_open"), "source")
    assert (
        Counter(page_file(name) for (name,) in open_sources) == ledger.open_page_files()
    )


def test_backfill_processes_late_arriving_pages_in_new_run(spark, tmp_path):
    store = make_store(spark, tmp_path)
    pages = [(batch_file_name(1), n, make_page_text(str(n)), NOW) for n in (1, 2)]
    results = [
        backfill(store, make_df(spark, NOTE_PAGES, pages[:size]), "march")
        for size in (1, 2, 2)
    ]
    assert [[run.added_count(PAGE_LOG) for run in runs] for runs in results] == [
        [1],
        [1],
        [],
    ]
    assert collect_rows(store.read(PAGE_LOG), "page", "outcome") == [
        (1, "recorded"),
        (2, "recorded"),
    ]
