from datetime import date, datetime

from docledger.operators import alerts, constraints, duplicates
from docledger.plans import repair, upkeep
from docledger.schemas import (
    CORRECTIONS,
    DELIVERIES,
    MESSAGES,
    QUARANTINE,
    STATUS_EVENTS,
)
from tests.support import (
    batch_file_name,
    make_delivery,
    discard,
    make_df,
    make_gap_alert,
    make_message,
    make_store,
    collect_rows,
    make_quarantine_row,
)


def june_timestamp(day: int) -> datetime:
    return datetime(2024, 6, day)


def test_malformed_messages_parse_to_nulls_without_raising(spark):
    # The malformed messages are synthetic examples of manual edits.
    messages = [
        discard(1, number=7),
        discard(2),
        discard(3, number="+7", page=2**31, day="2024-02-30"),
        discard(4, number=" 7", source="", day="2024-1-5"),
        make_message(5, "DISCARD", discard(0, number=7)["text"] + "\n"),
        make_message(6, "discard", discard(0, number=7)["text"]),
        make_gap_alert(7, "007"),
        make_gap_alert(8, 7, year="2024 of year 2025"),
        make_message(9, "GAP", "Found gap for doc number 7"),
    ]
    messages_df = make_df(spark, MESSAGES, messages)
    assert collect_rows(alerts.get_open_discards(messages_df)) == [
        (1, 7, "DV", date(2024, 1, 15), "PATTERN_TARGA", "x.pdf", 1),
        (2, None, None, None, "PATTERN_TARGA", "x.pdf", 1),
        (3, None, "DV", None, "PATTERN_TARGA", "x.pdf", None),
        (4, None, "DV", None, "PATTERN_TARGA", "", 1),
        (5, None, None, None, None, None, None),
    ]
    assert collect_rows(alerts.get_open_gaps(messages_df)) == [
        (7, 7, 2024),
        (8, 7, None),
        (9, None, None),
    ]


def test_older_event_never_overrides_newer_event(spark, tmp_path):
    rows = [make_quarantine_row(n, "x.pdf", n) for n in (1, 2, 3)]
    messages = [discard(1), discard(2), make_message(3, "NOTE", "call the customer")]
    store = make_store(spark, tmp_path, messages=messages, quarantine=rows)

    def apply_and_get_flags(*events):
        upkeep.apply_status_events(store, make_df(spark, STATUS_EVENTS, events))
        return [
            dict(collect_rows(store.read(t), "id", "is_open"))
            for t in (MESSAGES, QUARANTINE)
        ]

    close_events = [(n + 10, n, False, june_timestamp(5)) for n in (1, 1, 2, 3, 99)]
    assert apply_and_get_flags(*close_events) == [
        {1: False, 2: False, 3: False},
        {1: False, 2: False, 3: True},
    ]
    older_event = (50, 1, True, june_timestamp(4))
    tied_event = (51, 2, True, june_timestamp(5))
    assert apply_and_get_flags(older_event, tied_event) == [
        {1: False, 2: True, 3: False},
        {1: False, 2: True, 3: True},
    ]


def make_correction(correction_id: int, day: int, source="x.pdf", **fields) -> dict:
    return {
        "correction_id": correction_id,
        "source": source,
        "corrected_at": june_timestamp(day),
        **fields,
    }


def test_corrections_merge_per_field_regardless_of_arrival_order(spark, tmp_path):
    rows = [
        make_quarantine_row(1, "x.pdf", None),
        make_quarantine_row(2, "x.pdf", None, is_open=False),
    ]
    store = make_store(spark, tmp_path, quarantine=rows)

    def apply_and_get_fields(*corrections):
        repair.apply_corrections(store, make_df(spark, CORRECTIONS, corrections))
        return collect_rows(
            store.read(QUARANTINE), "id", "doc_number", "site", "quantity"
        )

    unchanged_row = (2, None, "PARMA", 1500)
    invalid_correction = make_correction(4, 9, site="ASTI", quantity=0)
    corrections = [
        make_correction(1, 3, site=" lodi"),
        make_correction(2, 2, site="COMO", doc_number=7),
        make_correction(3, 4, source="unknown.pdf", site="PISA"),
    ]
    assert apply_and_get_fields(
        *corrections, invalid_correction, invalid_correction
    ) == [(1, 7, " lodi", 1500), unchanged_row]
    late_correction = make_correction(5, 1, site="ENNA", quantity=20)
    assert apply_and_get_fields(late_correction, invalid_correction) == [
        (1, 7, " lodi", 20),
        unchanged_row,
    ]
    assert collect_rows(store.read(repair.REJECTED_CORRECTIONS), "correction_id") == [
        (4,)
    ]


def test_constraints_count_code_points_and_allow_empty_strings(spark):
    rows = [
        make_quarantine_row(1, "x.pdf", 1, company="𝒜" * 255, site=""),
        make_quarantine_row(2, "x.pdf", 0, plate="AB123CD ", site=None),
    ]
    violations_df = constraints.find_limit_violations(make_df(spark, QUARANTINE, rows))
    assert collect_rows(violations_df, "id", "column_name", "rule") == [
        (2, "doc_number", "positive"),
        (2, "plate", "max_length"),
        (2, "site", "not_null"),
    ]


def test_audit_reports_constraint_violations(spark, tmp_path):
    deliveries = [make_delivery(1, 7, page=0), make_delivery(2, 8), make_delivery(2, 9)]
    messages = [make_message(1, "NOTE", "x" * 256), make_message(2, None, "x" * 255)]
    store = make_store(
        spark, tmp_path, deliveries, messages, [make_quarantine_row(9, "x.pdf", None)]
    )
    assert collect_rows(upkeep.audit(store)) == [
        ("deliveries", "page positive", "1"),
        ("deliveries", "repeated_id", "2"),
        ("messages", "kind not_null", "2"),
        ("messages", "text max_length", "1"),
        ("quarantine", "unknown_message", "9"),
    ]


def test_message_stays_open_while_referenced_by_unresolved_quarantine_row(
    spark, tmp_path
):
    deliveries = [
        make_delivery(1, 7),
        make_delivery(2, 8, source=batch_file_name(1, 2, 1)),
    ]
    rows = [
        make_quarantine_row(1, "x.pdf", 7),
        make_quarantine_row(2, batch_file_name(1, 2), None),
        make_quarantine_row(3, batch_file_name(1, 3), 9, message_id=2),
    ]
    store = make_store(spark, tmp_path, deliveries, [discard(1), discard(2)], rows)
    closed_rows = collect_rows(upkeep.close_stranded_rows(store))
    assert closed_rows == [(1, 1, False, True, 1), (2, 2, True, False, 2)]
    open_ids = [
        collect_rows(store.read(t).filter("is_open"), "id")
        for t in (MESSAGES, QUARANTINE)
    ]
    assert open_ids == [[(2,)], [(3,)]]


def test_deduplication_keeps_earliest_record_with_null_sources_last(spark, tmp_path):
    deliveries = [
        make_delivery(1, 7),
        make_delivery(2, 7, source="b.pdf"),
        make_delivery(3, 7, source="b.pdf", page=9),
        make_delivery(
            4, 7, source="a.pdf", page=1, quantity=1, recorded_at=june_timestamp(1)
        ),
        make_delivery(5, 7, doc_type="DF"),
    ]
    store = make_store(spark, tmp_path, deliveries)
    removed = collect_rows(
        upkeep.remove_duplicates(store), "id", "kept_id", "same_content"
    )
    assert removed == [(1, 3, True), (2, 3, True), (4, 3, False)]
    expected_df = make_df(spark, DELIVERIES, [deliveries[2], deliveries[4]])
    assert collect_rows(store.read(DELIVERIES)) == collect_rows(expected_df)
    assert upkeep.remove_duplicates(store).isEmpty()


def test_duplicate_clusters_link_transitively_on_both_keys_but_not_on_null_pages(spark):
    linked_rows = [
        make_delivery(n, 100 + n // 2, source="x.pdf", page=(n + 1) // 2)
        for n in range(40)
    ]
    null_page_rows = [
        make_delivery(50, 1, source="x.pdf"),
        make_delivery(51, 2, source="x.pdf"),
    ]
    clusters_df = duplicates.find_duplicate_clusters(
        make_df(spark, DELIVERIES, linked_rows + null_page_rows)
    )
    assert collect_rows(clusters_df) == [(n, 0, 40, 20) for n in range(40)]
