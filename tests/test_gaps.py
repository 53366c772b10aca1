from datetime import date, datetime

import pytest
from pyspark.errors import ParseException

from docledger.operators import gaps, lineage
from docledger.plans import upkeep, views
from docledger.schemas import DELIVERIES, MESSAGES
from tests.support import (
    NOW,
    make_delivery,
    discard,
    make_df,
    make_gap_alert,
    make_store,
    collect_rows,
)

NOTES = [
    make_delivery(1, 3, doc_date=date(2024, 1, 10), source="a.pdf"),
    make_delivery(2, 5, doc_date=date(2024, 3, 10)),
    make_delivery(3, 5, doc_date=date(2024, 3, 11), doc_type="DF", source="later.pdf"),
    make_delivery(4, 6, doc_date=date(2024, 2, 10), source="b.pdf"),
    make_delivery(5, 9, doc_date=date(2024, 4, 10), source="c.pdf"),
    make_delivery(6, 4, doc_date=date(2023, 1, 10)),
]
LOG = [
    discard(1, number=7),
    discard(2, number=7),
    discard(3, number=8, is_open=False),
    discard(4, number=8, day="2023-05-01"),
    make_gap_alert(5, 4),
    make_gap_alert(6, 8, is_open=False),
    make_gap_alert(7, "8?"),
    make_gap_alert(8, 5),
]


@pytest.fixture
def tables(spark):
    return make_df(spark, DELIVERIES, NOTES), make_df(spark, MESSAGES, LOG)


@pytest.fixture
def store(spark, tmp_path):
    return make_store(spark, tmp_path, NOTES, LOG)


def test_gap_report_uses_max_month_of_preceding_numbers(tables):
    assert collect_rows(gaps.build_gap_report(*tables)) == [
        (2024, 4, 1, False),
        (2024, 7, 3, True),
        (2024, 8, 3, False),
    ]


def test_gap_ranges_use_source_of_lowest_id_even_if_null(tables):
    assert collect_rows(gaps.build_gap_ranges(*tables)) == [
        (2024, 4, 4, 1, 0, "a.pdf", None),
        (2024, 7, 8, 2, 1, "b.pdf", "c.pdf"),
    ]


def test_out_of_sequence_detection_requires_both_neighbours(tables):
    result_df = gaps.find_out_of_sequence_numbers(tables[0])
    assert collect_rows(result_df, "doc_number", "direction") == [
        (5, "late"),
        (6, "early"),
    ]


def test_gap_alert_is_raised_again_only_if_closed(store):
    new_alerts = collect_rows(
        upkeep.raise_gap_alerts(store, NOW), "text", "created_at", "is_open", "id > 8"
    )
    assert new_alerts == [("Found gap for doc number 8 of year 2024", NOW, True, True)]
    assert upkeep.raise_gap_alerts(store, NOW).isEmpty()
    assert store.read(MESSAGES).count() == len(LOG) + 1


def test_closes_only_alerts_for_filled_gaps(spark, store):
    assert collect_rows(upkeep.close_filled_gaps(store)) == [
        (8, 5, 2024, 2, datetime(2024, 2, 1, 6))
    ]
    expected_df = make_df(
        spark, MESSAGES, [*LOG[:-1], make_gap_alert(8, 5, is_open=False)]
    )
    assert collect_rows(store.read(MESSAGES)) == collect_rows(expected_df)
    assert upkeep.close_filled_gaps(store).isEmpty()


def test_select_parameters_prevent_sql_injection(store):
    statement = (
        "SELECT count(*) AS notes FROM deliveries WHERE source = ? AND doc_date >= ?"
    )
    result_df = views.select(store, statement, ["a.pdf", date(2024, 1, 1)])
    assert (result_df.columns, collect_rows(result_df)) == (["notes"], [(1,)])
    assert collect_rows(
        views.select(store, statement, ["' OR ''='", date(2024, 1, 1)])
    ) == [(0,)]


def test_select_rejects_non_query_statements(store):
    with pytest.raises(ParseException):
        views.select(store, "INSERT INTO deliveries SELECT * FROM deliveries")
    assert (
        views.select(store, "WITH g AS (FROM gap_report) SELECT * FROM g;").count() == 3
    )


def test_suggests_headerless_number_only_between_neighbours_with_same_offset(spark):
    numbers_by_page = {1: 101, 4: 104, 5: 300, 6: 106, 9: 110, None: 999}
    notes = [
        make_delivery(n, n, source="x.pdf", page=page)
        for page, n in numbers_by_page.items()
    ]
    notes += [make_delivery(500, 103), make_delivery(501, 7, source="x.pdf", page=4)]
    messages = [discard(page, page=page) for page in (1, 2, 3, 5, 7, 10)] + [
        discard(20, page=2)
    ]
    result_df = lineage.suggest_headerless_numbers(
        make_df(spark, MESSAGES, messages), make_df(spark, DELIVERIES, notes)
    )
    assert collect_rows(
        result_df, "message_id", "suggested_number", "year", "is_missing"
    ) == [
        (1, None, None, None),
        (2, 102, 2024, True),
        (3, 103, 2024, False),
        (5, 105, 2024, True),
        (7, None, None, None),
        (10, None, None, None),
        (20, 102, 2024, True),
    ]


def test_suggests_corrections_for_misread_numbers_from_page_sequence(spark):
    numbers_by_page = {1: 101, 2: 7102, 4: 104, 5: 905, 6: 106, 7: 500, 8: 501}
    notes = [
        make_delivery(page, n, source="x.pdf", page=page)
        for page, n in numbers_by_page.items()
    ]
    result_df = lineage.find_misread_numbers(
        make_df(spark, DELIVERIES, [*notes, make_delivery(9, 105)])
    )
    suggestions = collect_rows(result_df, "id", "suggested_number", "is_missing")
    assert suggestions == [(2, 102, True), (5, 105, False)]


def test_reconciliation_counts_recorded_discarded_and_unaccounted_pages(spark):
    page_keys = [
        ("x.pdf", 1),
        ("x.pdf", 1),
        ("x.pdf", 70),
        ("y.pdf", 2),
        ("y.pdf", 0),
        (None, 1),
    ]
    notes = [
        make_delivery(n, n, source=source, page=page)
        for n, (source, page) in enumerate(page_keys)
    ]
    messages = [
        discard(1, page=1),
        discard(2, page=2, is_open=False),
        discard(3, source="z.pdf"),
    ]
    result_df = lineage.reconcile_pages(
        make_df(spark, DELIVERIES, notes), make_df(spark, MESSAGES, messages)
    )
    assert collect_rows(result_df) == [
        ("x.pdf", 70, 2, 1, 67, 3),
        ("y.pdf", 2, 1, 0, 1, 1),
        ("z.pdf", 1, 0, 1, 0, None),
    ]
