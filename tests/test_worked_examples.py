"""Check queries against hand-computed results on synthetic data with ties, nulls and duplicates."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from docledger import schemas
from docledger.queries import analysis, gaps, ingest, maintenance, reports
from tests.support import (
    NOW,
    PLATES,
    make_arrow_table,
    batch_file_name,
    make_delivery,
    discard,
    make_gap_alert,
    make_message,
    make_page_text,
    collect_rows,
    make_quarantine_row,
)

JAN_2, JAN_15, JAN_20 = (date(2024, 1, day) for day in (2, 15, 20))
FEB_1 = date(2024, 2, 1)
MAIN, HIRED = "AB123CD", "ZZ999ZZ"
WARNING = "Had similarity crash for {} on page 1 of doc x.pdf"

# Delivery defaults: company ROSSI, site PARMA, quantity 1500, dated 15 Jan, recorded 1 Feb.
TABLES = {
    schemas.DELIVERIES.name: [
        make_delivery(1, 1, source=batch_file_name(1), page=1),
        make_delivery(2, 1),
        make_delivery(
            3,
            1,
            doc_type="DF",
            source=batch_file_name(1),
            page=1,
            site="COMO",
            quantity=500,
        ),
        make_delivery(
            4, 5, doc_date=JAN_20, delivery_date=FEB_1, plate=HIRED, recorded_at=NOW
        ),
        make_delivery(
            5,
            9,
            doc_date=date(2023, 12, 31),
            delivery_date=JAN_2,
            company="Rossi",
            page=2,
        ),
    ],
    schemas.MESSAGES.name: [
        discard(1),
        discard(2, is_open=False),
        discard(3, created_at=NOW),
        make_gap_alert(4, 3, is_open=False),
        make_message(5, "WARNING", WARNING.format("XX000XX")),
        make_message(6, "WARNING", WARNING.format("XX000XX")),
        make_message(7, "WARNING", WARNING.format(HIRED), is_open=False),
        make_message(8, "warning", WARNING.format(HIRED)),
    ],
    schemas.QUARANTINE.name: [
        make_quarantine_row(1, batch_file_name(2, 1), None, site=None),
        make_quarantine_row(2, batch_file_name(2, 2), 3, is_open=False),
        make_quarantine_row(3, batch_file_name(2, 3), None),
        make_quarantine_row(4, batch_file_name(2, 3, 1), 3),
        make_quarantine_row(5, "x.pdf", 1, message_id=3),
        make_quarantine_row(6, "x.pdf", 5, message_id=99),
    ],
    schemas.STATUS_EVENTS.name: [
        *[(2, 1, False, NOW)] * 2,
        (1, 1, True, NOW),
        (3, 2, True, NOW),
        (4, 2, False, datetime(2024, 5, 1)),
        (5, 77, False, NOW),
    ],
    schemas.NOTE_PAGES.name: [
        *[(batch_file_name(1), 1, make_page_text("1", plate="EF456GH"), NOW)] * 2,
        (batch_file_name(1), 2, make_page_text("1", "DF"), NOW),
        ("x.pdf", 2, make_page_text("9"), NOW),
        ("x.pdf", 3, make_page_text("1"), NOW),
        ("x.pdf", 4, None, NOW),
    ],
    schemas.FLEET.name: PLATES,
    schemas.DELIVERY_PRICES.name: [
        (1, "L", 1451),
        (2, "l", 1000),
        (3, "KG", None),
        (77, "L", 9),
    ],
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        pq.write_table(
            make_arrow_table(getattr(schemas, name.upper()), rows),
            data_dir / f"{name}.parquet",
        )
    return lambda query, predicate="true": collect_rows(
        query(spark, str(data_dir)).filter(predicate)
    )


def test_duplicate_probe(result):
    assert result(ingest.duplicate_probe) == [
        (batch_file_name(1), 1, 2, 2, 3, 1),
        (batch_file_name(1), 2, 0, 1, 1, 3),
        ("x.pdf", 2, 0, 0, 0, None),
        ("x.pdf", 3, 0, 2, 2, 1),
    ]


def test_duplicate_conflicts(result):
    assert result(ingest.duplicate_conflicts) == [
        (batch_file_name(1), 1, 1, "plate", "EF456GH", MAIN),
        (batch_file_name(1), 1, 2, "plate", "EF456GH", MAIN),
        (batch_file_name(1), 2, 3, "quantity", "1500", "500"),
        (batch_file_name(1), 2, 3, "site", "PARMA", "COMO"),
    ]


def test_close_stranded_quarantine(result):
    closed_rows = result(maintenance.close_stranded_quarantine)
    assert closed_rows == [
        (5, 3, 1, False, True, False),
        (6, 99, 4, False, None, False),
    ]


def test_touched_months(result):
    affected_months = result(reports.touched_months)
    assert affected_months == [
        (FEB_1, 2023, 12, 1, 1),
        (FEB_1, 2024, 1, 3, 0),
        (NOW.date(), 2024, 1, 1, 1),
    ]


def test_number_coverage(result):
    assert result(gaps.number_coverage) == [
        (2023, 9, 9, 1, 1, 0, 0),
        (2024, 1, 5, 4, 2, 3, 1),
    ]


def test_fleet_trip_log(result):
    assert result(reports.fleet_trip_log) == [
        (2023, MAIN, 1, JAN_2, "PARMA", True),
        (2024, MAIN, 1, JAN_15, "COMO", True),
        (2024, MAIN, 2, JAN_15, "PARMA", True),
        (2024, MAIN, 3, JAN_15, "PARMA", True),
        (2024, HIRED, 1, FEB_1, "PARMA", False),
    ]


def test_daily_vehicle_sheet(result):
    daily_rows = result(reports.daily_vehicle_sheet)
    assert len(daily_rows) == 3 * (31 + 29)
    assert [row for row in daily_rows if row[2] or row[0] in (JAN_20, FEB_1)] == [
        (JAN_2, MAIN, 1, 1500, 1500),
        (JAN_15, MAIN, 3, 3500, 5000),
        (JAN_20, MAIN, 0, 0, 5000),
        (JAN_20, "EF456GH", 0, 0, 0),
        (JAN_20, "OTHER", 0, 0, 0),
        (FEB_1, MAIN, 0, 0, 0),
        (FEB_1, "EF456GH", 0, 0, 0),
        (FEB_1, "OTHER", 1, 1500, 1500),
    ]


def test_monthly_sheet_figures(result):
    assert result(
        reports.monthly_sheet_figures, "notes > 0 or delivery_date = '2024-01-20'"
    ) == [
        (JAN_2, "2024_01.xlsx", 1, 1500, 0, 0, 0, 1, 1500, 0, 0),
        (JAN_15, "2024_01.xlsx", 3, 3500, 1500, 500, 3676.5, 2, 5000, 1500, 3676.5),
        (JAN_20, "2024_01.xlsx", 0, 0, 0, 0, 0, 0, 5000, 1500, 3676.5),
        (FEB_1, "2024_02.xlsx", 1, 1500, 0, 0, 0, 1, 1500, 0, 0),
    ]


def test_customer_volumes(result):
    assert result(analysis.customer_volumes) == [
        ("company", 2024, "ROSSI", None, 4, 5000, JAN_15, FEB_1),
        ("company", 2024, "Rossi", None, 1, 1500, JAN_2, JAN_2),
        ("site", 2024, "ROSSI", "COMO", 1, 500, JAN_15, JAN_15),
        ("site", 2024, "ROSSI", "PARMA", 3, 4500, JAN_15, FEB_1),
        ("site", 2024, "Rossi", "PARMA", 1, 1500, JAN_2, JAN_2),
        ("year", 2024, None, None, 5, 6500, JAN_2, FEB_1),
    ]


def test_customer_statements(result):
    assert result(analysis.customer_statements) == [
        (1, "ROSSI", 2024, 1, JAN_15, 1500, 1500, None),
        (2, "ROSSI", 2024, 2, JAN_15, 1500, 3000, 0),
        (3, "ROSSI", 2024, 3, JAN_15, 500, 3500, 0),
        (4, "ROSSI", 2024, 4, FEB_1, 1500, 5000, 17),
        (5, "Rossi", 2024, 1, JAN_2, 1500, 1500, None),
    ]


def test_recording_delay(result):
    delays = result(analysis.recording_delay)
    assert delays == [
        (date(2024, 1, 1), 4, 17, 30, 30, 0),
        (FEB_1, 1, 403, 403, 403, 1),
    ]
