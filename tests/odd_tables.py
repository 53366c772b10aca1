"""Small synthetic tables with nulls, ties, duplicate keys and boundary values."""

import random
from datetime import date, datetime

import pyarrow.parquet as pq

from docledger import schemas
from tests.support import (
    make_arrow_table,
    batch_file_name,
    discard,
    make_gap_alert,
    make_message,
    make_page_text,
)

DAYS = [date(2024, 1, 15), date(2024, 2, 29), date(2023, 12, 31), date(1899, 12, 31)]
# Includes local times that are nonexistent or ambiguous because of DST transitions.
TIMES = [
    datetime(2024, 3, 31, 2, 30, 0, 999999),
    datetime(2024, 10, 27, 2, 30),
    datetime(2024, 3, 31, 23, 59, 59, 999999),
    datetime(2024, 4, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
]
TEXTS = [
    "",
    " ",
    "ROSSI",
    "rossi ",
    "A&B <C>",
    "FORLÌ",
    "𝒜",
    "￮",
    "a\r\nb",
    "=1",
    "None",
]
PLATES = [
    "AB123CD",
    "AB123CD",
    "EF456GH",
    "AB128CD",
    "ab123cd",
    "",
    "OTHER",
    "A/B:*",
    "AB123CD ",
]
SOURCES = [
    "",
    "x.pdf",
    *(batch_file_name(n, *pages) for n in (1, 2, 3) for pages in ((), (2,), (2, 1))),
]


def write_edge_case_tables(folder) -> str:
    rng = random.Random(3)
    choice, randint = rng.choice, rng.randint

    def make_ids(count: int) -> list[int]:
        return [*rng.sample(range(-50, 2000), count - 1), 2**40]

    def make_note(null_rate: float) -> dict:
        quantity = choice([1, 1500, 2**31 - 1, 0, -5])
        header = randint(1, 140), choice(["DV", "DV", "DF", "dv", ""]), choice(DAYS)
        values = (
            *header,
            choice(TEXTS),
            choice(TEXTS),
            quantity,
            choice(DAYS),
            choice(PLATES),
        )
        pairs = zip(schemas.NOTE_FIELDS, values)
        return {field: value for field, value in pairs if rng.random() >= null_rate}

    def make_delivery_row(row_id: int) -> dict:
        lineage = {
            "source": choice([None, *SOURCES]),
            "page": choice([None, *range(-1, 12)]),
        }
        return {
            "id": row_id,
            **make_note(0),
            "driver": choice(TEXTS),
            **lineage,
            "recorded_at": choice(TIMES),
        }

    def make_message_row(row_id: int) -> dict:
        variants = [
            make_gap_alert(row_id, randint(1, 140), choice([2024, 2023, "x"])),
            discard(
                row_id, choice(SOURCES), randint(0, 14), choice([None, randint(1, 140)])
            ),
            make_message(
                row_id,
                "WARNING",
                f"Had similarity crash for {choice(PLATES)} on page 1",
            ),
            make_message(row_id, choice(["DISCARD", *TEXTS]), choice(TEXTS)),
        ]
        return choice(variants) | {
            "is_open": rng.random() < 0.7,
            "created_at": choice(TIMES),
        }

    def make_quarantine_row(row_id: int) -> dict:
        state = {"source": choice(SOURCES), "is_open": rng.random() < 0.6}
        return {
            "id": row_id,
            "message_id": choice(message_ids),
            **make_note(0.1),
            **state,
        }

    def make_correction_row(row_id: int) -> dict:
        metadata = {
            "correction_id": row_id,
            "source": choice(SOURCES),
            "corrected_at": choice(TIMES),
        }
        return metadata | make_note(0.7)

    def make_nullable_text() -> str | None:
        return choice(
            [None, make_page_text(str(randint(0, 140)), plate=choice(PLATES))]
        )

    messages = [make_message_row(row_id) for row_id in make_ids(150)]
    message_ids = [*(row["id"] for row in messages[:60]), 2**40 + 1]
    events = [
        (n, choice(message_ids), choice([True, False]), choice(TIMES))
        for n in make_ids(100)
    ]
    pages = [
        (source, page, make_nullable_text(), choice(TIMES))
        for source in SOURCES
        for page in range(8, 24)
    ]
    prices = (
        (n, choice(["L", "L", "KG", "l", None]), choice([None, 0, 1451, -3]))
        for n in range(1500)
    )
    for table, rows in [
        (schemas.DELIVERIES, map(make_delivery_row, make_ids(400))),
        (schemas.MESSAGES, messages),
        (schemas.QUARANTINE, map(make_quarantine_row, make_ids(30))),
        (schemas.CORRECTIONS, [*map(make_correction_row, make_ids(60))] * 2),
        (schemas.STATUS_EVENTS, events * 2),
        (
            schemas.FLEET,
            [("EF456GH", 1), ("AB123CD", 1), ("AB123CE", -3), ("OTHER", 5)],
        ),
        (schemas.NOTE_PAGES, pages * 2),
        (schemas.DELIVERY_PRICES, prices),
    ]:
        pq.write_table(make_arrow_table(table, rows), folder / f"{table.name}.parquet")
    return str(folder)
