"""Table definitions: schemas, keys and column constraints."""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ColumnConstraints:
    """Required-value, positive-value and maximum-length constraints on columns."""

    required: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """A table definition: name, ordered column types, key columns and constraints."""

    name: str
    types: dict[str, str]
    key: tuple[str, ...]
    limits: ColumnConstraints = field(default_factory=ColumnConstraints)
    # Store partition columns mapped to their SQL expressions. Derived columns are integers.
    partitions: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return to_ddl(self.types)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint and the problem label reported for violations."""

    table: str
    column: str
    parent: str
    parent_column: str
    problem: str


def to_ddl(types: dict[str, str]) -> str:
    """Format column types as a DDL schema string."""
    return ", ".join(f"{column} {sql_type}" for column, sql_type in types.items())


# The eight business fields of a delivery note.
NOTE_TYPES = {
    "doc_number": "int",
    "doc_type": "string",
    "doc_date": "date",
    "company": "string",
    "site": "string",
    "quantity": "int",
    "delivery_date": "date",
    "plate": "string",
}
NOTE_FIELDS = tuple(NOTE_TYPES)
EDITABLE_TYPES = {**NOTE_TYPES, "driver": "string"}
HEADER_FIELDS = ("doc_number", "doc_type", "doc_date")

# A note is a duplicate if its PAGE_KEY or NOTE_KEY is already stored. Numbers are assigned per
# year across all types, so gap detection uses NUMBER_KEY. `year` is derived from `doc_date`.
PAGE_KEY = ("source", "page")
NOTE_KEY = ("doc_number", "doc_type", "year")
NUMBER_KEY = ("year", "doc_number")

# Hash only the file name's period prefix, so a run of any size touches one bucket for the current
# batches plus one for each period with late-arriving files.
SOURCE_BUCKET = "int(pmod(xxhash64(left(source, 7)), 1024))"

# Constraints a note must satisfy to be recorded.
NOTE_LIMITS = ColumnConstraints(
    required=NOTE_FIELDS,
    positive=("doc_number", "quantity"),
    max_lengths={"doc_type": 2, "company": 255, "site": 255, "plate": 7},
)
_STORED_LENGTHS = {**NOTE_LIMITS.max_lengths, "driver": 255, "source": 255}

DELIVERIES = Table(
    "deliveries",
    {
        "id": "bigint",
        **NOTE_TYPES,
        "driver": "string",
        "source": "string",
        "page": "int",
        "recorded_at": "timestamp_ntz",
    },
    key=("id",),
    limits=ColumnConstraints(
        (*NOTE_FIELDS, "recorded_at"), (*NOTE_LIMITS.positive, "page"), _STORED_LENGTHS
    ),
    partitions={
        "year": "year(doc_date)",
        "delivery_month": "year(delivery_date) * 100 + month(delivery_date)",
    },
)
MESSAGES = Table(
    "messages",
    {
        "id": "bigint",
        "kind": "string",
        "text": "string",
        "created_at": "timestamp_ntz",
        "is_open": "boolean",
    },
    key=("id",),
    limits=ColumnConstraints(
        ("kind", "text", "created_at", "is_open"), (), {"kind": 255, "text": 255}
    ),
)
QUARANTINE = Table(
    "quarantine",
    {
        "id": "bigint",
        "message_id": "bigint",
        **NOTE_TYPES,
        "driver": "string",
        "source": "string",
        "is_open": "boolean",
    },
    key=("id",),
    limits=ColumnConstraints(
        ("message_id", "source", "is_open"), NOTE_LIMITS.positive, _STORED_LENGTHS
    ),
)
FLEET = Table("fleet", {"plate": "string", "priority": "int"}, key=("plate",))
RECORDED_TABLES = (DELIVERIES, MESSAGES, QUARANTINE)
LEDGER_TABLES = (*RECORDED_TABLES, FLEET)

# Input tables. Rows with the same key are duplicates.
NOTE_PAGES = Table(
    "note_pages",
    {
        "source": "string",
        "page": "int",
        "text": "string",
        "received_at": "timestamp_ntz",
    },
    key=PAGE_KEY,
)
CORRECTIONS = Table(
    "corrections",
    {
        "correction_id": "bigint",
        "source": "string",
        **NOTE_TYPES,
        "corrected_at": "timestamp_ntz",
    },
    key=("correction_id",),
)
DELIVERY_EDITS = Table(
    "delivery_edits",
    {
        "correction_id": "bigint",
        "id": "bigint",
        **EDITABLE_TYPES,
        "corrected_at": "timestamp_ntz",
    },
    key=("correction_id",),
    limits=ColumnConstraints(
        (), NOTE_LIMITS.positive, {**NOTE_LIMITS.max_lengths, "driver": 255}
    ),
)
# `unit` is L or KG, and `unit_price` is in thousandths of a euro.
DELIVERY_PRICES = Table(
    "delivery_prices",
    {"delivery_id": "bigint", "unit": "string", "unit_price": "int"},
    key=("delivery_id",),
)
STATUS_EVENTS = Table(
    "status_events",
    {
        "event_id": "bigint",
        "message_id": "bigint",
        "is_open": "boolean",
        "changed_at": "timestamp_ntz",
    },
    key=("event_id",),
)
INBOX_FILES = Table(
    "inbox_files",
    {"path": "string", "modified_at": "timestamp_ntz", "content": "binary"},
    key=("path",),
)

FOREIGN_KEYS = (
    ForeignKey("quarantine", "message_id", "messages", "id", "unknown_message"),
    ForeignKey("status_events", "message_id", "messages", "id", "unknown_message"),
    ForeignKey("corrections", "source", "quarantine", "source", "unknown_source"),
)
