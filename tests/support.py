"""Assertion helpers and test data builders. All delivery notes, names and plates are synthetic."""

import os
import random
import tracemalloc
import zlib
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docledger.schemas import LEDGER_TABLES, Table
from docledger.sources.store import REPLACE, Change, Store
from docledger.sources.workbook_file import WorkbookWriter, deflate

NOW = datetime(2025, 3, 10, 6)
PLATES = [("AB123CD", 1), ("EF456GH", 2)]
PAGE_SCHEMA = "source string, page int, text string"


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_same_table(
    actual_df: DataFrame, duck: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that columns, types and rows match the DuckDB query result, ignoring row order."""
    actual, expected = actual_df.toArrow(), pa.table(duck.sql(sql))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual, expected = (
        Counter(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"extra: {extra[:5]}, missing: {missing[:5]}"


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = df.selectExpr(*columns or ["*"]).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


@contextmanager
def settings_of(spark, settings: dict) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def memory_below(limit_mb: int) -> Iterator[None]:
    """Assert that peak Python memory allocated within the block stays below `limit_mb`."""
    tracemalloc.start()
    try:
        yield
        assert tracemalloc.get_traced_memory()[1] < limit_mb << 20
    finally:
        tracemalloc.stop()


def write_large_workbook(path: Path) -> None:
    """Write a workbook with 8,000 random rows (32 MB) in `details` and a 7 in A1 of `manual`."""
    row_xml = b'<row r="%d"><c t="%s"><v>%s</v></c></row>'
    random_bytes = random.Random(0).randbytes
    details = (
        deflate(row_xml % (n, b"str", random_bytes(2000).hex().encode()))
        for n in range(1, 8001)
    )
    with path.open("wb") as file:
        workbook = WorkbookWriter(file, "Arial", [])
        workbook.add_sheet("details", details, None)
        workbook.add_sheet("manual", [deflate(row_xml % (1, b"n", b"7"))], None)
        workbook.close()


def make_arrow_table(schema: Table | str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    struct = StructType.fromDDL(schema.schema if isinstance(schema, Table) else schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(spark, schema: Table | str, rows) -> DataFrame:
    ddl = schema.schema if isinstance(schema, Table) else schema
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def make_note(number: int | None, **fields) -> dict:
    day = fields.get("doc_date", date(2024, 1, 15))
    defaults = {"doc_type": "DV", "company": "ROSSI", "site": "PARMA", "quantity": 1500}
    dates = {"doc_date": day, "delivery_date": day}
    return {"doc_number": number, "plate": "AB123CD", **defaults, **dates, **fields}


def make_delivery(row_id: int, number: int, **fields) -> dict:
    return {
        "id": row_id,
        "recorded_at": datetime(2024, 2, 1, 6),
        **make_note(number, **fields),
    }


def make_message(
    row_id: int, kind: str, text: str, is_open: bool = True, **fields
) -> dict:
    defaults = {"created_at": datetime(2024, 2, 1, 6)}
    return {
        "id": row_id,
        "kind": kind,
        "text": text,
        "is_open": is_open,
        **defaults,
        **fields,
    }


def make_gap_alert(row_id: int, number, year=2024, **fields) -> dict:
    return make_message(
        row_id, "GAP", f"Found gap for doc number {number} of year {year}", **fields
    )


def discard(
    row_id: int, source="x.pdf", page=1, number=None, day="2024-01-15", **fields
) -> dict:
    header = (
        f"{number}, genere: DV, data: {day}"
        if number
        else "None, genere: None, data: None"
    )
    text = f"Page {page} of doc {source} discarded for error on PATTERN_TARGA [numero: {header}]"
    return make_message(row_id, "DISCARD", text, **fields)


def make_quarantine_row(row_id: int, source: str, number: int | None, **fields) -> dict:
    row = {"id": row_id, "message_id": row_id, "source": source, "is_open": True}
    return row | make_note(number, **fields)


def batch_file_name(number: int, *pages: int) -> str:
    """Return the file name of a batch, or of a page extracted from it."""
    return (
        f"2024_01_DDT_0000_{number:04d}"
        + "".join(f"_P{page:03d}" for page in pages)
        + ".pdf"
    )


def make_page_text(
    number="1.042",
    doc_type="DV",
    day="15/01/2024",
    address=("Luogo di consegna", "Rossi", "Via Roma, 12", "43121 Parma (PR)"),
    goods="Gasolio L 1.500,000 1,25",
    plate="AB123CD",
) -> str:
    """Build the page text of a delivery note, omitting any section passed as None."""
    lines = [
        number is not None
        and f"Num. D.D.T. {number}/{doc_type} Data D.D.T. {day} Pag. 1",
        *(address or ()),
        "Causale: vendita",
        "Descrizione Quantità Prezzo",
        goods,
        plate and "Peso soggetto accisa",
        plate,
    ]
    return "".join(f"{line}\r\n" for line in lines if line)


def make_store(
    spark, folder, deliveries=(), messages=(), quarantine=(), fleet=PLATES
) -> Store:
    store = Store(spark, str(folder))
    table_rows = zip(LEDGER_TABLES, (deliveries, messages, quarantine, fleet))
    table_dfs = [
        (table, make_df(spark, table, rows).coalesce(1))
        for table, rows in table_rows
        if rows
    ]
    store.write(*(Change(REPLACE, table, df) for table, df in table_dfs))
    return store


def drop(inbox: Path, name: str, content: bytes, modified_at: datetime = NOW) -> None:
    (inbox / name).write_bytes(content)
    os.utime(inbox / name, (modified_at.timestamp(), modified_at.timestamp()))


def read_file_tree(folder: Path) -> dict[str, bytes]:
    return {
        str(p.relative_to(folder)): p.read_bytes()
        for p in folder.rglob("*")
        if p.is_file()
    }


def corrupt_parquet_files(folder: Path, but=()) -> int:
    """Zero out the Parquet files outside the subfolders named in `but` and return their count."""
    paths = [
        path for path in folder.rglob("*.parquet") if not set(but) & set(path.parts)
    ]
    for path in paths:
        path.write_bytes(bytes(path.stat().st_size))
    return len(paths)


def make_pdf_from_objects(objects: dict[int, bytes]) -> bytes:
    """Build a PDF from the objects in the given order, using object 1 as the catalog."""
    content, xref_entries = b"%PDF-1.4\n", b""
    for number, body in objects.items():
        xref_entries += b"%d 1\n%010d 00000 n \n" % (number, len(content))
        content += b"%d 0 obj\n%s\nendobj\n" % (number, body)
    trailer = b"trailer\n<< /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % len(content)
    return content + b"xref\n0 1\n0000000000 65535 f \n" + xref_entries + trailer


def make_pdf_stream(operators: bytes, deflated: bool = False) -> bytes:
    data = zlib.compress(operators) if deflated else operators
    filter_entry = b" /Filter /FlateDecode" if deflated else b""
    return b"<< /Length %d%s >>\nstream\n%s\nendstream" % (
        len(data),
        filter_entry,
        data,
    )


def make_pdf(*texts: str) -> bytes:
    """Build a PDF with one page per text, stored in reverse with alternate pages compressed."""
    page_refs = b" ".join(b"%d 0 R" % (3 + 2 * index) for index in range(len(texts)))
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /MediaBox [0 0 595 842] /Kids [%s] /Count %d >>"
        % (page_refs, len(texts)),
    }
    for index, text in reversed(list(enumerate(texts))):
        escaped = text.translate({ord(c): f"\\{c}" for c in "\\()"}).encode("cp1252")
        text_ops = b"".join(
            b"(%s) Tj T*\n" % line for line in escaped.split(b"\r\n")[:-1]
        )
        page = 3 + 2 * index
        objects[page] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (page + 1)
        objects[page + 1] = make_pdf_stream(
            b"BT\n%sET" % text_ops, deflated=bool(index % 2)
        )
    return make_pdf_from_objects(objects)
