"""Test PDF, JSON and database I/O. The corrupt files are synthetic."""

import json
import re
import sys
from datetime import date, datetime
from unittest.mock import MagicMock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docledger.schemas import DELIVERIES
from docledger.sources.blobs import list_files, write_files
from docledger.sources.files import publish_file
from docledger.sources.inbox import scan_inbox
from docledger.sources.json_records import read_json_records
from docledger.sources.pdf import decode_pages
from docledger.sources.pdf_file import PdfiumPdf, PlainPdf
from tests.support import (
    batch_file_name,
    make_delivery,
    make_df,
    make_pdf,
    make_pdf_from_objects,
    make_pdf_stream,
    collect_rows,
)

NESTED = make_pdf_from_objects(
    {
        9: make_pdf_stream(b"BT (second) Tj T* ET", deflated=True),
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Resources <</Font <</F1 10 0 R>> >> /Kids [5 0 R 3 0 R] /Count 3 >>",
        3: b"<< /Type /Pages /Parent 2 0 R /Kids [4 0 R 6 0 R] /Count 2 >>",
        4: b"<< /Type /Page /Parent 3 0 R /Contents [9 0 R] >>",
        5: b"<< /Type /Page /Parent 2 0 R /Contents 7 0 R >>",
        6: b"<< /Type /Page /Parent 3 0 R >>",
        7: make_pdf_stream(
            rb"BT ( a\(b\) \\n \351\200\201\t) Tj T* () Tj T* (endobj (1 0 R)) Tj T* ET"
        ),
        10: b"<< /Type /Font /BaseFont /Helvetica >>",
    }
)
NESTED_TEXTS = [" a(b) \\n é€\x81\t\r\n\r\nendobj (1 0 R)\r\n", "second\r\n", ""]


def test_reads_pages_in_tree_order_and_decodes_escapes():
    assert PlainPdf(NESTED).texts() == NESTED_TEXTS


def make_single_page_pdf(operators: bytes) -> bytes:
    page_tree = {
        1: b"<< /Pages 2 0 R >>",
        2: b"<< /Kids [3 0 R] >>",
        3: b"<< /Contents 4 0 R >>",
    }
    return make_pdf_from_objects(page_tree | {4: make_pdf_stream(operators)})


def test_parses_nested_parentheses_and_ignores_trailing_padding():
    content = make_single_page_pdf(rb"BT (a (b (c \( 'TJ')) d) Tj T* ET") + b"\0" * 5000
    assert PlainPdf(content).texts() == ["a (b (c ( 'TJ')) d\r\n"]


@pytest.mark.parametrize(
    "shown", [b"[(Num)-20(x)] TJ", b"<4142> Tj", b"(b) '", b"(open Tj", b") Tj"]
)
def test_rejects_unsupported_or_malformed_text_operators(shown):
    with pytest.raises(ValueError):
        PlainPdf(make_single_page_pdf(b"BT (a) Tj %s ET" % shown)).texts()


def test_decompresses_only_selected_pages():
    corrupt_pdf = make_pdf("one\r\n", "two\r\n", "three\r\n").replace(
        b"stream\nx", b"stream\ny", 1
    )
    assert PlainPdf(corrupt_pdf).texts(slice(0, None, 2)) == ["one\r\n", "three\r\n"]


@pytest.mark.parametrize("page", [1, 2, 3])
def test_page_file_is_standalone_pdf_with_inherited_resources(page):
    content = PlainPdf(NESTED).page_file(page)
    assert PlainPdf(content).texts() == [NESTED_TEXTS[page - 1]]
    assert b"/Helvetica" in content and content.count(b"/Type /Page ") == 1
    assert set(re.findall(rb"/Count (\d+)", content)) == {b"1"}
    for number, offset in enumerate(
        re.findall(rb"(\d{10}) 00000 n \n", content), start=1
    ):
        assert content[int(offset) :].startswith(b"%d 0 obj" % number)


BYTE_MUTATIONS = st.tuples(
    st.integers(0, len(NESTED) - 1), st.sampled_from(b"02379 (]/x")
)


@settings(max_examples=2000)
@given(st.lists(BYTE_MUTATIONS, max_size=4))
def test_corrupt_pdf_raises_only_value_error(mutations):
    content = bytearray(NESTED)
    for offset, byte in mutations:
        content[offset] = byte
    try:
        document = PlainPdf(bytes(content))
        texts = document.texts()
    except ValueError:
        return
    for page in range(1, len(texts) + 1):
        assert document.page_file(page).startswith(b"%PDF-")


def test_invalid_file_yields_one_unreadable_row(spark):
    valid_pdf = make_pdf("one\r\n", "two\r\n")
    invalid_files = {
        "null": None,
        "empty": b"",
        "text": b"ciao",
        "cut": valid_pdf[:-8],
        "no page": make_pdf(),
    }
    files_df = make_df(
        spark,
        "source string, content binary",
        [*invalid_files.items(), ("whole", valid_pdf)],
    )
    assert collect_rows(decode_pages(files_df)) == [
        *((name, 0, None, False) for name in sorted(invalid_files)),
        ("whole", 1, "one\r\n", True),
        ("whole", 2, "two\r\n", True),
    ]


def test_large_file_split_across_tasks_decodes_consistently(spark, tmp_path):
    texts = [f"page {page}\r\n" for page in range(1, 21)]
    (tmp_path / "whole").write_bytes(make_pdf(*texts))
    (tmp_path / "short").write_bytes(make_pdf(*texts[:1]))
    (tmp_path / "one bad page").write_bytes(
        make_pdf(*texts).replace(b"stream\nx", b"stream\ny", 1)
    )
    pages_df = decode_pages(list_files(spark, str(tmp_path)), share_bytes=100)
    assert collect_rows(pages_df, "source", "page", "text") == [
        ("one bad page", 0, None),
        ("short", 1, texts[0]),
        *(("whole", page, text) for page, text in enumerate(texts, start=1)),
    ]


def test_pdfium_reader_normalizes_line_endings_and_errors(monkeypatch):
    mock_pdfium = MagicMock(PdfiumError=RuntimeError)
    mock_page = MagicMock()
    monkeypatch.setitem(sys.modules, "pypdfium2", mock_pdfium)
    mock_page.get_textpage().get_text_bounded.side_effect = ["one\r\ntwo", ""]
    mock_pdfium.PdfDocument.side_effect = [[mock_page, mock_page], RuntimeError()]
    assert PdfiumPdf(b"whole").texts() == ["one\r\ntwo\r\n", ""]
    with pytest.raises(ValueError):
        PdfiumPdf(b"damaged")


def test_scan_inbox_lists_non_empty_top_level_files(spark, tmp_path):
    names = [
        batch_file_name(1),
        "Copia più (1)+%20.pdf",
        f"recorded/old/{batch_file_name(2)}",
        "year=2024/x.pdf",
    ]
    files = [*((name, b"abc") for name in names), (batch_file_name(3), b"")]
    assert (
        write_files(make_df(spark, "name string, content binary", files), str(tmp_path))
        == 5
    )
    listing = collect_rows(
        scan_inbox(spark, str(tmp_path)), "source", "left(sha256, 8)", "accepted"
    )
    assert listing == [(names[0], "ba7816bf", True), (names[1], "ba7816bf", False)]


def test_reads_files_with_hidden_or_special_character_names(spark, tmp_path):
    names = sorted(
        ["_a.json", ".b.json", "c.json._COPYING_", "d 10:30.json", "[e]*{f}?.json"]
    )
    for name in names:
        (tmp_path / name).write_text('[{"n": 1}]')
    assert collect_rows(scan_inbox(spark, str(tmp_path)), "source") == [
        (name,) for name in names
    ]
    records_df = read_json_records(spark, str(tmp_path), {}, "n", 1)
    assert collect_rows(records_df) == [(name,) for name in names]


def test_publish_file_is_atomic_and_rejects_path_traversal(tmp_path):
    with publish_file(f"file:{tmp_path}", "x.gz") as file:
        file.write(b"abc")
        assert not (tmp_path / "x.gz").exists()
    assert (tmp_path / "x.gz").read_bytes() == b"abc"
    with pytest.raises(ValueError), publish_file(f"file:{tmp_path}", "../x"):
        pass


def test_json_reader_nulls_type_mismatches_and_skips_malformed_files(spark, tmp_path):
    bodies = {
        "a b+c.json": """[
            {"type": "DF", "number": 7, "day": "2024-01-15", "site": "Forl\\u00ec", "more": [1]},
            {"type": "DF", "number": "7", "day": "2024-02-30", "site": 5},
            {"type": "DF", "number": 7.0, "day": "2024-1-5", "site": null},
            {"type": "DF", "number": 2147483648, "site": {"type": "DF"}},
            {"type": "df"}, {"type": "DF "}, {"type": null}, {"TYPE": "DF"}, {}, 3, null
        ]""",
        "twice.json": '[{"type": "DV", "type": "DF", "number": 8}]',
        "quotes.json": "[{'type': 'DF'}]",
        "lone.json": '{"type": "DF"}',
        "cut.json": '[{"type": "DF"}, {"type": "D',
        "trailing.json": '[{"type": "DF"}] []',
        "brace.json": '[{"type": "DF"}]}',
        "empty.json": "",
    }
    for name, body in bodies.items():
        (tmp_path / name).write_text(body)
    field_types = {"number": "int", "day": "date", "site": "string"}
    assert collect_rows(
        read_json_records(spark, str(tmp_path), field_types, "type", "DF")
    ) == [
        *[("a b+c.json", None, None, None)] * 3,
        ("a b+c.json", 7, date(2024, 1, 15), "Forlì"),
        ("twice.json", 8, None, None),
    ]
    filtered_df = read_json_records(spark, str(tmp_path), field_types, "number", 7)
    assert collect_rows(filtered_df, "site") == [("Forlì",)]


def test_json_reader_accepts_only_a_single_well_formed_array(spark, tmp_path):
    note = '{"type": "DF", "n": 1}'
    templates = [
        '[X],"x":1',
        '[X],"end":true} junk',
        "[X],[X]",
        "[X]]}",
        '[X]],"list":[[X]',
        "[X],",
        ",[X]",
    ]
    templates += [
        '[X]],"x":[[X]',
        '[1,X,{"z":1,"z":2}]',
        '[X,{"type":"DF","n":{"a":1,"a":2}}]',
        "null",
    ]
    templates += [
        "[X,]",
        " [X, X, null, [X]]\r\n",
        '[X,{"type":"DF","n":1e999}]',
        '[X,{"n":01}]',
        " ",
    ]
    expected = []
    for index, template in enumerate(templates):
        body = template.replace("X", note)
        (tmp_path / f"{index:02d}").write_text(body)
        try:
            objects = [
                entry for entry in json.loads(body) or [] if isinstance(entry, dict)
            ]
        except ValueError:
            continue
        numbers = [
            entry["n"] if entry["n"] == 1 else None
            for entry in objects
            if "type" in entry
        ]
        expected += [(f"{index:02d}", n) for n in sorted(numbers, key=bool)]
    assert (
        collect_rows(
            read_json_records(spark, str(tmp_path), {"n": "int"}, "type", "DF")
        )
        == expected
    )


@pytest.fixture
def notes(spark):
    edge_case_fields = {
        "company": " Caffè & Co\t",
        "recorded_at": datetime(2024, 3, 31, 2, 30, 0, 123456),
    }
    return make_df(
        spark,
        DELIVERIES,
        [
            make_delivery(1, 7, **edge_case_fields),
            make_delivery(2, 8, page=3, driver=""),
        ],
    )
