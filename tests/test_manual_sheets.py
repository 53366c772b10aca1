"""Tests for manually entered cells in monthly workbooks. The user-edited files are synthetic."""

import zipfile
from contextlib import suppress
from datetime import date
from functools import partial
from itertools import product
from xml.etree import ElementTree

import pytest

from docledger.plans import publishing
from docledger.plans.manual_sheets import SkippedWorkbooks
from docledger.presets import MANUAL_SHEETS
from docledger.schemas import DELIVERIES, DELIVERY_PRICES
from docledger.sources.cell_file import read_cells
from docledger.sources.workbooks import read_workbooks
from tests.support import (
    NOW,
    make_delivery,
    read_file_tree,
    make_df,
    make_store,
    collect_rows,
)

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
AMOUNTS_XML = """
    <row r="1"><c r="A1"><v>1999</v></c><c r="B1" t="s"><v>1</v></c></row>
    <row r="2"><c r="A2" t="inlineStr"><is><t>giorno</t></is></c><c r="B2" s="1"/></row>
    <row r="3"><c r="A3" t="s"><v>0</v></c><c r="B3" s="2"><v>2175.0000000000005</v></c>
        <c r="C3" t="s"><v>2</v></c><c r="D3" s="1"><v>45300</v></c>
        <c r="AZ3" t="b"><v>1</v></c></row>
    <row><c><v>7</v></c><c><f t="shared" ref="B4:B5" si="0">B3*2</f><v>4350</v></c></row>
    <row r="5"><c r="B5"><f t="shared" si="0"/></c>
        <c r="C5" t="e"><f>1/0</f><v>#DIV/0!</v></c></row>
    <row r="31"><c r="A31"><v>1</v></c></row>
    <row r="32"><c r="A32" t="str"><f>IF(B3&lt;1,"a&amp;b","")</f><v>x</v></c></row>
    <row r="9000"><c r="XFD9000" t="d"><v>2024-02-01T08:00:00</v></c></row>
"""
SHARED_STRINGS_XML = """<si><t>typed over a day</t></si>
    <si><r><t>Im</t></r><r><rPr><b/></rPr><t>porto</t></r><rPh><t>hint</t></rPh></si>
    <si><t xml:space="preserve"> Forlì &lt;&amp;_x000D_\n_x005F_x0041_</t></si>"""
# Cell reference -> (type attribute, text, formula with its attributes, number format).
MANUAL_CELLS = {
    "B1": ("inlineStr", "Importo", None, "0"),
    "A2": ("inlineStr", "giorno", None, "0"),
    "B3": ("n", "2175.0000000000005", None, '0.00 "€"'),
    "C3": ("inlineStr", " Forlì <&_x000D_\n_x005F_x0041_", None, "0"),
    "D3": ("n", "45300", None, "14"),
    "AZ3": ("b", "1", None, "0"),
    "B4": ("n", "4350", ("B3*2", {"t": "shared", "ref": "B4:B5", "si": "0"}), "0"),
    "B5": ("n", None, (None, {"t": "shared", "si": "0"}), "0"),
    "C5": ("e", "#DIV/0!", ("1/0", {}), "0"),
    "A32": ("str", "x", ('IF(B3<1,"a&b","")', {}), "0"),
    "XFD9000": ("d", "2024-02-01T08:00:00", None, "0"),
}
FEBRUARY_CELLS = {
    f"A{day + 2}": ("n", str(45322 + day), None, "dd/mm") for day in range(1, 30)
}
FEBRUARY_CELLS["A1"] = "n", "2024", None, "0"
NOTES = [
    make_delivery(month, month, doc_date=date(2024, month, 9)) for month in (1, 2, 3)
]


def write_user_edited_workbook(path, sheets=MANUAL_SHEETS, amounts=AMOUNTS_XML) -> None:
    """Write a workbook with custom part names, shared strings and styles, as a spreadsheet app would."""
    targets = {
        "sharedStrings": "texts.xml",
        "styles": "/xl/looks.xml",
        "a": "s/a.xml",
        "b": "b.xml",
    }
    relationships = (
        f'<Relationship Id="r{k}" Type="x/{k}" Target="{v}"/>'
        for k, v in targets.items()
    )
    parts = {
        "_rels/.rels": '<Relationships><Relationship Id="r" Type="x/officeDocument" '
        'Target="xl/book.xml"/></Relationships>',
        "xl/_rels/book.xml.rels": f"<Relationships>{''.join(relationships)}</Relationships>",
        "xl/book.xml": f'<workbook {MAIN_XMLNS} xmlns:r="urn:links"><sheets>'
        f'<sheet name="{sheets[1]}" sheetId="9" r:id="rb"/>'
        f'<sheet name="{sheets[0]}" sheetId="4" r:id="ra"/></sheets></workbook>',
        "xl/looks.xml": f"<styleSheet {MAIN_XMLNS}><numFmts>"
        """<numFmt numFmtId="164" formatCode='0.00 "€"'/></numFmts>"""
        '<cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>',
        "xl/texts.xml": f"<sst {MAIN_XMLNS}>{SHARED_STRINGS_XML}</sst>",
        "xl/s/a.xml": f"<worksheet {MAIN_XMLNS}><sheetData>{amounts}</sheetData></worksheet>",
        "xl/b.xml": f"<worksheet {MAIN_XMLNS}><sheetData/></worksheet>",
    }
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)


def read_sheet_cells(path) -> dict[str, dict]:
    with zipfile.ZipFile(path) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    styles = parts["xl/styles.xml"]
    format_codes = {
        fmt.get("numFmtId"): fmt.get("formatCode") for fmt in styles.find("{*}numFmts")
    }

    def parse_cell(cell) -> tuple:
        format_id = styles.find("{*}cellXfs")[int(cell.get("s"))].get("numFmtId")
        formula = next(
            ((element.text, element.attrib) for element in cell.findall("{*}f")), None
        )
        text = cell.findtext("{*}v") or cell.findtext("{*}is/{*}t")
        return cell.get("t", "n"), text, formula, format_codes.get(format_id, format_id)

    return {
        sheet.get("name"): {
            cell.get("r"): parse_cell(cell)
            for cell in parts[f"xl/worksheets/sheet{sheet.get('sheetId')}.xml"].findall(
                ".//{*}c"
            )
        }
        for sheet in parts["xl/workbook.xml"].find("{*}sheets")
    }


def test_manual_cells_are_preserved_in_every_refresh_mode(spark, tmp_path):
    deliveries_df = make_df(spark, DELIVERIES, NOTES)
    workbook = tmp_path / "2024_02.xlsx"
    prices_df = make_df(spark, DELIVERY_PRICES, [(2, "L", 1000)])
    write_user_edited_workbook(workbook)
    for options in (
        {"emptied": [date(2024, 2, 1)], "year": 2024, "month": 1},
        {"prices": prices_df},
        {},
    ):
        publishing.publish_overview_workbooks(deliveries_df, str(tmp_path), **options)
        sheets = read_sheet_cells(workbook)
        assert list(sheets)[-4:] == ["cifre", "litri", *MANUAL_SHEETS]
        assert [sheets[name] for name in MANUAL_SHEETS] == [
            MANUAL_CELLS | FEBRUARY_CELLS,
            FEBRUARY_CELLS,
        ]

    details_df = read_workbooks(spark, str(tmp_path), publishing.OVERVIEW_SHEET)
    assert collect_rows(details_df, "doc_number") == [(1,), (2,), (3,)]
    march_sheets = read_sheet_cells(tmp_path / "2024_03.xlsx")
    assert (
        march_sheets["cifre manuale"]
        == march_sheets["litri manuale"]
        == march_sheets["cifre"]
    )
    assert list(sheets["cifre manuale"])[:8] == [
        "A1",
        "B1",
        "A2",
        "A3",
        "B3",
        "C3",
        "D3",
        "AZ3",
    ]


@pytest.mark.parametrize(
    "flaw",
    [
        {"sheets": ("renamed", MANUAL_SHEETS[1])},
        {"amounts": "<row>"},
        {"amounts": '<row><c t="s"><v>7</v></c></row>'},
        {"amounts": '<row r="x"/>'},
        {"amounts": '<row><c r="AAAA1"/></row>'},
    ],
)
def test_malformed_workbook_raises_value_error(tmp_path, flaw):
    write_user_edited_workbook(tmp_path / "book", **flaw)
    with pytest.raises(ValueError):
        read_cells((tmp_path / "book").read_bytes(), MANUAL_SHEETS)


def test_single_byte_corruption_preserves_cells_or_raises_value_error(tmp_path):
    write_user_edited_workbook(tmp_path / "book")
    content = (tmp_path / "book").read_bytes()
    expected = read_cells(content, MANUAL_SHEETS)
    for offset, byte in product(range(len(content)), (b"\x0c", b"\x0e", b"\xff")):
        with suppress(ValueError):
            assert (
                read_cells(
                    content[:offset] + byte + content[offset + 1 :], MANUAL_SHEETS
                )
                == expected
            )


def test_skips_unreadable_workbooks_and_writes_the_rest(spark, tmp_path):
    corrupt_files = {"2024_01.xlsx": b"", "2024_02.xlsx": b"PK half saved"}
    for name, content in corrupt_files.items():
        (tmp_path / name).write_bytes(content)
    with pytest.raises(SkippedWorkbooks, match="2024_01.xlsx") as exc_info:
        publishing.publish_overview_workbooks(
            make_df(spark, DELIVERIES, NOTES), str(tmp_path)
        )
    assert exc_info.value.months == [date(2024, 1, 1), date(2024, 2, 1)]
    assert corrupt_files.items() < read_file_tree(tmp_path).items()
    assert "consegne" in read_sheet_cells(tmp_path / "2024_03.xlsx")


def test_workbook_modified_during_refresh_is_not_overwritten(
    spark, tmp_path, monkeypatch
):
    def write_after_user_save(*args, **kwargs):
        write_user_edited_workbook(workbook)
        saved_contents.append(workbook.read_bytes())
        return original_write(*args, **kwargs)

    workbook = tmp_path / "2024_02.xlsx"
    original_write = publishing.write_workbooks
    saved_contents = []
    write_user_edited_workbook(workbook, amounts="")
    monkeypatch.setattr(publishing, "write_workbooks", write_after_user_save)
    with pytest.raises(SkippedWorkbooks, match="2024_02.xlsx .saved meanwhile"):
        publishing.publish_overview_workbooks(
            make_df(spark, DELIVERIES, NOTES), str(tmp_path)
        )
    assert [workbook.read_bytes()] == saved_contents and len(
        read_file_tree(tmp_path)
    ) == 3


def test_month_stays_stale_until_workbook_is_readable(spark, tmp_path):
    store = make_store(spark, tmp_path / "store", NOTES)
    folder = tmp_path / "reports"
    publish = partial(publishing.publish_overview_workbooks, folder=str(folder))
    folder.mkdir()
    (folder / "2024_02.xlsx").write_bytes(b"PK half saved")
    added_df = store.read(DELIVERIES)
    publishing.publish_added_deliveries(
        store, added_df.filter("false"), added_df, NOW, publish
    )
    assert publishing.publish_stale_reports(store, publish) == []

    write_user_edited_workbook(folder / "2024_02.xlsx")
    assert publishing.publish_stale_reports(store, publish) == [date(2024, 2, 1)]
    assert (
        read_sheet_cells(folder / "2024_02.xlsx")["cifre manuale"]
        == MANUAL_CELLS | FEBRUARY_CELLS
    )
    assert publishing.publish_stale_reports(store, publish) == []
