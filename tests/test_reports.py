import zipfile
from datetime import date, datetime
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow.csv
import pyarrow.parquet
import pytest

from docledger.operators.reports import build_trip_summary
from docledger.plans import publishing
from docledger.schemas import DELIVERIES, DELIVERY_PRICES
from docledger.sources.sheets import SheetLayout
from docledger.sources.workbooks import (
    export_workbooks,
    read_workbooks,
    write_workbooks,
)
from tests.support import (
    NOW,
    make_delivery,
    make_df,
    make_store,
    collect_rows,
    settings_of,
)

MAIN_PLATES = ["AB123CD", "EF456GH"]
NOTES = [
    make_delivery(1, 9, doc_date=date(2024, 1, 2), site="PARMA"),
    make_delivery(2, 8, doc_date=date(2024, 1, 2), site="COMO", company=' "A",\r\nB '),
    make_delivery(
        3, 7, doc_date=date(2024, 1, 31), delivery_date=date(2024, 2, 1), site="LODI"
    ),
    make_delivery(4, 6, doc_date=date(2024, 1, 3), site="ASTI", plate="EF456GH"),
    make_delivery(5, 5, doc_date=date(2023, 1, 4), site="PISA", plate="ZZ999ZZ"),
]


@pytest.fixture
def notes(spark):
    return make_df(spark, DELIVERIES, NOTES)


def open_workbook(path) -> dict[str, dict]:
    """Parse the workbook XML and return each sheet's cells as (content, format, font, bold)."""
    with zipfile.ZipFile(path) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    declared_parts = {entry.get("PartName") for entry in parts["[Content_Types].xml"]}
    styles = parts["xl/styles.xml"]
    formats = {
        f.get("numFmtId"): f.get("formatCode") for f in styles.find("{*}numFmts")
    }
    targets = {
        rel.get("Id"): rel.get("Target") for rel in parts["xl/_rels/workbook.xml.rels"]
    }

    def parse_cell(cell):
        style = styles.find("{*}cellXfs")[int(cell.get("s"))]
        font = styles.find("{*}fonts")[int(style.get("fontId"))]
        font_attrs = font.find("{*}name").get("val"), font.find("{*}b") is not None
        return "".join(cell.itertext()), formats[style.get("numFmtId")], *font_attrs

    sheets = {}
    for entry in parts["xl/workbook.xml"].find("{*}sheets"):
        part_name = (
            "xl/" + targets[next(v for key, v in entry.items() if key.endswith("}id"))]
        )
        assert f"/{part_name}" in declared_parts
        cells = {
            cell.get("r"): parse_cell(cell)
            for cell in parts[part_name].findall(".//{*}c")
        }
        filters = {
            "filter": node.get("ref")
            for node in parts[part_name].findall("{*}autoFilter")
        }
        sheets[entry.get("name")] = cells | filters
    return sheets


def get_file_mtimes(folder) -> dict:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_trip_summary_aligns_selected_plates_and_excludes_others(notes):
    assert collect_rows(build_trip_summary(notes, MAIN_PLATES)) == [
        (2024, 1, date(2024, 1, 2), "COMO", None, "ASTI", date(2024, 1, 3)),
        (2024, 2, date(2024, 1, 2), "PARMA", None, None, None),
        (2024, 3, date(2024, 2, 1), "LODI", None, None, None),
    ]
    assert collect_rows(
        build_trip_summary(notes, MAIN_PLATES[1:]), "site_a", "site_b"
    ) == [("ASTI", None)]
    assert build_trip_summary(notes, []).isEmpty()


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_publish_overwrites_month_and_skips_empty_month(
    spark, notes, tmp_path, file_format
):
    for month in (1, 1, 7):
        published = publishing.publish_overviews(
            notes, str(tmp_path), 2024, month, file_format
        )
    assert collect_rows(
        published.read(spark), "report_name", "position", "doc_number", "company"
    ) == [
        ("2024_01", 1, 6, "ROSSI"),
        ("2024_01", 2, 8, ' "A",\r\nB '),
        ("2024_01", 3, 9, "ROSSI"),
    ]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_large_report_is_sorted_across_part_files(spark, tmp_path, file_format):
    deliveries_df = make_df(
        spark, DELIVERIES, [make_delivery(n, n * 37 % 3000) for n in range(3000)]
    )
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        publishing.publish_overviews(
            deliveries_df, str(tmp_path / "position"), format=file_format
        )
        publishing.publish_trip_summaries(
            deliveries_df, MAIN_PLATES, str(tmp_path / "trip_no"), format=file_format
        )
    read_file = (
        pyarrow.csv.read_csv if file_format == "csv" else pyarrow.parquet.read_table
    )
    for sort_col in ("position", "trip_no"):
        paths = sorted((tmp_path / sort_col).rglob(f"part-*.{file_format}"))
        assert len(paths) > 1
        assert [
            n for path in paths for n in read_file(path)[sort_col].to_pylist()
        ] == list(range(1, 3001))


def test_publish_skips_year_without_trips(notes, tmp_path):
    for year in (2023, 2024):
        publishing.publish_trip_summaries(notes, MAIN_PLATES, str(tmp_path), year)
    assert [path.name for path in tmp_path.glob("year=*")] == ["year=2024"]


def test_refresh_rewrites_only_affected_delivery_months(spark, notes, tmp_path):
    published = publishing.publish_overviews(notes, str(tmp_path))
    january_mtimes = get_file_mtimes(tmp_path / "report_name=2024_01")
    new_delivery = make_delivery(6, 1, delivery_date=date(2024, 2, 29), recorded_at=NOW)
    updated_df = make_df(spark, DELIVERIES, [*NOTES, new_delivery])
    assert publishing.refresh_overviews(updated_df, str(tmp_path), NOW.date()) == [
        date(2024, 2, 1)
    ]
    assert get_file_mtimes(tmp_path / "report_name=2024_01") == january_mtimes
    february_df = published.read(spark).filter("report_name = '2024_02'")
    assert collect_rows(february_df, "position", "doc_number") == [(1, 1), (2, 7)]


def test_current_workbooks_have_typed_cells_and_calendar_sheets(spark, tmp_path):
    store = make_store(spark, tmp_path / "store", NOTES)
    folder = tmp_path / "reports"
    stale_df = make_df(
        spark, DELIVERIES, [make_delivery(9, 1, doc_date=date(2024, 2, 2))]
    )
    publishing.publish_overview_workbooks(stale_df, str(folder))
    (folder / "2024_01.xlsx").write_text("earlier")
    assert (
        publishing.publish_current_reports(store, str(folder), date(2024, 2, 10)) == 2
    )
    assert (folder / "2024_01.xlsx").read_text() == "earlier"

    overview = open_workbook(folder / "2024_02.xlsx")
    assert list(overview) == [
        "consegne",
        "cifre",
        "litri",
        "cifre manuale",
        "litri manuale",
    ]
    detail_cells = overview.pop("consegne")
    assert [detail_cells[f"{column}2"][:3] for column in "ABDE"] == [
        ("7", "0", "Arial"),
        ("45322", "dd/mm", "Arial"),
        ("LODI", "@", "Arial"),
        ("1500", "#,##0", "Arial"),
    ]
    date_cells = {
        f"A{n + 3}": (str(45323 + n), "dd/mm", "Arial", False) for n in range(29)
    }
    assert (
        list(overview.values())
        == [{"A1": ("2024", "0", "Arial", False), **date_cells}] * 4
    )

    trip_cells = open_workbook(folder / "2024_TRIPS.xlsx")["viaggi"]
    assert {ref: cell[0] for ref, cell in trip_cells.items() if ref[1] in "34"} == {
        **{"A3": "45293", "B3": "COMO", "D3": "ASTI", "E3": "45294"},
        **{"A4": "45293", "B4": "PARMA"},
    }
    assert publishing.publish_current_reports(store, str(folder), date(2030, 1, 1)) == 0


def test_daily_totals_populate_first_two_calendar_sheets(spark, notes, tmp_path):
    prices_df = make_df(
        spark, DELIVERY_PRICES, [(1, "L", 1000), (2, "L", None), (4, "L", 1451)]
    )
    publishing.publish_overview_workbooks(notes, str(tmp_path), 2024, 1, prices_df)
    _, *calendars = open_workbook(tmp_path / "2024_01.xlsx").items()
    jan_3_totals = {
        name: [cells[c][0] for c in ("B5", "C5") if c in cells]
        for name, cells in calendars
    }
    assert jan_3_totals == {
        "cifre": ["2176.5", "3676.5"],
        "litri": ["1500", "4500"],
        "cifre manuale": [],
        "litri manuale": [],
    }


def test_emptied_month_has_only_blank_calendar_sheets(notes, tmp_path):
    publishing.publish_overview_workbooks(
        notes, str(tmp_path), 2024, 1, emptied=[date(2024, 3, 1)]
    )
    assert "consegne" in open_workbook(tmp_path / "2024_01.xlsx")
    assert [
        len(cells) for cells in open_workbook(tmp_path / "2024_03.xlsx").values()
    ] == [32] * 4


def test_export_round_trips_edge_case_values(spark, tmp_path):
    texts = ["", " a\t", "=1+1", "<b>&amp;]]>", "Forlì 𝒜"]
    texts += ["a\r\nb\x00\x1f\uffff", "_x0041__x000D\r"]
    timestamp = datetime(2024, 3, 31, 2, 30, 59, 999000)
    rows = [
        (
            "A/B",
            n,
            text,
            2**53,
            0.1,
            Decimal("1.50"),
            date(1500, 1, 1),
            timestamp,
            bool(n % 2),
        )
        for n, text in enumerate(texts)
    ]
    rows += [(name, 0, *[None] * 7) for name in ("a/b", "AB", "..", "", None)]
    schema = (
        "name string, n int, text string, whole bigint, ratio double, price decimal(5,2), "
        "day date, moment timestamp_ntz, flag boolean"
    )
    df = make_df(spark, schema, rows)
    layout = export_workbooks(
        df, str(tmp_path), ["name"], ["n"], sheet_name="R&D", font="Lato"
    )
    assert collect_rows(
        read_workbooks(spark, str(tmp_path), layout), *df.columns
    ) == collect_rows(df)

    sheets = [open_workbook(path)["R&D"] for path in tmp_path.iterdir()]
    cells = max(sheets, key=len)
    assert len(sheets) == 6
    assert (cells["filter"], cells["C1"]) == ("A1:I8", ("text", "@", "Lato", True))
    assert [cells[f"{column}2"][1] for column in "CDEGH"] == [
        *("@", "#,##0", "#,##0.00"),
        *("dd/mm/yyyy", "dd/mm/yyyy h:mm:ss;@"),
    ]


@pytest.fixture
def time_type(spark):
    with settings_of(spark, {"spark.sql.timeType.enabled": True}):
        yield


def test_ungrouped_export_with_special_column_names_writes_one_workbook(
    spark, tmp_path, time_type
):
    df = spark.sql("SELECT id, id * 2, TIME'18:00:00' AS `at.time` FROM range(2)")
    layout = export_workbooks(df, str(tmp_path), group=[], order=["id"], header=False)
    (path,) = tmp_path.iterdir()
    cells = open_workbook(path)["Sheet1"]
    assert "filter" not in cells and cells["C1"][:2] == ("0.75", "h:mm:ss;@")
    reloaded_df = read_workbooks(spark, str(tmp_path), layout)
    assert collect_rows(reloaded_df, "position", "string(`at.time`)") == [
        (1, "18:00:00"),
        (2, "18:00:00"),
    ]


def test_rows_continue_across_blocks_and_overflow_sheets(spark, tmp_path):
    layout = SheetLayout(
        "x" * 31, {"id": "bigint"}, first_row=2, header=["id"], last_row=40_001
    )
    df = spark.range(50_000).selectExpr(
        "'big.xlsx' as workbook", "id + 1 as position", "id"
    )
    assert write_workbooks([(layout, df)], str(tmp_path)) == 1

    first, second = open_workbook(tmp_path / "big.xlsx").items()
    assert (second[0], second[1]["A1"][0], second[1]["A2"][0]) == (
        "x" * 27 + " (2)",
        "id",
        "40000",
    )
    assert list(first[1]) == [*(f"A{row}" for row in range(1, 40_002)), "filter"]
    reloaded_df = read_workbooks(spark, str(tmp_path), layout, split_bytes=50_021)
    assert collect_rows(reloaded_df, "position", "id") == [
        (n + 1, n) for n in range(50_000)
    ]


@pytest.mark.parametrize(
    "flaw", [{"name": "a/b"}, {"header": ["a", "b"]}, {"first_row": 1}]
)
def test_invalid_sheet_layout_is_rejected(flaw):
    with pytest.raises(ValueError):
        SheetLayout(
            **{"name": "x", "types": {"id": "int"}, "first_row": 2, "header": ["id"]}
            | flaw
        )
