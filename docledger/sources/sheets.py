"""The layout of a spreadsheet, and its rows as XML and back, in native expressions."""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from xml.sax.saxutils import escape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    regexp_replace,
    replace,
    rint,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from docledger.sources.workbook_file import Style

# The default font, and the cell format for each kind of value.
DEFAULT_FONT = "Aptos Narrow"
CELL_FORMATS = {
    "text": "@",
    "integer": "#,##0",
    "float": "#,##0.00",
    "date": "dd/mm/yyyy",
    "time": "h:mm:ss;@",
    "timestamp": "dd/mm/yyyy h:mm:ss;@",
    "boolean": "General",
}
# The kind of value of each SQL type. Any other type is written as text.
_CELL_TYPE_BY_SQL_TYPE = {
    **dict.fromkeys(["tinyint", "smallint", "int", "bigint"], "integer"),
    **dict.fromkeys(["float", "double", "decimal"], "float"),
    **dict.fromkeys(["timestamp", "timestamp_ntz"], "timestamp"),
    **{name: name for name in ["date", "time", "boolean"]},
}

MAX_SHEET_ROWS = 1_048_576
_EXCEL_EPOCH = "1899-12-30"
_SECONDS_PER_DAY = 86_400
_TEXT_START = ' t="inlineStr"><is><t xml:space="preserve">'
_TEXT_END = "</t></is></c>"
_HEADER_STYLE = Style("@", bold=True)
_CAPTION_STYLE = Style("0")


@dataclass(frozen=True)
class SheetLayout:
    """How rows are laid out on a sheet. Rows beyond `last_row` continue on further sheets."""

    name: str
    # The columns from A on, with their SQL types.
    types: Mapping[str, str]
    first_row: int = 1
    # Labels for the row above `first_row`, which is set in bold and gets an auto-filter.
    header: Sequence[str] = ()
    # An integer column, the same throughout a workbook, to show in A1.
    caption: str | None = None
    # Cell formats by column, instead of those by kind of value.
    formats: Mapping[str, str] = field(default_factory=dict)
    right_aligned: Collection[str] = ()
    # Names of further sheets with the same content.
    copies: Sequence[str] = ()
    last_row: int = MAX_SHEET_ROWS

    def __post_init__(self):
        for name in (self.name, *self.copies):
            if not re.fullmatch(r"[^\\/?*:\[\]]{1,31}", name):
                raise ValueError(f"{name!r} cannot name a sheet")
        if self.header and len(self.header) != len(self.types):
            raise ValueError("the header needs one label per column")
        if not bool(self.header) + bool(self.caption) < self.first_row <= self.last_row:
            raise ValueError(
                "first_row leaves no room for the header and the caption, or for rows"
            )

    @property
    def capacity(self) -> int:
        return self.last_row - self.first_row + 1

    @property
    def styles(self) -> set[Style]:
        return {_HEADER_STYLE, _CAPTION_STYLE, *map(self.style, self.types)}

    def kind(self, column: str) -> str:
        return _CELL_TYPE_BY_SQL_TYPE.get(self.types[column].partition("(")[0], "text")

    def style(self, column: str) -> Style:
        number_format = self.formats.get(column, CELL_FORMATS[self.kind(column)])
        return Style(number_format, right_aligned=column in self.right_aligned)

    def filter_range(self, last_row: int) -> str | None:
        last_cell = f"{_column_letters(len(self.types) - 1)}{last_row}"
        return f"A{self.first_row - 1}:{last_cell}" if self.header else None


def _column_letters(index: int) -> str:
    """A for column 0, AA for column 26."""
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def row_xml(sheet: SheetLayout, styles: Sequence[Style]) -> Column:
    """The XML of a row, from its number `row` and the struct `cells`. Nulls give no cell.

    The sheet's first row brings along those above it: the `caption` and the header.
    """

    def cell(
        index: int, row: Column | int, style: Style, value: Column, kind: str
    ) -> Column:
        attributes = f'" s="{styles.index(style) + 1}"'
        return concat_xml(
            f'<c r="{_column_letters(index)}',
            row,
            attributes,
            _cell_content(value, kind),
        )

    def whole(row: Column | int, cells: list[Column]) -> Column:
        return concat_ws("", concat_xml('<row r="', row, '">'), *cells, lit("</row>"))

    row = col("row")
    header_row = sheet.first_row - 1
    top = []
    if sheet.caption:
        top.append(whole(1, [cell(0, 1, _CAPTION_STYLE, col("caption"), "integer")]))
    if sheet.header:
        labels = enumerate(map(lit, sheet.header))
        cells = [
            cell(index, header_row, _HEADER_STYLE, label, "text")
            for index, label in labels
        ]
        top.append(whole(header_row, cells))
    cells = [
        cell(index, row, sheet.style(column), col("cells")[column], sheet.kind(column))
        for index, column in enumerate(sheet.types)
    ]
    return concat_ws(
        "", when(row == sheet.first_row, concat_xml("", *top)), whole(row, cells)
    )


def concat_xml(*pieces: str | int | Column) -> Column:
    """The pieces end to end, or null if one of them is."""
    return concat(*map(lit, pieces))


def escape_xml_text(text: Column) -> Column:
    for character in "&<>":
        text = replace(text, lit(character), lit(escape(character)))
    return text


def date_to_serial(day: Column) -> Column:
    """A date as a cell holds it."""
    return datediff(day, lit(_EXCEL_EPOCH))


def serial_to_date(number: Column) -> Column:
    return date_add(lit(_EXCEL_EPOCH), number.cast("int"))


def _cell_content(value: Column, kind: str) -> Column:
    """A cell from its type attribute on. Dates and times are days since the spreadsheet epoch."""
    if kind == "text":
        return concat_xml(_TEXT_START, escape_xml_text(value.cast("string")), _TEXT_END)
    if kind == "boolean":
        return concat_xml(' t="b"><v>', value.cast("int"), "</v></c>")
    if kind == "date":
        value = date_to_serial(value)
    elif kind in ("time", "timestamp"):
        moment = (
            concat_xml(f"{_EXCEL_EPOCH} ", value) if kind == "time" else value
        ).cast("timestamp_ntz")
        # `timestamp_diff` would go through the session's time zone and its daylight saving.
        seconds = (moment - lit(_EXCEL_EPOCH).cast("timestamp_ntz")).cast(
            "decimal(18, 3)"
        )
        value = seconds.cast("double") / _SECONDS_PER_DAY
    elif kind == "float":
        # A cell cannot hold NaN or an infinity.
        value = when(F.abs(value) < float("inf"), value)
    return concat_xml("><v>", value, "</v></c>")


def parse_rows(pieces: DataFrame, sheet: SheetLayout) -> DataFrame:
    """Turn `xml`, which holds whole rows, into one row each with `row` and the struct `cells`."""
    # One pass strips the markup. What stays of a cell is `v` or `t` and its content, or nothing if
    # it is missing. Content has no angle brackets, so these can separate the cells and the rows.
    indexes = range(len(sheet.types))
    content = r'\d+"[^>]*>(?:<is>)?<([vt])[^>]*>([^<]*)</.>(?:</is>)?</c>'
    markup = "".join(
        f'(?:<c r="{_column_letters(index)}{content})?' for index in indexes
    )
    kept = "".join(f"<${2 * index + 2}${2 * index + 3}" for index in indexes)
    bare = regexp_replace("xml", rf'<row r="(\d+)">{markup}</row>', f"$1{kept}>")

    fields = col("fields")
    cells = (
        _parse_cell_value(fields[index + 1], sheet.kind(column), sql_type).alias(column)
        for index, (column, sql_type) in enumerate(sheet.types.items())
    )
    return (
        pieces.withColumn("xml", explode(split(bare, ">")))
        .withColumn("row", substring_index("xml", "<", 1).try_cast("bigint"))
        .filter(col("row") >= sheet.first_row)
        .withColumn("fields", split("xml", "<"))
        .withColumn("cells", struct(*cells))
        .drop("xml", "fields")
    )


def _parse_cell_value(marked: Column, kind: str, sql_type: str) -> Column:
    value = when(marked != "", substr(marked, lit(2)))
    if kind == "text":
        for character in "<>&":
            value = replace(value, lit(escape(character)), lit(character))
        return value
    if kind == "date":
        value = serial_to_date(value)
    elif kind in ("time", "timestamp"):
        millis = rint(value.cast("double") * (_SECONDS_PER_DAY * 1000)).cast("bigint")
        value = (
            lit(_EXCEL_EPOCH).cast("timestamp_ntz")
            + expr("interval 1 millisecond") * millis
        )
        if kind == "time":
            value = substring_index(value.cast("string"), " ", -1)
    return value.cast(sql_type)
