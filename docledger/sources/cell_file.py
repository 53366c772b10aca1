"""Read cells from selected sheets of an XLSX file, regardless of which application saved it."""

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.sax.saxutils import quoteattr

# Value type for each cell type attribute (ECMA-376). Dates are usually formatted numbers.
CELL_TYPES = {"n": "number", "str": "text", "b": "boolean", "e": "error", "d": "date"}
_SHARED_STRING_TYPE = "s"
_ESCAPE_PATTERN = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
_LAST_ROW, _LAST_COLUMN = 1_048_576, 16_384
# Exceptions raised by decompression, XML parsing or a missing archive part.
_CORRUPT_FILE_ERRORS = (
    *(zipfile.BadZipFile, zlib.error, lzma.LZMAError, OSError, EOFError, RuntimeError),
    *(SyntaxError, LookupError, OverflowError),
)


class Cell(NamedTuple):
    """A worksheet cell. Built-in number formats set `format_id`; custom ones set `format_code`."""

    sheet: str
    row: int
    column: int
    kind: str
    value: str | None
    formula: str | None
    formula_attributes: str | None
    format_id: int | None
    format_code: str | None


def read_cells(content: bytes | BinaryIO, sheets: Sequence[str]) -> list[Cell]:
    """Return the cells that have a value or formula. Row and column numbers are 1-based.

    Raises ValueError if the file is corrupt or a requested sheet is missing.
    """
    file = io.BytesIO(content) if isinstance(content, bytes) else content
    try:
        with zipfile.ZipFile(file) as archive:
            return _read(archive, sheets)
    except _CORRUPT_FILE_ERRORS as error:
        raise ValueError(f"{type(error).__name__}: {error}") from error


def _read(archive: zipfile.ZipFile, sheets: Sequence[str]) -> list[Cell]:
    part = _read_relationships(archive, "")["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(part))
    rels = _read_relationships(archive, part)
    if any(
        props.get("date1904") in ("1", "true")
        for props in workbook.findall("{*}workbookPr")
    ):
        raise ValueError("its dates count from 1904")
    members = {
        sheet.get("name"): rels[rel_id]
        for sheet in workbook.findall("{*}sheets/*")
        for attribute, rel_id in sheet.items()
        if attribute.endswith("}id")
    }
    formats = _read_number_formats(archive, rels["styles"]) if "styles" in rels else {}
    cells = [
        cell
        for name in sheets
        for cell in _iter_cells(archive, name, members[name], formats)
    ]

    # The shared string table also covers the detail sheets, so keep only the referenced strings.
    string_ids = {int(cell.value) for cell in cells if cell.kind == _SHARED_STRING_TYPE}
    entries = (
        enumerate(_iter_elements(archive, rels["sharedStrings"], "si"))
        if string_ids
        else ()
    )
    strings = {
        index: _extract_text(entry) for index, entry in entries if index in string_ids
    }
    return [
        (
            cell._replace(kind="text", value=strings[int(cell.value)])
            if cell.kind == _SHARED_STRING_TYPE
            else cell
        )
        for cell in cells
    ]


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both id and last segment of the type URI."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        member = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            member
        )
    return targets


def _read_number_formats(
    archive: zipfile.ZipFile, member: str
) -> dict[int, tuple[int | None, str | None]]:
    styles = ElementTree.fromstring(archive.read(member))
    codes = {
        fmt.get("numFmtId"): fmt.get("formatCode")
        for fmt in styles.findall("{*}numFmts/*")
    }
    ids = enumerate(
        style.get("numFmtId", "0") for style in styles.findall("{*}cellXfs/*")
    )
    return {
        i: (None, codes[fmt_id]) if fmt_id in codes else (int(fmt_id), None)
        for i, fmt_id in ids
    }


def _iter_cells(
    archive: zipfile.ZipFile, sheet: str, member: str, formats: dict
) -> Iterator[Cell]:
    row = 0
    for row_element in _iter_elements(archive, member, "row"):
        row = int(row_element.get("r", row + 1))
        column = 0
        for cell in row_element.findall("{*}c"):
            column = _column_number(cell.get("r", "")) or column + 1
            if not (0 < row <= _LAST_ROW and 0 < column <= _LAST_COLUMN):
                raise ValueError(f"a cell lies outside the sheet {sheet}")
            kind = cell.get("t", "n")
            value = _unescape(cell.findtext("{*}v", "")) or None
            if kind == "inlineStr":
                kind = "str"
                value = next(map(_extract_text, cell.findall("{*}is")), None)
            formula = attributes = None
            for node in cell.findall("{*}f"):
                attrs = (
                    f" {k}={quoteattr(v)}"
                    for k, v in node.items()
                    if not k.startswith("{")
                )
                formula = _unescape(node.text or "")
                attributes = "".join(attrs)
            if value is not None or formula is not None:
                number_format = formats.get(int(cell.get("s", 0)), (0, None))
                kind = (
                    _SHARED_STRING_TYPE
                    if kind == _SHARED_STRING_TYPE and value
                    else CELL_TYPES[kind]
                )
                yield Cell(
                    sheet, row, column, kind, value, formula, attributes, *number_format
                )


def _iter_elements(
    archive: zipfile.ZipFile, member: str, tag: str
) -> Iterator[Element]:
    with archive.open(member) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _extract_text(entry: Element) -> str:
    runs = (*entry.findall("{*}t"), *entry.findall("{*}r/{*}t"))
    return _unescape("".join(run.text or "" for run in runs))


def _unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _column_number(reference: str) -> int:
    number = 0
    for letter in reference.rstrip("0123456789").upper():
        number = 26 * number + ord(letter) - ord("A") + 1
    return number
