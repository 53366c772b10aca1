"""The XLSX container: a ZIP archive of a few fixed XML parts and one part per sheet.

Sheet rows arrive as independently deflated blocks. These can be concatenated without being
decompressed, which lets multiple tasks build one workbook in parallel.
"""

import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree
from xml.sax.saxutils import quoteattr

import numpy as np

# Namespaces and content types of Office Open XML (ECMA-376).
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'

# XML-unsafe characters are escaped as _xHHHH_, as are underscores that appear to start an escape.
_UNSAFE_CHAR_PATTERN = re.compile(
    "[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)
_ESCAPE_PATTERN = re.compile("_x(00[01][0-9A-F]|005F|FFF[EF])_")
# Number of bytes to decompress per read of a sheet.
_CHUNK_BYTES = 1 << 18


class Style(NamedTuple):
    """A cell style. Falls back to the `built_in` format id if `number_format` is empty."""

    number_format: str
    bold: bool = False
    right_aligned: bool = False
    built_in: int = 0


class CompressedBlock(NamedTuple):
    """Deflated XML, with the size and CRC-32 checksum of the uncompressed data."""

    data: bytes
    size: int
    checksum: int


def deflate(xml: bytes, last: bool = False) -> CompressedBlock:
    if b"_x" in xml or b"\xef\xbf" in xml or np.frombuffer(xml, np.uint8).min() < 0x20:
        xml = _UNSAFE_CHAR_PATTERN.sub(
            lambda match: f"_x{ord(match[0]):04X}_", xml.decode()
        ).encode()
    compressor = zlib.compressobj(level=1, wbits=-zlib.MAX_WBITS)
    data = compressor.compress(xml) + compressor.flush(
        zlib.Z_FINISH if last else zlib.Z_SYNC_FLUSH
    )
    return CompressedBlock(data, len(xml), zlib.crc32(xml))


def sheet_title(name: str, part: int) -> str:
    """Return `name` for a sheet's first part, then `name (2)` and so on, limited to 31 characters."""
    suffix = f" ({part + 1})" if part else ""
    return name[: 31 - len(suffix)] + suffix


class WorkbookWriter:
    """Writes the sheets of a workbook sequentially to a binary stream."""

    def __init__(self, stream: BinaryIO, font: str, styles: Sequence[Style]):
        self._archive = zipfile.ZipFile(stream, "w")
        self._titles: list[str] = []
        self._add_xml("xl/styles.xml", _stylesheet_xml(font, styles))

    def add_sheet(
        self,
        title: str,
        row_blocks: Iterable[CompressedBlock],
        filter_range: str | None,
    ) -> None:
        self._titles.append(title)
        auto_filter = f'<autoFilter ref="{filter_range}"/>' if filter_range else ""
        prefix = deflate(
            f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode()
        )
        suffix = deflate(f"</sheetData>{auto_filter}</worksheet>".encode(), last=True)
        self._add(
            f"xl/worksheets/sheet{len(self._titles)}.xml", [prefix, *row_blocks, suffix]
        )

    def close(self) -> None:
        sheet_ids = range(1, len(self._titles) + 1)
        parts = {f"worksheets/sheet{n}.xml": "worksheet" for n in sheet_ids}
        parts["styles.xml"] = "styles"
        sheets_xml = "".join(
            f'<sheet name={quoteattr(title)} sheetId="{n}" r:id="rId{n}"/>'
            for n, title in zip(sheet_ids, self._titles)
        )
        overrides_xml = "".join(
            f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
            for part, part_type in (parts | {"workbook.xml": "sheet.main"}).items()
        )
        self._add_xml(
            "xl/workbook.xml",
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
            f'<sheets>{sheets_xml}</sheets><calcPr fullCalcOnLoad="1"/></workbook>',
        )
        self._add_xml("xl/_rels/workbook.xml.rels", _relationships_xml(parts))
        self._add_xml(
            "_rels/.rels", _relationships_xml({"xl/workbook.xml": "officeDocument"})
        )
        self._add_xml(
            "[Content_Types].xml",
            f'<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="rels" '
            'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Default Extension="xml" ContentType="application/xml"/>{overrides_xml}</Types>',
        )
        self._archive.close()

    def _add_xml(self, name: str, xml: str) -> None:
        self._add(name, [deflate((_XML_DECLARATION + xml).encode(), last=True)])

    def _add(self, name: str, blocks: list[CompressedBlock]) -> None:
        """Add a precompressed archive member, which `zipfile` has no API for."""
        member = zipfile.ZipInfo(name)
        member.compress_type = zipfile.ZIP_DEFLATED
        member.file_size = sum(block.size for block in blocks)
        member.compress_size = sum(len(block.data) for block in blocks)
        member.CRC = 0
        for block in blocks:
            # CRC-32 is linear: advance the running CRC over `block.size` zero bytes, then XOR in the block's.
            shifted_crc = (
                zlib.crc32(bytes(block.size), member.CRC ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
            )
            member.CRC = shifted_crc ^ block.checksum
        stream = self._archive.fp
        member.header_offset = stream.tell()
        for data in (member.FileHeader(), *(block.data for block in blocks)):
            stream.write(data)
        self._archive.filelist.append(member)
        self._archive.start_dir = stream.tell()


def _relationships_xml(targets: dict[str, str]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for n, (target, rel_type) in enumerate(targets.items(), start=1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{relationships}</Relationships>'


def _stylesheet_xml(font: str, styles: Sequence[Style]) -> str:
    """Build the stylesheet: the default style at index 0, then `styles`. Custom format ids start at 164."""
    font_xml = f'<sz val="11"/><name val={quoteattr(font)}/>'
    formats = [
        f'<numFmt numFmtId="{n}" formatCode={quoteattr(style.number_format)}/>'
        for n, style in enumerate(styles, start=164)
        if style.number_format
    ]
    cell_xfs = "".join(
        f'<xf numFmtId="{n if style.number_format else style.built_in}" '
        f'fontId="{int(style.bold)}" fillId="0" borderId="0" xfId="0" '
        'applyNumberFormat="1" applyFont="1" applyAlignment="1">'
        f'<alignment horizontal="{"right" if style.right_aligned else "general"}"/></xf>'
        for n, style in enumerate(styles, start=164)
    )
    default_xf = '<xf numFmtId="0" fontId="0" fillId="0" borderId="0"/>'
    return (
        f'<styleSheet xmlns="{_MAIN_NS}"><numFmts count="{len(formats)}">{"".join(formats)}</numFmts>'
        f'<fonts count="2"><font>{font_xml}</font><font><b/>{font_xml}</font></fonts>'
        '<fills count="2"><fill><patternFill patternType="none"/></fill>'
        '<fill><patternFill patternType="gray125"/></fill></fills>'
        '<borders count="1"><border/></borders>'
        f'<cellStyleXfs count="1">{default_xf}</cellStyleXfs>'
        f'<cellXfs count="{len(styles) + 1}">{default_xf}{cell_xfs}</cellXfs></styleSheet>'
    )


def list_sheet_parts(file: BinaryIO, name: str) -> list[zipfile.ZipInfo]:
    """List the ZIP members of a sheet and its overflow sheets in order, for a `WorkbookWriter` file."""
    with zipfile.ZipFile(file) as archive:
        sheets = ElementTree.fromstring(archive.read("xl/workbook.xml")).iter(
            f"{{{_MAIN_NS}}}sheet"
        )
        sheet_ids = {sheet.get("name"): sheet.get("sheetId") for sheet in sheets}
        parts = []
        while sheet_id := sheet_ids.get(sheet_title(name, len(parts))):
            parts.append(archive.getinfo(f"xl/worksheets/sheet{sheet_id}.xml"))
        return parts


def read_rows_in_range(
    file: BinaryIO, member: str, start: int, size: int
) -> Iterator[str]:
    """Yield the XML of the rows that start within a sheet's byte range, in chunks of complete rows."""
    row_tag = b"<row "
    with zipfile.ZipFile(file) as archive, archive.open(member) as sheet:
        for offset in range(0, start, _CHUNK_BYTES):
            sheet.read(min(start - offset, _CHUNK_BYTES))
        buffer, is_last = b"", False
        while not is_last:
            buffer += (chunk := sheet.read(_CHUNK_BYTES))
            end = buffer.find(row_tag, size)
            is_last = end >= 0 or not chunk
            if end < 0:
                end = max(buffer.rfind(row_tag if chunk else b"</sheetData>"), 0)
            if (row_start := buffer.find(row_tag, 0, end)) >= 0:
                yield _unescape(buffer[row_start:end].decode())
            buffer, size = buffer[end:], size - end


def _unescape(xml: str) -> str:
    return (
        _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), xml)
        if "_x" in xml
        else xml
    )
