"""In-memory PDF readers that extract page text and export single pages.

`PlainPdf` has no dependencies. It reads the output of basic print software: a classic
cross-reference table, and pages with one Windows-1252 string per line. `PdfiumPdf` reads any
PDF but requires `pypdfium2` on the executors. Both raise ValueError on a corrupt file.
`PlainPdf` also raises it on unsupported text operators, rather than silently dropping text.
"""

import codecs
import io
import re
import zlib

_OBJECT_REF_PATTERN = re.compile(rb"(\d+)\s+\d+\s+R\b")
_KIDS_PATTERN = re.compile(rb"/Kids\s*\[([^\]]*)\]")
_CONTENTS_PATTERN = re.compile(rb"/Contents\s*(\[[^\]]*\]|\d+\s+\d+\s+R)")
_LENGTH_PATTERN = re.compile(rb"/Length\s+(\d+)(\s+\d+\s+R)?")
_OBJECT_PATTERN = re.compile(rb"\s*\d+\s+\d+\s+obj(.*?)(?:endobj|(stream)\r?\n)", re.S)
_XREF_PATTERN = re.compile(rb"\s*xref(.*?)trailer(.*?)startxref", re.S)
_XREF_LINE_PATTERN = re.compile(rb"(\d+) +(\d+)(?: +([nf]))?")
_EOF_PATTERN = re.compile(rb"startxref\s+(\d+)\s+%%EOF[\s\0]*\Z")
_PAREN_PATTERN = re.compile(rb"\\.|[()]", re.S)
_SHOW_TEXT_PATTERN = re.compile(rb"\(\)\s*Tj")
_UNSUPPORTED_TEXT_PATTERN = re.compile(rb"""[()'"]|T[jJ]""")
_ESCAPE_PATTERN = re.compile(rb"\\(?:([0-7]{1,3})|\r\n?|\n|(.))")
_CONTROL_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}
# Python's codec rejects the five unassigned bytes, which Windows maps to control characters.
_WINDOWS_1252 = "".join(
    bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(256)
)


def _require_match(match: re.Match | None) -> re.Match:
    if not match:
        raise ValueError("malformed PDF")
    return match


def _unescape(escape: re.Match) -> bytes:
    octal, character = escape.groups(b"")
    return (
        bytes([int(octal, 8) & 0xFF])
        if octal
        else _CONTROL_ESCAPES.get(character, character)
    )


def _extract_text(operators: bytes) -> str:
    # Segments alternate between operators and string literal contents.
    segments, start, depth = [], 0, 0
    for paren in _PAREN_PATTERN.finditer(operators):
        depth_delta = (paren[0] == b"(") - (paren[0] == b")")
        depth += depth_delta
        if (depth_delta, depth) in ((1, 1), (-1, 0)):
            segments.append(operators[start : paren.start()])
            start = paren.end()
    if depth or _UNSUPPORTED_TEXT_PATTERN.search(
        _SHOW_TEXT_PATTERN.sub(b" ", b"()".join([*segments[::2], operators[start:]]))
    ):
        raise ValueError(
            "the page shows text in a way that this reader does not decode"
        )
    lines = b"\r\n".join([*segments[1::2], b""])
    return codecs.charmap_decode(
        _ESCAPE_PATTERN.sub(_unescape, lines), "strict", _WINDOWS_1252
    )[0]


class PlainPdf:
    """Reader for PDFs with a classic cross-reference table and uncompressed or deflated pages."""

    def __init__(self, content: bytes):
        if not content.startswith(b"%PDF-"):
            raise ValueError("not a PDF")
        self._content = content
        self._offsets: dict[int, int] = {}
        eof_match = self._at(_EOF_PATTERN, max(content.rfind(b"startxref"), 0))
        trailer = self._read_cross_references(int(eof_match[1]))
        catalog, _ = self._object(
            int(_require_match(re.search(rb"/Root\s+(\d+)", trailer))[1])
        )
        self._paths = self._walk(
            int(_require_match(re.search(rb"/Pages\s+(\d+)", catalog))[1])
        )

    def texts(self, pages: slice = slice(None)) -> list[str]:
        """Return each selected page's text as CRLF-terminated lines, decompressing no other page."""
        if not self._paths:
            raise ValueError("the PDF has no page")
        return [_extract_text(self._operators(path[-1])) for path in self._paths[pages]]

    def page_file(self, page: int) -> bytes:
        """Export one page as a PDF, including the ancestors it may inherit fonts and size from."""
        path = self._paths[page - 1]
        child_by_parent = dict(zip(path, path[1:]))
        queue, renumbered = [path[0]], {path[0]: 2}

        def remap_reference(ref: re.Match) -> bytes:
            if (object_id := int(ref[1])) not in renumbered:
                renumbered[object_id] = len(renumbered) + 2
                queue.append(object_id)
            return b"%d 0 R" % renumbered[object_id]

        bodies = [b"<< /Type /Catalog /Pages 2 0 R >>"]
        for object_id in queue:
            try:
                header, stream = self._object(object_id)
            except ValueError:
                # The page's text is still useful even if a font or image is corrupt.
                header, stream = b"null", None
            if object_id in child_by_parent:
                header = _KIDS_PATTERN.sub(
                    b"/Kids [%d 0 R]" % child_by_parent[object_id], header
                )
                header = re.sub(rb"/Count\s+\d+", b"/Count 1", header)
            header = _OBJECT_REF_PATTERN.sub(remap_reference, header)
            bodies.append(
                header
                if stream is None
                else b"%s\nstream\n%s\nendstream" % (header, stream)
            )

        content = bytearray(b"%PDF-1.4\n")
        xref_table = b"0000000000 65535 f \n"
        for object_id, body in enumerate(bodies, start=1):
            xref_table += b"%010d 00000 n \n" % len(content)
            content += b"%d 0 obj\n%s\nendobj\n" % (object_id, body)
        size = len(bodies) + 1
        trailer = b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n" % (
            size,
            len(content),
        )
        return (
            bytes(content) + b"xref\n0 %d\n" % size + xref_table + trailer + b"%%EOF\n"
        )

    def _at(self, pattern: re.Pattern, offset: int) -> re.Match:
        return _require_match(
            pattern.match(self._content, min(offset, len(self._content)))
        )

    def _read_cross_references(self, offset: int) -> bytes:
        """Record each object's byte offset, newest xref section first, and return the trailers."""
        trailers = b""
        while True:
            xref_table, trailer = self._at(_XREF_PATTERN, offset).groups()
            object_id = 0
            for first_field, _, entry_type in _XREF_LINE_PATTERN.findall(xref_table):
                if entry_type == b"n":
                    self._offsets.setdefault(object_id, int(first_field))
                object_id = object_id + 1 if entry_type else int(first_field)
            trailers += trailer
            prev_match = re.search(rb"/Prev\s+(\d+)", trailer)
            if not prev_match or int(prev_match[1]) >= offset:
                return trailers
            offset = int(prev_match[1])

    def _head(self, object_id: int) -> re.Match:
        return self._at(
            _OBJECT_PATTERN, self._offsets.get(object_id, len(self._content))
        )

    def _object(self, object_id: int) -> tuple[bytes, bytes | None]:
        """Return an object's dictionary or value, and its raw stream if it has one."""
        header = self._head(object_id)
        if not header[2]:
            return header[1].strip(), None
        length, is_indirect = _require_match(_LENGTH_PATTERN.search(header[1])).groups()
        size = int(self._head(int(length))[1] if is_indirect else length)
        return header[1].strip(), self._content[header.end() : header.end() + size]

    def _walk(self, root: int) -> list[tuple[int, ...]]:
        """Return the path of object IDs from the page tree root to each page, in reading order."""
        paths, stack, seen = [], [(root,)], set()
        while stack:
            path = stack.pop()
            if path[-1] in seen:
                raise ValueError("the page tree has a loop")
            seen.add(path[-1])
            if kids := _KIDS_PATTERN.search(self._head(path[-1])[1]):
                stack.extend(
                    (*path, int(kid))
                    for kid in reversed(_OBJECT_REF_PATTERN.findall(kids[1]))
                )
            else:
                paths.append(path)
        return paths

    def _operators(self, page_object: int) -> bytes:
        contents = _CONTENTS_PATTERN.search(self._head(page_object)[1])
        refs = _OBJECT_REF_PATTERN.findall(contents[1]) if contents else []
        return b"\n".join(self._inflated(int(ref)) for ref in refs)

    def _inflated(self, object_id: int) -> bytes:
        header, stream = self._object(object_id)
        if stream is None:
            raise ValueError("the page's content is no stream")
        try:
            return zlib.decompress(stream) if b"/Filter" in header else stream
        except zlib.error as error:
            raise ValueError(
                "the page's content is not deflated or is damaged"
            ) from error


class PdfiumPdf:
    """General-purpose PDF reader backed by PDFium, with the same interface as `PlainPdf`."""

    def __init__(self, content: bytes):
        import pypdfium2

        self._library = pypdfium2
        try:
            self._document = pypdfium2.PdfDocument(content)
        except pypdfium2.PdfiumError as error:
            raise ValueError("malformed PDF") from error

    def texts(self, pages: slice = slice(None)) -> list[str]:
        if not len(self._document):
            raise ValueError("the PDF has no page")
        try:
            selected_pages = (
                self._document[index] for index in range(len(self._document))[pages]
            )
            texts = [page.get_textpage().get_text_bounded() for page in selected_pages]
        except self._library.PdfiumError as error:
            raise ValueError("malformed PDF") from error
        return [text and f"{text}\r\n" for text in texts]

    def page_file(self, page: int) -> bytes:
        page_pdf = self._library.PdfDocument.new()
        content = io.BytesIO()
        page_pdf.import_pages(self._document, [page - 1])
        page_pdf.save(content)
        return content.getvalue()


PdfReader = type[PlainPdf] | type[PdfiumPdf]
