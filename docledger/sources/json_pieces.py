"""Split a JSON array into independently parseable fragments without parsing it.

A boundary is a comma between two top-level elements. Each fragment is padded with empty objects to
form an array. The file is a valid array if and only if every fragment is, wherever it was split.
"""

import json
import math
import re
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_CHUNK_BYTES = 1 << 20
_IS_MARK = np.isin(np.arange(256), list(b'",[]{}'))
_DEPTH_STEP = np.isin(np.arange(256), list(b"[{")) * 1 - np.isin(
    np.arange(256), list(b"]}")
)

# Matches an array of flat objects in which no token exceeds the length limits of Spark's parser.
_GAP = rb'[^"{}\[\]]{0,900}+'
_SHORT_TEXT = rb'"[^"]{0,9000}+"'
_PLAIN = re.compile(
    rb"\s*+\[\s*+(?:\{%s(?:%s%s)*+\}[\s,]*+)*+\]\s*+" % (_GAP, _SHORT_TEXT, _GAP)
)
_TOKEN = re.compile(r'"(?:[^"\\]++|\\.?)*+"?|[^"{}\[\]]++|.', re.DOTALL)


class ParserPosition(NamedTuple):
    """A byte offset in a file and the parser state at that offset."""

    offset: int
    in_string: bool
    depth: int


def summarise_range(file: pa.NativeFile, start: int, stop: int) -> tuple[int, int, int]:
    """Return a range's quote count and its depth deltas when starting outside and inside a string."""
    quote_count, depth_deltas = 0, np.zeros(2)
    for _, chars in _scan_structural_chars(file, start, stop):
        is_quote = chars == ord('"')
        depth_deltas += np.bincount(
            (quote_count + is_quote.cumsum()) % 2, _DEPTH_STEP[chars], minlength=2
        )
        quote_count += int(is_quote.sum())
    return quote_count, int(depth_deltas[0]), int(depth_deltas[1])


def read_json_fragment(
    file: pa.NativeFile, start: ParserPosition, stop: ParserPosition
) -> bytes:
    """Read from a range's first boundary (or file start) to the first past its end, as an array."""
    size = file.size()
    start_offset = _find_next_boundary(file, start, stop.offset) if start.offset else 0
    if start_offset == stop.offset:
        return b"[]"
    end_offset = _find_next_boundary(file, stop, size)
    text = file.read_at(max(end_offset - start_offset, 0), start_offset)
    return (
        (b"[{}" if start_offset else b"")
        + text
        + (b",{}]" if end_offset < size else b"")
    )


def _find_next_boundary(
    file: pa.NativeFile, position: ParserPosition, limit: int
) -> int:
    start, quote_count, depth = position
    for offsets, chars in _scan_structural_chars(file, start, limit):
        is_quote = chars == ord('"')
        outside_string = (quote_count + is_quote.cumsum()) % 2 == 0
        depth_deltas = _DEPTH_STEP[chars] * outside_string
        boundaries = offsets[
            outside_string & (chars == ord(",")) & (depth + depth_deltas.cumsum() == 1)
        ]
        if len(boundaries):
            return int(boundaries[0])
        quote_count = quote_count + is_quote.sum()
        depth = depth + depth_deltas.sum()
    return limit


def _scan_structural_chars(
    file: pa.NativeFile, start: int, stop: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the offsets and byte values of brackets, commas and unescaped quotes for each chunk."""
    escaped = start < stop and _is_escaped(file, start)
    for offset in range(start, stop, _CHUNK_BYTES):
        chunk = file.read_at(min(_CHUNK_BYTES, stop - offset), offset)
        chunk = _mask_escapes(b"\\" * escaped + chunk)[escaped:]
        escaped = chunk.endswith(b"\\")
        data = np.frombuffer(chunk, np.uint8)
        indices = np.flatnonzero(_IS_MARK[data])
        yield offset + indices, data[indices]


def _is_escaped(file: pa.NativeFile, offset: int) -> bool:
    """Return whether the offset is preceded by an odd number of backslashes."""
    while offset:
        preceding = file.read_at(min(offset, 64), max(offset - 64, 0))
        if (backslash_count := len(preceding) - len(preceding.rstrip(b"\\"))) < 64:
            return backslash_count % 2 == 1
        offset -= 64
    return False


def _mask_escapes(text: bytes) -> bytes:
    return (
        text.replace(b"\\\\", b"  ").replace(b'\\"', b"  ") if b"\\" in text else text
    )


def normalise_json_array(piece: bytes, fields: Collection[str]) -> bytes | None:
    """Normalise a fragment so Spark accepts it if and only if valid. Return None if found invalid.

    Spark's parser ignores content after an array and rejects some valid arrays, such as those that
    mix numbers and objects. These are reduced to their objects' scalar values for `fields`.
    """
    if _PLAIN.fullmatch(_mask_escapes(piece)):
        return piece
    try:
        try:
            array = _parse_json(piece.decode())
        except RecursionError:
            array = _parse_json(_nullify_nested_values(piece.decode()))
    except ValueError:
        return None
    if not isinstance(array, list):
        return None

    def select_scalar_fields(entry: dict) -> dict:
        return {
            k: v
            for k, v in entry.items()
            if k in fields and not isinstance(v, list | dict)
        }

    return json.dumps(
        [select_scalar_fields(entry) for entry in array if isinstance(entry, dict)]
    ).encode()


def _parse_json(text: str) -> object:
    def parse_float(digits: str) -> float | None:
        return float(digits) if math.isfinite(float(digits)) else None

    def parse_int(digits: str) -> float | None:
        return int(digits) if len(digits) <= 20 else parse_float(digits)

    # `int` rejects NaN and Infinity, which are not valid JSON.
    return json.loads(
        text, parse_float=parse_float, parse_int=parse_int, parse_constant=int
    )


def _nullify_nested_values(text: str) -> str:
    """Replace arrays and objects nested in an element with null, validating innermost first."""
    stack: list[list[str]] = [[]]
    for token in map(re.Match.group, _TOKEN.finditer(text)):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            value = "".join(stack.pop())
            if len(stack) > 2:
                _parse_json(value)
                value = " null "
            stack[-1].append(value)
    if len(stack) > 1:
        raise ValueError("a bracket is not closed")
    return "".join(stack[0])
