"""Format and parse log messages, which are free text with embedded keys."""

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import expr, format_string, lit, nullif, regexp_extract, when

from docledger.functions.text import parse_iso_date, parse_unsigned_int, regex_group
from docledger.presets import DISCARD, GAP, MESSAGE_TEXTS, MISSING_VALUE, WARNING


def _pieces(kind: str) -> list[tuple[str, str | None]]:
    """Split a message template into (literal text, following field name) pairs."""
    return [
        (literal, field)
        for literal, field, _, _ in Formatter().parse(MESSAGE_TEXTS[kind])
    ]


def format_message(kind: str) -> Column:
    """Render a message template, filling each field from the column of the same name."""
    fields = [field for _, field in _pieces(kind) if field]
    values = (expr(f"coalesce(string({field}), '{MISSING_VALUE}')") for field in fields)
    return format_string(
        MESSAGE_TEXTS[kind].format_map(dict.fromkeys(fields, "%s")), *values
    )


def _message_pattern(kind: str) -> str:
    """Build a regex that matches a full message, with one non-greedy group per field."""
    parts = (
        re.escape(literal) + ("(.*?)" if field else "")
        for literal, field in _pieces(kind)
    )
    return rf"(?s)\A{''.join(parts)}\z"


def _extract_raw_fields(kind: str, text: Column) -> dict[str, Column]:
    """Extract fields as raw strings. All are empty if the text does not match the template."""
    fields = [field for _, field in _pieces(kind) if field]
    return {
        field: regexp_extract(text, _message_pattern(kind), n)
        for n, field in enumerate(fields, 1)
    }


def parse_discard_fields(text: Column) -> dict[str, Column]:
    """Parse the page, error and header fields of a discard message. All are null for other text."""
    raw_fields = _extract_raw_fields(DISCARD, text)
    is_discard = text.rlike(_message_pattern(DISCARD))
    return {
        "doc_number": parse_unsigned_int(raw_fields["doc_number"]),
        "doc_type": when(
            is_discard, nullif(raw_fields["doc_type"], lit(MISSING_VALUE))
        ),
        "doc_date": parse_iso_date(raw_fields["doc_date"]),
        "error": when(is_discard, raw_fields["error"]),
        "source": when(is_discard, raw_fields["source"]),
        "page": parse_unsigned_int(raw_fields["page"]),
    }


def parse_gap_fields(text: Column) -> dict[str, Column]:
    """Parse `doc_number` and `year` from a gap alert. Each is null if not an unsigned integer."""
    return {
        field: parse_unsigned_int(value)
        for field, value in _extract_raw_fields(GAP, text).items()
    }


def extract_warning_plate(text: Column) -> Column:
    """Extract the plate from a warning, even if the message is truncated."""
    (prefix, _), (suffix, _), *_ = _pieces(WARNING)
    return regex_group(text, rf"(?s)\A{re.escape(prefix)}(.*?){re.escape(suffix)}")
