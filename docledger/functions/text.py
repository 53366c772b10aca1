"""Parse typed values from text. Invalid input yields null instead of raising an error."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    upper,
    when,
)

# Java's `\w` is ASCII-only by default, and also matches combining marks in Unicode mode.
_UNICODE_CLASSES = {r"\w": r"[\p{L}\p{N}_]", r"\s": r"\p{IsWhite_Space}"}


def quoted(column: str) -> str:
    """Quote a column name that may contain dots or backticks."""
    return "`" + column.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(array(value), lambda x: body(x))[0]


def unicode_pattern(pattern: str) -> str:
    r"""Make `\w` and `\s` Unicode-aware in a Spark regex. `\d` still matches only 0-9."""
    return re.sub(
        r"\\.", lambda escape: _UNICODE_CLASSES.get(escape[0], escape[0]), pattern
    )


def regex_group(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match. Returns null, not an empty string, on no match."""
    return when(text.rlike(pattern), regexp_extract(text, pattern, group))


def clean_text(text: Column) -> Column:
    """Uppercase and strip surrounding whitespace. `trim` would leave line breaks and tabs."""
    return regexp_replace(upper(text), unicode_pattern(r"\A\s+|(?<!\s)\s+\z"), "")


def parse_grouped_int(digits: Column) -> Column:
    """Parse an integer with dots as thousands separators, e.g. `1.234` as 1234."""
    return replace(digits, lit(".")).try_cast("int")


def parse_unsigned_int(text: Column) -> Column:
    """Parse a digits-only string. A plain cast would also accept signs and whitespace."""
    return regexp_extract(text, r"\A\d+\z", 0).try_cast("int")


def parse_iso_date(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd` date in year 1 or later."""
    return regexp_extract(text, r"\A(?!0000)\d{4}-\d{2}-\d{2}\z", 0).try_cast("date")


def parse_day_first_date(text: Column) -> Column:
    """Parse a valid `dd/MM/yyyy` date in year 1 or later."""
    return parse_iso_date(array_join(reverse(split(text, "/")), "-"))
