"""Finding an address on a page in one pass over its lines, in native expressions.

Company and town may each run over several lines, and the longest reading counts. A regular
expression finds that by trying every pair of lines, so a page of sales terms takes it seconds. Here
the lines are read once, from the last to the first. What a line may be part of, together with what
could begin on the line below it, says what can begin on this one.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import expr

from docledger.functions.text import sql_string_literal, unicode_pattern
from docledger.presets import AddressLayout

_END_LINES_SCHEMA = "struct<company int, town int>"
# For each part that could start on a line, the numbers of the last lines it would then have.
_PARSE_STATE_FIELDS = {
    "rest_of_town": "int",
    "town": "int",
    "street_and_town": "int",
    "rest_of_address": _END_LINES_SCHEMA,
    "address": _END_LINES_SCHEMA,
    "topmost": f"struct<label int, ends {_END_LINES_SCHEMA}>",
}
# Line number `n`, which has kept its carriage return.
_CURRENT_LINE_SQL = "element_at(lines, n)"


def extract_address(text: str, layout: AddressLayout) -> Column:
    """A column's first address of a layout, as `layout`, `company` and `site` are printed, or null.

    The company takes as many lines as leave room for the rest, and then the town does.
    """
    label = re.escape(layout.label)
    usual = _single_line_parts_pattern(layout)
    leaves_no_choice = _regex_literal(
        rf"\A(?>(?s:.*?){label}){usual}(?!(?s:.*){layout.province}\r\n)"
    )
    company, site = (
        f"regexp_extract({text}, {_regex_literal(label + usual)}, {n})" for n in (1, 2)
    )
    return expr(f"""
        case when not contains({text}, {sql_string_literal(layout.label)}) then null
             when {text} rlike {leaves_no_choice}
             then struct({sql_string_literal(layout.name)} as layout, {company} as company, {site} as site)
             else {_reverse_scan_sql(text, layout)} end
        """)


def _single_line_parts_pattern(layout: AddressLayout) -> str:
    """A pattern for what follows the label if each part of the address has one line.

    If no later line ends like a town, as on most pages, there is no other reading to look for.
    """
    first = r"\r\n" if layout.label_ends_line else r"[^\n]+\r\n"
    street = r"[^\n]+\r\n" if layout.has_street else ""
    company, town = (rf"([{chars}&&[^\n]]+)" for chars in (layout.company, layout.town))
    return (
        rf"{first}{company}\r\n{street}(?:{layout.postcode}){town}{layout.province}\r\n"
    )


def _reverse_scan_sql(text: str, layout: AddressLayout) -> str:
    """SQL that reads the lines from the last that could end a town up to the first label."""
    label = sql_string_literal(layout.label)
    to_last_town = _regex_literal(rf"(?s)\A.*{layout.province}\r(?=\n)")
    stretch = (
        f"regexp_extract(substr({text}, instr({text}, {label})), {to_last_town}, 0)"
    )
    nothing = ", ".join(
        f"cast(null as {kind}) as {part}" for part, kind in _PARSE_STATE_FIELDS.items()
    )
    return rf"""transform(array(split({stretch}, '\n')), lines -> aggregate(
        sequence(size(lines), 1, -1),
        struct({nothing}),
        (below, n) -> {_parse_step_sql(layout)},
        top -> {_fields("top.topmost", layout)}))[0]"""


def _parse_step_sql(layout: AddressLayout) -> str:
    """SQL for the `_PARTS` of a line, from those of the line `below`."""

    def is_all(pattern: str) -> str:
        whole = _regex_literal(rf"\A{pattern}\z")
        return f"{_CURRENT_LINE_SQL} rlike {whole}"

    def town(opening: str, least: int) -> str:
        start = f"(?:{opening}){layout.town}"
        is_last = is_all(rf"{start}{{{least},}}{layout.province}\r")
        runs_on = f"below.rest_of_town is not null and {is_all(start + '*+')}"
        return f"case when {runs_on} then below.rest_of_town when {is_last} then n end"

    def company(may_end: str) -> str:
        rest = "below.street_and_town" if layout.has_street else "below.town"
        has_end = (
            f"(below.rest_of_address is not null or {rest} is not null and {may_end})"
        )
        ends = f"coalesce(below.rest_of_address, struct(n as company, {rest} as town))"
        return f"if({has_end} and {is_all(layout.company + '*+')}, {ends}, null)"

    is_closed = rf"endswith({_CURRENT_LINE_SQL}, '\r')"
    has_text = rf"{is_closed} and {_CURRENT_LINE_SQL} != '\r'"
    label = _regex_literal(
        re.escape(layout.label) + (r"\r\z" if layout.label_ends_line else "(?s:..)")
    )
    announces = f"below.address is not null and {is_closed} and {_CURRENT_LINE_SQL} rlike {label}"
    return f"""struct(
        {town("", least=0)} as rest_of_town,
        {town(layout.postcode, least=1)} as town,
        if({has_text}, below.town, null) as street_and_town,
        {company(is_closed)} as rest_of_address,
        {company(has_text)} as address,
        if({announces}, struct(n as label, below.address as ends), below.topmost) as topmost)"""


def _fields(found: str, layout: AddressLayout) -> str:
    def after(line: str, last: str) -> str:
        return rf"array_join(slice(lines, {line} + 1, {last} - ({line})), '\n')"

    town = after(
        f"{found}.ends.company + {int(layout.has_street)}", f"{found}.ends.town"
    )
    bare_town = _regex_literal(rf"(?s)\A(?:{layout.postcode})(.+){layout.province}\r\z")
    return f"""if({found} is null, null, struct(
        {sql_string_literal(layout.name)} as layout,
        {after(f"{found}.label", f"{found}.ends.company")} as company,
        regexp_extract({town}, {bare_town}, 1) as site))"""


def _regex_literal(pattern: str) -> str:
    return sql_string_literal(unicode_pattern(pattern))
