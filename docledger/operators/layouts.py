"""Report the layouts that extraction rules miss and how many notes broader rules would recover.

A failed page is described by the shape of the text in each section where a rule failed, such as
`plate: XX XXXXX`. Pages that differ only in their values have the same shapes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    regexp_replace,
    struct,
    when,
)

from docledger.functions.text import regex_group, unicode_pattern
from docledger.operators.constraints import build_limit_checks
from docledger.operators.extraction import (
    deduplicate_pages,
    extract_fields,
    first_error,
)
from docledger.presets import DELIVERY_NOTE
from docledger.schemas import PAGE_KEY

ABSENT, UNUSABLE = "absent", "unusable value"

# Permissive patterns that locate the text each rule should have matched.
_HEADER = r"(?im)^(.*d\.?d\.?t\b.*\d.*)"
_RIGHT_ADDRESS = r"(?i)luogo di consegna.*\R(.*)\R.*\R(.*)"
_LEFT_ADDRESS = r"(?i)luogo di partenza.*\R(.*)\R(.*)"
_QUANTITY = r"(?i)prezzo\R.*?\b(\p{L}{1,2}\h*\d[\d.,]*)"
_PLATE = r"(?im)peso soggetto accisa\s+(?=.*\d)(.{5,9})$"

# Replacements that normalize each match to its shape, preserving the details a rule is strict about.
_ACCENTS = (r"\p{M}", "<accent>")
_HEADER_SHAPE = [(r"/\p{L}[\p{L}\d]\b", "/AA"), (r"\d[\d.]*", "9")]
_COMPANY_SHAPE = [(r"[\p{L}\p{N}\h_.&'/-]+", "name"), _ACCENTS]
_TOWN_SHAPE = [
    (r"\h\(?\w\w\)?\z", ""),
    (r"\p{L}[\p{L}\h'-]*", "town"),
    (r"\d", "9"),
    _ACCENTS,
]
_QUANTITY_SHAPE = [
    (r"\A(L|KG)\b", "unit"),
    (r",(?!0+\z)\d+", ",fraction"),
    (r"(?<![,\d])\d[\d.]*", "9"),
]
_PLATE_SHAPE = [(r"[\p{L}\p{N}]", "X")]


def _extract_shape(
    search_pattern: str, replacements: list[tuple[str, str]], group: int = 1
) -> Column:
    shape = regex_group(col("text"), search_pattern, group)
    for pattern, replacement in replacements:
        shape = regexp_replace(shape, pattern, replacement)
    return shape


def _extract_address_shape(side: str, pattern: str) -> Column:
    company = _extract_shape(pattern, _COMPANY_SHAPE, 1)
    town = _extract_shape(pattern, _TOWN_SHAPE, 2)
    return concat(lit(f"{side} / "), company, lit(" / "), town)


def _failure_shapes() -> Column:
    """Build an array with a `section: shape` entry for each failed rule and limit violation."""
    text = col("text")

    def mark_unusable(rule: str) -> Column:
        return when(text.rlike(unicode_pattern(rule)), UNUSABLE)

    def describe_failure(section: str, field: str, *shapes: Column) -> Column:
        shape = coalesce(*shapes, lit(ABSENT))
        return when(col(field).isNull(), concat(lit(f"{section}: "), shape))

    header = DELIVERY_NOTE.header
    quantity = DELIVERY_NOTE.quantity
    address_shapes = _extract_address_shape(
        "right", _RIGHT_ADDRESS
    ), _extract_address_shape("left", _LEFT_ADDRESS)
    failures = array(
        describe_failure(
            "header",
            "doc_number",
            mark_unusable(header),
            _extract_shape(_HEADER, _HEADER_SHAPE),
        ),
        describe_failure("address", "company", *address_shapes),
        describe_failure(
            "quantity",
            "quantity",
            mark_unusable(quantity),
            _extract_shape(_QUANTITY, _QUANTITY_SHAPE),
        ),
        describe_failure("plate", "plate", _extract_shape(_PLATE, _PLATE_SHAPE)),
        *(
            when(is_violated, f"{field}: {UNUSABLE}")
            for field, (_, is_violated) in build_limit_checks().items()
        ),
    )
    return (
        when(text.isNull() | ~text.rlike(r"\S"), array(lit(f"text: {ABSENT}")))
        .when(text.contains("\n") & ~text.contains("\r\n"), array(lit("line ends: LF")))
        .otherwise(array_compact(failures))
    )


def summarize_failed_layouts(pages: DataFrame) -> DataFrame:
    """Group the pages that fail extraction by layout, with an example of each.

    A layout is `recoverable` if its pages have a plausible value in every failed section, so
    broader rules could extract them. Other layouts need manual entry or a rescan.
    """
    failed_pages = (
        extract_fields(pages)
        .withColumn("error", first_error())
        .filter("error is not null")
    )
    layout = array_join(_failure_shapes(), " | ").alias("layout")
    return (
        deduplicate_pages(failed_pages.select(*PAGE_KEY, "error", layout))
        .groupBy("layout", "error")
        .agg(
            count("*").alias("pages"),
            count_distinct("source").alias("files"),
            (~col("layout").rlike(f": ({ABSENT}|{UNUSABLE})")).alias("recoverable"),
            F.min(struct(*PAGE_KEY))["source"].alias("example_source"),
            F.min(struct(*PAGE_KEY))["page"].alias("example_page"),
        )
    )
