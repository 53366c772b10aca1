"""From page text to typed fields. All of it is native expressions and needs no shuffle.

Each `extract_*` operator reads the column `text` and adds its own columns, so they chain, and
they work on streams as well. Only a rule's leftmost match counts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    regexp_extract,
    struct,
    upper,
    when,
)

from docledger import presets
from docledger.functions.addresses import extract_address
from docledger.functions.names import is_accepted
from docledger.functions.text import (
    clean_text,
    parse_day_first_date,
    parse_grouped_int,
    unicode_pattern,
)
from docledger.operators.constraints import violates_any_limit, build_limit_checks
from docledger.presets import DELIVERY_NOTE, PageRules
from docledger.schemas import HEADER_FIELDS, NOTE_FIELDS, PAGE_KEY


def _extract_first_match(pattern: str) -> Column:
    """The leftmost match, or empty text. The page is searched once; groups come from the cut."""
    return regexp_extract("text", unicode_pattern(pattern), 0)


def _make_group_extractor(cut: str, pattern: str) -> Callable[[int], Column]:
    return lambda group: regexp_extract(cut, unicode_pattern(pattern), group)


def _add_fields(pages: DataFrame, cuts: DataFrame, fields: Column) -> DataFrame:
    """Add a struct's fields as columns.

    Going through a generator keeps the optimizer from copying the searches into every later
    filter and join condition that mentions a field.
    """
    return cuts.select(*pages.columns, inline(array(fields)))


def extract_header(pages: DataFrame, rules: PageRules = DELIVERY_NOTE) -> DataFrame:
    """Add `doc_number`, `doc_type` and `doc_date`: all three, or none if one is unusable."""
    group = _make_group_extractor("_cut", rules.header)
    cuts = pages.withColumn("_cut", _extract_first_match(rules.header)).withColumns(
        {
            "doc_number": parse_grouped_int(group(1)),
            "doc_type": upper(group(2)),
            "doc_date": parse_day_first_date(group(3)),
        }
    )
    usable = expr("doc_number is not null and doc_date is not null")
    return _add_fields(pages, cuts, when(usable, struct(*HEADER_FIELDS)))


def extract_consignee(pages: DataFrame, rules: PageRules = DELIVERY_NOTE) -> DataFrame:
    """Add `layout`, `company` and `site`, from the right-hand address or else the left-hand one."""
    found = coalesce(*(extract_address("text", layout) for layout in rules.addresses))
    cleaned = (
        clean_text(col(f"_cut.{part}")).alias(part) for part in ("company", "site")
    )
    return _add_fields(
        pages, pages.withColumn("_cut", found), struct("_cut.layout", *cleaned)
    )


def extract_quantity(pages: DataFrame, rules: PageRules = DELIVERY_NOTE) -> DataFrame:
    """Add `quantity`, a whole number of litres or kilograms."""
    quantity = parse_grouped_int(_make_group_extractor("text", rules.quantity)(1))
    return _add_fields(pages, pages, struct(quantity.alias("quantity")))


def extract_plate(pages: DataFrame, rules: PageRules = DELIVERY_NOTE) -> DataFrame:
    """Add `plate` in upper case, not yet compared with the fleet."""
    plate = when(
        col("_cut") != "", upper(_make_group_extractor("_cut", rules.plate)(1))
    )
    cuts = pages.withColumn("_cut", _extract_first_match(rules.plate))
    return _add_fields(pages, cuts, struct(plate.alias("plate")))


def extract_fields(pages: DataFrame, rules: PageRules = DELIVERY_NOTE) -> DataFrame:
    """Apply all four rules, whichever of them fail."""
    for extract in (extract_header, extract_consignee, extract_quantity, extract_plate):
        pages = extract(pages, rules)
    return pages


def first_error() -> Column:
    """The code of the first rule that failed, over the columns of `extract_fields`."""
    return (
        when(col("doc_number").isNull(), presets.HEADER_ERROR)
        .when(col("company").isNull(), presets.CONSIGNEE_ERROR)
        .when(col("quantity").isNull(), presets.QUANTITY_ERROR)
        .when(col("plate").isNull(), presets.PLATE_ERROR)
        .when(violates_any_limit(), presets.LIMIT_ERROR)
    )


def parse_pages(pages: DataFrame, rules: PageRules = DELIVERY_NOTE) -> DataFrame:
    """Replace `text` with the eight business fields and `error`.

    A value beyond the limits of the store becomes null, so that the rest of the page can still
    be kept in quarantine. `error` is null exactly if all eight fields have a value.
    """
    limits = build_limit_checks().items()
    storable = {field: when(~broken, col(field)) for field, (_, broken) in limits}
    derived = {"delivery_date": col("doc_date"), "error": first_error()}
    kept = [column for column in pages.columns if column != "text"]
    parsed = extract_fields(pages, rules).withColumns(storable | derived)
    return parsed.select(*kept, *NOTE_FIELDS, "error")


def filter_accepted_sources(rows: DataFrame) -> DataFrame:
    """The files or pages whose `source` is a name that a run takes."""
    return rows.filter(is_accepted(col("source")))


def deduplicate_pages(rows: DataFrame) -> DataFrame:
    """Drop the copies of a page. Done after extraction, it shuffles fields instead of texts."""
    return rows.dropDuplicates(list(PAGE_KEY))
