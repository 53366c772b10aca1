"""Audits of source files and their pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from docledger.functions import names
from docledger.operators.alerts import parse_discard_messages, get_open_discards
from docledger.operators.duplicates import with_year
from docledger.operators.joins import (
    flag_matches,
    lookup_join,
    range_join,
    aggregate_matching_keys,
)
from docledger.operators.sequences import (
    find_missing_ranges,
    number_bit,
    build_number_bitmaps,
    with_neighbours,
)
from docledger.schemas import PAGE_KEY
from docledger.session import materialize_to_scratch


def classify_sources(pages: DataFrame) -> DataFrame:
    """Return each source file's acceptance status, originating batch and page count."""
    source = col("source")
    return (
        pages.groupBy("source")
        .agg(count_distinct("page").alias("pages"))
        .select(
            "source",
            names.is_accepted(source).alias("accepted"),
            names.suffix_count(source).alias("suffixes"),
            names.canonical_name(source).alias("canonical_name"),
            names.batch_name(source).alias("batch_name"),
            "pages",
        )
    )


def reconcile_pages(deliveries: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each file's recorded, discarded and unaccounted pages, up to its last known page."""
    recorded = deliveries.select(*PAGE_KEY, lit(True).alias("recorded"))
    discarded = parse_discard_messages(messages).select(
        *PAGE_KEY, lit(False).alias("recorded")
    )
    bitmaps = build_number_bitmaps(
        recorded.union(discarded).filter("source is not null and page >= 1"),
        "source",
        "page",
        bit_or(when(col("recorded"), number_bit("page")).otherwise(0)).alias(
            "recorded"
        ),
        F.min("page").alias("first_page"),
        F.max("page").alias("last_page"),
    )
    bitmaps = materialize_to_scratch(bitmaps, "pages")
    file_stats = bitmaps.groupBy("source").agg(
        F.min("first_page").alias("first_page"),
        F.max("last_page").alias("last_page"),
        F.sum(bit_count("recorded")).alias("recorded_pages"),
        F.sum(bit_count("bits")).alias("known_pages"),
    )
    first_gap = F.min("first_missing").alias("hole")
    first_gaps = find_missing_ranges(bitmaps, "source").groupBy("source").agg(first_gap)
    return file_stats.join(first_gaps, "source", "left").selectExpr(
        "source",
        "last_page",
        "recorded_pages",
        "known_pages - recorded_pages as discarded_pages",
        "last_page - known_pages as unaccounted_pages",
        "if(first_page > 1, 1, hole) as first_unaccounted",
    )


def suggest_headerless_numbers(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Suggest a document number for each open discard without one, using neighbouring pages.

    A number is suggested when the nearest recorded pages before and after the discard have the
    same year and number-to-page offset. `is_missing` is true if no delivery has that number.
    """
    headerless = get_open_discards(messages).filter("doc_number is null")
    headerless = materialize_to_scratch(
        headerless.select("id", *PAGE_KEY).dropna(), "headerless"
    )
    files = headerless.select("source").distinct()
    pages = with_year(deliveries).filter("page is not null").groupBy(*PAGE_KEY)
    pages = pages.agg(
        min_by("year", "id").alias("year"), _offset(min_by("doc_number", "id"))
    )
    page_ranges = _find_constant_offset_ranges(
        lookup_join(pages, files, ["source"], "left_semi")
    )
    suggestions = range_join(
        page_ranges, headerless, "source", "page", ("first", "last")
    )
    suggested_numbers = _with_suggested_number(
        suggestions.select(*PAGE_KEY, "year", "offset"), deliveries
    )
    return lookup_join(headerless, suggested_numbers, PAGE_KEY).selectExpr(
        "id as message_id", *PAGE_KEY, "suggested_number", "year", "is_missing"
    )


def find_misread_numbers(
    deliveries: DataFrame, tolerance: int = 20, page_radius: int = 3
) -> DataFrame:
    """Find deliveries whose document number is an outlier in their file and suggest a correction.

    A single number misread beyond the year's range creates a large gap, and every number in the
    gap raises an alert. Within a file, document and page numbers normally differ by a constant
    offset. For a note with a unique offset, the pages within `page_radius` vote on its number. It
    is reported if the winning number has at least two votes and differs from its own by more than
    `tolerance`. `is_missing` is true if no delivery has the suggested number.
    """
    group_keys = ["source", "year"]
    notes = with_year(deliveries).dropna(subset=PAGE_KEY)
    notes = notes.select("id", *group_keys, "page", _offset(col("doc_number")))
    outliers = (
        notes.groupBy(*group_keys, "offset")
        .agg(
            count("*").alias("notes"),
            F.min("id").alias("id"),
            F.min("page").alias("page"),
        )
        .filter("notes = 1")
        .selectExpr("id", *PAGE_KEY, "int(page + offset) as doc_number", "year")
    )
    steps = [step for step in range(-page_radius, page_radius + 1) if step]
    neighbours = outliers.withColumn("step", explode(lit(steps)))
    neighbours = neighbours.withColumn(
        "voter", col("page").cast("bigint") + col("step")
    )
    # Each page votes once, using the offset of its lowest-id delivery.
    page_offsets = notes.groupBy(*group_keys, col("page").cast("bigint").alias("voter"))
    page_offsets = page_offsets.agg(min_by("offset", "id").alias("offset"))
    rank = struct(-count("*"), F.min(F.abs("step")), "offset").alias("rank")
    misread_notes = (
        lookup_join(neighbours, page_offsets, [*group_keys, "voter"], "inner")
        .groupBy(*outliers.columns, "offset")
        .agg(count("*").alias("votes"), rank)
        .filter("votes >= 2")
        .groupBy(*outliers.columns)
        .agg(min_by("offset", "rank").alias("offset"))
        .filter(F.abs(expr("page + offset - doc_number")) > tolerance)
    )
    return _with_suggested_number(misread_notes, deliveries)


def _offset(doc_number: Column) -> Column:
    """Return document number minus page number, which is constant across consecutive notes."""
    return (doc_number.cast("bigint") - col("page")).alias("offset")


def _find_constant_offset_ranges(pages: DataFrame) -> DataFrame:
    """Return the page ranges whose recorded neighbours have the same year and offset."""

    def build_range(first: Column, last: Column, upper_prefix: str) -> Column:
        bounds = struct(first.alias("first"), last.alias("last"))
        neighbours_match = expr(
            f"before.year = {upper_prefix}year and before.offset = {upper_prefix}offset"
        )
        return when(neighbours_match & (first <= last), bounds)

    page = col("page").cast("bigint")
    preceding_gap = build_range(
        col("before.page").cast("bigint") + 1, page - 1, upper_prefix=""
    )
    current_page_range = build_range(page, page, upper_prefix="after.")
    return with_neighbours(pages, "source", "page", ["year", "offset"]).select(
        "source",
        "before.year",
        "before.offset",
        inline(array_compact(array(preceding_gap, current_page_range))),
    )


def _with_suggested_number(pages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Replace `offset` with `suggested_number`, and set `is_missing` if no delivery has it."""
    keys = "year", "suggested_number"
    suggested_number = expr("try_cast(page + offset as int)")
    suggestions = pages.withColumn("suggested_number", suggested_number).drop("offset")
    suggestions = materialize_to_scratch(suggestions, "suggestions")
    stored = with_year(deliveries).withColumnRenamed("doc_number", "suggested_number")
    flagged = flag_matches(
        suggestions,
        aggregate_matching_keys(stored, suggestions, keys),
        keys,
        "is_stored",
    )
    return flagged.withColumn("is_missing", ~col("is_stored")).drop("is_stored")
