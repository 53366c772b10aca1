"""Extraction queries over source files and page text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, min_by

from docledger.functions.names import page_file_name
from docledger.operators import extraction, lineage, plates, routing
from docledger.operators.layouts import summarize_failed_layouts
from docledger.plans import recording
from docledger.schemas import FLEET, INBOX_FILES, NOTE_FIELDS, NOTE_PAGES, PAGE_KEY
from docledger.session import ensure_min_parallelism, scratch_path
from docledger.sources.blobs import read_files
from docledger.sources.pdf import decode_pages
from docledger.sources.tables import read_pages, read_table


def _extract_from_pages(spark: SparkSession, data_dir: str, extract_fn) -> DataFrame:
    pages = read_pages(spark, data_dir).select(*PAGE_KEY, "text")
    return extraction.deduplicate_pages(extract_fn(pages).drop("text"))


def extract_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the document number, type and date from each page."""
    return _extract_from_pages(spark, data_dir, extraction.extract_header)


def extract_consignee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the company and town from each page, along with the matched address layout."""
    return _extract_from_pages(spark, data_dir, extraction.extract_consignee)


def extract_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the integer quantity, in litres or kilograms, from each page."""
    return _extract_from_pages(spark, data_dir, extraction.extract_quantity)


def extract_plate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the vehicle plate as printed on each page."""
    return _extract_from_pages(spark, data_dir, extraction.extract_plate)


def match_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each printed plate to the most similar fleet plate."""
    return plates.match_printed_plates(
        extract_plate(spark, data_dir), read_table(spark, data_dir, FLEET)
    )


def parse_note_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page into a typed, validated delivery note and report its first error, if any."""
    notes = routing.read_notes(
        read_pages(spark, data_dir), read_table(spark, data_dir, FLEET)
    )
    return notes.select(*PAGE_KEY, *NOTE_FIELDS, "error")


def classify_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify files by name as batch files, resubmitted page files or unrecognized files."""
    return lineage.classify_sources(read_table(spark, data_dir, NOTE_PAGES))


def discover_page_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the layouts of pages that fail extraction, most frequent first."""
    return summarize_failed_layouts(read_pages(spark, data_dir)).orderBy(
        desc("pages"), "layout", "error"
    )


def _read_stored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, INBOX_FILES).selectExpr(
        "path as source", "content"
    )
    return ensure_min_parallelism(files, "source")


def pdf_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text from each page of the stored PDFs."""
    return decode_pages(_read_stored_files(spark, data_dir)).withColumnRenamed(
        "source", "path"
    )


def split_failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page that fails extraction to a single-page PDF, then read it back."""
    output_dir = scratch_path(spark, "discarded")
    failed_pages = recording.split_failed_pages(
        _read_stored_files(spark, data_dir), output_dir
    )
    source_pages = failed_pages.select(
        page_file_name(*map(col, PAGE_KEY)).alias("page_file"), *PAGE_KEY
    )
    written_files = (
        decode_pages(read_files(spark, output_dir))
        .groupBy(col("source").alias("page_file"))
        .agg(F.max("page").alias("page_count"), min_by("text", "page").alias("text"))
    )
    return source_pages.join(written_files, "page_file")
