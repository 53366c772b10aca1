"""Reconcile the store with its archived source PDFs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring_index

from docledger.functions.names import base_name
from docledger.operators.duplicates import compare_with_stored
from docledger.operators.extraction import parse_pages
from docledger.operators.plates import resolve_plates
from docledger.schemas import DELIVERIES, FLEET, HEADER_FIELDS
from docledger.session import materialize_to_scratch
from docledger.sources.blobs import list_files
from docledger.sources.inbox import ARCHIVE_SUFFIX
from docledger.sources.pdf import decode_pages
from docledger.sources.pdf_file import PdfReader, PlainPdf
from docledger.sources.store import Store


def audit_archive(
    store: Store, archive_dir: str, reader: PdfReader = PlainPdf
) -> DataFrame:
    """Re-parse every file under `archive_dir` and report whether each page's note is stored.

    Each row holds the file's `path` within the archive, the `page`, its header fields, and `status`
    and `stored_from_page` from `compare_with_stored`. A file that cannot be decoded is reported as
    page 0 with status `unreadable`. Neither the store nor the archive is modified.
    """
    files = materialize_to_scratch(
        list_files(store.spark, archive_dir, recursive=True), "files"
    )
    notes = resolve_plates(parse_pages(decode_pages(files, reader)), store.read(FLEET))
    original_name = substring_index(base_name(col("source")), ARCHIVE_SUFFIX, 1)
    notes = notes.withColumns({"path": col("source"), "source": original_name})
    return compare_with_stored(
        materialize_to_scratch(notes, "originals"), store.read(DELIVERIES)
    ).selectExpr(
        "path",
        "page",
        *HEADER_FIELDS,
        "if(readable, status, 'unreadable') as status",
        "stored_from_page",
    )
