"""Check queries that SQL cannot express against a pure Python reference on the sample tables."""

from docledger.queries.extraction import (
    discover_page_layouts,
    pdf_page_text,
    split_failed_pages,
)
from docledger.queries.ingest import backfill_daily_runs
from docledger.schemas import HEADER_FIELDS
from tests.plain_ledger import parse
from tests.sample_data import (
    load_decoded_files,
    load_reference_ledger,
    index_page_texts,
    table,
    load_pending_files,
)
from tests.support import collect_rows


def test_pdf_page_text(spark, data_dir):
    files = load_decoded_files(data_dir)
    expected = [(*key, text, True) for key, text in index_page_texts(files).items()]
    expected += [(file["path"], 0, None, False) for file in files if not file["texts"]]
    assert collect_rows(pdf_page_text(spark, data_dir)) == sorted(expected)


def test_split_failed_pages(spark, data_dir):
    assert collect_rows(split_failed_pages(spark, data_dir)) == sorted(
        (f"{source[:-4]}_P{page:03d}.pdf", source, page, 1, text)
        for (source, page), text in index_page_texts(
            load_pending_files(data_dir)
        ).items()
        if parse(text)[1]
    )


def test_backfill_daily_runs(spark, data_dir):
    ledger = load_reference_ledger(data_dir)
    pages_by_day = {}
    expected = []
    for row in table(data_dir, "note_pages"):
        pages_by_day.setdefault(row["received_at"].date(), {})[
            row["source"], row["page"]
        ] = row["text"]
    for day, pages in sorted(pages_by_day.items()):
        for key, (outcome, fields) in ledger.run(pages).items():
            expected.append((*key, day, outcome, *map(fields.get, HEADER_FIELDS)))
    assert collect_rows(backfill_daily_runs(spark, data_dir)) == sorted(expected)


def test_failed_pages_cluster_into_few_layouts(spark, data_dir):
    pages = table(data_dir, "note_pages")
    errors = {(row["source"], row["page"]): parse(row["text"])[1] for row in pages}
    failed_count = sum(error is not None for error in errors.values())
    layouts = discover_page_layouts(spark, data_dir).collect()
    assert sum(layout.pages for layout in layouts) == failed_count > 10 * len(layouts)
    assert all(
        errors[row.example_source, row.example_page] == row.error for row in layouts
    )
