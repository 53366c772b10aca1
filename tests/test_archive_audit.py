"""Test reconciliation of the store against its archive. The corrupt file is synthetic."""

from datetime import date

from docledger.cli import main
from tests.support import (
    batch_file_name,
    make_delivery,
    read_file_tree,
    make_store,
    make_page_text,
    make_pdf,
    collect_rows,
)


def test_verify_compares_each_archived_page_with_its_stored_records(
    spark, tmp_path, capsys
):
    first_page = {"source": batch_file_name(1), "page": 1}
    notes = [
        make_delivery(1, 1, quantity=9, **first_page),
        make_delivery(2, 1, **first_page),
    ]
    notes += [
        make_delivery(3, 2, site="Parma"),
        make_delivery(4, 3, doc_date=date(2023, 1, 15)),
    ]
    notes.append(make_delivery(5, 4, source=batch_file_name(1), page=4))
    make_store(spark, tmp_path / "ledger" / "store", notes)
    content = make_pdf(
        make_page_text("1", plate="AB128CD"),
        make_page_text("2"),
        make_page_text("3"),
        make_page_text("4", plate=None),
    )
    archive = tmp_path / "ledger" / "recorded"
    original_path = f"{batch_file_name(1)}.recorded"
    copy_path = f"old/{batch_file_name(1)}.recorded.1"
    (archive / "old").mkdir(parents=True)
    for name, body in {
        original_path: content,
        copy_path: content,
        "cut": content[:-40],
        "empty": b"",
    }.items():
        (archive / name).write_bytes(body)
    files_before = read_file_tree(tmp_path / "ledger")
    output_path = str(tmp_path / "findings")

    main(
        [
            "verify",
            str(tmp_path / "ledger" / "store"),
            str(archive),
            "--save",
            output_path,
        ]
    )
    assert (
        capsys.readouterr().out
        == "2 differs, 2 failed, 2 missing, 2 same, 1 unreadable\n"
    )
    expected_pages = [
        (1, 1, "same", 2),
        (2, 2, "differs", 0),
        (3, 3, "missing", 0),
        (4, 4, "failed", 1),
    ]
    columns = "path", "page", "doc_number", "status", "stored_from_page"
    assert collect_rows(spark.read.parquet(output_path), *columns) == [
        *((original_path, *page) for page in expected_pages),
        ("cut", 0, None, "unreadable", 0),
        *((copy_path, *page) for page in expected_pages),
    ]
    assert read_file_tree(tmp_path / "ledger") == files_before
