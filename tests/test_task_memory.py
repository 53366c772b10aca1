"""Check that task memory stays bounded as tables and files grow. All test data is synthetic."""

import re

import pyarrow as pa
import pytest

from docledger.operators.constraints import find_key_violations
from docledger.plans.recording import split_failed_pages
from docledger.schemas import ForeignKey
from docledger.sources import blobs
from docledger.sources.cells import workbook_cells
from docledger.sources.files import file_digest
from docledger.sources.workbook_file import read_rows_in_range, list_sheet_parts
from tests.support import (
    batch_file_name,
    make_df,
    write_large_workbook,
    memory_below,
    make_pdf,
    collect_rows,
)


@pytest.fixture
def small_batches_only(monkeypatch):
    """Fail tasks that receive an Arrow batch over 4 MB. The patch is serialized with each task."""
    original_arrow_rows = blobs.arrow_rows

    def iter_rows_with_size_check(batches):
        for batch in batches:
            if batch.nbytes > 4 << 20:
                raise MemoryError(batch.nbytes)
            yield from original_arrow_rows([batch])

    monkeypatch.setattr(blobs, "arrow_rows", iter_rows_with_size_check)


def test_reads_typed_cells_without_loading_entire_workbook(tmp_path):
    write_large_workbook(tmp_path / "x.xlsx")
    with memory_below(6):
        workbook_row, cell_row = workbook_cells(
            f"file:{tmp_path}", "x.xlsx", ["manual"]
        )
    assert workbook_row[-2:] == (file_digest(f"file:{tmp_path}/x.xlsx"), None)
    assert cell_row[:6] == ("x.xlsx", "manual", 1, 1, "number", "7")


def test_converts_large_arrow_batch_to_python_incrementally():
    large_batch = pa.record_batch({"n": range(300), "content": [bytes(100_000)] * 300})
    with memory_below(4):
        assert [
            n for n, _ in blobs.arrow_rows([large_batch, large_batch.slice(0, 0)])
        ] == list(range(300))


def test_write_files_limits_arrow_batch_size(spark, tmp_path, small_batches_only):
    files_df = spark.range(100, numPartitions=1)
    files_df = files_df.selectExpr(
        "string(id) as name", "binary(repeat('x', 100000)) as content"
    )
    original_conf = spark.conf.getAll
    assert blobs.write_files(files_df, str(tmp_path)) == 100
    assert spark.conf.getAll == original_conf


def test_reads_sheet_in_small_row_aligned_chunks(tmp_path):
    write_large_workbook(tmp_path / "x.xlsx")
    row_numbers, split_size = [], 9_000_001
    with (tmp_path / "x.xlsx").open("rb") as file, memory_below(6):
        (member,) = list_sheet_parts(file, "details")
        for start in range(0, member.file_size, split_size):
            for xml in read_rows_in_range(file, member.filename, start, split_size):
                assert xml.startswith("<row ") and xml.endswith("</row>")
                row_numbers += map(int, re.findall(r'<row r="(\d+)"', xml))
    assert row_numbers == list(range(1, 8001))


def test_key_audit_partitions_scale_with_key_count(spark):
    tables = {
        "parents": spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) as id"),
        "children": spark.range(5).selectExpr("nullif(id, 4) as parent"),
    }
    foreign_key = ForeignKey("children", "parent", "parents", "id", "orphan")
    assert collect_rows(
        find_key_violations(
            tables, {"parents": "id"}, [foreign_key], keys_per_task=1000
        )
    ) == [
        ("children", "orphan", None, 1),
        ("children", "orphan", "3", 1),
        ("parents", "repeated_id", "0", 1000),
    ]
    duplicates_df = find_key_violations(
        tables, {"parents": "id"}, [], keys_per_task=100
    )
    assert duplicates_df.rdd.getNumPartitions() > 30


def test_split_failed_pages_limits_arrow_batch_size(
    spark, tmp_path, small_batches_only
):
    content = make_pdf("no note\r\n") + b" " * 200_000
    files_df = make_df(
        spark,
        "source string, content binary",
        [(batch_file_name(n), content) for n in range(40)],
    )
    failed_df = split_failed_pages(files_df.coalesce(1), str(tmp_path))
    assert collect_rows(failed_df, "source", "problem") == [
        (batch_file_name(n), None) for n in range(40)
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        batch_file_name(n, 1) for n in range(40)
    ]
