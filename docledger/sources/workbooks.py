"""Write DataFrames to XLSX workbooks and read them back.

Spark renders the cells, and tasks across the cluster compress them in blocks of rows. Only the
compressed blocks are shuffled to the task that writes a file, which buffers one sheet at a time.
This limits skew: even for a workbook with a third of all rows, that task mostly just copies bytes.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    floor,
    left,
    lit,
    md5,
    regexp_replace,
    struct,
    to_json,
)

from docledger.functions.text import quoted
from docledger.operators.ordering import number_rows
from docledger.session import SMALL_BATCHES, default_settings, fan_out
from docledger.sources import workbook_file
from docledger.sources.blobs import arrow_rows, flat_map, list_files
from docledger.sources.cells import FreeformSheet, render_rows_xml
from docledger.sources.files import make_folder, open_file, publish_file
from docledger.sources.sheets import DEFAULT_FONT, SheetLayout, parse_rows, row_xml
from docledger.sources.workbook_file import CompressedBlock, Style, WorkbookWriter

_BLOCK_ROWS = 4_096
_BLOCK_KEY = ("workbook", "part", "block")
_READ_BYTES = 8 << 20
# Cap the splits per sheet, because each task must decompress everything before its byte range.
_MAX_RANGES = 8


class WorkbookConflictError(Exception):
    """Some files were not overwritten because they had been modified. All others were written."""

    def __init__(self, names: list[str]):
        super().__init__(", ".join(names))
        self.names = names


def export_workbooks(
    df: DataFrame,
    folder: str,
    group: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
    sheet_name: str = "Sheet1",
    header: Sequence[str] | bool = True,
    font: str = DEFAULT_FONT,
) -> SheetLayout:
    """Write one workbook per `group` and return the layout needed to read them back.

    `header` is a list of labels, True to use the column names, or False for no header. File names
    combine the group's values with a hash that prevents collisions between sanitized names.
    If `group` is empty, a single file is written, named after the sheet.
    """
    types = {column: dict(df.dtypes)[column] for column in columns or df.columns}
    labels = list(types) if header is True else header or ()
    sheet = SheetLayout(sheet_name, types, first_row=2 if labels else 1, header=labels)
    group, order = [quoted(c) for c in group], [quoted(c) for c in order]
    group_values = concat_ws("_", *(col(column).cast("string") for column in group))
    stem = left(regexp_replace(group_values, r"\A[^A-Za-z0-9]+|[^\w-]", ""), lit(100))
    digest = left(md5(to_json(struct(*group))), lit(16))
    name = concat(stem, lit("-"), digest) if group else lit(sheet_name)
    numbered_df = number_rows(
        df.withColumn("_all", lit(True)), group or ["_all"], order, "_place"
    )
    numbered_df = numbered_df.withColumn("_workbook", concat(name, lit(".xlsx")))
    write_workbooks([(sheet, numbered_df)], folder, font, keys=("_workbook", "_place"))
    return sheet


def write_workbooks(
    sheets: Sequence[tuple[SheetLayout | FreeformSheet, DataFrame]],
    folder: str,
    font: str = DEFAULT_FONT,
    keys: tuple[str, str] = ("workbook", "position"),
    replaces: Mapping[str, str] | None = None,
    in_order: Collection[str] = (),
) -> int:
    """Write workbooks with the given sheets, overwriting existing files, and return the file count.

    Each DataFrame has its sheet's columns plus the two `keys` columns: the file name and the row's
    1-based position on the sheet. For a `FreeformSheet`, it has one record per cell instead.
    A file that no longer matches its digest in `replaces` is kept, raising `WorkbookConflictError`.
    `in_order` names the sheets whose rows are already in long ascending runs and need no shuffle.
    """
    layouts, dfs = zip(*sheets)
    folder = make_folder(dfs[0].sparkSession, folder)
    styles = sorted({style for sheet in layouts for style in sheet.styles})

    def write_workbook(name: str, blocks: Iterator[tuple]) -> bool:
        try:
            with publish_file(folder, name, (replaces or {}).get(name)) as stream:
                workbook = WorkbookWriter(stream, font, styles)
                for (index, part), sheet_blocks in groupby(
                    blocks, key=lambda row: row[1:3]
                ):
                    _add_sheet(
                        workbook,
                        layouts[index],
                        part,
                        [row[3:] for row in sheet_blocks],
                    )
                workbook.close()
        except FileExistsError:
            return False
        return True

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, file_blocks in groupby(arrow_rows(batches), key=lambda row: row[0]):
            yield pa.record_batch(
                {"workbook": [name], "written": [write_workbook(name, file_blocks)]}
            )

    def render_sheet(sheet: SheetLayout | FreeformSheet, df: DataFrame) -> DataFrame:
        if isinstance(sheet, SheetLayout):
            return _render_rows(sheet, df, keys, styles, sheet.name in in_order)
        block_cols = {
            "part": lit(0).cast("bigint"),
            "block": floor(col("row") / _BLOCK_ROWS),
        }
        partitioned_df = (
            render_rows_xml(df, styles).withColumns(block_cols).repartition(*_BLOCK_KEY)
        )
        return partitioned_df.sortWithinPartitions(*_BLOCK_KEY, "row")

    block_dfs = (
        _compress_blocks(render_sheet(*sheet), index)
        for index, sheet in enumerate(sheets)
    )
    by_workbook_df = fan_out(reduce(DataFrame.union, block_dfs), "workbook")
    sorted_df = by_workbook_df.sortWithinPartitions(
        "workbook", "sheet", "part", "last_row"
    )
    results_df = sorted_df.mapInArrow(
        write_partition, "workbook string, written boolean"
    )
    with default_settings(results_df.sparkSession, SMALL_BATCHES):
        written_count, conflicts = results_df.selectExpr(
            "count_if(written)", "collect_list(workbook) filter (where not written)"
        ).first()
    if conflicts:
        raise WorkbookConflictError(sorted(conflicts))
    return written_count


def _add_sheet(
    workbook: WorkbookWriter,
    sheet: SheetLayout | FreeformSheet,
    part: int,
    blocks: list[tuple],
) -> None:
    is_table = isinstance(sheet, SheetLayout)
    filter_range = sheet.filter_range(last_row=blocks[-1][0]) if is_table else None
    for name in (sheet.name, *(sheet.copies if is_table else ())):
        title = workbook_file.sheet_title(name, part)
        workbook.add_sheet(
            title, (CompressedBlock(*block) for _, *block in blocks), filter_range
        )


def _render_rows(
    sheet: SheetLayout,
    df: DataFrame,
    keys: tuple[str, str],
    styles: list[Style],
    in_order: bool,
) -> DataFrame:
    """Render the sheet's rows as XML. Any shuffle and sort happens before rendering."""
    workbook_col, position_col = keys
    offset = (col(position_col) - 1) % sheet.capacity
    positioned_df = df.select(
        col(workbook_col).alias("workbook"),
        floor((col(position_col) - 1) / sheet.capacity).alias("part"),
        floor(offset / _BLOCK_ROWS).alias("block"),
        (offset + sheet.first_row).cast("bigint").alias("row"),
        (col(sheet.caption) if sheet.caption else lit(0)).alias("caption"),
        struct(*map(quoted, sheet.types)).alias("cells"),
    )
    if not in_order:
        positioned_df = fan_out(positioned_df, *_BLOCK_KEY).sortWithinPartitions(
            *_BLOCK_KEY, "row"
        )
    return positioned_df.select(*_BLOCK_KEY, "row", row_xml(sheet, styles).alias("xml"))


def _compress_blocks(df: DataFrame, sheet_index: int) -> DataFrame:
    """Compress each run of consecutive rows in a batch into a block. Row order only affects block size."""

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            workbook_ids = (
                batch["workbook"].dictionary_encode(null_encoding="encode").indices
            )
            is_run_end = (np.diff(workbook_ids) != 0) | (np.diff(batch["part"]) != 0)
            is_run_end |= np.diff(batch["row"]) != 1
            for start, end in pairwise(
                [0, *(np.flatnonzero(is_run_end) + 1), len(batch)]
            ):
                xml = b"".join(batch["xml"][start:end].to_numpy(zero_copy_only=False))
                name, part, row = (
                    column[end - 1].as_py() for column in batch.columns[:3]
                )
                metadata = {
                    "workbook": name,
                    "sheet": sheet_index,
                    "part": part,
                    "last_row": row,
                }
                yield pa.RecordBatch.from_pylist(
                    [metadata | workbook_file.deflate(xml)._asdict()]
                )

    return df.selectExpr("workbook", "part", "row", "binary(xml) as xml").mapInArrow(
        compress_batches,
        "workbook string, sheet bigint, part bigint, last_row bigint, "
        "data binary, size bigint, checksum bigint",
    )


def read_workbooks(
    spark: SparkSession,
    folder: str,
    sheet: SheetLayout,
    split_bytes: int = _READ_BYTES,
) -> DataFrame:
    """Read one sheet from `write_workbooks` output, returning `workbook`, `position` and its columns.

    Large sheets are split across tasks, each reading the rows that start in its byte range.
    """

    def plan_splits(name: str, path: str) -> Iterator[tuple]:
        with open_file(path) as file:
            members = workbook_file.list_sheet_parts(file, sheet.name)
        for part, member in enumerate(members):
            size = max(split_bytes, member.file_size // _MAX_RANGES + 1)
            for start in range(0, member.file_size, size):
                yield name, part, path, member.filename, start, size

    def read_split(
        name: str, part: int, path: str, member: str, *byte_range: int
    ) -> Iterator[tuple]:
        with open_file(path) as file:
            for xml in workbook_file.read_rows_in_range(file, member, *byte_range):
                yield name, part, xml

    key_schema = "workbook string, part bigint"
    files_df = list_files(spark, folder).filter(col("source").endswith(".xlsx"))
    files_df = fan_out(files_df.select("source", "path"), "source")
    split_schema = "path string, member string, start bigint, size bigint"
    splits_df = flat_map(files_df, plan_splits, f"{key_schema}, {split_schema}")
    chunks_df = flat_map(
        fan_out(splits_df, "workbook", "part", "start"),
        read_split,
        f"{key_schema}, xml string",
    )
    parsed_df = parse_rows(chunks_df, sheet)
    position = col("part") * sheet.capacity + col("row") - sheet.first_row + 1
    return parsed_df.select("workbook", position.alias("position"), "cells.*")
