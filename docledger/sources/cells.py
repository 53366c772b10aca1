"""Convert workbook cells to and from DataFrame rows so they are preserved on rewrite."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    char,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    floor,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    when,
)

from docledger.session import fan_out
from docledger.sources import cell_file
from docledger.sources.blobs import flat_map
from docledger.sources.files import open_file, qualify_path, stream_digest
from docledger.sources.sheets import concat_xml, escape_xml_text
from docledger.sources.workbook_file import Style

CELL_SCHEMA = (
    "workbook string, sheet string, row bigint, column int, kind string, value string, "
    "formula string, formula_attributes string, format_id int, format_code string"
)


@dataclass(frozen=True)
class FreeformSheet:
    """A sheet with no layout, written from `CELL_SCHEMA` rows. `styles` must cover all formats."""

    name: str
    styles: Collection[Style]


def read_cells(
    spark: SparkSession, folder: str, workbooks: Sequence[str], sheets: Sequence[str]
) -> DataFrame:
    """Read the given sheets of each workbook as `CELL_SCHEMA` rows, skipping missing files.

    Each existing file also produces a metadata row with null cell fields. It holds the file's
    `sha256`, and a `problem` if the file is corrupt or lacks one of the sheets.
    """
    read_workbook = partial(workbook_cells, qualify_path(spark, folder), sheets=sheets)
    names_array = lit(list(workbooks)).cast("array<string>")
    names_df = spark.range(1, numPartitions=1).select(
        explode(names_array).alias("name")
    )
    return flat_map(
        fan_out(names_df, "name"),
        read_workbook,
        f"{CELL_SCHEMA}, sha256 string, problem string",
    )


def workbook_cells(folder: str, name: str, sheets: Sequence[str]) -> list[tuple]:
    """Return the `read_cells` rows for one file. Other sheets are hashed but not kept in memory."""
    try:
        file = open_file(f"{folder}/{name}")
    except FileNotFoundError:
        return []
    with file:
        # Hash first, so that a save during the cell read is detected as a change.
        metadata_row = name, *[None] * len(cell_file.Cell._fields), stream_digest(file)
        try:
            cells = cell_file.read_cells(file, sheets)
        except ValueError as error:
            return [(*metadata_row, str(error))]
    return [(*metadata_row, None), *((name, *cell, None, None) for cell in cells)]


def style_from_format(format_id: int | None, format_code: str | None) -> Style:
    return Style(format_code or "", built_in=format_id or 0)


def render_rows_xml(cells_df: DataFrame, styles: Sequence[Style]) -> DataFrame:
    """Render the `xml` for each `workbook` and `row`. A row holds at most 16,384 cells."""
    sorted_cells = sort_array(
        collect_list(struct("column", _cell_xml(styles).alias("xml")))
    )
    row_xml = concat_xml(
        '<row r="', col("row"), '">', array_join(sorted_cells["xml"], ""), "</row>"
    )
    return cells_df.groupBy("workbook", "row").agg(row_xml.alias("xml"))


def _cell_xml(styles: Sequence[Style]) -> Column:
    style_ids = {
        f"{style.built_in} {style.number_format}": index
        for index, style in enumerate(styles, start=1)
        if not (style.bold or style.right_aligned)
    }
    format_key = expr("concat(nvl(format_id, 0), ' ', nvl(format_code, ''))")
    style_id = _table(style_ids)[format_key]
    type_code = _table({kind: code for code, kind in cell_file.CELL_TYPES.items()})[
        col("kind")
    ]

    value = escape_xml_text(col("value"))
    formula = concat_xml(
        "<f", col("formula_attributes"), ">", escape_xml_text(col("formula")), "</f>"
    )
    content = when(
        expr("kind = 'text' and formula is null"),
        concat_xml(' t="inlineStr"><is><t xml:space="preserve">', value, "</t></is>"),
    ).otherwise(
        concat_ws(
            "",
            concat_xml(' t="', type_code, '">'),
            formula,
            concat_xml("<v>", value, "</v>"),
        )
    )
    cell_ref = concat_xml(_column_letters(col("column")), col("row"))
    return concat_xml('<c r="', cell_ref, '" s="', style_id, '"', content, "</c>")


def _table(mapping: dict) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))


def _column_letters(column: Column) -> Column:
    """Convert a column number to letters (1 -> A, 27 -> AA). Columns have at most three letters."""
    letters = []
    for _ in range(3):
        letters.insert(0, when(column > 0, char((column - 1) % 26 + ord("A"))))
        column = floor((column - 1) / 26)
    return concat_ws("", *letters)
