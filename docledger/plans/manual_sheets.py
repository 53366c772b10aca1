"""Preserves user-entered cells in the manual sheets when a monthly workbook is regenerated.

The workbook is the only copy of those cells. They are read as rows, unioned with the generated year
and date cells, and written back with their position, type, value, formula and number format.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnull,
    last_day,
    lit,
    lpad,
    replace,
    struct,
    substring_index,
    when,
    year,
)

from docledger.presets import MANUAL_SHEETS, REPORT_DATE_FORMAT
from docledger.session import materialize_with_metrics
from docledger.sources import files
from docledger.sources.cells import FreeformSheet, read_cells, style_from_format
from docledger.sources.sheets import date_to_serial
from docledger.sources.workbook_file import Style

FIRST_DAY_ROW = 3
_YEAR_FORMAT = "0"


class SkippedWorkbooks(Exception):
    """Raised when monthly workbooks are not overwritten because manual entries could be lost."""

    def __init__(self, problems: dict[date, str]):
        details = "; ".join(
            f"{workbook_name(month)} ({reason})" for month, reason in problems.items()
        )
        super().__init__(f"not rewritten: {details}")
        self.months = sorted(problems)


@dataclass(frozen=True)
class ManualCells:
    """Manually entered cells, if any, as `CELL_SCHEMA` rows, and their styles.

    `digests` identifies the version of each file that was read, and `problems` holds read errors.
    """

    cells: DataFrame | None = None
    styles: frozenset[Style] = frozenset()
    digests: dict[str, str] = field(default_factory=dict)
    problems: dict[date, str] = field(default_factory=dict)

    def sheets(self, days: DataFrame) -> list[tuple[FreeformSheet, DataFrame]]:
        """Build the manual sheets, given each `workbook` and every `delivery_date` of its month."""
        day = col("delivery_date")
        date_cells = _first_column(
            days, F.day(day) + FIRST_DAY_ROW - 1, date_to_serial(day)
        )
        year_cells = _first_column(
            days.filter(F.day(day) == 1), lit(1), year(day), _YEAR_FORMAT
        )
        styles = self.styles | {Style(_YEAR_FORMAT), Style(REPORT_DATE_FORMAT)}

        def build_sheet_cells(name: str) -> DataFrame:
            manual_cells = self.cells.filter(col("sheet") == name)
            return manual_cells.unionByName(
                year_cells.union(date_cells), allowMissingColumns=True
            )

        return [
            (FreeformSheet(name, styles), build_sheet_cells(name))
            for name in MANUAL_SHEETS
        ]


def workbook_name(month: date) -> str:
    return f"{month.year}_{month.month:02d}.xlsx"


def month_of(workbook: str) -> date:
    return date(*map(int, workbook.removesuffix(".xlsx").split("_")), 1)


def read_manual_cells(
    spark: SparkSession, folder: str, months: Iterable[date]
) -> ManualCells:
    """Read the manual sheets for the given months, excluding the generated year and date cells."""
    names = sorted(set(map(workbook_name, months)))
    existing = [name for name in names if files.exists(spark, f"{folder}/{name}")]
    if not existing:
        return ManualCells()

    month = replace(substring_index("workbook", ".", 1), lit("_"), lit("-"))
    last_day_row = F.day(last_day(lpad(month, 7, "0"))) + FIRST_DAY_ROW - 1
    row = col("row")
    is_generated = (col("column") == 1) & (
        (row == 1) | row.between(FIRST_DAY_ROW, last_day_row)
    )
    is_cell = isnull("sha256")
    # Safe to collect: one workbook per month, and spreadsheet apps allow about 250 formats in each.
    cells, metrics = materialize_with_metrics(
        read_cells(spark, folder, existing, MANUAL_SHEETS).filter(
            ~(is_cell & is_generated)
        ),
        "typed-cells",
        formats=collect_set(when(is_cell, struct("format_id", "format_code"))),
        files=collect_set(when(~is_cell, struct("workbook", "sha256", "problem"))),
    )
    return ManualCells(
        cells.filter(is_cell) if metrics["formats"] else None,
        frozenset(
            style_from_format(*cell_format) for cell_format in metrics["formats"]
        ),
        {name: digest for name, digest, _ in metrics["files"]},
        {
            month_of(name): problem
            for name, _, problem in sorted(metrics["files"])
            if problem
        },
    )


def _first_column(
    days: DataFrame, row: Column, value: Column, format_code: str = REPORT_DATE_FORMAT
) -> DataFrame:
    return days.select(
        "workbook",
        row.alias("row"),
        lit(1).alias("column"),
        lit("number").alias("kind"),
        value.cast("string").alias("value"),
        lit(format_code).alias("format_code"),
    )
