"""Publishes the monthly overview and the yearly trip summary as tables and workbooks.

All periods are written in a single job. Empty periods are skipped, and reports outside the
requested periods are left unchanged.
"""

import logging
from collections.abc import Sequence
from datetime import date, datetime, time
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from docledger import presets
from docledger.functions.periods import in_period, local_time, month_name, month_start
from docledger.operators import reports
from docledger.plans import manual_sheets
from docledger.plans.manual_sheets import FIRST_DAY_ROW, SkippedWorkbooks, ManualCells
from docledger.schemas import DELIVERIES, FLEET, NOTE_TYPES, Table
from docledger.session import run_concurrently, materialize_to_scratch
from docledger.sources import files
from docledger.sources.report_folder import ReportFolder
from docledger.sources.store import Store
from docledger.sources.workbooks import (
    WorkbookConflictError,
    SheetLayout,
    write_workbooks,
)

_OVERVIEW_TYPES = {field: NOTE_TYPES[field] for field in reports.OVERVIEW_FIELDS}
_TRIP_TYPES = {
    "date_a": "date",
    "site_a": "string",
    "spacer": "string",
    "site_b": "string",
    "date_b": "date",
}
_DATE = presets.REPORT_DATE_FORMAT

OVERVIEW = Table(
    "overview",
    {"report_name": "string", "position": "bigint", **_OVERVIEW_TYPES},
    key=("report_name", "position"),
)
TRIPS = Table(
    "trips",
    {"year": "int", "trip_no": "bigint", **_TRIP_TYPES},
    key=("year", "trip_no"),
)

OVERVIEW_SHEET = SheetLayout(
    presets.OVERVIEW_SHEET,
    _OVERVIEW_TYPES,
    first_row=2,
    header=list(_OVERVIEW_TYPES),
    formats={"doc_number": "0", "doc_date": _DATE, "delivery_date": _DATE},
)
TRIPS_SHEET = SheetLayout(
    presets.TRIPS_SHEET,
    _TRIP_TYPES,
    first_row=3,
    header=["date_a", "site_a", "", "site_b", "date_b"],
    caption="year",
    formats={"date_a": _DATE, "date_b": _DATE},
    right_aligned=["site_b"],
)


def _daily_sheet(names: Sequence[str], **measure_types: str) -> SheetLayout:
    types = {"delivery_date": "date", **measure_types}
    formats = {"delivery_date": _DATE}
    return SheetLayout(
        names[0],
        types,
        FIRST_DAY_ROW,
        caption="year",
        formats=formats,
        copies=names[1:],
    )


_FIGURE_SHEETS = (presets.AMOUNT_SHEET, presets.LITRE_SHEET)
DAILY_SHEET = _daily_sheet([*_FIGURE_SHEETS, *presets.MANUAL_SHEETS])
AMOUNT_SHEET = _daily_sheet(
    [presets.AMOUNT_SHEET], amount="double", amount_to_date="double"
)
LITRE_SHEET = _daily_sheet(
    [presets.LITRE_SHEET], litres="bigint", litres_to_date="bigint"
)

# The months that each job changed, and whether their report has been written since.
REPORT_LOG = Table(
    "report_log",
    {"run_time": "timestamp_ntz", "month": "date", "is_written": "boolean"},
    key=("run_time", "month"),
)

_log = logging.getLogger(__name__)


class Publisher(Protocol):
    def __call__(self, deliveries: DataFrame, emptied: Sequence[date] = ()) -> object:
        """Write a report for each delivery month, and a blank one for each `emptied` month."""


def _filter_by_period(
    deliveries: DataFrame, year: int | None, month: int | None
) -> DataFrame:
    if month and not year:
        raise ValueError("a month needs a year")
    if not year:
        return deliveries
    months = [month] if month else range(1, 13)
    return reports.filter_by_delivery_months(
        deliveries, [date(year, month_num, 1) for month_num in months]
    )


def _build_trip_summary(
    deliveries: DataFrame, plates: Sequence[str], year: int | None
) -> DataFrame:
    issued = deliveries.filter(in_period("doc_date", year)) if year else deliveries
    return reports.build_trip_summary(issued, plates)


def publish_overviews(
    deliveries: DataFrame,
    folder: str,
    year: int | None = None,
    month: int | None = None,
    format: str = "parquet",
    emptied: Sequence[date] = (),
) -> ReportFolder:
    """Write the overview for every month, or only for the given year or month.

    Months in `emptied` no longer have any deliveries and get an empty report.
    """
    report_folder = ReportFolder(folder, OVERVIEW, format)
    overview = reports.build_monthly_overview(
        _filter_by_period(deliveries, year, month)
    )
    report_folder.publish(overview, in_order=True)
    for first_day in emptied:
        report_folder.publish_blank(
            deliveries.sparkSession, f"{first_day.year}_{first_day.month:02d}"
        )
    return report_folder


def publish_trip_summaries(
    deliveries: DataFrame,
    plates: Sequence[str],
    folder: str,
    year: int | None = None,
    format: str = "parquet",
) -> ReportFolder:
    """Write the trip summary of two vehicles for every year, or only for the given year."""
    report_folder = ReportFolder(folder, TRIPS, format)
    report_folder.publish(_build_trip_summary(deliveries, plates, year))
    return report_folder


def publish_overview_workbooks(
    deliveries: DataFrame,
    folder: str,
    year: int | None = None,
    month: int | None = None,
    prices: DataFrame | None = None,
    emptied: Sequence[date] = (),
) -> int:
    """Write monthly workbooks, e.g. `2023_04.xlsx`, with a deliveries sheet and four daily sheets.

    With `prices`, the first two daily sheets also include each day's amount and litres. Months in
    `emptied` no longer have any deliveries and get a workbook with only the dates.

    Entries in the two manual sheets of an existing workbook are preserved. A workbook that is
    unreadable or modified concurrently is left unchanged, and `SkippedWorkbooks` is raised after
    the others have been written.
    """
    deliveries, spark = (
        _filter_by_period(deliveries, year, month),
        deliveries.sparkSession,
    )
    manual_cells = ManualCells()
    if files.exists(spark, folder):
        months = [*reports.list_months(deliveries), *emptied]
        manual_cells = manual_sheets.read_manual_cells(spark, folder, months)
    if manual_cells.problems:
        deliveries = deliveries.filter(
            ~month_start("delivery_date").isin(list(manual_cells.problems))
        )
        emptied = [
            first_day for first_day in emptied if first_day not in manual_cells.problems
        ]

    overview = reports.build_monthly_overview(deliveries).withColumn(
        "workbook", _workbook()
    )
    sheets = [
        (OVERVIEW_SHEET, overview),
        *_build_daily_sheets(deliveries, prices, emptied, manual_cells),
    ]
    font = presets.REPORT_FONT
    in_order = [OVERVIEW_SHEET.name]
    try:
        written_count = write_workbooks(
            sheets, folder, font, replaces=manual_cells.digests, in_order=in_order
        )
    except WorkbookConflictError as exc:
        conflicts = dict.fromkeys(
            map(manual_sheets.month_of, exc.names), "saved meanwhile"
        )
        raise SkippedWorkbooks(manual_cells.problems | conflicts) from exc
    if manual_cells.problems:
        raise SkippedWorkbooks(manual_cells.problems)
    return written_count


def _workbook() -> Column:
    return concat(month_name("delivery_date"), lit(".xlsx"))


def _build_daily_sheets(
    deliveries: DataFrame,
    prices: DataFrame | None,
    emptied: Sequence[date],
    manual_cells: ManualCells,
) -> list[tuple]:
    """Build the four daily sheets. Sheets containing only dates are rendered once and copied."""

    def add_layout_columns(days: DataFrame) -> DataFrame:
        day = col("delivery_date")
        layout_columns = {
            "workbook": _workbook(),
            "position": F.day(day),
            "year": F.year(day),
        }
        return days.withColumns(layout_columns)

    blank_sheets = presets.MANUAL_SHEETS if manual_cells.cells is None else ()
    date_only_layout = _daily_sheet([*_FIGURE_SHEETS, *blank_sheets])
    if prices is None:
        days, layouts = add_layout_columns(reports.build_month_calendar(deliveries)), [
            date_only_layout
        ]
    else:
        days = add_layout_columns(
            materialize_to_scratch(
                reports.compute_daily_totals(deliveries, prices), "days"
            )
        )
        layouts = [
            AMOUNT_SHEET,
            LITRE_SHEET,
            *([_daily_sheet(blank_sheets)] if blank_sheets else []),
        ]
    sheets = [(layout, days) for layout in layouts]
    if emptied:
        empty_month_days = deliveries.sparkSession.createDataFrame(
            zip(emptied), "delivery_date date"
        )
        empty_month_days = add_layout_columns(
            reports.build_month_calendar(empty_month_days)
        )
        sheets.append((date_only_layout, empty_month_days))
        days = days.unionByName(empty_month_days, allowMissingColumns=True)
    return sheets if blank_sheets else sheets + manual_cells.sheets(days)


def publish_trip_workbooks(
    deliveries: DataFrame, plates: Sequence[str], folder: str, year: int | None = None
) -> int:
    """Write one trip summary workbook per year, e.g. `2023_TRIPS.xlsx`."""
    workbook = concat("year", lit("_TRIPS.xlsx"))
    trips = _build_trip_summary(deliveries, plates, year).withColumn(
        "workbook", workbook
    )
    return write_workbooks(
        [(TRIPS_SHEET, trips)],
        folder,
        presets.REPORT_FONT,
        keys=("workbook", "trip_no"),
    )


def publish_current_reports(
    store: Store,
    folder: str,
    today: date | None = None,
    prices: DataFrame | None = None,
) -> int:
    """Write the workbooks for the current month and year, and return how many had rows."""
    today = today or date.today()
    deliveries = store.read_partitioned(DELIVERIES)
    issued = deliveries.filter(col("year") == today.year)
    plates = reports.get_main_vehicle_plates(store.read(FLEET))
    written_counts = run_concurrently(
        store.spark,
        lambda: publish_overview_workbooks(
            deliveries, folder, today.year, today.month, prices
        ),
        lambda: publish_trip_workbooks(issued, plates, folder, today.year),
    )
    return sum(written_counts)


def list_affected_months(deliveries: DataFrame, run_day: date) -> list[date]:
    """Return the delivery months, however old, that have rows recorded on `run_day`."""
    start, end = (
        local_time(datetime.combine(run_day, bound)) for bound in (time.min, time.max)
    )
    return reports.list_months(
        deliveries.filter(col("recorded_at").between(start, end))
    )


def _select_overview_rows(deliveries: DataFrame, months: list[date]) -> DataFrame:
    return reports.filter_by_delivery_months(deliveries, months).select(
        "id", *reports.OVERVIEW_FIELDS
    )


def publish_months(
    deliveries: DataFrame, months: list[date], publish: Publisher
) -> list[date]:
    """Publish and return the given months, which are expected to have deliveries."""
    if months:
        publish(_select_overview_rows(deliveries, months))
    return months


def refresh_overviews(deliveries: DataFrame, folder: str, run_day: date) -> list[date]:
    """Rebuild the overviews for months affected by runs on `run_day`, and return those months."""
    publish = partial(publish_overviews, folder=folder)
    return publish_months(
        deliveries, list_affected_months(deliveries, run_day), publish
    )


def refresh_overview_workbooks(
    deliveries: DataFrame, folder: str, run_day: date, prices: DataFrame | None = None
) -> list[date]:
    """Rebuild the workbooks for months affected by runs on `run_day`, and return those months."""
    publish = partial(publish_overview_workbooks, folder=folder, prices=prices)
    return publish_months(
        deliveries, list_affected_months(deliveries, run_day), publish
    )


def mark_reports_stale(store: Store, changed: DataFrame, run_time: datetime) -> None:
    """Mark the reports containing these deliveries as stale, within the job's transaction."""
    status_columns = {"run_time": local_time(run_time), "is_written": lit(False)}
    store.upsert(
        REPORT_LOG, reports.reported_months(changed).withColumns(status_columns)
    )


def publish_added_deliveries(
    store: Store,
    existing: DataFrame,
    added: DataFrame,
    run_time: datetime,
    publish: Publisher,
) -> None:
    """Republish the months with new deliveries, and mark any skipped months as stale."""
    months = reports.list_months(added)
    deliveries = (
        reports.filter_by_delivery_months(existing, months)
        .selectExpr(*added.columns)
        .union(added)
    )
    try:
        publish_months(deliveries, months, publish)
    except SkippedWorkbooks as exc:
        _log.warning("%s", exc)
        mark_reports_stale(
            store, reports.filter_by_delivery_months(added, exc.months), run_time
        )


def publish_stale_reports(store: Store, publish: Publisher) -> list[date]:
    """Republish and return the stale months, including any left by an interrupted job.

    A month whose workbook is skipped stays stale and is retried on the next call.
    """
    stale = store.read(REPORT_LOG).filter("not is_written")
    months = {row.month for row in stale.select("month").distinct().collect()}
    if months:
        deliveries = _select_overview_rows(
            store.read_partitioned(DELIVERIES), sorted(months)
        )
        try:
            publish(
                deliveries,
                emptied=sorted(months - set(reports.list_months(deliveries))),
            )
        except SkippedWorkbooks as exc:
            _log.warning("%s", exc)
            months -= set(exc.months)
    if months:
        written = stale.filter(col("month").isin(sorted(months)))
        store.upsert(REPORT_LOG, written.withColumn("is_written", lit(True)))
    return sorted(months)
