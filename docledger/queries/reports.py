"""Queries that publish reports, read them back and build their supporting sheets."""

from dataclasses import replace

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, max_by, min_by

from docledger.operators import reports
from docledger.plans import publishing
from docledger.presets import LITRE_SHEET
from docledger.schemas import DELIVERIES, DELIVERY_PRICES, FLEET
from docledger.session import scratch_path
from docledger.sources import workbooks
from docledger.sources.sheets import SheetLayout
from docledger.sources.store import Store
from docledger.sources.tables import read_table, read_tables


def monthly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back each month's deliveries, ordered by document number."""
    deliveries = read_table(spark, data_dir, DELIVERIES)
    return publishing.publish_overviews(
        deliveries, scratch_path(spark, "reports")
    ).read(spark)


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back each year's trips for the two main vehicles, side by side."""
    deliveries, fleet = read_tables(spark, data_dir, DELIVERIES, FLEET)
    plates = reports.get_main_vehicle_plates(fleet)
    folder = scratch_path(spark, "reports")
    return publishing.publish_trip_summaries(deliveries, plates, folder).read(spark)


def _group_by_workbook(
    spark: SparkSession, folder: str, sheet: SheetLayout
) -> GroupedData:
    rows = workbooks.read_workbooks(spark, folder, sheet)
    return rows.groupBy(col("workbook").alias("file_name"))


def monthly_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly workbooks and summarize the contents of each."""
    folder = scratch_path(spark, "reports")
    publishing.publish_overview_workbooks(
        read_table(spark, data_dir, DELIVERIES), folder
    )
    details = _group_by_workbook(spark, folder, publishing.OVERVIEW_SHEET).agg(
        count("*").alias("detail_rows"),
        min_by("doc_number", "position").alias("first_number"),
        max_by("doc_number", "position").alias("last_number"),
        F.sum("quantity").alias("total_quantity"),
    )
    days = _group_by_workbook(
        spark, folder, replace(publishing.DAILY_SHEET, name=LITRE_SHEET)
    ).agg(count("delivery_date").cast("int").alias("calendar_days"))
    return details.join(days, "file_name")


def _trip_workbook_contents(spark: SparkSession, folder: str) -> DataFrame:
    return _group_by_workbook(spark, folder, publishing.TRIPS_SHEET).agg(
        count("*").alias("trip_rows"),
        count("date_a").alias("trips_a"),
        count("date_b").alias("trips_b"),
        F.min(least("date_a", "date_b")).alias("first_date"),
        F.max(greatest("date_a", "date_b")).alias("last_date"),
    )


def trip_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the yearly trip workbooks and summarize the contents of each."""
    deliveries, fleet = read_tables(spark, data_dir, DELIVERIES, FLEET)
    folder = scratch_path(spark, "reports")
    publishing.publish_trip_workbooks(
        deliveries, reports.get_main_vehicle_plates(fleet), folder
    )
    return _trip_workbook_contents(spark, folder)


def publish_current_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and summarize the overview and trip workbooks for the latest document date."""
    store = Store.preview(spark, data_dir)
    folder = scratch_path(spark, "reports")
    (latest_date,) = store.read(DELIVERIES).agg(F.max("doc_date")).first()
    publishing.publish_current_reports(store, folder, today=latest_date)
    overview = _group_by_workbook(spark, folder, publishing.OVERVIEW_SHEET).agg(
        lit("overview").alias("report"),
        count("*").alias("data_rows"),
        F.min("delivery_date").alias("first_date"),
        F.max("delivery_date").alias("last_date"),
    )
    trips = _trip_workbook_contents(spark, folder).selectExpr(
        "file_name",
        "'trips' as report",
        "trip_rows as data_rows",
        "first_date",
        "last_date",
    )
    return overview.unionByName(trips)


def export_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export deliveries to one workbook per vehicle and read them back."""
    truncated_time = (
        col("recorded_at").cast("string").substr(1, 19).cast("timestamp_ntz")
    )
    deliveries = read_table(spark, data_dir, DELIVERIES).withColumn(
        "recorded_at", truncated_time
    )
    columns = [
        "doc_number",
        "company",
        "quantity",
        "delivery_date",
        "driver",
        "recorded_at",
    ]
    folder = scratch_path(spark, "export")
    sheet = workbooks.export_workbooks(
        deliveries,
        folder,
        ["plate"],
        ["delivery_date", "id"],
        ["plate", *columns],
        "deliveries",
    )
    return workbooks.read_workbooks(spark, folder, sheet).select(
        "plate", "position", *columns
    )


def monthly_sheet_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals, with amount and litres read back from the monthly workbooks."""
    deliveries, prices = read_tables(spark, data_dir, DELIVERIES, DELIVERY_PRICES)
    folder = scratch_path(spark, "reports")
    publishing.publish_overview_workbooks(deliveries, folder, prices=prices)
    amounts = workbooks.read_workbooks(spark, folder, publishing.AMOUNT_SHEET)
    litres = workbooks.read_workbooks(spark, folder, publishing.LITRE_SHEET)
    daily_totals = (
        reports.compute_daily_totals(deliveries, prices)
        .drop("amount", "litres")
        .join(
            amounts.selectExpr("delivery_date", "workbook as file_name", "amount"),
            "delivery_date",
        )
        .join(litres.select("delivery_date", "litres"), "delivery_date")
    )
    daily_columns = "notes", "quantity", "litres", "kilograms", "amount", "incomplete"
    cumulative_columns = "quantity_to_date", "litres_to_date", "amount_to_date"
    return daily_totals.select(
        "delivery_date", "file_name", *daily_columns, *cumulative_columns
    )


def daily_vehicle_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and quantity per vehicle for every day of each reported month."""
    return reports.build_daily_vehicle_sheet(
        *read_tables(spark, data_dir, DELIVERIES, FLEET)
    )


def fleet_trip_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips numbered sequentially per vehicle and year."""
    return reports.build_trip_log(*read_tables(spark, data_dir, DELIVERIES, FLEET))


def touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document months affected by each day's runs."""
    return reports.find_affected_months(read_table(spark, data_dir, DELIVERIES))
