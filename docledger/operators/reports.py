"""Transformations that build the monthly and yearly reports."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    to_date,
    when,
    year,
)

from docledger.functions.periods import in_months, month_days, month_name, month_start
from docledger.operators.duplicates import with_year
from docledger.operators.ordering import number_and_sort_rows, number_rows
from docledger.operators.plates import with_fleet_flag
from docledger.schemas import NOTE_FIELDS

OVERVIEW_FIELDS = tuple(field for field in NOTE_FIELDS if field != "doc_type")
OTHER_VEHICLES = "OTHER"


def build_monthly_overview(deliveries: DataFrame) -> DataFrame:
    """Sort deliveries by document number and add a row number within each delivery month."""
    rows = deliveries.select(
        month_start("delivery_date").alias("month"), "id", *OVERVIEW_FIELDS
    )
    numbered = number_and_sort_rows(rows, ["month"], ["doc_number", "id"])
    return numbered.select(
        month_name("month").alias("report_name"), "position", *OVERVIEW_FIELDS
    )


def _number_trips(deliveries: DataFrame) -> DataFrame:
    trips = with_year(deliveries).select("year", "plate", "delivery_date", "site", "id")
    numbered = number_rows(
        trips, ["year", "plate"], ["delivery_date", "site", "id"], "trip_no"
    )
    return numbered.select("year", "plate", "trip_no", "delivery_date", "site")


def build_trip_log(deliveries: DataFrame, fleet: DataFrame) -> DataFrame:
    """Number each vehicle's trips by delivery date and site within each `doc_date` year."""
    return with_fleet_flag(_number_trips(deliveries), fleet)


def get_main_vehicle_plates(fleet: DataFrame) -> list[str]:
    """Return the plates of the first two fleet vehicles in priority order."""
    return [vehicle.plate for vehicle in fleet.orderBy("priority", "plate").take(2)]


def build_trip_summary(deliveries: DataFrame, plates: Sequence[str]) -> DataFrame:
    """Pivot the trips of up to two vehicles into one row per year and trip number."""
    if len(plates) > 2:
        raise ValueError(
            "a trip summary has room for two vehicles; trip_log takes any number"
        )
    plate_a, plate_b = [*plates, None, None][:2]

    def value_for_plate(plate: str | None, column: str) -> Column:
        return F.max(when(col("plate") == lit(plate), col(column)))

    trips = _number_trips(deliveries.filter(col("plate").isin(*plates)))
    return trips.groupBy("year", "trip_no").agg(
        value_for_plate(plate_a, "delivery_date").alias("date_a"),
        value_for_plate(plate_a, "site").alias("site_a"),
        lit(None).cast("string").alias("spacer"),
        value_for_plate(plate_b, "site").alias("site_b"),
        value_for_plate(plate_b, "delivery_date").alias("date_b"),
    )


def reported_months(deliveries: DataFrame) -> DataFrame:
    """Return the first day of each distinct delivery month as `month`."""
    return deliveries.select(month_start("delivery_date").alias("month")).distinct()


def list_months(deliveries: DataFrame) -> list[date]:
    """Collect `reported_months` as a sorted list. One row per month is safe to collect."""
    return sorted(row.month for row in reported_months(deliveries).collect())


def filter_by_delivery_months(
    deliveries: DataFrame, months: Collection[date]
) -> DataFrame:
    """Filter deliveries to `months`, pruning partitions if `delivery_month` is present."""
    if "delivery_month" in deliveries.columns:
        partition_values = [100 * month.year + month.month for month in months]
        return deliveries.filter(col("delivery_month").isin(partition_values))
    return deliveries.filter(in_months("delivery_date", months))


def build_month_calendar(deliveries: DataFrame) -> DataFrame:
    """Return one `delivery_date` row for every day of each reported month."""
    days = explode(month_days("month")).alias("delivery_date")
    return reported_months(deliveries).select(days)


def find_affected_months(deliveries: DataFrame) -> DataFrame:
    """Count deliveries by run date and document month.

    `delivered_elsewhere` counts the notes whose delivery month differs from their document month.
    """
    is_other_month = month_start("delivery_date") != month_start("doc_date")
    return deliveries.groupBy(
        to_date("recorded_at").alias("run_date"),
        year("doc_date").alias("year"),
        F.month("doc_date").alias("month"),
    ).agg(
        count("*").alias("deliveries"),
        count_if(is_other_month).alias("delivered_elsewhere"),
    )


def compute_daily_totals(deliveries: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute daily and month-to-date quantities and euro amounts for each reported month.

    Litres and kilograms are summed separately by unit, without conversion. `incomplete` counts the
    notes that have no price or use neither unit.
    """
    priced = deliveries.join(prices, col("id") == col("delivery_id"), "left")
    daily = priced.groupBy("delivery_date").agg(
        expr("count(*) as notes"),
        expr("sum(quantity) as quantity"),
        expr("sum(quantity) filter (where unit = 'L') as litres"),
        expr("sum(quantity) filter (where unit = 'KG') as kilograms"),
        # Keep amounts in thousandths of a euro until the end so sums do not depend on row order.
        expr("sum(cast(bigint(quantity) * unit_price as decimal(20))) as amount"),
        expr(
            "count_if(unit_price is null or unit is null or unit not in ('L', 'KG')) as incomplete"
        ),
    )
    all_days = (
        build_month_calendar(daily).join(daily, "delivery_date", "left").fillna(0)
    )
    mtd_window = Window.partitionBy(month_start("delivery_date")).orderBy(
        "delivery_date"
    )
    running_totals = {
        f"{name}_to_date": F.sum(name).over(mtd_window)
        for name in ("quantity", "litres", "amount")
    }
    euros = {
        name: col(name).cast("double") / 1000 for name in ("amount", "amount_to_date")
    }
    return all_days.withColumns(running_totals).withColumns(euros)


def build_daily_vehicle_sheet(deliveries: DataFrame, fleet: DataFrame) -> DataFrame:
    """Aggregate trips and quantity by vehicle and day, zero-filling each reported month."""
    activity = deliveries.groupBy("delivery_date", "plate").agg(
        count("*").alias("trips"), F.sum("quantity").alias("quantity")
    )
    vehicle = (
        when(col("in_fleet"), col("plate")).otherwise(OTHER_VEHICLES).alias("vehicle")
    )
    activity = with_fleet_flag(activity, fleet).select(
        "delivery_date", vehicle, "trips", "quantity"
    )

    other_vehicles = fleet.sparkSession.range(1, numPartitions=1).select(
        lit(OTHER_VEHICLES)
    )
    months = reported_months(deliveries).agg(collect_list("month")).scalar()
    zero_rows = (
        fleet.select(col("plate").alias("vehicle"))
        .union(other_vehicles)
        .select("vehicle", months.alias("months"))
        .select("vehicle", explode("months").alias("month"))
        .select(explode(month_days("month")), "vehicle", lit(0), lit(0))
    )
    daily = activity.union(zero_rows).groupBy("delivery_date", "vehicle")
    daily = daily.agg(
        F.sum("trips").alias("trips"), F.sum("quantity").alias("quantity")
    )
    mtd_window = Window.partitionBy("vehicle", month_start("delivery_date")).orderBy(
        "delivery_date"
    )
    return daily.withColumn("month_to_date", F.sum("quantity").over(mtd_window))
