"""Forecast daily trip counts per vehicle."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    day,
    dayofweek,
    explode,
    expr,
    last_day,
    lit,
    map_from_entries,
    month,
    sequence,
    struct,
    when,
)

from docledger.session import materialize_to_scratch

# Pseudo-count of trips that shrinks each month's factor towards 1 (no seasonality).
_PRIOR_TRIPS = 20


def forecast_trips(deliveries: DataFrame, fleet: DataFrame, year: int) -> DataFrame:
    """Return the `forecast` and the `trips` recorded so far for each fleet plate and day of `year`.

    The forecast is the vehicle's mean for that weekday in the previous year, multiplied by the
    month's seasonal factor, since heating fuel demand peaks in winter. Factors are estimated from
    the whole fleet over all earlier years. Deliveries from `year` onwards are not used for fitting.
    """
    daily_trips = deliveries.groupBy("plate", "delivery_date").agg(
        count("*").alias("trips")
    )
    daily_trips = materialize_to_scratch(daily_trips, "days")

    dates = sequence(lit(date(year - 1, 1, 1)), lit(date(year, 12, 31)))
    date_spine = fleet.select("plate", explode(dates).alias("delivery_date"))
    date_spine = date_spine.join(
        daily_trips, ["plate", "delivery_date"], "left"
    ).fillna(0)

    is_historical = F.year("delivery_date") < year
    weekday_window = Window.partitionBy("plate", dayofweek("delivery_date"))
    baseline = avg(when(is_historical, col("trips"))).over(weekday_window)
    factor = _seasonal_factors(daily_trips.filter(is_historical)).scalar()[
        month("delivery_date")
    ]
    forecast = date_spine.withColumn("forecast", baseline * coalesce(factor, lit(1.0)))
    return forecast.filter(~is_historical)


def _seasonal_factors(daily_trips: DataFrame) -> DataFrame:
    """Return one row mapping each month to its typical daily trip rate relative to the annual rate.

    Only years with trips in every month are used, since partial years cannot show seasonality. Each
    factor is the value closest to 1 within its interquartile range across years. This prevents a
    single outlier year, such as one with a heavily duplicated batch, from appearing as seasonality.
    """
    monthly_trips = daily_trips.groupBy(last_day("delivery_date").alias("end"))
    monthly_trips = monthly_trips.agg(F.sum("trips").alias("trips"))
    year_window = Window.partitionBy(F.year("end"))
    expected_trips = F.sum("trips").over(year_window) * day("end") / 365.25
    factor = (col("trips") + _PRIOR_TRIPS) / (expected_trips + _PRIOR_TRIPS)
    quartiles = (
        f"percentile_disc({quantile}) within group (order by factor)"
        for quantile in (0.25, 0.75)
    )
    robust_factor = expr("least(greatest({}, 1), {})".format(*quartiles))
    return (
        monthly_trips.withColumns(
            {"factor": factor, "months": count("*").over(year_window)}
        )
        .filter("months = 12")
        .groupBy(month("end").alias("month"))
        .agg(when(count("*") > 1, robust_factor).alias("factor"))
        .agg(map_from_entries(collect_list(struct("month", "factor"))))
    )
