"""Month and year expressions for filters, calendars and report names."""

import calendar
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lpad, sequence, to_date, trunc


def local_time(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal, which is unaffected by time zone settings."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_start(date_col: Column | str) -> Column:
    return trunc(to_date(date_col), "month")


def month_name(date_col: Column | str) -> Column:
    """Format a date as year and month, e.g. `2023_04` for any day in April 2023."""
    return concat(
        F.year(date_col), lit("_"), lpad(F.month(date_col).cast("string"), 2, "0")
    )


def month_days(date_col: Column | str) -> Column:
    """Return an array of all dates in the month of `date_col`."""
    return sequence(month_start(date_col), F.last_day(date_col))


def in_period(date_col: str, year: int, month: int | None = None) -> Column:
    """Check whether a date is in a year or month, using a range to allow Parquet data skipping."""
    last_month = month or 12
    last_day = date(year, last_month, calendar.monthrange(year, last_month)[1])
    return col(date_col).between(date(year, month or 1, 1), last_day)


def in_months(date_col: str, months: Collection[date]) -> Column:
    """Check whether a date is in any of `months`, given as month start dates."""
    if not months:
        return lit(False)
    in_range = col(date_col).between(min(months), F.last_day(lit(max(months))))
    return in_range & month_start(date_col).isin(list(months))
