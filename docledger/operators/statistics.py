"""Exact statistics on customer deliveries and recording delays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, grouping, to_date, when, year

from docledger.functions.periods import month_start
from docledger.operators.ordering import number_rows


def compute_customer_volumes(deliveries: DataFrame) -> DataFrame:
    """Aggregate deliveries by year, company and site, with company and year subtotals.

    Subtotals are rolled up from the site totals, so the deliveries are aggregated only once.
    """
    site_totals = deliveries.groupBy(
        year("delivery_date").alias("year"), "company", "site"
    ).agg(
        count("*").alias("deliveries"),
        F.sum("quantity").alias("total_quantity"),
        F.min("delivery_date").alias("first_delivery"),
        F.max("delivery_date").alias("last_delivery"),
    )
    keys = ["year", "company", "site"]
    level = when(grouping("company") == 1, "year").when(
        grouping("site") == 1, "company"
    )
    totals = site_totals.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.otherwise("site").alias("level"),
        F.sum("deliveries").alias("deliveries"),
        F.sum("total_quantity").alias("total_quantity"),
        F.min("first_delivery").alias("first_delivery"),
        F.max("last_delivery").alias("last_delivery"),
    )
    return totals.select("level", *site_totals.columns)


def build_customer_statements(deliveries: DataFrame) -> DataFrame:
    """Number deliveries per company and year, with running quantity and days since the last one."""
    lines = number_rows(
        deliveries.withColumn("year", year("delivery_date")),
        group=["company", "year"],
        order=["delivery_date", "doc_number", "id"],
        position="line_no",
        running_totals={"year_to_date": "quantity"},
        previous="previous_date",
    )
    gap_days = datediff("delivery_date", "previous_date").alias("days_since_previous")
    return lines.select(
        "id",
        "company",
        "year",
        "line_no",
        "delivery_date",
        "quantity",
        "year_to_date",
        gap_days,
    )


def compute_recording_delay(deliveries: DataFrame) -> DataFrame:
    """Compute statistics on the days from delivery to recording, per delivery month.

    Percentiles are exact. They use a histogram of whole days to avoid sorting each month's rows.
    """
    histogram = deliveries.groupBy(
        month_start("delivery_date").alias("month_start"),
        datediff(to_date("recorded_at"), "delivery_date").alias("days"),
    ).agg(count("*").alias("notes"))
    month_window = Window.partitionBy("month_start")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("notes").over(month_window.orderBy("days")),
            "total": F.sum("notes").over(month_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("total") * percent, col("days")))

    return cumulative.groupBy("month_start").agg(
        F.sum("notes").alias("deliveries"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        F.max("days").alias("max_days"),
        F.sum(when(col("days") > 30, col("notes")).otherwise(0)).alias("over_30_days"),
    )
