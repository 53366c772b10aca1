"""Estimates from mergeable sketches. Each task shuffles one small sketch per group, not rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    split,
    xxhash64,
    year,
)

from docledger.functions.periods import month_name, month_start

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def estimate_distinct_customers(deliveries: DataFrame) -> DataFrame:
    """Estimate distinct companies and destinations per month (`2023_04`), year (`2023`) and `ALL`.

    Only monthly sketches are built from the deliveries. They are merged for the longer periods.
    """
    monthly_sketches = deliveries.groupBy(
        month_start("delivery_date").alias("month")
    ).agg(
        count("*").alias("deliveries"),
        hll_sketch_agg(xxhash64("company"), _REGISTER_BITS).alias("companies"),
        hll_sketch_agg(xxhash64("company", "site"), _REGISTER_BITS).alias(
            "destinations"
        ),
    )
    periods = array(month_name("month"), year("month").cast("string"), lit("ALL"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            hll_sketch_estimate(hll_union_agg("companies")).alias("companies"),
            hll_sketch_estimate(hll_union_agg("destinations")).alias("destinations"),
        )
    )


def estimate_load_quantiles(
    deliveries: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 load per vehicle and year, to within `rank_error`."""
    quantiles = percentile_approx(
        "quantity", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    return (
        deliveries.groupBy(year("delivery_date").alias("year"), "plate")
        .agg(count("*").alias("trips"), quantiles.alias("q"))
        .selectExpr(
            "year", "plate", "trips", "q[0] as p50", "q[1] as p90", "q[2] as p99"
        )
    )


def estimate_top_destinations(
    deliveries: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return all destinations with at least `min_share` of a year's trips, none below half of that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the rows. It is sized
    for an error below a quarter of `min_share`, with the cutoff midway between the two bounds.
    """
    cutoff = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(16 / min_share)
    # The sketch takes a single string, so a length prefix marks where the company name ends.
    destination = "concat(length(company), ' ', company, site)"
    yearly_top = deliveries.groupBy(year("delivery_date").alias("year")).agg(
        count("*").alias("year_trips"),
        expr(f"approx_top_k({destination}, {top_k}, {num_counters})").alias("top"),
    )
    return (
        yearly_top.select("year", "year_trips", inline("top"))
        .filter(col("count") >= col("year_trips") * cutoff)
        .withColumn("item", split("item", " ", 2))
        .selectExpr(
            "year",
            "left(item[1], int(item[0])) as company",
            "substr(item[1], int(item[0]) + 1) as site",
            "count as trips",
            "year_trips",
        )
    )
