"""Audits of document numbers, which should be contiguous within each year across all types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    least,
    min_by,
    struct,
    transform,
    when,
)

from docledger.operators.alerts import get_open_discards, get_open_gaps
from docledger.operators.duplicates import with_year
from docledger.operators.joins import (
    flag_matches,
    lookup_join,
    range_join,
    aggregate_matching_keys,
)
from docledger.operators.sequences import (
    expand_ranges,
    find_missing_ranges,
    build_number_bitmaps,
    with_neighbours,
)
from docledger.schemas import NUMBER_KEY
from docledger.session import materialize_to_scratch

_BOUNDS = ("first_missing", "last_missing")


def recorded_bitmaps(deliveries: DataFrame) -> DataFrame:
    """Build bitmaps of each year's document numbers. See `build_number_bitmaps`."""
    return build_number_bitmaps(with_year(deliveries), "year", "doc_number")


def find_missing_number_ranges(deliveries: DataFrame) -> DataFrame:
    """Find ranges of missing numbers between each year's minimum and maximum document number."""
    return find_missing_ranges(recorded_bitmaps(deliveries), "year")


def _discarded_numbers(messages: DataFrame) -> DataFrame:
    return with_year(get_open_discards(messages)).select(*NUMBER_KEY)


def build_gap_report(deliveries: DataFrame, messages: DataFrame) -> DataFrame:
    """List each missing number, its estimated `month`, and whether it has an open discard message.

    The estimate is the latest month among that year's lower numbers. No running maximum is needed,
    since this equals the last month whose minimum number is below the gap.
    """
    monthly_mins = (
        F.min(expr(f"if(month(doc_date) = {m}, doc_number, null)"))
        for m in range(1, 13)
    )
    mins_by_year = (
        with_year(deliveries).groupBy("year").agg(array(*monthly_mins).alias("lowest"))
    )
    candidate_months = transform(
        "lowest", lambda n, index: when(n < col("first_missing"), index + 1)
    )
    # Safe to broadcast: one row per calendar year, regardless of table size.
    ranges = find_missing_number_ranges(deliveries).join(
        broadcast(mins_by_year), "year"
    )
    ranges = ranges.select("year", *_BOUNDS, array_max(candidate_months).alias("month"))
    missing = expand_ranges(ranges, _BOUNDS, "doc_number").select(*NUMBER_KEY, "month")
    return flag_matches(missing, _discarded_numbers(messages), NUMBER_KEY, "discarded")


def find_unalerted_gaps(bitmaps: DataFrame, messages: DataFrame) -> DataFrame:
    """Find numbers missing from `recorded_bitmaps` with no open discard message or gap alert."""
    missing = expand_ranges(
        find_missing_ranges(bitmaps, "year"), _BOUNDS, "doc_number"
    ).select(*NUMBER_KEY)
    alerted = _discarded_numbers(messages).union(
        get_open_gaps(messages).select(*NUMBER_KEY)
    )
    return missing.join(alerted.distinct(), list(NUMBER_KEY), "left_anti")


def find_valid_gap_alerts(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find open gap alerts whose number is within its year's range and still missing."""
    alerts = get_open_gaps(messages)
    stored = with_year(deliveries)
    ranges = stored.groupBy("year").agg(
        F.min("doc_number").alias("low"), F.max("doc_number").alias("high")
    )
    # Safe to broadcast: one row per calendar year, regardless of table size.
    in_range = alerts.join(broadcast(ranges), "year").filter(
        "doc_number between low and high"
    )
    missing = lookup_join(
        in_range,
        aggregate_matching_keys(stored, alerts, NUMBER_KEY),
        NUMBER_KEY,
        "left_anti",
    )
    return missing.select(*alerts.columns)


def find_filled_gaps(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find open gap alerts whose number is now stored, each with its earliest matching delivery."""
    alerts = get_open_gaps(messages).withColumnRenamed("id", "message_id")
    earliest = F.min(struct("recorded_at", "id")).alias("first")
    matches = aggregate_matching_keys(
        with_year(deliveries), alerts, NUMBER_KEY, earliest
    )
    matches = matches.selectExpr(
        *NUMBER_KEY, "first.id as delivery_id", "first.recorded_at"
    )
    return lookup_join(alerts, matches, NUMBER_KEY, "inner")


def build_gap_ranges(deliveries: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each gap with the source files on either side and its count of discarded numbers."""
    gap_columns = ["year", *_BOUNDS, "missing"]
    adjacent_numbers = array(col("first_missing") - 1, col("last_missing") + 1)
    boundaries = find_missing_number_ranges(deliveries).withColumn(
        "doc_number", explode(adjacent_numbers)
    )
    # Materializing tells Spark how small this side is, so it can avoid shuffling the deliveries.
    boundaries = materialize_to_scratch(boundaries, "borders")
    is_before = col("doc_number") < col("first_missing")
    ranges = (
        with_year(deliveries)
        .join(boundaries, list(NUMBER_KEY))
        .groupBy(*gap_columns)
        .agg(
            min_by("source", when(is_before, col("id"))).alias("source_before"),
            min_by("source", when(~is_before, col("id"))).alias("source_after"),
        )
    )
    discarded = _discarded_numbers(messages)
    return (
        range_join(ranges, discarded, "year", "doc_number", _BOUNDS, "left")
        .groupBy(*ranges.columns)
        .agg(count("doc_number").alias("discarded"))
        .select(*gap_columns, "discarded", "source_before", "source_after")
    )


def compute_number_coverage(deliveries: DataFrame) -> DataFrame:
    """Compute each year's number range and its counts of present, missing and duplicate numbers."""
    range_size = F.max("doc_number").cast("bigint") - F.min("doc_number") + 1
    number_counts = (
        with_year(deliveries).groupBy(*NUMBER_KEY).agg(count("*").alias("copies"))
    )
    return number_counts.groupBy("year").agg(
        F.min("doc_number").alias("first_number"),
        F.max("doc_number").alias("last_number"),
        F.sum("copies").alias("deliveries"),
        count("*").alias("present"),
        (range_size - count("*")).alias("missing"),
        count_if(col("copies") > 1).alias("repeated"),
    )


def find_out_of_sequence_numbers(
    deliveries: DataFrame, tolerance_days: int = 7
) -> DataFrame:
    """Find numbers dated more than `tolerance_days` earlier or later than both neighbours."""
    numbers = (
        with_year(deliveries)
        .groupBy(*NUMBER_KEY)
        .agg(F.min("doc_date").alias("doc_date"))
    )
    date_diffs = [
        datediff("doc_date", f"{side}.doc_date") for side in ("before", "after")
    ]
    direction = when(greatest(*date_diffs) < -tolerance_days, "early").when(
        least(*date_diffs) > tolerance_days, "late"
    )
    return (
        with_neighbours(numbers, "year", "doc_number", ["doc_date"])
        .select(
            *numbers.columns,
            col("before.doc_date").alias("date_before"),
            col("after.doc_date").alias("date_after"),
            direction.alias("direction"),
        )
        .dropna()
    )
