"""Row numbers and running totals within groups of any size.

A window function processes each group in a single task, and one month, vehicle or customer can
account for a third of the table. To avoid this skew, large groups are split into slices at sampled
boundaries. Each slice is its own window partition, offset by the totals of the preceding slices.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    lag,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from docledger.schemas import to_ddl
from docledger.session import (
    SMALL_SPLITS,
    default_settings,
    scratch_path,
    get_shuffle_partitions,
)
from docledger.sources.bucketed import BucketedFolder

SLICE_ROWS = 50_000
# Small tables use smaller slices, down to this size, so that every core gets a few.
_MIN_SLICE_ROWS = 500
# Slices grow beyond SLICE_ROWS rather than exceed this count, which bounds both broadcasts below.
MAX_SLICE_BOUNDARIES = 50_000
# Using every Nth sampled row as a boundary balances the slices and avoids splitting small groups.
_SAMPLES_PER_SLICE = 16
# Approximate number of rows, from adjacent slices, sorted by each task of `number_and_sort_rows`.
RANGE_ROWS = 1_000_000
# Parquet files averaging fewer rows than this cost more than a shuffle.
_MIN_FILE_ROWS = 5_000


def number_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    position: str = "position",
    running_totals: Mapping[str, str] | None = None,
    previous: str | None = None,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add `position`, a 1-based row number partitioned by `group` and ordered by `order`.

    `running_totals` maps new columns to the integer columns they sum through the current row.
    `previous` names a new column for the preceding row's value of the first `order` column.
    `order` should end in a unique column, because tied rows cannot be split across slices.
    """
    running_totals = running_totals or {}
    keyed = df.withColumns({"_group": struct(*group), "_order": struct(*order)})
    sliced = _assign_slices(keyed, slice_rows)

    slice_window = Window.partitionBy(*group, "_slice").orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prior_slices_window = Window.partitionBy("_group").orderBy("_slice")
    prior_slices_window = prior_slices_window.rowsBetween(Window.unboundedPreceding, -1)

    # Each new column combines a slice-local value with a carry-over from the preceding slices.
    local_exprs = {position: row_number().over(slice_window)}
    carry_exprs = {position: F.sum(count("*")).over(prior_slices_window)}
    for name, column in running_totals.items():
        local_exprs[name] = F.sum(coalesce(column, lit(0))).over(running_window)
        carry_exprs[name] = F.sum(F.sum(column)).over(prior_slices_window)
    carry = col("_carry")
    new_columns = {
        name: expr + coalesce(carry[name], lit(0)) for name, expr in local_exprs.items()
    }
    if previous:
        carry_exprs[previous] = F.max(F.max(order[0])).over(prior_slices_window)
        new_columns[previous] = coalesce(
            lag(order[0]).over(slice_window), carry[previous]
        )

    carry_struct = struct(
        *(expr.alias(name) for name, expr in carry_exprs.items())
    ).alias("_carry")
    carry_by_slice = (
        sliced.filter("_is_cut").groupBy("_group", "_slice").agg(carry_struct)
    )
    return (
        sliced.join(broadcast(carry_by_slice), ["_group", "_slice"], "left")
        .withColumns(new_columns)
        .drop("_group", "_order", "_slice", "_is_cut", "_carry")
    )


def number_and_sort_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Add `position` as in `number_rows`, for low-cardinality groups such as calendar months.

    The result is globally sorted across partitions, so it can be written directly. Rows are
    redistributed only once. Large tables go through a bucketed scratch table, which takes a
    fraction of a shuffle's bytes, unless the rows are so scattered that it would create tiny files.
    """
    spark = df.sparkSession
    keyed = df.withColumns({"_group": struct(*group), "_order": struct(*order)})
    with default_settings(spark, SMALL_SPLITS):
        sliced = _assign_slices(keyed, min(SLICE_ROWS, range_rows))
        slice_ranges, num_ranges, use_bucketing = _assign_slice_ranges(
            sliced, range_rows
        )
        partitioned = sliced.join(broadcast(slice_ranges), ["_group", "_slice"], "left")
        partitioned = partitioned.select(*df.columns, "_start", "_carry", "_range")
        if (
            use_bucketing
            and spark.conf.get("spark.sql.sources.bucketing.enabled") == "true"
        ):
            partitioned = partitioned.withColumn(
                "_range", _bucket_keys(spark, num_ranges)[col("_range")]
            )
            folder = BucketedFolder(
                scratch_path(spark, "ranges"), ["_range"], num_ranges
            )
            folder.deal(partitioned)
            partitioned = folder.read(spark, to_ddl(dict(partitioned.dtypes)))
        else:
            partitioned = partitioned.repartitionByRange(num_ranges, "_range")
    slice_window = Window.partitionBy("_start", "_range").orderBy(*order)
    position = row_number().over(slice_window) + col("_carry")
    return partitioned.select(*df.columns, position.alias("position"))


def _assign_slice_ranges(
    sliced: DataFrame, range_rows: int
) -> tuple[DataFrame, int, bool]:
    """Compute each slice's `_range`, global row offset (`_start`) and in-group offset (`_carry`).

    Also return the number of ranges, and whether writing a file per task and range is worthwhile.
    """
    spark = sliced.sparkSession
    slice_tasks = sliced.select("_group", "_slice", spark_partition_id().alias("task"))
    slice_stats = slice_tasks.groupBy("_group", "_slice").agg(
        count("*").alias("rows"),
        approx_count_distinct("task").alias("tasks"),
        F.max("task").alias("last_task"),
    )
    stats_table = (
        slice_stats.coalesce(1).sortWithinPartitions("_group", "_slice").toArrow()
    )
    slice_ids, row_counts, task_counts, last_task_ids = (
        column.to_numpy() for column in stats_table.columns[1:]
    )

    total_rows = row_counts.sum()
    global_offsets = row_counts.cumsum() - row_counts
    group_offsets = global_offsets - np.maximum.accumulate(
        np.where(slice_ids == 0, global_offsets, 0)
    )
    rows_per_range = min(
        range_rows, total_rows // (2 * spark.sparkContext.defaultParallelism) + 1
    )
    used_ranges, range_ids = np.unique(
        global_offsets // rows_per_range, return_inverse=True
    )
    max_files = min(
        task_counts.sum(), (int(last_task_ids.max(initial=0)) + 1) * len(used_ranges)
    )
    slice_ranges = stats_table.select(["_group", "_slice"])
    for name, values in {
        "_start": global_offsets,
        "_carry": group_offsets,
        "_range": range_ids,
    }.items():
        slice_ranges = slice_ranges.append_column(name, pa.array(values, pa.int64()))
    use_bucketing = total_rows > max(range_rows, max_files * _MIN_FILE_ROWS)
    return spark.createDataFrame(slice_ranges), max(len(used_ranges), 1), use_bucketing


def _bucket_keys(spark: SparkSession, num_buckets: int) -> Column:
    """Build an array whose element at index i is a key that hashes to bucket i."""
    candidate_keys = spark.range(64 * num_buckets, numPartitions=1)
    min_keys = (
        candidate_keys.groupBy(pmod(F.hash("id"), lit(num_buckets)))
        .agg(F.min("id"))
        .collect()
    )
    key_literals = ", ".join(f"{key}L" for _, key in sorted(min_keys))
    return F.expr(f"array({key_literals})")


def _assign_slices(keyed: DataFrame, slice_rows: int) -> DataFrame:
    """Add `_slice` (count of group boundaries at or before the row) and `_is_cut` (group is split)."""
    keys = keyed.select("_group", "_order")
    total_rows = keys.count()
    num_cores = keys.sparkSession.sparkContext.defaultParallelism
    slice_rows = min(slice_rows, max(total_rows / (3 * num_cores), _MIN_SLICE_ROWS))
    slice_rows = max(slice_rows, total_rows / MAX_SLICE_BOUNDARIES, _SAMPLES_PER_SLICE)
    sample = keys.sample(fraction=_SAMPLES_PER_SLICE / slice_rows, seed=0)
    sorted_keys = sort_array(collect_set("_order"))
    boundary_keys = F.filter(
        sorted_keys, lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0
    )
    boundaries = (
        sample.groupBy("_group")
        .agg(boundary_keys.alias("_cuts"))
        .filter("size(_cuts) > 0")
    )
    # Collect the boundaries to the driver so that every scan and retry splits at the same rows.
    boundary_table = boundaries.toArrow()
    if not boundary_table.num_rows:
        return keyed.withColumns({"_slice": lit(0), "_is_cut": lit(False)})
    boundaries = keyed.sparkSession.createDataFrame(boundary_table, boundaries.schema)
    sliced = keyed.join(broadcast(boundaries), "_group", "left").withColumn(
        "_slice", lit(0)
    )
    # Unroll the binary search so that it stays within whole-stage codegen.
    for power in reversed(range(max(map(len, boundary_table["_cuts"])).bit_length())):
        step = f"if(get(_cuts, _slice + {2**power - 1}) <= _order, {2**power}, 0)"
        sliced = sliced.withColumn("_slice", F.expr(f"_slice + {step}"))
    return sliced.withColumn("_is_cut", col("_cuts").isNotNull()).drop("_cuts")


def with_surrogate_key(
    df: DataFrame, keys: Sequence[str], output_col: str = "serial"
) -> DataFrame:
    """Add a unique positive surrogate key for deriving new ids. Rows must be unique on `keys`.

    Rows are hashed into buckets with interleaved sequences, so the values are nearly contiguous
    without a global sort and are deterministic across task retries.
    """
    num_buckets = 8 * get_shuffle_partitions(df.sparkSession)
    row_index = (
        row_number().over(Window.partitionBy("_lane").orderBy(*keys)).cast("bigint") - 1
    )
    return (
        df.withColumn("_lane", pmod(xxhash64(*keys), lit(num_buckets)))
        .withColumn(output_col, row_index * num_buckets + col("_lane") + 1)
        .drop("_lane")
    )
