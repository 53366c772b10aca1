"""Operators on integer sequences, such as a year's document numbers or a file's page numbers.

Year has low cardinality, so a window partitioned by year would run on only a few tasks. These
operators partition by fixed-size blocks of numbers instead, and only the rows at block boundaries
go through a group-wide window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lag,
    lead,
    least,
    length,
    lit,
    sequence,
    shiftright,
    size,
    struct,
    when,
)

from docledger.session import fan_out

_BLOCK_BITS = 13
_EXPANSION_CHUNK = 1 << 15


def with_neighbours(
    df: DataFrame, group_col: str, number_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add `before` and `after` structs with the number and values of the previous and next rows.

    `number_col` must be a 32-bit integer that is unique within its group. This limits a block to
    8,192 rows and a group to about a million boundary rows, regardless of table size.
    """
    current = struct(number_col, *value_cols)
    block_window = Window.partitionBy(
        group_col, shiftright(number_col, _BLOCK_BITS)
    ).orderBy(number_col)
    linked = df.withColumns(
        {
            "before": lag(current).over(block_window),
            "after": lead(current).over(block_window),
        }
    )

    is_boundary = col("before").isNull() | col("after").isNull()
    group_window = Window.partitionBy(group_col).orderBy(number_col)
    boundary_rows = linked.filter(is_boundary).withColumns(
        {
            "before": coalesce("before", lag(current).over(group_window)),
            "after": coalesce("after", lead(current).over(group_window)),
        }
    )
    return linked.filter(~is_boundary).unionByName(boundary_rows)


def with_nearest(
    df: DataFrame, group_col: str, number_col: str, value_col: str, reach: int
) -> DataFrame:
    """Add `before` and `after` arrays with the values of up to `reach` rows on each side.

    `number_col` has the same requirements as in `with_neighbours`. `value_col` must not be null.
    """

    def collect_nearest(window: WindowSpec) -> dict[str, Column]:
        frames = {
            "before": window.rowsBetween(-reach, -1),
            "after": window.rowsBetween(1, reach),
        }
        return {
            side: collect_list(value_col).over(frame) for side, frame in frames.items()
        }

    block_window = Window.partitionBy(
        group_col, shiftright(number_col, _BLOCK_BITS)
    ).orderBy(number_col)
    linked = df.withColumns(collect_nearest(block_window))
    is_boundary = least(size("before"), size("after")) < reach
    group_nearest = collect_nearest(Window.partitionBy(group_col).orderBy(number_col))
    filled_cols = {
        side: when(size(side) < reach, values).otherwise(col(side))
        for side, values in group_nearest.items()
    }
    return linked.filter(~is_boundary).unionByName(
        linked.filter(is_boundary).withColumns(filled_cols)
    )


def number_bit(number_col: str) -> Column:
    """Return the bit mask for a number within its 64-bit bitmap."""
    return expr(f"shiftleft(1L, {number_col} & 63)")


def build_number_bitmaps(
    df: DataFrame, group_col: str, number_col: str, *extra_aggs: Column
) -> DataFrame:
    """Encode each group's numbers as bitmaps: number = 64 * `word` + index of a set bit in `bits`.

    Map-side aggregation removes duplicates and shrinks a dense sequence 64-fold before the shuffle.
    `extra_aggs` are additional aggregates computed per bitmap.
    """
    words = df.groupBy(group_col, shiftright(number_col, 6).alias("word"))
    return words.agg(bit_or(number_bit(number_col)).alias("bits"), *extra_aggs)


def bitmap_anti_join(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str], number_col: str
) -> DataFrame:
    """Anti-join on `group_cols` and `number_col`, shuffling `right` only as 64-bit bitmaps."""
    word = shiftright(number_col, 6).alias("_word")
    bitmaps = right.groupBy(*group_cols, word).agg(
        bit_or(number_bit(number_col)).alias("_bits")
    )
    is_absent = coalesce(col("_bits").bitwiseAND(number_bit(number_col)), lit(0)) == 0
    joined = left.select("*", word).join(bitmaps, [*group_cols, "_word"], "left")
    return joined.filter(is_absent).select(*left.columns)


def find_missing_ranges(bitmaps: DataFrame, group_col: str) -> DataFrame:
    """Find the gaps between the numbers encoded by `build_number_bitmaps`.

    Returns one row per gap with `group_col`, `first_missing`, `last_missing` and a `missing` count.
    """

    def highest_number(word_col: str, bits: Column) -> Column:
        return col(word_col).cast("bigint") * 64 + length(F.bin(bits)) - 1

    # A gap ends just before each number whose predecessor is missing. It starts just after the
    # closest lower number, which is in either the same bitmap or the previous one.
    island_starts = (
        with_neighbours(
            bitmaps.select(group_col, "word", "bits"), group_col, "word", ["bits"]
        )
        .withColumn("bit", expr("explode(sequence(0, 63))"))
        .filter("bit_get(bits & ~shiftleft(bits, 1), bit) = 1")
    )
    lower_bits = expr("bits & ~shiftleft(-1L, bit)")
    prev_number = when(lower_bits != 0, highest_number("word", lower_bits)).otherwise(
        highest_number("before.word", col("before.bits"))
    )
    next_number = col("word").cast("bigint") * 64 + col("bit")
    return island_starts.filter(next_number - prev_number > 1).select(
        group_col,
        (prev_number + 1).cast("int").alias("first_missing"),
        (next_number - 1).cast("int").alias("last_missing"),
        (next_number - prev_number - 1).alias("missing"),
    )


def expand_ranges(
    ranges: DataFrame, bound_cols: tuple[str, str], number_col: str
) -> DataFrame:
    """Explode each inclusive range into one row per integer.

    A single misread number can create a gap of a billion values. To avoid skew, ranges are split
    into chunks that are distributed across the cluster before being exploded.
    """
    first, last = (col(bound).cast("bigint") for bound in bound_cols)
    chunk_starts = sequence(first, last, lit(_EXPANSION_CHUNK))
    chunks = ranges.withColumn("_start", explode(chunk_starts))
    numbers = sequence("_start", least(col("_start") + _EXPANSION_CHUNK - 1, last))
    return (
        fan_out(chunks, "_start")
        .withColumn(number_col, explode(numbers))
        .withColumn(number_col, col(number_col).cast("int"))
        .drop("_start", *bound_cols)
    )
