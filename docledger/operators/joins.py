"""Skew-resistant join operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from docledger.session import fan_out, materialize_with_metrics

_RANGE_BLOCK_BITS = 10
_BAND_ROWS = 64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may have skewed keys, to a lookup table aggregated by those keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. A plain join would reuse
    the aggregation's shuffle, preventing the split. Also joining on a hash of the keys avoids this
    and gives the join a numeric sort key. Null keys never match, as in a plain join.
    """
    dtypes = dict(df.dtypes)
    right_keys = {key: f"_their_{key}" for key in keys}
    # Cast to the left side's types, since equal values of different types hash differently.
    cast_keys = (
        f"try_cast({right_key} as {dtypes[key]})"
        for key, right_key in right_keys.items()
    )
    hash_condition = f"xxhash64({', '.join(keys)}) = xxhash64({', '.join(cast_keys)})"
    condition = " and ".join(
        [
            hash_condition,
            *(f"{key} = {right_key}" for key, right_key in right_keys.items()),
        ]
    )
    return df.join(lookup_df.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )


def semi_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key exists in `keys_df`. Either side may be skewed."""
    return lookup_join(df, keys_df.select(*keys).distinct(), keys, "left_semi")


def aggregate_matching_keys(
    history: DataFrame, keys_df: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return one row, with `aggs`, per key of the large `history` table that exists in `keys_df`.

    If the requested keys are small enough to broadcast, Spark pushes the join below the
    aggregation, so `history` is scanned but not shuffled. Otherwise the aggregation runs first,
    and skewed keys are partially aggregated before the shuffle.
    """
    aggregated = (
        history.groupBy(*keys).agg(*aggs) if aggs else history.select(*keys).distinct()
    )
    return aggregated.join(keys_df.select(*keys).distinct(), list(keys), "left_semi")


def flag_matches(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in `other`."""
    flagged_keys = other.select(*keys).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, flagged_keys, keys).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per key, salting skewed keys.

    AQE splits a join by input size and does not account for output growth. For each skewed key,
    the rows of `right` are therefore hashed into salt buckets (`_band`) and the rows of `left` are
    replicated to every bucket. `right` is read several times and should be the smaller side.
    """
    salt_counts = right.groupBy(*keys).agg(
        ceil(count("*") / _BAND_ROWS).alias("_bands")
    )
    skewed_keys, metrics = materialize_with_metrics(
        salt_counts.filter("_bands > 1"), "crowded", keys=count("*")
    )
    if not metrics["keys"]:
        return lookup_join(left, right, keys, "inner")

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup_join(df, skewed_keys, keys, "inner")
            .withColumn("_band", salt)
            .drop("_bands")
        )

    right_salt = pmod(xxhash64(*right.columns), col("_bands"))
    replicated = with_salt(left, expr("explode(sequence(0, _bands - 1))"))
    replicated = fan_out(replicated, xxhash64(*replicated.columns))
    salted_pairs = lookup_join(
        replicated, with_salt(right, right_salt), [*keys, "_band"], "inner"
    ).drop("_band")
    unsalted_pairs = lookup_join(
        left, lookup_join(right, skewed_keys, keys, "left_anti"), keys, "inner"
    )
    return unsalted_pairs.unionByName(salted_pairs)


def range_join(
    ranges: DataFrame,
    points: DataFrame,
    group_col: str,
    point_col: str,
    bounds: tuple[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join disjoint, inclusive integer ranges to the distinct points they contain in each group.

    Joining on the group alone would compare every range in a year with every point in it. Binning
    both sides into blocks of 1,024 values avoids this and also bounds the rows per join key.
    """
    start_col, end_col = bounds
    range_blocks = sequence(*(shiftright(bound, _RANGE_BLOCK_BITS) for bound in bounds))
    ranges = ranges.withColumn("_block", explode(range_blocks))
    point_block = shiftright(point_col, _RANGE_BLOCK_BITS).alias("_point_block")
    points = points.select(
        point_block, col(group_col).alias("_point_group"), point_col
    ).distinct()
    condition = expr(
        f"_block = _point_block and {group_col} = _point_group and {point_col} between {start_col} and {end_col}"
    )
    return ranges.join(points, condition, how).drop(
        "_block", "_point_block", "_point_group"
    )
