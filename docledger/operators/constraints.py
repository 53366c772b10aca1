"""Column and key constraints, run as data quality checks rather than enforced by a database."""

import operator
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from docledger.schemas import NOTE_FIELDS, NOTE_LIMITS, ForeignKey, ColumnConstraints

# Keys compress so well that a partition sized by bytes would hold many millions of them.
KEYS_PER_TASK = 500_000


def build_limit_checks(
    constraints: ColumnConstraints = NOTE_LIMITS,
) -> dict[str, tuple[str, Column]]:
    """Map each constrained field to its rule name and violation condition. Nulls never fail."""
    checks = {
        field: ("positive", expr(f"{field} <= 0")) for field in constraints.positive
    }
    for field, max_length in constraints.max_lengths.items():
        checks[field] = "max_length", expr(f"length({field}) > {max_length}")
    return checks


def violates_any_limit(constraints: ColumnConstraints = NOTE_LIMITS) -> Column:
    """Check whether any field has a value that the store would reject."""
    conditions = (
        is_violated for _, is_violated in build_limit_checks(constraints).values()
    )
    return coalesce(reduce(operator.or_, conditions), lit(False))


def is_complete() -> Column:
    """Check whether all eight business fields are non-null."""
    return expr(" and ".join(f"{field} is not null" for field in NOTE_FIELDS))


def find_limit_violations(
    df: DataFrame, constraints: ColumnConstraints = NOTE_LIMITS
) -> DataFrame:
    """Return one row per field that violates a constraint, with `column_name` and `rule`."""
    checks = [
        (field, rule, is_violated)
        for field, (rule, is_violated) in build_limit_checks(constraints).items()
    ]
    checks += [
        (field, "not_null", col(field).isNull()) for field in constraints.required
    ]
    violations = (
        when(
            is_violated,
            struct(lit(field).alias("column_name"), lit(rule).alias("rule")),
        )
        for field, rule, is_violated in checks
    )
    return df.select("*", inline(array_compact(array(*violations))))


def find_key_violations(
    tables: Mapping[str, DataFrame],
    primary_keys: Mapping[str, str],
    foreign_keys: Sequence[ForeignKey],
    keys_per_task: int = KEYS_PER_TASK,
) -> DataFrame:
    """Find duplicate primary keys and orphaned foreign keys, with the row count of each.

    Tables are counted first to limit each task to roughly `keys_per_task` keys per table.
    """
    partition_counts = {
        name: df.count() // keys_per_task + 1 for name, df in tables.items()
    }

    def format_violations(
        value_counts: DataFrame, table: str, problem: str
    ) -> DataFrame:
        return value_counts.select(
            lit(table).alias("table_name"),
            lit(problem).alias("problem"),
            col("value").cast("string").alias("key_value"),
            col("count").alias("row_count"),
        )

    violations = [
        format_violations(
            _count_values(tables[name], key, partition_counts[name]).filter(
                "count > 1"
            ),
            name,
            "repeated_id",
        )
        for name, key in primary_keys.items()
    ]
    for key in foreign_keys:
        num_partitions = max(partition_counts[key.table], partition_counts[key.parent])
        parent_keys = _count_values(
            tables[key.parent], key.parent_column, num_partitions
        )
        orphans = _count_values(tables[key.table], key.column, num_partitions).join(
            parent_keys, "value", "left_anti"
        )
        violations.append(format_violations(orphans, key.table, key.problem))
    return reduce(DataFrame.union, violations)


def _count_values(df: DataFrame, column: str, num_partitions: int) -> DataFrame:
    """Return each distinct `value` of a column and its `count`, in `num_partitions` partitions."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                batch[0].value_counts().flatten(), names=["value", "count"]
            )

    # Pre-aggregate to avoid skew: Spark does no map-side combine before an explicit repartition,
    # and a single value may account for an entire table.
    values = df.select(col(column).alias("value"))
    partial_counts = values.mapInArrow(
        count_per_batch, f"value {values.dtypes[0][1]}, count bigint"
    )
    return (
        partial_counts.repartition(num_partitions, "value")
        .groupBy("value")
        .agg(F.sum("count").alias("count"))
    )
