"""Bucketed Parquet storage that can be joined on its bucket keys without a shuffle."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from docledger.functions.text import sql_string_literal


@dataclass(frozen=True)
class BucketedFolder:
    """A Parquet folder with `buckets` hash buckets, bucketed and sorted by `keys`."""

    path: str
    keys: Sequence[str]
    buckets: int

    def write(self, rows: DataFrame) -> None:
        """Repartition by the bucket keys and write one file per bucket."""
        self.deal(rows.repartition(self.buckets, *self.keys))

    def deal(self, rows: DataFrame) -> None:
        """Write without a shuffle. Each task writes one file per bucket it has rows for."""
        writer = rows.write.bucketBy(self.buckets, *self.keys).sortBy(*self.keys)
        with _temporary_table_name(rows.sparkSession) as name:
            writer.saveAsTable(name, "parquet", path=self.path, compression="zstd")

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        keys = ", ".join(self.keys)
        path = sql_string_literal(self.path)
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({keys}) "
                f"SORTED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION {path}"
            )
            return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. An external table's files survive a drop.
    """
    name = f"docledger_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
