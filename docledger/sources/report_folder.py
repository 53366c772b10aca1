"""Read and write a folder of reports partitioned by period."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from docledger.schemas import Table
from docledger.session import empty_frame
from docledger.sources import files

# These options let text round-trip through CSV unchanged. Parquet ignores them.
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class ReportFolder:
    """Reports with the schema of `table`, keyed by period and row position within the report."""

    path: str
    table: Table
    format: str = "parquet"

    def publish(self, df: DataFrame, in_order: bool = False) -> None:
        """Overwrite the partition of each period in `df`, leaving all others untouched.

        A large report is written by several tasks. Reading its files in name order gives sorted rows.
        Set `in_order` to skip the shuffle when the input partitions are already ordered.
        """
        period_col, _ = self.table.key
        df = df.select(*self.table.columns)
        partitioned_df = df if in_order else df.repartitionByRange(*self.table.key)
        sorted_df = partitioned_df.sortWithinPartitions(*self.table.key)
        writer = (
            sorted_df.write.format(self.format)
            .options(**_CSV_OPTIONS)
            .partitionBy(period_col)
        )
        if self.format == "parquet":
            writer = writer.option("compression", "zstd")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
            self.path
        )

    def publish_blank(self, spark: SparkSession, period: str) -> None:
        """Overwrite one period's partition with an empty report."""
        period_col, _ = self.table.key
        writer = (
            empty_frame(spark, self.table.schema)
            .drop(period_col)
            .write.format(self.format)
        )
        writer.options(**_CSV_OPTIONS).mode("overwrite").save(
            f"{self.path}/{period_col}={period}"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        if not files.exists(spark, self.path):
            return empty_frame(spark, self.table.schema)
        reader = (
            spark.read.format(self.format)
            .options(**_CSV_OPTIONS)
            .schema(self.table.schema)
        )
        return reader.load(self.path).select(*self.table.columns)
