"""Estimate the expected quantity on a delivery note and flag outliers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from docledger.operators.joins import lookup_join

# A misread digit group changes a quantity at least tenfold. Real orders stay within this factor.
SUSPICIOUS_FACTOR = 5


@dataclass(frozen=True)
class QuantityModel:
    """Predicts each company's median quantity, since a customer's tank size is fixed.

    The median is robust to misread notes in the history. Unseen companies get the overall median.
    """

    levels: DataFrame
    overall: DataFrame

    @classmethod
    def fit(cls, deliveries: DataFrame) -> "QuantityModel":
        valid_deliveries = deliveries.filter("quantity > 0")
        median = F.median("quantity").alias("level")
        return cls(
            valid_deliveries.groupBy("company").agg(median),
            valid_deliveries.agg(median),
        )

    def flag(self, notes: DataFrame) -> DataFrame:
        """Add `expected_quantity` and a `suspicious` flag for quantities far above or below it."""
        quantity = col("quantity").cast("double")
        expected = col("expected_quantity")
        is_outlier = greatest(quantity, expected) > SUSPICIOUS_FACTOR * least(
            quantity, expected
        )
        return (
            lookup_join(notes, self.levels, ["company"])
            .withColumn(
                "expected_quantity", coalesce("level", self.overall.scalar(), lit(1.0))
            )
            .select(*notes.columns, "expected_quantity", is_outlier.alias("suspicious"))
        )
