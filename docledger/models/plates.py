"""Predict the vehicle for each delivery."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct

from docledger.operators.joins import lookup_join
from docledger.session import materialize_to_scratch


@dataclass(frozen=True)
class PlateModel:
    """Predicts the most frequent vehicle for a delivery's town, since vehicles serve set areas.

    Unseen towns fall back to the company's most frequent vehicle, then the most frequent overall.
    `usual` holds the top prediction for each feature (`clue`: site, company or none) and `value`.
    """

    usual: DataFrame

    @classmethod
    def fit(cls, deliveries: DataFrame, fleet: DataFrame) -> "PlateModel":
        observed_trips = deliveries.join(fleet, "plate", "left_semi").selectExpr(
            "stack(3, 'site', site, 'company', company, 'none', '') as (clue, value)",
            "plate",
            "1 as trips",
        )
        # Zero-count rows ensure that a fleet plate is predicted even without any history.
        zero_counts = fleet.selectExpr(
            "'none' as clue", "'' as value", "plate", "0 as trips"
        )
        counts = observed_trips.union(zero_counts).groupBy("clue", "value", "plate")
        counts = counts.agg(F.sum("trips").alias("trips"))
        # Smooth the denominator by one so that a town seen once does not get full confidence.
        prediction = struct(
            min_by("plate", struct(-col("trips"), "plate")).alias("suggested_plate"),
            (F.max("trips") / (F.sum("trips") + 1)).alias("confidence"),
        )
        return cls(
            materialize_to_scratch(
                counts.groupBy("clue", "value").agg(prediction.alias("guess")), "plates"
            )
        )

    def suggest(self, notes: DataFrame) -> DataFrame:
        """Add `suggested_plate` and its `confidence` to rows with `site` and `company`."""
        predictions = notes
        for feature in ("site", "company"):
            lookup = self.usual.filter(col("clue") == feature)
            lookup = lookup.selectExpr(f"value as {feature}", f"guess as by_{feature}")
            predictions = lookup_join(predictions, lookup, [feature])
        fallback = self.usual.filter("clue = 'none'").select("guess").scalar()
        predictions = predictions.withColumn(
            "guess", coalesce("by_site", "by_company", fallback)
        )
        return predictions.select(*notes.columns, "guess.*")
