"""Match vehicle plates against the fleet."""

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    pandas_udf,
    pmod,
    sequence,
    when,
)

from docledger.functions.messages import extract_warning_plate
from docledger.functions.similarity import find_best_plate_matches
from docledger.operators.joins import lookup_join
from docledger.operators.plate_index import select_best_matches, match_plates_by_index
from docledger.presets import PLATE_THRESHOLD, WARNING
from docledger.session import materialize_to_scratch, get_shuffle_partitions

# Fleets up to this size are serialized in the UDF closure. Larger fleets are indexed, and the few
# plates the index cannot resolve are compared with the fleet in blocks of this size.
FLEET_BLOCK_SIZE = 5_000


def with_best_plate(
    df: DataFrame, fleet: DataFrame, block_size: int = FLEET_BLOCK_SIZE
) -> DataFrame:
    """Add `best_plate`, the fleet plate most similar to `plate`, and its similarity `score`.

    Ties are broken by lowest (priority, plate). The score is 1 only for an exact match.
    """
    fleet_head = fleet.orderBy("priority", "plate").take(block_size + 1)
    if len(fleet_head) > block_size:
        df = materialize_to_scratch(df, "plates")
        matches, unresolved = match_plates_by_index(
            df.select("plate").dropna().distinct(), fleet
        )
        if not unresolved.isEmpty():
            matches = matches.unionByName(
                _match_plates_in_blocks(unresolved, fleet, block_size)
            )
        return lookup_join(df, matches, ["plate"])
    fleet_plates = [vehicle.plate for vehicle in fleet_head]

    @pandas_udf("best_plate string, score double")
    def best_match_udf(plates: pd.Series) -> pd.DataFrame:
        return find_best_plate_matches(plates, fleet_plates)

    return df.withColumn("_best", best_match_udf("plate")).select(
        *df.columns, "_best.*"
    )


def _match_plates_in_blocks(
    df: DataFrame, fleet: DataFrame, block_size: int
) -> DataFrame:
    """Find the best match per `plate` by comparing each bucket of plates with each fleet block."""

    def replicate_and_group(
        plates: DataFrame,
        hash_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        return plates.select(
            "*",
            pmod(F.hash("plate"), lit(num_buckets)).alias(hash_col),
            explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
        ).groupBy("lane", "block")

    def match_block(
        plates_pdf: pd.DataFrame, fleet_block: pd.DataFrame
    ) -> pd.DataFrame:
        fleet_block = fleet_block.sort_values(["priority", "plate"]).set_index("plate")[
            "priority"
        ]
        matches = plates_pdf[["plate"]].join(
            find_best_plate_matches(plates_pdf["plate"], list(fleet_block.index))
        )
        return matches.join(fleet_block, on="best_plate", how="inner")

    num_blocks = math.ceil(fleet.count() / block_size)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    grouped = replicate_and_group(df, "lane", num_partitions, "block", num_blocks)
    matches = grouped.cogroup(
        replicate_and_group(fleet, "block", num_blocks, "lane", num_partitions)
    ).applyInPandas(
        match_block, "plate string, best_plate string, score double, priority int"
    )
    return select_best_matches(matches)


def _is_close_match() -> Column:
    return coalesce(col("score") > PLATE_THRESHOLD, lit(False))


def _resolved_plate() -> Column:
    return when(_is_close_match(), col("best_plate")).otherwise(col("plate"))


def resolve_plates(df: DataFrame, fleet: DataFrame) -> DataFrame:
    """Replace each `plate` with its best fleet match if above the threshold, and add `in_fleet`."""
    scored = with_best_plate(df, fleet)
    return scored.withColumns(
        {"plate": _resolved_plate(), "in_fleet": _is_close_match()}
    ).drop("best_plate", "score")


def match_printed_plates(pages: DataFrame, fleet: DataFrame) -> DataFrame:
    """Return each printed plate's closest fleet match and the plate it would be recorded as."""
    plate_counts = (
        pages.where("plate is not null").groupBy("plate").agg(count("*").alias("pages"))
    )
    status = when(col("plate") == col("best_plate"), "exact").when(
        _is_close_match(), "snapped"
    )
    return with_best_plate(plate_counts, fleet).select(
        col("plate").alias("seen_plate"),
        "pages",
        "best_plate",
        "score",
        status.otherwise("unknown").alias("status"),
        _resolved_plate().alias("plate"),
    )


def suggest_plate_repairs(deliveries: DataFrame, fleet: DataFrame) -> DataFrame:
    """Suggest a plate for each delivery whose current plate is not in the fleet."""
    unmatched = deliveries.select("id", "plate").join(fleet, "plate", "left_anti")
    return with_best_plate(unmatched, fleet).select(
        "id",
        col("plate").alias("old_plate"),
        _resolved_plate().alias("new_plate"),
        "score",
        _is_close_match().alias("changed"),
    )


def with_fleet_flag(df: DataFrame, fleet: DataFrame) -> DataFrame:
    """Add `in_fleet`, indicating whether `plate` exactly matches a fleet plate."""
    fleet_plates = fleet.select("plate", lit(True).alias("in_fleet"))
    return lookup_join(df, fleet_plates, ["plate"]).withColumn(
        "in_fleet", col("in_fleet").isNotNull()
    )


def find_unknown_plates(
    deliveries: DataFrame, messages: DataFrame, fleet: DataFrame
) -> DataFrame:
    """Summarize trips and open warnings for unknown plates, as candidates to add to the fleet."""
    trips = deliveries.select("plate", "quantity", "delivery_date")
    warnings = messages.where((col("kind") == WARNING) & col("is_open")).select(
        extract_warning_plate(col("text")).alias("plate"), col("id").alias("warning_id")
    )
    return (
        trips.unionByName(warnings.where("plate is not null"), allowMissingColumns=True)
        .groupBy("plate")
        .agg(
            count("delivery_date").alias("trips"),
            coalesce(F.sum("quantity"), lit(0)).alias("total_quantity"),
            F.min("delivery_date").alias("first_trip"),
            F.max("delivery_date").alias("last_trip"),
            count("warning_id").alias("open_warnings"),
        )
        .join(fleet, "plate", "left_anti")
    )
