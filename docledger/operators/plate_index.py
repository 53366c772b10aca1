"""Fuzzy plate matching against a large fleet using an inverted index of deletion variants.

The characters matched by the similarity score form a common subsequence of the two plates. Plates
are therefore indexed by their variants with a few characters deleted, and only pairs that share an
index entry are scored. Any other pair has more unmatched characters on one side than the deletion
limit, which gives an upper bound on its score. A plate is resolved once its best match exceeds that
bound. The remaining plates are retried with one more deletion.
"""

from collections.abc import Collection

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    count_if,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    overlay,
    pandas_udf,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from docledger.functions.similarity import similarity
from docledger.session import materialize_to_scratch, materialize_with_metrics

DELETIONS = (1, 2, 3)
# Longer strings have too many variants to index, so their score is bounded by length alone.
_INDEXED_LENGTH = 12


def match_plates_by_index(
    seen: DataFrame, fleet: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split distinct plates into those with a guaranteed `best_plate` and `score`, and the rest."""
    # Safe to collect: k distinct lengths require about k * k / 2 characters, so k is small.
    fleet_lengths = [
        length for (length,) in fleet.select(F.length("plate")).distinct().collect()
    ]
    unresolved = materialize_to_scratch(seen, "plates")
    resolved = None
    for max_deletions in DELETIONS:
        best_matches = select_best_matches(
            _with_score(candidate_pairs(unresolved, fleet, max_deletions))
        )
        is_resolved = col("score") > _score_upper_bound(
            F.length("plate"), fleet_lengths, max_deletions
        )
        results, metrics = materialize_with_metrics(
            unresolved.join(best_matches.where(is_resolved), "plate", "left"),
            "matches",
            left=count_if(isnull("score")),
        )
        newly_resolved = results.dropna()
        unresolved = results.where("score is null").select("plate")
        resolved = (
            newly_resolved if resolved is None else resolved.union(newly_resolved)
        )
        if not metrics["left"]:
            break
    return resolved, unresolved


def candidate_pairs(seen: DataFrame, fleet: DataFrame, max_deletions: int) -> DataFrame:
    """Pair each `plate` with every fleet plate (as `best_plate`) that shares a deletion variant."""
    fleet_index = _build_index_entries(fleet, max_deletions).withColumnRenamed(
        "plate", "best_plate"
    )
    return (
        _build_index_entries(seen, max_deletions)
        .join(fleet_index, "entry")
        .drop("entry")
        .distinct()
    )


def select_best_matches(matches: DataFrame) -> DataFrame:
    """Return the top-scoring match per `plate`, breaking ties by lowest (priority, best_plate)."""
    rank = struct(-col("score"), "priority", "best_plate")
    return matches.groupBy("plate").agg(
        min_by("best_plate", rank).alias("best_plate"), F.max("score").alias("score")
    )


def _build_index_entries(plates: DataFrame, max_deletions: int) -> DataFrame:
    def build_deletion_variants(text: Column) -> Column:
        positions = sequence(lit(1), F.length(text) + 1)
        return transform(positions, lambda pos: overlay(text, lit(""), pos, 1))

    entries = array("plate")
    for _ in range(max_deletions):
        entries = array_distinct(flatten(transform(entries, build_deletion_variants)))
    indexable_plates = plates.where(F.length("plate") <= _INDEXED_LENGTH)
    return indexable_plates.withColumn("entry", explode(entries))


def _with_score(pairs: DataFrame) -> DataFrame:
    @pandas_udf("double")
    def similarity_udf(fleet_plates: pd.Series, seen: pd.Series) -> pd.Series:
        return pd.Series(map(similarity, fleet_plates, seen), dtype=float)

    return pairs.withColumn("score", similarity_udf("best_plate", "plate"))


def _score_upper_bound(
    length: Column, fleet_lengths: Collection[int], max_deletions: int
) -> Column:
    """Return a plate's maximum possible score against fleet plates with no shared index entry."""

    def compute_bound(fleet_length: Column) -> Column:
        shorter = least(length, fleet_length)
        longer = greatest(length, fleet_length)
        max_matched_chars = least(
            shorter, when(longer <= _INDEXED_LENGTH, longer - max_deletions - 1)
        )
        return try_divide(2.0 * max_matched_chars, length + fleet_length)

    return array_max(transform(lit(list(fleet_lengths)), compute_bound))
