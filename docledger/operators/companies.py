"""Fuzzy matching and clustering of company name variants."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    nullif,
    pandas_udf,
    regexp_replace,
    size,
    struct,
    xxhash64,
)

from docledger.operators.components import connected_components
from docledger.operators.joins import lookup_join
from docledger.session import fan_out, materialize_to_scratch

# Unrelated names share boilerplate ("AZIENDA AGRICOLA ... S.R.L."). Long bands limit collisions.
_HASHES_PER_BAND = 8
# Buckets with more names than this are split into tiles and compared across several tasks.
NAMES_PER_TILE = 500


def normalize_company_name(company: Column | str) -> Column:
    """Strip everything except letters and numbers from a company name."""
    return regexp_replace(company, r"[^\p{L}\p{N}]+", "")


def cluster_company_names(deliveries: DataFrame) -> DataFrame:
    """Map each company to the most frequent name in its cluster.

    Names at edit distance 1 are clustered transitively, ignoring punctuation and whitespace.
    A name with no letters or numbers forms its own cluster.
    """
    companies = deliveries.groupBy("company").agg(count("*").alias("deliveries"))
    companies = materialize_to_scratch(
        companies.withColumn("node", normalize_company_name("company")), "companies"
    )
    normalized_names = companies.where("node != ''").select("node").distinct()
    roots = connected_components(
        materialize_to_scratch(_build_one_edit_edges(normalized_names), "links")
    )
    cluster = coalesce("root", nullif("node", lit("")), "company")
    members = lookup_join(companies, roots, ["node"]).withColumn("cluster", cluster)
    clusters = members.groupBy("cluster").agg(
        min_by("company", struct(-col("deliveries"), "company")).alias("main_name"),
        count("*").alias("spellings"),
    )
    resolved = lookup_join(members, clusters, ["cluster"], "inner")
    return resolved.select("company", "deliveries", "main_name", "spellings")


def _build_one_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges connecting normalized names at edit distance 1, without pairwise comparison.

    Each name is expanded into patterns with a wildcard replacing, preceding or following each
    character. Two names are one edit apart if and only if they share a pattern. A pattern matches
    at most one name per character of the alphabet, and each match is linked to the smallest one.
    """
    patterns = (
        fan_out(names, xxhash64("node"))
        .selectExpr("node", "explode(sequence(0, 2 * length(node))) as step")
        .selectExpr(
            "node",
            "concat(left(node, step div 2), '*', substr(node, (step + 3) div 2)) as form",
        )
    )
    # Put the hash first so that the sort rarely needs to compare strings.
    window = Window.partitionBy(xxhash64("form"), "form")
    return patterns.select("node", F.min("node").over(window).alias("peer")).where(
        "node != peer"
    )


def find_similar_pairs(
    deliveries: DataFrame,
    threshold: float = 0.7,
    recall: float = 0.97,
    tile: int = NAMES_PER_TILE,
) -> DataFrame:
    """Find company pairs whose character trigram sets have Jaccard similarity >= `threshold`.

    MinHash LSH generates candidates, which are verified with the exact similarity. A pair at the
    threshold is found with probability `recall`, and more similar pairs almost certainly.
    No bucket is ever dropped.
    """
    trigrams = "transform(sequence(1, length(company) - 2), at -> xxhash64(substr(company, at, 3)))"
    names = deliveries.select("company").where("length(company) >= 3").distinct()
    names = fan_out(names, xxhash64("company"))
    names = names.withColumn("pieces", array_distinct(expr(trigrams)))
    band_match_prob = min(threshold**_HASHES_PER_BAND, recall)
    num_bands = math.ceil(math.log1p(-recall) / math.log1p(-band_match_prob))
    summaries = {
        "name_id": xxhash64("company"),
        "size": size("pieces"),
        "parity": expr(
            "aggregate(pieces, 0L, (bits, p) -> bits ^ shiftleft(1L, int(p & 63)))"
        ),
    }
    names = names.withColumns(summaries).withColumn(
        "buckets", _band_hashes("pieces", num_bands)
    )
    names = materialize_to_scratch(names, "companies")

    bucket_entries = names.select(*summaries, explode("buckets").alias("bucket"))
    candidates = _find_candidate_pairs(bucket_entries, threshold, tile)
    for side in "ab":
        details = names.selectExpr(
            f"name_id as id_{side}", f"struct(company, pieces) as {side}"
        )
        candidates = lookup_join(candidates, details, [f"id_{side}"], "inner")
    overlap = size(array_intersect("a.pieces", "b.pieces"))
    return candidates.select(
        least("a.company", "b.company").alias("company_a"),
        greatest("a.company", "b.company").alias("company_b"),
        (overlap / (size("a.pieces") + size("b.pieces") - overlap)).alias("similarity"),
    ).where(col("similarity") >= threshold)


def _band_hashes(trigrams_column: str, num_bands: int) -> Column:
    """Compute one 64-bit LSH bucket id per band from that band's MinHash values."""
    rng = np.random.default_rng(0)
    multipliers = rng.integers(
        2**64, size=(num_bands, _HASHES_PER_BAND), dtype=np.uint64
    ) | np.uint64(1)

    @pandas_udf("array<bigint>")
    def band_hashes(trigram_sets: pd.Series) -> pd.Series:
        hashes = np.concatenate(trigram_sets.to_numpy()).view(np.uint64)
        offsets = np.cumsum([0, *map(len, trigram_sets)])[:-1]
        buckets = np.zeros((num_bands, len(trigram_sets)), np.uint64)
        for band, band_multipliers in enumerate(multipliers):
            for multiplier in band_multipliers:
                buckets[band] += np.minimum.reduceat(hashes * multiplier, offsets)
        return pd.Series(list(buckets.T.copy().view(np.int64)))

    return band_hashes(trigrams_column)


def _find_candidate_pairs(entries: DataFrame, threshold: float, tile: int) -> DataFrame:
    """Find distinct pairs `id_a` < `id_b` that share a bucket and could reach the threshold.

    Each differing parity bit implies a trigram that only one of the names has, which gives an upper
    bound on their similarity. This prunes most false positives inside the join, before they are
    shuffled, and never drops a true match.
    """
    buckets = entries.groupBy("bucket").count().where("count > 1")
    buckets = buckets.select("bucket", ceil(col("count") / tile).alias("tiles"))
    members = materialize_to_scratch(
        lookup_join(entries, buckets, ["bucket"], "inner"), "buckets"
    )
    summary = "struct(name_id, size, parity)"
    salt = "pmod(name_id, tiles)"
    all_salts = "explode(sequence(0L, tiles - 1))"
    left = members.selectExpr(
        "bucket", f"{summary} as a", f"{salt} as row", f"{all_salts} as col"
    )
    right = members.selectExpr(
        "bucket", f"{summary} as b", f"{all_salts} as row", f"{salt} as col"
    )
    size_sum = expr("a.size + b.size")
    hamming = expr("bit_count(a.parity ^ b.parity)")
    return (
        fan_out(left, "bucket", "row", "col")
        .join(right, ["bucket", "row", "col"])
        .where(
            expr("a.name_id < b.name_id")
            & ((size_sum - hamming) / (size_sum + hamming) >= threshold)
        )
        .selectExpr("a.name_id as id_a", "b.name_id as id_b")
        .distinct()
    )
