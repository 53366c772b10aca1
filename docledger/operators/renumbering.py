"""Correct misread document numbers of stored notes based on their position in the batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_xor,
    coalesce,
    col,
    concat,
    forall,
    min_by,
    size,
    struct,
    when,
    xxhash64,
)

from docledger.operators.duplicates import with_year
from docledger.operators.joins import lookup_join, semi_join, aggregate_matching_keys
from docledger.operators.sequences import with_nearest
from docledger.schemas import NUMBER_KEY, PAGE_KEY
from docledger.session import materialize_to_scratch, materialize_with_metrics

# A number is an outlier if no other number in its file is within TOLERANCE of it.
# WITNESSES is the number of neighbouring pages that must agree on a replacement.
TOLERANCE, WITNESSES = 20, 3


def renumber_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries whose number was misread, with the corrected `doc_number`.

    A number is assigned only if it is unused in that year, and conflicts go to the lowest id. One
    correction can free a number or align page offsets, so the process repeats until it reaches a
    fixed point or a cycle. Files with no misread numbers are analyzed only in the first pass.
    """
    stored = with_year(deliveries)
    notes = stored.dropna(subset=PAGE_KEY)
    notes = notes.select(
        "id", struct("source", "year").alias("file"), "page", *NUMBER_KEY
    )
    checksum = bit_xor(xxhash64("id", "doc_number"))

    candidates = materialize_to_scratch(_infer_doc_numbers(notes), "fitting")
    notes, metrics = materialize_with_metrics(
        semi_join(notes, candidates, ["file"]), "notes", state=checksum
    )
    unaffected_keys = stored.join(notes, "id", "left_anti").select(*NUMBER_KEY)
    seen_checksums = {metrics["state"]}
    while True:
        used_keys = aggregate_matching_keys(
            unaffected_keys.union(notes.select(*NUMBER_KEY)), candidates, NUMBER_KEY
        )
        assignments = candidates.groupBy(*NUMBER_KEY).agg(F.min("id").alias("id"))
        assignments = assignments.join(used_keys, list(NUMBER_KEY), "left_anti")
        updated = notes.join(
            assignments.selectExpr("id", "doc_number as taken"), "id", "left"
        )
        updated = updated.withColumn(
            "doc_number", coalesce("taken", "doc_number")
        ).drop("taken")
        notes, metrics = materialize_with_metrics(updated, "notes", state=checksum)
        if metrics["state"] in seen_checksums:
            break
        seen_checksums.add(metrics["state"])
        candidates = materialize_to_scratch(_infer_doc_numbers(notes), "fitting")

    original = deliveries.withColumnRenamed("doc_number", "old_number")
    renumbered = original.join(notes.select("id", "doc_number"), "id")
    return renumbered.filter("doc_number != old_number").select(*deliveries.columns)


def _infer_doc_numbers(notes: DataFrame) -> DataFrame:
    """Infer a replacement `doc_number` for notes whose number is an outlier in their `file`.

    Within a file, document and page numbers normally differ by a constant offset. The offset is
    taken from the nearest preceding pages if they all agree, or else from the nearest following
    pages if those do. Each page's offset comes from its lowest-id note.
    """

    def get_consensus_offset(side: str) -> Column:
        is_unanimous = (size(side) == WITNESSES) & (array_min(side) == array_max(side))
        return when(is_unanimous, array_min(side))

    number = col("doc_number").cast("bigint")
    numbers = notes.select("file", "doc_number").distinct()
    numbers = with_nearest(numbers, "file", "doc_number", "doc_number", reach=1)
    is_outlier = forall(
        concat("before", "after"),
        lambda neighbour: F.abs(neighbour - number) > TOLERANCE,
    )
    outliers = lookup_join(
        notes, numbers.filter(is_outlier), ["file", "doc_number"], "left_semi"
    )

    offset = (min_by(number, "id") - col("page")).alias("offset")
    pages = notes.groupBy("file", "page").agg(offset)
    inferred = (
        col("page")
        + coalesce(get_consensus_offset("before"), get_consensus_offset("after"))
    ).try_cast("int")
    pages = with_nearest(pages, "file", "page", "offset", WITNESSES).withColumn(
        "fits", inferred
    )
    candidates = lookup_join(
        outliers, pages.filter("fits > 0"), ["file", "page"], "inner"
    )
    misread_notes = candidates.filter("fits != doc_number")
    return misread_notes.selectExpr("id", "file", "year", "fits as doc_number")
