"""Duplicate detection for incoming and stored delivery notes."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
)

from docledger.operators.components import connected_components
from docledger.operators.joins import flag_matches, lookup_join, many_to_many_join
from docledger.operators.sequences import bitmap_anti_join
from docledger.schemas import NOTE_KEY, PAGE_KEY, SOURCE_BUCKET, Table
from docledger.session import materialize_to_scratch, materialize_with_metrics

# One row per note, with its delivery count and minimum delivery id.
NOTE_COPIES = Table(
    "note_copies",
    {
        "year": "int",
        "doc_number": "int",
        "doc_type": "string",
        "copies": "bigint",
        "first_id": "bigint",
    },
    key=("year", "doc_number", "doc_type"),
)

_PRINTED_FIELDS = ("doc_date", "company", "site", "quantity", "plate")


def with_year(notes: DataFrame) -> DataFrame:
    """Add `year`, derived from `doc_date`. Document numbers are scoped to this year."""
    return notes.withColumn("year", F.year("doc_date"))


def count_note_copies(deliveries: DataFrame) -> DataFrame:
    """Aggregate deliveries into `NOTE_COPIES` rows. The input must have a `year` column."""
    grouped = deliveries.groupBy(*NOTE_COPIES.key)
    return grouped.agg(count("*").alias("copies"), F.min("id").alias("first_id"))


@dataclass(frozen=True)
class StoredKeys:
    """The stored keys that incoming pages are deduplicated against.

    `pages` holds each delivery's `id`, page key, note key and file name `bucket`. `notes` and each
    DataFrame in `bucketed` hold the `NOTE_COPIES` rows for one part of the deliveries. The parts
    are joined separately to avoid shuffling those that are bucketed by the note key.
    """

    pages: DataFrame
    notes: DataFrame
    bucketed: Sequence[DataFrame] = ()

    @classmethod
    def of(cls, deliveries: DataFrame) -> Self:
        """Build the keys directly from deliveries, which must have a `year` column."""
        pages = deliveries.withColumn("bucket", expr(SOURCE_BUCKET))
        return cls(pages, count_note_copies(deliveries))

    def narrowed_to(self, pages: DataFrame, year: Column) -> tuple[Self, DataFrame]:
        """Prune the stored keys to the years, buckets and file name range of `pages`.

        Returns the pruned keys and the materialized pages. The filter values are collected while
        the pages are written, because Spark's dynamic partition pruning would only apply if the
        pages were small enough to broadcast.
        """
        pages, metrics = materialize_with_metrics(
            pages,
            "pages",
            years=collect_set(year),
            buckets=collect_set(expr(SOURCE_BUCKET)),
            first=F.min("source"),
            last=F.max("source"),
        )
        pruned_pages = self.pages.filter(
            col("source").between(metrics["first"], metrics["last"])
        )
        pruned_pages = pruned_pages.filter(col("bucket").isin(metrics["buckets"]))
        year_filter = col("year").isin(metrics["years"])
        notes, *bucketed = (
            part.filter(year_filter) for part in (self.notes, *self.bucketed)
        )
        return StoredKeys(pruned_pages, notes, bucketed), pages

    def notes_among(self, requested_notes: DataFrame) -> DataFrame:
        """Return the `NOTE_COPIES` rows of the requested notes, one per part that has the note."""
        keys = requested_notes.select(*NOTE_COPIES.key).distinct()
        parts = *self.bucketed, self.notes
        matches = (part.join(keys, keys.columns, "left_semi") for part in parts)
        return reduce(DataFrame.unionByName, matches)


def select_new_note_keys(candidates: DataFrame, stored: StoredKeys) -> DataFrame:
    """Select one page for each note that is not yet stored, and return its note and page keys.

    `candidates` must be distinct pages with both keys. Pages that are already stored are excluded
    and do not block a later page with the same note. Of the rest, the first by (source, page) is
    selected.

    The keys are checked in two equi-joins, since an OR condition would force a nested loop join.
    Duplicate notes are aggregated before the shuffle, so they cannot create a hot key.
    The stored keys, which are read on every run, are compressed into bitmaps.
    """
    new_pages = bitmap_anti_join(candidates, stored.pages, ["source"], "page")
    first_pages = new_pages.groupBy(*NOTE_KEY).agg(
        F.min(struct(*PAGE_KEY)).alias("first")
    )
    new_notes = bitmap_anti_join(
        first_pages, stored.notes, ["year", "doc_type"], "doc_number"
    )
    candidate_keys = candidates.select(*NOTE_COPIES.key).distinct()
    for part in stored.bucketed:
        new_notes = new_notes.join(
            part.join(candidate_keys, candidate_keys.columns, "left_semi"),
            [*NOTE_KEY],
            "left_anti",
        )
    return new_notes.select(*NOTE_KEY, "first.*")


def count_duplicates(headers: DataFrame, stored: StoredKeys) -> DataFrame:
    """Count deliveries matching on page key, note key or either, per distinct page with a header."""
    pages = with_year(headers).select(*PAGE_KEY, *NOTE_KEY).dropna()
    stored, pages = stored.narrowed_to(pages, col("year"))
    incoming_keys = pages.select(*PAGE_KEY, struct(*NOTE_KEY).alias("note"))
    page_matches = (
        lookup_join(stored.pages, incoming_keys, PAGE_KEY, "inner")
        .groupBy(*PAGE_KEY)
        .agg(
            count("*").alias("by_page"),
            count_if(struct(*NOTE_KEY) == col("note")).alias("by_both"),
            F.min("id").alias("first_by_page"),
        )
    )
    note_matches = (
        stored.notes_among(pages)
        .groupBy(*NOTE_COPIES.key)
        .agg(F.sum("copies").alias("by_note"), F.min("first_id").alias("first_by_note"))
    )
    match_counts = lookup_join(
        pages.join(page_matches, list(PAGE_KEY), "left"), note_matches, NOTE_KEY
    )
    return match_counts.fillna(0, ["by_page", "by_note", "by_both"]).select(
        *PAGE_KEY,
        "by_page",
        "by_note",
        expr("by_page + by_note - by_both").alias("matches"),
        least("first_by_page", "first_by_note").alias("first_id"),
    )


def find_field_conflicts(notes: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return one row per field where a parsed page differs from a stored delivery of its note.

    Deliveries are compared with the distinct versions of a note rather than with every page, so
    exact duplicates are never joined pairwise and the work is bounded by the number of differences.
    """
    pages = with_year(notes.filter("error is null")).select(
        *PAGE_KEY, *NOTE_KEY, struct(*_PRINTED_FIELDS).alias("version")
    )
    pages = materialize_to_scratch(pages, "notes")
    versions = pages.select(*NOTE_KEY, "version").distinct()
    comparisons = (
        struct(
            lit(field).alias("column_name"),
            col(f"version.{field}").cast("string").alias("page_value"),
            col(field).cast("string").alias("stored_value"),
        )
        for field in _PRINTED_FIELDS
    )
    differences = (
        many_to_many_join(with_year(deliveries), versions, NOTE_KEY)
        .withColumnRenamed("id", "delivery_id")
        .select(*NOTE_KEY, "version", "delivery_id", inline(array(*comparisons)))
        .filter("page_value != stored_value")
    )
    conflicts = many_to_many_join(differences, pages, [*NOTE_KEY, "version"])
    return conflicts.select(
        *PAGE_KEY, "delivery_id", "column_name", "page_value", "stored_value"
    )


def compare_with_stored(notes: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add each parsed page's `status` and `stored_from_page`, the delivery count for its page key.

    The status is `failed` if the page has an error, `missing` if its note is not stored, `same` if
    any delivery of that note matches all printed fields, and `differs` otherwise. Deliveries are
    reduced to one row per key before each join, so duplicate notes never multiply rows.
    """
    stored = with_year(deliveries)
    pages = with_year(notes)
    pages = flag_matches(pages, stored, NOTE_KEY, "_held")
    pages = flag_matches(pages, stored, [*NOTE_KEY, *_PRINTED_FIELDS], "_same")
    pages = lookup_join(
        pages, stored.groupBy(*PAGE_KEY).agg(count("*").alias("_copies")), PAGE_KEY
    )
    status = (
        when(col("error").isNotNull(), "failed")
        .when(col("_same"), "same")
        .when(col("_held"), "differs")
        .otherwise("missing")
    )
    stored_count = coalesce("_copies", lit(0))
    return pages.select(
        *notes.columns, status.alias("status"), stored_count.alias("stored_from_page")
    )


def find_redundant_deliveries(deliveries: DataFrame) -> DataFrame:
    """Find deliveries that duplicate a note recorded earlier, with the id of the one to keep."""
    stored = with_year(deliveries)
    # Duplicates are rare. Materializing their keys tells Spark how small this side is, so it can
    # join without shuffling the deliveries.
    duplicate_keys = materialize_to_scratch(
        stored.groupBy(*NOTE_KEY).count().filter("count > 1"), "repeated"
    )
    recording_order = struct(
        "recorded_at",
        col("source").isNull().alias("no_source"),
        "source",
        col("page").isNull().alias("no_page"),
        "page",
        "id",
    )
    duplicates = lookup_join(stored, duplicate_keys, NOTE_KEY, "left_semi").select(
        "id",
        *NOTE_KEY,
        recording_order.alias("recording"),
        struct(*_PRINTED_FIELDS, "delivery_date").alias("content"),
    )
    duplicates = materialize_to_scratch(duplicates, "copies")
    earliest_records = duplicates.groupBy(*NOTE_KEY).agg(
        min_by(struct("id", "content"), "recording").alias("kept")
    )
    return (
        lookup_join(duplicates, earliest_records, NOTE_KEY, "inner")
        .filter("id != kept.id")
        .selectExpr(
            "id",
            *NOTE_KEY,
            "kept.id as kept_id",
            "content = kept.content as same_content",
        )
    )


def find_duplicate_clusters(deliveries: DataFrame) -> DataFrame:
    """Find deliveries linked transitively by page key or note key, with their cluster statistics.

    Each delivery gets an edge to the minimum id with the same key, not to every other duplicate.
    """
    stored = with_year(deliveries)

    def build_edges(key: tuple[str, ...]) -> DataFrame:
        key_stats = stored.groupBy(*key).agg(
            F.min("id").alias("peer"), count("*").alias("copies")
        )
        duplicates = lookup_join(
            stored, key_stats.filter("copies > 1"), key, "inner"
        ).filter("id != peer")
        return duplicates.selectExpr("id as node", "peer").withColumn(
            "by_note", lit(key == NOTE_KEY)
        )

    edges = materialize_to_scratch(
        build_edges(PAGE_KEY).unionByName(build_edges(NOTE_KEY)), "links"
    )
    members = connected_components(edges)
    # Exactly one delivery per note has no outgoing note-key edge, so these give the note count.
    cluster_stats = (
        members.join(edges.filter("by_note"), "node", "left")
        .groupBy("root")
        .agg(
            count("*").alias("cluster_size"), count_if(isnull("by_note")).alias("notes")
        )
    )
    clusters = lookup_join(members, cluster_stats, ["root"], "inner")
    return clusters.withColumnsRenamed({"node": "id", "root": "cluster_id"})
