"""Exact substring deduplication: find and remove long repeated substrings using suffix arrays.

A window is a substring of the minimum match length. A global suffix array would make identical
windows adjacent, but it is enough to route them to the same shard:

1. Parse each text into prefix-free phrases and group its windows into passages by their longest
   phrase, the anchor.
2. Count anchors across the corpus and keep passages whose anchor occurs more than once. The rest
   cannot contain a repeat, which filters out nearly all unique text.
3. Deduplicate the passages and shard them by anchor. Each shard is then highly repetitive, and its
   windows are sorted using the suffix arrays of its dictionary and parse. Identical adjacent
   windows are repeats.

Anchor hashes are only used for routing; windows are compared byte for byte. Full texts and passages
are identified by 128 bits of their SHA-256 hash.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    get,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from docledger.llm.frames import (
    digest,
    materialize_step,
    let,
    map_text,
    temp_column_name,
    text_or_empty,
    with_lookup,
)
from docledger.llm.prefix_free import (
    build_minimizer_passages,
    build_phrase_passages,
    find_repeated_windows,
)
from docledger.llm.texts import (
    Texts,
    to_list_array,
    range_ids_from_offsets,
    expand_ranges,
    to_struct_array,
    find_true_runs,
)
from docledger.operators.joins import lookup_join
from docledger.session import fan_out

MIN_BYTES = 200
# Sorting takes about 150 bytes of memory for each byte of a shard.
SHARD_BYTES = 1 << 19
# Successive `reach` values for splitting the passages of skewed anchors. No skew remains at 1.
_REACHES = (32, 4, 1)
_PLACES = "array<struct<start int, size int, anchor bigint, echoes boolean>>"
_PASSAGES = (
    "owner binary, start int, size int, copies bigint, anchor bigint, echoes boolean, "
    "content binary"
)


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    name: str = "repeats",
) -> DataFrame:
    """Add column `name` with the spans of `text` covered by repeated substrings of `min_bytes`.

    Spans are maximal, sorted, and given as `start` and `stop` UTF-8 byte offsets. All occurrences
    are reported, including the first. Matches may overlap or repeat within a single text, but never
    cross text boundaries. `shard_bytes` only affects partitioning, not the result.

    Null, empty and short texts have no spans, and long texts are not truncated. Duplicate rows
    count as repeats of each other. Only `text` is read, so ids may be null or duplicated. An
    existing `name` column is overwritten, and empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    reaches = [reach for reach in _REACHES if reach <= min_bytes]
    spans = _find_repeated_spans(
        _find_candidate_passages(docs, min_bytes), min_bytes, shard_bytes, reaches
    )
    merged_spans = let(
        sort_array(collect_list(struct("start", "stop"))), _merge_overlapping_spans
    )
    spans_by_text = spans.groupBy(col("owner").alias("key")).agg(
        merged_spans.alias("value")
    )
    annotated = with_lookup(
        docs, name, digest(text_or_empty()), materialize_step(spans_by_text, "repeats")
    )
    return annotated.withColumn(name, coalesce(name, array()))


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the `find_repeats` spans from `text`, including partially covered characters.

    Documents left with only whitespace are dropped. Documents without repeats are unchanged, even
    if their text is null or empty. All other columns are preserved.
    """
    name = temp_column_name(docs, "repeats")
    has_no_repeats = F.size(name) == 0
    remaining_text = bytes_outside_spans(col(name), whole_characters=True).cast(
        "string"
    )
    annotated = find_repeats(docs, min_bytes, name=name)
    cleaned = annotated.withColumn(
        "text", when(has_no_repeats, col("text")).otherwise(remaining_text)
    )
    return cleaned.filter(has_no_repeats | col("text").rlike(r"\S")).drop(name)


def bytes_outside_spans(spans: Column, whole_characters: bool = False) -> Column:
    """Return the bytes of `text` outside sorted `spans`, optionally dropping partial characters."""

    def concat_gaps(data: Column) -> Column:
        def extract_gap(start: Column, stop: Column) -> Column:
            if whole_characters:
                start = _character_start(data, start, 1)
                stop = _character_start(data, stop, -1)
            return substring(data, start + 1, stop - start).cast("string")

        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], F.length(data))
        return array_join(zip_with(starts, stops, extract_gap), "").cast("binary")

    return let(text_or_empty().cast("binary"), concat_gaps)


def _character_start(data: Column, position: Column, direction: int) -> Column:
    candidates = sequence(position, position + 3 * direction)
    return F.filter(
        candidates, lambda pos: ~substring(data, pos + 1, 1).between(b"\x80", b"\xbf")
    )[0]


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge sorted spans. No window is in two spans, so sorting by start also sorts by stop."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["stop"] < right["start"], lit(True))

    first_spans = F.filter(
        spans, lambda span, index: has_gap(get(spans, index - 1), span)
    )
    last_spans = F.filter(
        spans, lambda span, index: has_gap(span, get(spans, index + 1))
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda first, last: first.withField("stop", last["stop"]),
    )


def _find_candidate_passages(docs: DataFrame, length: int) -> DataFrame:
    """Return the passages of each distinct text whose anchor occurs more than once."""

    def locate_passages(texts: Texts) -> pa.Array:
        (starts, stops, offsets), anchors, anchor_recurs = build_phrase_passages(
            texts, length
        )
        start, size = np.array(
            [starts - texts.offsets[range_ids_from_offsets(offsets)], stops - starts],
            np.int32,
        )
        return to_list_array(
            to_struct_array(
                start=start, size=size, anchor=anchors, echoes=anchor_recurs
            ),
            offsets,
        )

    def extract_passages(data: Column) -> Column:
        def add_content(location: Column) -> Column:
            return location.withField(
                "content", substring(data, location["start"] + 1, location["size"])
            )

        return transform("places", add_content)

    content = text_or_empty().cast("binary")
    texts = docs.select(digest(content).alias("owner"), content.alias("content"))
    location_array = map_text(locate_passages, _PLACES, col("content"))
    locations = materialize_step(texts.select("owner", inline(location_array)), "parse")

    anchor_flags = locations.groupBy("anchor").agg(
        expr("count(*) > 1 or bool_or(echoes) as shared")
    )
    candidates = lookup_join(
        locations, anchor_flags.filter("shared"), ["anchor"], "left_semi"
    ).groupBy("owner")
    sorted_locations = sort_array(
        collect_set(struct("start", "size", "anchor", "echoes"))
    )
    candidates = materialize_step(
        candidates.agg(sorted_locations.alias("places")), "shared-places"
    )
    dedup_aggs = F.first("content").alias("content"), count("*").alias("copies")
    distinct_texts = texts.groupBy("owner").agg(*dedup_aggs).join(candidates, "owner")
    return distinct_texts.select(
        "owner", "copies", inline(let(col("content"), extract_passages))
    )


def _find_repeated_spans(
    passages: DataFrame, length: int, shard_bytes: int, reaches: Sequence[int]
) -> DataFrame:
    """Return runs of repeated windows as `start` and `stop` offsets in each passage's `owner`."""
    passages = materialize_step(
        passages.withColumn("passage", digest(col("content"))), "passages"
    )
    anchor_sizes = (
        passages.select("anchor", "passage", "size").distinct().groupBy("anchor")
    )
    anchor_sizes = materialize_step(
        anchor_sizes.agg(F.sum("size").alias("load")), "anchor-loads"
    )
    total_bytes, max_anchor_bytes = (
        anchor_sizes.agg(F.sum("load"), F.max("load")).fillna(0).first()
    )

    deduped = passages.groupBy(
        col("passage").alias("owner"), "anchor", "echoes", "content"
    )
    deduped = deduped.agg(F.sum("copies").alias("copies"))
    shards = total_bytes // shard_bytes + 1
    if max_anchor_bytes <= shard_bytes or not reaches:
        spans = _sort_shards(deduped, length, shards)
    else:
        deduped = materialize_step(deduped, "different-passages")
        skewed_anchors = materialize_step(
            anchor_sizes.filter(col("load") > shard_bytes), "crowded-anchors"
        )
        split_passages = _split_skewed_anchors(
            deduped.join(skewed_anchors, "anchor"), length, shard_bytes, reaches[0]
        )
        split_passages = materialize_step(split_passages, "thinned-crowds")
        resolved_spans = split_passages.filter("anchor is null").selectExpr(
            "owner", "start", "start + size"
        )
        remaining_spans = _find_repeated_spans(
            split_passages.dropna(), length, shard_bytes, reaches[1:]
        )
        spans = _sort_shards(
            deduped.join(skewed_anchors, "anchor", "left_anti"), length, shards
        )
        spans = spans.union(resolved_spans).union(remaining_spans)

    spans = spans.toDF("passage", "inner_start", "inner_stop")
    joined = passages.select("owner", "passage", "start").join(spans, "passage")
    return joined.selectExpr(
        "owner", "start + inner_start as start", "start + inner_stop as stop"
    )


def _split_skewed_anchors(
    skewed_passages: DataFrame, length: int, shard_bytes: int, reach: int
) -> DataFrame:
    """Split anchors with too many distinct passages, such as those around a boilerplate line.

    Each anchor is salted into buckets that are sorted separately. A window that matches an earlier
    one in its bucket is a confirmed repeat, and its run is returned with a null anchor. The other
    windows must still be compared across buckets, so they are returned as shorter passages with
    longer anchors.
    """

    def deduplicate_bucket(bucket: pa.Table) -> pa.Table:
        def build_span_table(
            starts: np.ndarray, sizes: np.ndarray, **extra_cols: np.ndarray
        ) -> pa.Table:
            passage_ids = texts.offsets.searchsorted(starts, "right") - 1
            start, size = np.array(
                [starts - texts.offsets[passage_ids], sizes], np.int32
            )
            return pa.table(
                dict(
                    owner=bucket["owner"].take(passage_ids),
                    start=start,
                    size=size,
                    **extra_cols,
                )
            )

        def reanchor_windows(window_mask: np.ndarray, copies: int) -> pa.Table:
            run_starts, run_stops, _ = find_true_runs(window_mask, texts.offsets)
            segments = texts.cut(run_starts, run_stops + length - 1)
            (starts, stops, offsets), anchors, anchor_recurs = build_minimizer_passages(
                segments, length, reach
            )
            return build_span_table(
                starts
                + (run_starts - segments.offsets[:-1])[range_ids_from_offsets(offsets)],
                stops - starts,
                copies=np.full(len(starts), copies),
                anchor=anchors,
                echoes=anchor_recurs,
                content=segments.cut(starts, stops).to_arrow().cast(pa.binary()),
            )

        texts = Texts.of(bucket["content"])
        is_repeated, is_first = find_repeated_windows(texts, length)
        has_duplicate = (
            is_repeated
            | (bucket["copies"].to_numpy() > 1)[range_ids_from_offsets(texts.offsets)]
        )
        run_starts, run_stops, _ = find_true_runs(
            is_repeated & ~is_first, texts.offsets
        )
        unresolved = [
            reanchor_windows(is_first & ~has_duplicate, copies=1),
            reanchor_windows(is_first & has_duplicate, copies=2),
        ]
        resolved = build_span_table(run_starts, run_stops - run_starts + length - 1)
        return pa.concat_tables(
            [*unresolved, resolved], promote_options="default"
        ).combine_chunks()

    salted = skewed_passages.withColumn(
        "part", expr(f"pmod(hash(owner), load div {shard_bytes} + 1)")
    )
    return (
        fan_out(salted, "anchor", "part")
        .groupBy("anchor", "part")
        .applyInArrow(deduplicate_bucket, _PASSAGES)
    )


def _sort_shards(passages: DataFrame, length: int, shards: int) -> DataFrame:
    def find_shard_repeats(shard: pa.Table) -> pa.Table:
        texts = Texts.of(shard["content"])
        has_duplicate = shard["copies"].to_numpy() > 1
        starts = texts.offsets[:-1]
        sizes = np.diff(texts.offsets)
        # Skip sorting for anchors that occur only once or whose passages are all known duplicates.
        _, anchor_ids = np.unique(shard["anchor"], return_inverse=True)
        is_shared_anchor = np.bincount(anchor_ids, 1 + shard["echoes"].to_numpy()) > 1
        needs_sort = (is_shared_anchor & (np.bincount(anchor_ids, ~has_duplicate) > 0))[
            anchor_ids
        ]
        is_repeated = np.zeros(len(texts.data), bool)
        candidates = Texts.of(shard["content"].filter(needs_sort))
        is_repeated[np.repeat(needs_sort, sizes)] = find_repeated_windows(
            candidates, length
        )[0]
        is_repeated[
            expand_ranges(starts[has_duplicate], sizes[has_duplicate] - length + 1)
        ] = True

        runs = find_true_runs(is_repeated, texts.offsets)
        passage_ids = range_ids_from_offsets(runs.offsets)
        start, stop = np.array(
            [runs.starts, runs.stops + length - 1] - starts[passage_ids], np.int32
        )
        return pa.table(
            {"owner": shard["owner"].take(passage_ids), "start": start, "stop": stop}
        )

    sharded = fan_out(
        passages.withColumn("shard", pmod("anchor", lit(shards))), "shard"
    )
    return sharded.groupBy("shard").applyInArrow(
        find_shard_repeats, "owner binary, start int, stop int"
    )
