"""Link 64-bit fingerprints within a Hamming distance using multi-index hashing.

Based on Norouzi et al., "Fast Exact Search in Hamming Space with Multi-Index Hashing" (2014). The
bits are split into segments, each with a search radius. If the sum of (radius + 1) exceeds the
distance, two fingerprints within that distance are within the radius in at least one segment. Each
fingerprint therefore probes a small Hamming ball per segment table and verifies the candidates.

Each table is partitioned into cells by its segment's prefix bits. Flipping a prefix bit routes a
probe to another cell, where the rest of the ball is enumerated. Each cell returns a spanning forest
of its edges, so a cluster of near-duplicates yields one row per member rather than one per pair.
"""

from collections.abc import Iterator
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from docledger.llm.frames import materialize_step
from docledger.llm.texts import offsets_from_sizes, expand_ranges
from docledger.operators.components import union_components
from docledger.session import fan_out

MAX_CELL_ROWS = 32_768
_PAIRS_PER_BATCH = 1 << 20
_CELL_KEY = ["segment", "cell"]


class Segment(NamedTuple):
    shift: int
    bits: int
    radius: int


def plan_segments(num_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the segmentation that minimizes lookups plus expected false-positive candidates."""

    def split_evenly(total: int, num_parts: int) -> list[int]:
        return [total // num_parts + (i < total % num_parts) for i in range(num_parts)]

    def build_segments(num_segments: int) -> list[Segment]:
        bits = split_evenly(64, num_segments)
        budgets = split_evenly(max_distance + 1, num_segments)
        return [
            Segment(sum(bits[:i]), bits[i], budgets[i] - 1) for i in range(num_segments)
        ]

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            comb(bits, num_flips) * (1 + num_fingerprints / 2**bits)
            for _, bits, radius in segments
            for num_flips in range(radius + 1)
        )

    return min(map(build_segments, range(1, max_distance // 2 + 2)), key=estimate_cost)


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    max_cell_rows: int = MAX_CELL_ROWS,
    segments: list[Segment] | None = None,
) -> DataFrame:
    """Return (`node`, `peer`) edges with the same components as all pairs within `max_distance`.

    `fingerprints` must be unique on `fingerprint` and should be materialized. Each task handles at
    most about `max_cell_rows` entries and as many probes. Neither `max_cell_rows` nor `segments`
    affects the connected components.
    """
    num_fingerprints = fingerprints.count()
    segments = segments or plan_segments(num_fingerprints, max_distance)
    prefix_bits = min(
        (16 * num_fingerprints // max_cell_rows).bit_length(), segments[-1].bits
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        shift, bits, radius = segments[tile["segment"][0].as_py()]
        return _link_cell(
            tile, Segment(shift, bits - prefix_bits, radius), max_distance
        )

    keys = [*_CELL_KEY, "entry_tile", "probe_tile"]
    tiles_df = fan_out(
        _split_skewed_cells(
            _assign_probe_cells(fingerprints, segments, prefix_bits), max_cell_rows
        ),
        *keys,
    )
    return tiles_df.groupBy(*keys).applyInArrow(link_tile, "node bigint, peer bigint")


def _bit_flip_masks(bits: int, num_flips: int) -> list[int]:
    return [
        sum(1 << bit for bit in positions)
        for positions in combinations(range(bits), num_flips)
    ]


def _assign_probe_cells(
    fingerprints: DataFrame, segments: list[Segment], prefix_bits: int
) -> DataFrame:
    """Assign each fingerprint, per segment, to its home cell and cells `spent` bit flips away."""
    probe_structs = ", ".join(
        f"({segment_id} as segment, {shift + bits - prefix_bits} as shift, {num_flips} as spent, {mask}L as mask)"
        for segment_id, (shift, bits, radius) in enumerate(segments)
        for num_flips in range(radius + 1)
        for mask in _bit_flip_masks(prefix_bits, num_flips)
    )
    home_cell = f"(shiftrightunsigned(fingerprint, shift) & {2**prefix_bits - 1})"
    # Edges are undirected, so only probe from the higher cell to the lower one.
    return (
        fingerprints.selectExpr("fingerprint", f"inline(array({probe_structs}))")
        .filter(f"({home_cell} ^ mask) <= {home_cell}")
        .selectExpr("fingerprint", "segment", f"{home_cell} ^ mask as cell", "spent")
    )


def _split_skewed_cells(probes_df: DataFrame, max_cell_rows: int) -> DataFrame:
    """Salt each skewed cell into a grid of tiles that still covers every (entry, probe) pair."""
    skewed_df = probes_df.groupBy(*_CELL_KEY).agg(
        expr(f"count_if(spent = 0) div {max_cell_rows} + 1 as entry_tiles"),
        expr(f"count(*) div {max_cell_rows} + 1 as probe_tiles"),
    )
    skewed_df = materialize_step(skewed_df.filter("probe_tiles > 1"), "crowded-cells")
    salted_df = probes_df.join(skewed_df, _CELL_KEY, "left").fillna(1)
    salted_df = salted_df.withColumns(
        {
            "own_entry_tile": expr("pmod(xxhash64(fingerprint), entry_tiles)"),
            "own_probe_tile": expr("pmod(xxhash64(fingerprint), probe_tiles)"),
        }
    )
    probe_sql = (
        "transform(sequence(0, entry_tiles - 1), tile -> array(tile, own_probe_tile))"
    )
    entry_sql = (
        "transform(sequence(0, probe_tiles - 1), tile -> array(own_entry_tile, tile))"
    )
    tiles_sql = f"if(spent = 0 and probe_tiles > 1, array_union({probe_sql}, {entry_sql}), {probe_sql})"
    return salted_df.withColumn("tile", expr(f"explode({tiles_sql})")).selectExpr(
        *_CELL_KEY,
        "tile[0] as entry_tile",
        "tile[1] as probe_tile",
        "fingerprint",
        "spent",
        "spent = 0 and tile[0] = own_entry_tile as is_entry",
        "tile[1] = own_probe_tile as is_probe",
    )


def _link_cell(tile: pa.Table, subsegment: Segment, max_distance: int) -> pa.Table:
    """Search each probe's Hamming ball over the non-prefix bits, then verify the full distance."""
    nodes = tile["fingerprint"].to_numpy()
    prefix_flips = tile["spent"].to_numpy()
    values = nodes.view(np.uint64)
    roots = np.arange(len(nodes))
    keys = values >> np.uint64(subsegment.shift) & np.uint64(2**subsegment.bits - 1)
    order = np.argsort(keys)
    entries, probes = (
        order[tile[role].to_numpy()[order]] for role in ("is_entry", "is_probe")
    )
    entry_keys = keys[entries]
    for num_flips in range(subsegment.radius + 1):
        probes = probes[prefix_flips[probes] + num_flips <= subsegment.radius]
        for mask in _bit_flip_masks(subsegment.bits, num_flips):
            for probe_indices, entry_indices in _iter_match_batches(
                entry_keys, keys[probes] ^ np.uint64(mask)
            ):
                src = probes[probe_indices]
                dst = entries[entry_indices]
                within_distance = (
                    np.bitwise_count(values[src] ^ values[dst]) <= max_distance
                )
                roots = union_components(
                    roots, src[within_distance], dst[within_distance]
                )
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "peer": nodes[roots[is_non_root]]})


def _iter_match_batches(
    sorted_keys: np.ndarray, probe_keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of equal values in `probe_keys` and `sorted_keys`, in bounded batches."""
    low = sorted_keys.searchsorted(probe_keys)
    match_counts = sorted_keys.searchsorted(probe_keys, "right") - low
    hits = np.flatnonzero(match_counts)
    boundaries = np.flatnonzero(
        np.diff(offsets_from_sizes(match_counts[hits]) // _PAIRS_PER_BATCH)
    )
    for batch in np.split(hits, boundaries):
        yield np.repeat(batch, match_counts[batch]), expand_ranges(
            low[batch], match_counts[batch]
        )
