"""Group near-duplicate documents by their SimHash fingerprints."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, concat_ws, isnull, lit, struct
from xxhash import xxh64_intdigest

from docledger.llm.frames import (
    digest,
    materialize_step,
    map_text,
    temp_column_name,
    text_or_empty,
)
from docledger.llm.hamming import link_fingerprints
from docledger.llm.texts import (
    Texts,
    offsets_from_sizes,
    expand_ranges,
    find_true_runs,
    reduce_ranges,
)
from docledger.operators.components import connected_components
from docledger.operators.joins import lookup_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_WHITESPACE_TO_SPACE = np.frombuffer(bytes.maketrans(b"\t\n\v\f\r", b"     "), np.uint8)


def simhashes(texts: Texts, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash as the bitwise strict majority of its shingle hashes."""
    data = _WHITESPACE_TO_SPACE[texts.lower_ascii().data]
    is_space = data == ord(" ")
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
    data = np.delete(data, extra_spaces)
    text_offsets = texts.offsets - extra_spaces.searchsorted(texts.offsets)
    starts, stops, offsets = find_true_runs(data != ord(" "), text_offsets)

    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first = expand_ranges(offsets[:-1], shingle_counts)
    last = first + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts) - 1
    shingles = map(
        data.tobytes().__getitem__, map(slice, starts[first].data, stops[last].data)
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(first)
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    offsets = offsets_from_sizes(shingle_counts)
    for bit in np.arange(64, dtype=np.uint64):
        fingerprints |= (
            2 * reduce_ranges(hashes >> bit & np.uint64(1), offsets) > shingle_counts
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and near-duplicate group as `component_id`.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Each shingle is `shingle_words`
    words joined by spaces and hashed with XXH64 (seed 42). Repeated shingles all count.
    Fingerprints are linked if their Hamming distance is at most `max_distance`. Each group is a
    connected component, identified by its minimum `doc_id`. Fingerprints are deduplicated first, so
    exact duplicates add no search cost.

    A text with fewer than `shingle_words` words is a single shingle. A text that is null or has no
    words gets fingerprint 0, which is linked like any other. Tied bits are 0, and long texts are
    not truncated. Duplicate rows are preserved, `component_id` is null only if every `doc_id` in
    the group is null, and other columns are ignored. Empty input produces empty output.
    """
    grouped = _with_component_roots(docs, [col("doc_id")], shingle_words, max_distance)
    component_ids = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(grouped, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the lowest id, unchanged, from each `group_near_duplicates` group.

    Null ids sort last, and ties are broken by a hash of the text. If both id and text are equal,
    one of the rows is kept arbitrarily.
    """
    hash_col = temp_column_name(docs, "row")
    row_hash = digest(concat(concat_ws("", "doc_id"), lit(":"), text_or_empty()))
    grouped = _with_component_roots(
        docs, [col("doc_id"), row_hash.alias("row")], shingle_words, max_distance
    )
    first_row_hash = F.min(struct(isnull("doc_id"), "doc_id", "row"))["row"].alias(
        hash_col
    )
    hashes_to_keep = materialize_step(
        grouped.groupBy("root").agg(first_row_hash).select(hash_col), "survivors"
    )
    return (
        docs.withColumn(hash_col, row_hash)
        .dropDuplicates([hash_col])
        .join(hashes_to_keep, hash_col)
        .drop(hash_col)
    )


def _with_component_roots(
    docs: DataFrame, columns: list[Column], shingle_words: int, max_distance: int
) -> DataFrame:
    """Select `columns` and add `fingerprint` and `root`, the component's minimum fingerprint."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("shingle_words must be positive and max_distance not negative")
    fingerprint = map_text(partial(simhashes, shingle_words=shingle_words), "bigint")
    fingerprinted = materialize_step(
        docs.select(*columns, fingerprint.alias("fingerprint")), "fingerprints"
    )
    distinct_fingerprints = materialize_step(
        fingerprinted.select("fingerprint").distinct(), "different-fingerprints"
    )
    edges = materialize_step(
        link_fingerprints(distinct_fingerprints, max_distance), "fingerprint-links"
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = lookup_join(fingerprinted, roots, ["fingerprint"])
    return materialize_step(
        with_roots.withColumn("root", coalesce("root", "fingerprint")), "groups"
    )
