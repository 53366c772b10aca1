"""Detect benchmark contamination in a training corpus using word-level suffix arrays.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it
for every suffix of every item. Item suffixes are sorted once, so those with a common prefix are
searched together. Items are sent to the tasks in blocks of bounded size.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count
from string import ascii_lowercase, digits
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    collect_set,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from docledger.llm.frames import (
    digest,
    materialize_step,
    map_text,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
    with_lookup,
)
from docledger.llm.suffixes import suffix_ranks, append_sentinels
from docledger.llm.texts import (
    Texts,
    byte_lookup_table,
    to_list_array,
    offsets_from_sizes,
    range_ids_from_offsets,
    expand_ranges,
    to_struct_array,
    find_true_runs,
    reduce_ranges,
)

WINDOW_WORDS = 10
# Bytes of item text sent with each task. A larger benchmark needs one corpus pass per block.
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 4 << 20

# Number of (document, item) pairs to expand before deduplicating.
_PAIRS_PER_BATCH = 1 << 20
_IS_WORD_BYTE = byte_lookup_table(
    (digits + ascii_lowercase).encode() + bytes(range(0x80, 0x100))
)
_CONTAMINATION_SCHEMA = (
    "n_words bigint, hit_words array<int>, item_ids array<string>, "
    "longest_match struct<words int, start int, item_id string, item_start int>"
)


def _split_words(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Return all words, ASCII-lowercased, and each text's offset into them."""
    data = texts.lower_ascii().data
    in_word = _IS_WORD_BYTE[data]
    starts, stops, offsets = find_true_runs(in_word, texts.offsets)
    return Texts(data[in_word], offsets_from_sizes(stops - starts)), offsets


class _SuffixGroups(NamedTuple):
    """Suffixes grouped by common prefix. Group `i` is `suffixes[offsets[i]:offsets[i + 1]]`."""

    suffixes: np.ndarray
    offsets: np.ndarray

    def keys(self, symbols: np.ndarray, depth: int) -> np.ndarray:
        """Pack each suffix's group and next word into an integer key, preserving sort order."""
        return (
            range_ids_from_offsets(self.offsets) << 32 | symbols[self.suffixes + depth]
        )

    def narrowed(self, low: np.ndarray, high: np.ndarray) -> Self:
        return _SuffixGroups(
            self.suffixes[expand_ranges(low, high - low)],
            offsets_from_sizes(high - low),
        )


class _SuffixArray:
    """Suffix array over zero-terminated sequences of word ids."""

    def __init__(self, symbols: np.ndarray):
        starts = np.flatnonzero(symbols).astype(np.int32)
        sorted_starts = starts[np.argsort(suffix_ranks(symbols)[starts])]
        self._symbols = symbols
        self._all = _SuffixGroups(sorted_starts, np.array([0, len(starts)]))

    def search(self, query: Self) -> Iterator[tuple[int, _SuffixGroups, _SuffixGroups]]:
        """Yield each prefix length from 1 with the matching groups in this array and `query`."""
        groups, query_groups = self._all, query._all
        for depth in count():
            keys, query_keys = groups.keys(self._symbols, depth), query_groups.keys(
                query._symbols, depth
            )
            run_starts = np.flatnonzero(np.diff(query_keys, prepend=-1))
            low, high = (
                keys.searchsorted(query_keys[run_starts], side)
                for side in ("left", "right")
            )
            matched = np.flatnonzero(
                (low < high) & (query_keys[run_starts] & 2**32 - 1 > 0)
            )
            if not len(matched):
                return
            groups = groups.narrowed(low[matched], high[matched])
            query_groups = query_groups.narrowed(
                run_starts[matched], np.append(run_starts, len(query_keys))[matched + 1]
            )
            yield depth + 1, groups, query_groups


def _deduplicate_sorted(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=-1) > 0]


def _add_matching_pairs(
    pairs: np.ndarray, documents: np.ndarray, items: np.ndarray
) -> np.ndarray:
    """Join `documents` and `items` on window and add the distinct matches to `pairs`.

    The arguments hold packed (document, item), (window, document) and (window, item) keys.
    """
    doc_windows, documents = np.divmod(_deduplicate_sorted(documents), 2**32)
    item_windows, items = np.divmod(_deduplicate_sorted(items), 2**32)
    low, high = (
        item_windows.searchsorted(doc_windows, side) for side in ("left", "right")
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(high - low) // _PAIRS_PER_BATCH)) + 1
    for batch_docs, starts, sizes in zip(
        *(np.split(array, boundaries) for array in (documents, low, high - low))
    ):
        pairs = _deduplicate_sorted(
            np.append(
                pairs,
                np.repeat(batch_docs, sizes) << 32
                | items[expand_ranges(starts, sizes)],
            )
        )
    return pairs


class _BenchmarkBlock:
    """A block of benchmark items, encoded as word ids and indexed for matching against shards."""

    def __init__(self, items: pa.Table, window: int):
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words, offsets = _split_words(Texts.of(items["text"]))
        vocabulary, word_ids = words.distinct()
        self._suffixes = _SuffixArray(append_sentinels(word_ids + 1, offsets))
        self._vocabulary = vocabulary.to_arrow()
        self._ids = items["item_id"].unique()

        # Per suffix: the item index, the offset within the item, and the window length in words.
        starts = offsets + np.arange(len(offsets))
        row_ids = range_ids_from_offsets(starts)
        self._item = pc.index_in(items["item_id"], self._ids).to_numpy()[row_ids]
        self._place = (np.arange(len(row_ids)) - starts[row_ids]).astype(np.int32)
        self._window = np.minimum(np.diff(offsets), window).astype(np.int32)[row_ids]

    def find_in(self, shard: Texts) -> pa.Array:
        words, offsets = _split_words(shard)
        # Out-of-vocabulary words cannot be part of a match, so map them to the suffix terminator.
        word_ids = (
            pc.index_in(words.to_arrow(), self._vocabulary).fill_null(-1).to_numpy() + 1
        )
        symbols = append_sentinels(word_ids, offsets)
        starts = offsets + np.arange(len(offsets))
        doc_indices = range_ids_from_offsets(starts)
        pairs = np.zeros(0, np.int64)

        match_lengths, match_suffixes, hit_ends = np.zeros((3, len(symbols)), np.int64)
        for (
            depth,
            (doc_suffixes, doc_offsets),
            (item_suffixes, item_offsets),
        ) in _SuffixArray(symbols).search(self._suffixes):
            match_lengths[doc_suffixes] = depth
            match_suffixes[doc_suffixes] = np.repeat(
                reduce_ranges(item_suffixes, item_offsets, np.minimum),
                np.diff(doc_offsets),
            )
            if (is_window := self._window[item_suffixes] == depth).any():
                is_hit = np.repeat(
                    reduce_ranges(is_window, item_offsets, np.logical_or),
                    np.diff(doc_offsets),
                )
                hit_ends[doc_suffixes[is_hit]] = doc_suffixes[is_hit] + depth
                doc_keys = (
                    range_ids_from_offsets(doc_offsets)[is_hit] << 32
                    | doc_indices[doc_suffixes[is_hit]]
                )
                item_keys = (
                    range_ids_from_offsets(item_offsets)[is_window] << 32
                    | self._item[item_suffixes[is_window]]
                )
                pairs = _add_matching_pairs(pairs, doc_keys, item_keys)

        hits = np.flatnonzero(
            np.maximum.accumulate(hit_ends) > np.arange(len(hit_ends))
        )
        pair_docs, pair_items = np.divmod(pairs, 2**32)
        return to_struct_array(
            n_words=np.diff(offsets),
            hit_words=to_list_array(
                (hits - starts[doc_indices[hits]]).astype(np.int32),
                hits.searchsorted(starts),
            ),
            item_ids=to_list_array(
                self._ids.take(pair_items),
                pair_docs.searchsorted(np.arange(len(starts))),
            ),
            longest_match=self._best_matches(match_lengths, match_suffixes, starts),
        )

    def _best_matches(
        self, match_lengths: np.ndarray, match_suffixes: np.ndarray, starts: np.ndarray
    ) -> pa.Array:
        best = reduce_ranges(
            match_lengths * len(match_lengths) + np.arange(len(match_lengths)),
            starts,
            np.maximum,
        )
        max_lengths, positions = np.divmod(best, len(match_lengths))
        item_suffixes = pa.array(match_suffixes[positions], mask=max_lengths == 0)
        match = to_struct_array(
            words=max_lengths.astype(np.int32),
            start=(positions - starts[:-1]).astype(np.int32),
            item_id=self._ids.take(pc.take(self._item, item_suffixes)),
            item_start=pc.take(self._place, item_suffixes),
        )
        return pc.if_else(max_lengths > 0, match, None)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each `text` with its overlap with the benchmark `items` (`item_id`, `text`).

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A window is
    `window` consecutive words of an item, or the whole item if shorter. The added columns are
    `n_words`; `hit_words`, the zero-based positions covered by a matching window; `item_ids`, the
    ids of those windows' items as sorted strings; and `longest_match`, the `words`, `start`,
    `item_id` and `item_start` of the longest exact match of any length (last on ties, null if none).

    Null and empty texts have no words, and texts are never truncated. Items sharing an id count as
    one item, including a null id, which sorts last. Documents are processed independently, so
    duplicates are preserved and ids may be null. An empty benchmark yields no hits, and an empty
    corpus gives empty output. Existing columns with the output names are replaced.

    A benchmark of up to `block_bytes` needs no corpus shuffle. For a larger one, the corpus is
    scanned once per block, only the results are materialized, and one join adds them to `docs`.
    """
    result_col = temp_column_name(docs, "findings")
    return with_struct_fields(
        _with_contamination(docs, items, window, block_bytes, result_col),
        col(result_col),
    ).drop(result_col)


def remove_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows for which `find_contamination` reports hits, leaving the rest unchanged."""
    result_col = temp_column_name(docs, "findings")
    annotated_df = _with_contamination(docs, items, window, block_bytes, result_col)
    return annotated_df.filter(size(col(result_col)["hit_words"]) == 0).drop(result_col)


def _with_contamination(
    docs: DataFrame, items: DataFrame, window: int, block_bytes: int, output_col: str
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be positive")
    items = items.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = (total_bytes or 0) // block_bytes + 1

    def match_block(block_id: int) -> Column:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        block = _BenchmarkBlock(block_items.toArrow(), window)
        return map_text(block.find_in, _CONTAMINATION_SCHEMA, chunk_bytes=SHARD_BYTES)

    if num_blocks == 1:
        return docs.withColumn(output_col, match_block(0))
    join_key = digest(text_or_empty()).alias("key")
    block_results = (
        docs.select(join_key, match_block(block_id).alias("found"))
        for block_id in range(num_blocks)
    )
    block_results = reduce(
        DataFrame.union, [materialize_step(df, "findings") for df in block_results]
    )
    return with_lookup(docs, output_col, join_key, _merge_block_results(block_results))


def _merge_block_results(block_results: DataFrame) -> DataFrame:
    """Aggregate per-block results into one `value` per `key`. Duplicate texts have no effect."""
    unions = [
        array_sort(array_distinct(flatten(collect_set(f"found.{field}")))).alias(field)
        for field in ("hit_words", "item_ids")
    ]
    word_count, longest_match = (
        F.max(f"found.{name}").alias(name) for name in ("n_words", "longest_match")
    )
    return block_results.groupBy("key").agg(
        struct(word_count, *unions, longest_match).alias("value")
    )
