"""Detect and collapse periodic runs of words (tandem repeats) in text.

A run with period `q` is a maximal span in which words `q` positions apart are equal. Short periods
are found by comparing the word sequence with itself at each lag. Longer periods are searched by
scale: the scale for `s <= q < 2s` hashes every `2s` consecutive words and selects the minimum hash
in each window of `s`. A run of four periods contains a window and its copy one period later, so it
has two equal minimizers exactly `q` apart. No minimizer between them is equal, because `2s` words
distinguish all rotations of a period. These seed pairs are extended word by word, so every reported
run is exact.

A text of `n` words needs `log n` scales of a few array passes each, regardless of its periods.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from docledger.llm.frames import map_text, with_struct_fields
from docledger.llm.texts import (
    Texts,
    byte_lookup_table,
    to_list_array,
    offsets_from_sizes,
    to_struct_array,
    find_true_runs,
    mix_hash,
)

MIN_REPEATS = 4
MIN_WORDS = 6

# Below this period, a lag scan is cheaper than a minimizer pass. Must be a power of two.
_FIRST_SCALE = 16
_IS_WORD_BYTE = ~byte_lookup_table(b" \t\n\v\f\r")
_PERIODIC_RUNS_SCHEMA = (
    "n_words bigint, runs array<struct<start bigint, length bigint, period bigint>>, "
    "collapsed string"
)

# (start, stop, period) of a maximal span, which cannot be extended in either direction.
PeriodicSpan = tuple[int, int, int]


def find_periodic_runs(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Add `n_words`, `runs` and `collapsed` columns, splitting `text` on ASCII whitespace.

    Each run has a zero-based word index `start`, a `length` and its smallest `period`. It spans at
    least `min_repeats` periods and `min_words` words. Runs may overlap or nest, and are sorted by
    start, then period. `collapsed` drops the words after the first period of each run and joins the
    remaining words with spaces.

    Null or empty text has no words or runs, and texts are never truncated. Rows are processed
    independently without a shuffle, so duplicate rows and other columns are preserved, and empty
    input gives empty output. Existing columns with the output names are overwritten.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(
            f"minimizers are sure to find only runs of {MIN_REPEATS} periods or more"
        )
    find_runs = partial(
        _find_and_collapse_runs, min_repeats=min_repeats, min_words=min_words
    )
    return with_struct_fields(docs, map_text(find_runs, _PERIODIC_RUNS_SCHEMA))


def _find_and_collapse_runs(texts: Texts, min_repeats: int, min_words: int) -> pa.Array:
    in_word = _IS_WORD_BYTE[texts.data]
    word_starts, word_stops, offsets = find_true_runs(in_word, texts.offsets)
    words = Texts(texts.data[in_word], offsets_from_sizes(word_stops - word_starts))
    # Surround each text with unique sentinels so that matches cannot cross text boundaries.
    sentinel_positions = offsets + np.arange(len(offsets))
    symbols = np.insert(words.distinct()[1], offsets, -1 - np.arange(len(offsets)))
    starts, stops, periods = find_maximal_runs(
        symbols, sentinel_positions, min_repeats, min_words
    ).T

    start_counts, stop_counts = (
        np.bincount(positions, minlength=len(symbols))
        for positions in (starts + periods, stops)
    )
    kept_indices = np.flatnonzero(
        np.delete(np.cumsum(start_counts - stop_counts), sentinel_positions) == 0
    )
    kept_words = to_list_array(
        words.to_arrow().take(kept_indices).cast(pa.string()),
        kept_indices.searchsorted(offsets),
    )
    relative_starts = (
        starts - sentinel_positions[sentinel_positions.searchsorted(starts) - 1] - 1
    )
    runs = to_struct_array(
        start=relative_starts, length=stops - starts, period=periods.copy()
    )
    return to_struct_array(
        n_words=np.diff(offsets),
        runs=to_list_array(runs, starts.searchsorted(sentinel_positions)),
        collapsed=pc.binary_join(kept_words, " "),
    )


def find_maximal_runs(
    symbols: np.ndarray,
    sentinel_positions: np.ndarray,
    min_repeats: int,
    min_length: int,
) -> np.ndarray:
    """Return one (start, stop, smallest period) row per run, sorted by start, then period.

    The symbols at `sentinel_positions` must be unique and include the first and last symbol.
    """
    short_period_spans = (
        _find_spans_at_lag(symbols, lag, min_repeats) for lag in range(1, _FIRST_SCALE)
    )
    long_period_spans = (
        _extend_seeds(symbols, *seeds)
        for seeds in _find_seeds(symbols, sentinel_positions, min_repeats)
    )
    min_period_by_span: dict[tuple[int, int], int] = {}
    # A run also matches at multiples of its period, but the smallest period is seen first.
    for start, stop, period in chain.from_iterable(
        chain(short_period_spans, long_period_spans)
    ):
        if stop - start >= max(min_length, min_repeats * period):
            min_period_by_span.setdefault((start, stop), period)
    runs = np.array(
        [(*span, period) for span, period in min_period_by_span.items()], np.int64
    )
    runs = runs.reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _find_spans_at_lag(
    symbols: np.ndarray, lag: int, min_repeats: int
) -> Iterator[PeriodicSpan]:
    matches = np.flatnonzero(symbols[lag:] == symbols[:-lag])
    group_starts = np.flatnonzero(np.diff(matches, prepend=-2) > 1)
    starts = matches[group_starts]
    sizes = np.diff(group_starts, append=len(matches)) + lag
    long_enough = sizes >= min_repeats * lag
    for start, size in zip(starts[long_enough].tolist(), sizes[long_enough].tolist()):
        yield start, start + size, lag


def _find_seeds(
    symbols: np.ndarray, sentinel_positions: np.ndarray, min_repeats: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the seed positions and their candidate periods for each scale.

    A seed is a minimizer whose distance to the next equal minimizer is in `[scale, 2 * scale)`.
    """
    positions = np.arange(len(symbols))
    hashes = mix_hash(symbols.astype(np.uint64))
    ngram_size = 1
    text_sizes = np.append(
        np.repeat(np.diff(sentinel_positions) - 1, np.diff(sentinel_positions)), 0
    )
    scale = _FIRST_SCALE
    while (long_enough := text_sizes >= min_repeats * scale).any():
        positions = positions[long_enough]
        hashes = hashes[long_enough]
        text_sizes = text_sizes[long_enough]
        while ngram_size < 2 * scale:
            hashes = mix_hash(hashes + np.uint64(ngram_size)) + np.roll(
                hashes, -ngram_size
            )
            ngram_size *= 2
        minimizers = find_minimizers(hashes, scale)
        minimizers = minimizers[np.argsort(hashes[minimizers], kind="stable")]
        gaps = np.diff(positions[minimizers])
        is_seed = (
            (np.diff(hashes[minimizers]) == 0) & (gaps >= scale) & (gaps < 2 * scale)
        )
        yield positions[minimizers[:-1][is_seed]], gaps[is_seed]
        scale *= 2


def find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct positions of the leftmost minimum hash in each sliding window.

    `width` must be a power of two. The low bits of each hash are replaced with its position, so a
    plain minimum also gives the argmin.
    """
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    for power in range(width.bit_length() - 1):
        minima = np.minimum(minima[: -(1 << power)], minima[1 << power :])
    return (minima[np.append(True, minima[1:] != minima[:-1])] & position_mask).astype(
        np.int64
    )


def _extend_seeds(
    symbols: np.ndarray, positions: np.ndarray, periods: np.ndarray
) -> Iterator[PeriodicSpan]:
    """Extend each seed to a maximal span, skipping seeds already covered at the same period."""
    covered_until = (0, 0)
    for period, position in sorted(zip(periods.tolist(), positions.tolist())):
        if (period, position) >= covered_until:
            left_length = _common_prefix_length(
                symbols[:position][::-1], symbols[: position + period][::-1]
            )
            right_length = _common_prefix_length(
                symbols[position:], symbols[position + period :]
            )
            covered_until = period, position + right_length
            yield position - left_length, position + period + right_length, period


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length of two arrays, in time proportional to that length."""
    start, limit = 0, min(len(left), len(right))
    while start < limit:
        stop = min(2 * start + 256, limit)
        if len(mismatches := np.flatnonzero(left[start:stop] != right[start:stop])):
            return start + int(mismatches[0])
        start = stop
    return limit
