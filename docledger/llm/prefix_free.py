"""Prefix-free parsing, after Boucher et al., "Prefix-free parsing for building big BWTs" (2019).

A trigger is a short string whose rolling hash is below a threshold. A phrase extends from one
trigger through the next, so identical text parses into identical phrases at any position. No phrase
suffix is a proper prefix of another. Two corpus suffixes can therefore be ordered by their phrase
suffixes in the dictionary, with ties broken by the phrases that follow.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from docledger.llm.suffixes import suffix_ranks, append_sentinels
from docledger.llm.texts import (
    RangeHasher,
    Spans,
    Texts,
    offsets_from_sizes,
    range_ids_from_offsets,
    expand_ranges,
    reduce_ranges,
)

# Must be a power of two, because the rolling hash is computed by doubling.
TRIGGER_BYTES = 8
# Average distance between triggers, in bytes.
TRIGGER_SPACING = 16
_ROLLING_HASH_BASE = 0x01000193
_COMPARISON_BATCH_SIZE = 4096
# Periodic text has a single anchor throughout, so split it after roughly this many windows.
_WINDOWS_PER_PASSAGE = 1024


class Passages(NamedTuple):
    """Runs of consecutive windows that share an anchor."""

    spans: Spans
    anchors: np.ndarray
    # Whether the anchor repeats within the passage. If not, all of its windows are distinct.
    echoes: np.ndarray


def parse(texts: Texts) -> tuple[Spans, np.ndarray]:
    """Split texts into phrases at triggers and text boundaries.

    Returns the phrase spans and a mask of the phrases that have a trigger at both ends.
    """
    hashes = texts.data.astype(np.uint32) + 1
    width = 1
    while width < TRIGGER_BYTES:
        hashes = (
            hashes[:-width] * np.uint32(pow(_ROLLING_HASH_BASE, width, 2**32))
            + hashes[width:]
        )
        width *= 2
    is_trigger = np.zeros(len(texts.data) + 1, bool)
    is_trigger[: len(hashes)] = (
        hashes * np.uint32(0x9E3779B1) < 2**32 // TRIGGER_SPACING
    )
    is_trigger[
        np.maximum(texts.offsets[1:, None] - np.arange(1, TRIGGER_BYTES), -1)
    ] = False

    is_phrase_start = is_trigger.copy()
    is_phrase_start[texts.offsets] = True
    starts = np.flatnonzero(is_phrase_start[:-1])
    offsets = np.searchsorted(starts, texts.offsets)
    text_ends = np.repeat(texts.offsets[1:], np.diff(offsets))
    next_starts = np.append(starts, len(texts.data))[1:]
    stops = np.minimum(next_starts + TRIGGER_BYTES, text_ends)
    return Spans(starts, stops, offsets), is_trigger[starts] & (next_starts < text_ends)


def sort_by_suffix(texts: Texts, positions: np.ndarray) -> np.ndarray:
    """Sort `positions` by the suffix that runs from each position to the end of its text."""
    phrases, _ = parse(texts)
    dictionary, entry_ids = texts.cut(phrases.starts, phrases.stops).distinct()
    dictionary_ranks = suffix_ranks(
        append_sentinels(dictionary.data.astype(np.int16) + 1, dictionary.offsets)
    )
    entry_starts = dictionary.offsets[entry_ids] + entry_ids
    parse_ranks = suffix_ranks(
        append_sentinels(dictionary_ranks[entry_starts], phrases.offsets)
    )
    next_phrase_ranks = parse_ranks[
        np.arange(len(entry_ids)) + range_ids_from_offsets(phrases.offsets) + 1
    ]

    phrase_ids = np.searchsorted(phrases.starts, positions, "right") - 1
    phrase_suffix_ranks = dictionary_ranks[
        entry_starts[phrase_ids] + positions - phrases.starts[phrase_ids]
    ]
    return positions[
        np.argsort(
            phrase_suffix_ranks * len(parse_ranks) + next_phrase_ranks[phrase_ids]
        )
    ]


def find_repeated_windows(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Find duplicate windows of `length` bytes.

    Returns two masks over start positions: whether the window also occurs elsewhere, and whether
    this is its first occurrence.
    """
    order = sort_by_suffix(
        texts, expand_ranges(texts.offsets[:-1], _window_counts(texts, length))
    )
    is_boundary = np.ones(len(order) + 1, bool)
    for offset in range(0, len(order) - 1, _COMPARISON_BATCH_SIZE):
        batch_positions = order[offset : offset + _COMPARISON_BATCH_SIZE + 1]
        windows = sliding_window_view(texts.data, length)[batch_positions]
        is_boundary[offset + 1 : offset + len(windows)] = (
            windows[1:] != windows[:-1]
        ).any(axis=1)
    group_offsets, (is_repeated, is_first) = np.flatnonzero(is_boundary), np.zeros(
        (2, len(texts.data)), bool
    )
    is_repeated[order] = np.repeat(np.diff(group_offsets) > 1, np.diff(group_offsets))
    is_first[reduce_ranges(order, group_offsets, np.minimum)] = True
    return is_repeated, is_first


def build_phrase_passages(texts: Texts, length: int) -> Passages:
    """Group all windows of `length` bytes into passages so that equal windows share an anchor.

    A window's anchor is the hash of its longest complete phrase, taking the first on ties. Windows
    with no complete phrase (e.g. one repeated word) are anchored as in `build_minimizer_passages`.
    """
    phrases, is_complete = parse(texts)
    text_ids = range_ids_from_offsets(phrases.offsets)
    hasher = RangeHasher(texts.data)
    first = np.maximum(phrases.stops - length, texts.offsets[text_ids])
    last = np.minimum(phrases.starts, texts.offsets[text_ids + 1] - length)
    candidates = np.stack([phrases.starts, phrases.stops, first, last])[
        :, is_complete & (first <= last)
    ]
    starts, stops, first, last = _narrow_to_anchored_windows(*candidates, length)

    gap_starts = np.sort(np.append(texts.offsets[:-1], last + 1))
    gap_stops = np.sort(
        np.append(texts.offsets[:-1] + _window_counts(texts, length), first)
    )
    n_substrings = 1 << (length // 3).bit_length()
    fallback_starts, anchors = _find_minimizer_changes(
        hasher, gap_starts, gap_stops - gap_starts, length, n_substrings
    )
    return _build_passages(
        texts,
        np.append(first, fallback_starts),
        np.append(hasher(starts, stops), anchors),
        length,
    )


def build_minimizer_passages(texts: Texts, length: int, n_substrings: int) -> Passages:
    """Group windows into passages by the minimum hash of their equal-length substrings.

    `n_substrings` is the number of substrings per window and must be a power of two. Smaller values
    make the anchor cover more of its window, so fewer distinct passages share an anchor but more
    passages are produced.
    """
    hasher = RangeHasher(texts.data)
    counts = _window_counts(texts, length)
    return _build_passages(
        texts,
        *_find_minimizer_changes(
            hasher, texts.offsets[:-1], counts, length, n_substrings
        ),
        length
    )


def _window_counts(texts: Texts, length: int) -> np.ndarray:
    return np.maximum(np.diff(texts.offsets) - length + 1, 0)


def _find_minimizer_changes(
    hasher: RangeHasher,
    starts: np.ndarray,
    counts: np.ndarray,
    length: int,
    n_substrings: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows in the given ranges where the minimizer changes, and each new hash."""
    starts = starts[counts > 0]
    counts = counts[counts > 0]
    positions = expand_ranges(starts, counts + n_substrings - 1)
    hashes = hasher(positions, positions + length - n_substrings + 1)
    minimizers, width = np.arange(len(hashes)), 1
    while width < n_substrings:
        left = minimizers[:-width]
        right = minimizers[width:]
        minimizers = np.where(hashes[left] <= hashes[right], left, right)
        width = 2 * width
    windows = expand_ranges(offsets_from_sizes(counts + n_substrings - 1)[:-1], counts)
    changes = windows[np.diff(minimizers[windows], prepend=-1) != 0]
    return positions[changes], hashes[minimizers[changes]]


def _build_passages(
    texts: Texts, window_starts: np.ndarray, anchors: np.ndarray, length: int
) -> Passages:
    """Build passages from the windows where the anchor occurrence changes."""
    order = np.argsort(window_starts)
    window_starts = window_starts[order]
    anchors = anchors[order]
    text_ids = np.searchsorted(texts.offsets, window_starts, "right") - 1
    same_anchor = np.zeros(len(window_starts), bool)
    same_anchor[1:] = (anchors[1:] == anchors[:-1]) & (text_ids[1:] == text_ids[:-1])
    chunk_ids = (
        window_starts - np.maximum.accumulate(np.where(same_anchor, 0, window_starts))
    ) // _WINDOWS_PER_PASSAGE
    group_starts = np.flatnonzero(~same_anchor | (np.diff(chunk_ids, prepend=0) != 0))

    starts = window_starts[group_starts]
    stops = np.minimum(
        np.append(starts, len(texts.data))[1:] + length - 1,
        texts.offsets[text_ids[group_starts] + 1],
    )
    spans = Spans(starts, stops, np.searchsorted(starts, texts.offsets))
    return Passages(
        spans,
        anchors[group_starts].view(np.int64),
        np.diff(group_starts, append=len(window_starts)) > 1,
    )


def _narrow_to_anchored_windows(
    starts: np.ndarray,
    stops: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    length: int,
) -> np.ndarray:
    """Narrow the windows containing each phrase (`first` to `last`) to those that it anchors."""
    sizes = stops - starts
    first = first.copy()
    last = last.copy()
    phrase = np.arange(1, len(sizes))
    neighbour = phrase - 1
    while len(phrase):
        shares_window = starts[neighbour] >= first[phrase]
        has_priority = sizes[neighbour] >= sizes[phrase]
        first[phrase[shares_window & has_priority]] = (
            starts[neighbour[shares_window & has_priority]] + 1
        )
        active = shares_window & ~has_priority & (neighbour > 0)
        phrase = phrase[active]
        neighbour = neighbour[active] - 1
    phrase = np.arange(len(sizes) - 1)
    neighbour = phrase + 1
    while len(phrase):
        shares_window = stops[neighbour] - length <= last[phrase]
        has_priority = sizes[neighbour] > sizes[phrase]
        last[phrase[shares_window & has_priority]] = (
            stops[neighbour[shares_window & has_priority]] - length - 1
        )
        active = shares_window & ~has_priority & (neighbour < len(sizes) - 1)
        phrase = phrase[active]
        neighbour = neighbour[active] + 1
    return np.stack([starts, stops, first, last])[:, first <= last]
