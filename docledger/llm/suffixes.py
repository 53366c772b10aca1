"""In-memory suffix sorting for a single task's part of the corpus."""

import numpy as np


def append_sentinels(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append a 0 sentinel to each sequence, shifting sequence `i` right by `i` positions."""
    return np.insert(symbols, offsets[1:], 0)


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of 0-terminated sequences of positive symbols.

    A suffix stops at the end of its sequence. Its rank is one plus the number of smaller suffixes,
    so equal suffixes share a rank. Sentinels have rank 0. Uses prefix doubling, where each pass
    only sorts the suffixes that are still tied.
    """
    sentinels = np.flatnonzero(symbols == 0)
    tied = np.flatnonzero(symbols)
    ends = np.repeat(sentinels, np.diff(sentinels, prepend=-1))
    bits = int(symbols.max(initial=1)).bit_length()
    prefix_len = 63 // bits
    keys = np.zeros(len(tied), np.int64)
    tied_ends = ends[tied]
    for offset in range(prefix_len):
        keys = keys << bits | symbols[np.minimum(tied + offset, tied_ends)]

    ranks = np.zeros(len(symbols), np.int64)
    sorted_positions = np.arange(1, len(tied) + 1)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=0))
        group_sizes = np.diff(group_starts, append=len(tied))
        ranks[tied] = np.repeat(sorted_positions[group_starts], group_sizes)
        still_tied = np.repeat(group_sizes > 1, group_sizes) & (
            tied + prefix_len <= ends[tied]
        )
        tied = tied[still_tied]
        sorted_positions = sorted_positions[still_tied]
        keys = ranks[tied] * len(symbols) + ranks[tied + prefix_len]
        prefix_len *= 2
    return ranks
