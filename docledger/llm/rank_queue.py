"""A comparison-free priority queue for small integer ranks."""

from collections import defaultdict

import numpy as np


class RankQueue:
    """A bucket queue of positions for ranks below `limit`, indexed by a hierarchical bitmap.

    Each level is a list of 64-bit words. A set bit marks a non-empty bucket at the lowest level,
    and a non-zero child word at higher levels. Finding the minimum rank therefore takes one
    find-first-set per level: three for 262,144 ranks. Individual entries cannot be removed, so the
    caller must skip stale ones.
    """

    def __init__(self, limit: int):
        self._limit = limit
        self._type = np.min_scalar_type(limit)
        self._buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        self._levels = [[0] * (limit // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // 64 + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, ignoring ranks at or above the limit."""
        in_range = ranks < self._limit
        # NumPy uses radix sort for types of up to 16 bits.
        ranks = ranks[in_range].astype(self._type)
        positions = positions[in_range]
        if not len(ranks):
            return
        order = ranks.argsort(kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            self._buckets[rank].append(positions[start:stop])
            for words in self._levels:
                rank, bit = divmod(rank, 64)
                words[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the bucket with the lowest rank and return that rank and its positions."""
        rank = 0
        for words in reversed(self._levels):
            word = words[rank]
            rank = 64 * rank + (word & -word).bit_length() - 1
        index = rank
        for words in self._levels:
            index, bit = divmod(index, 64)
            words[index] ^= 1 << bit
            if words[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))
