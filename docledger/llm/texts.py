"""Batches of texts stored as flat arrays for vectorized processing with NumPy."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

# Small enough that arrays several times this size still fit in the CPU cache.
CHUNK_BYTES = 1 << 19

_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_HASH_BASE = 0x9E3779B97F4A7C15


class Spans(NamedTuple):
    """Half-open ranges of a flat array. Text `i` has the ranges `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Byte strings in one contiguous buffer. Text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build a batch from an Arrow string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        offsets = np.frombuffer(
            column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset
        )
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_strings(self) -> list[str]:
        return (
            self.to_arrow()
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def chunks(self, max_bytes: int = CHUNK_BYTES) -> Iterator[Self]:
        """Yield whole texts in order, in chunks up to `max_bytes`. A larger text gets its own."""
        start = 0
        while start < len(self):
            stop = (
                np.searchsorted(self.offsets, self.offsets[start] + max_bytes, "right")
                - 1
            )
            offsets = self.offsets[start : max(stop, start + 1) + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])
            start += len(offsets) - 1

    def lower_ascii(self) -> Self:
        return Texts(_ASCII_LOWER[self.data], self.offsets)

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> Self:
        """Extract the given byte ranges, which may overlap, as separate texts."""
        return Texts(
            self.data[expand_ranges(starts, stops - starts)],
            offsets_from_sizes(stops - starts),
        )

    def split(self, starts: np.ndarray) -> Self:
        """Split the same buffer into texts that begin at `starts`."""
        return Texts(self.data, np.append(starts, len(self.data)))

    def distinct(self) -> tuple[Self, np.ndarray]:
        """Return the distinct texts and each original text's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy()


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def range_ids_from_offsets(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the range that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return all positions in the given ranges, in order."""
    offsets = offsets_from_sizes(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def reduce_ranges(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce the values in each range with `ufunc`, returning zero for empty ranges."""
    is_nonempty = np.diff(offsets) > 0
    reduced = ufunc.reduceat(values, offsets[:-1][is_nonempty])
    result = np.zeros((len(is_nonempty), *values.shape[1:]), reduced.dtype)
    result[is_nonempty] = reduced
    return result


def find_true_runs(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find the maximal runs of true values that do not cross text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    stops = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return Spans(starts, stops, np.searchsorted(starts, offsets))


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table marking the byte values in `members`."""
    return np.isin(np.arange(256), list(members))


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that their high bits depend on all input bits."""
    values = values * np.uint64(_HASH_BASE)
    return (values ^ values >> np.uint64(29)) * np.uint64(_HASH_BASE)


class RangeHasher:
    """Computes the polynomial hash of any range of a byte array in constant time."""

    def __init__(self, data: np.ndarray):
        self._undo = np.cumprod(
            np.full(len(data) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        terms = np.cumprod(np.full(len(data), _HASH_BASE, np.uint64))
        terms *= mix_hash(np.arange(1, 257, dtype=np.uint64))[data]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix_hash((self._sums[stops] - self._sums[starts]) * self._undo[starts])
