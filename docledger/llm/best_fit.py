"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each piece is assigned on arrival to the open sequence with the tightest fit. If it fits in none and
the open sequence limit has been reached, the fullest is closed first. This follows Csirik and
Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001).

Pieces are hash-partitioned into streams of a few thousand, which are packed independently. The
number of streams and the order within them depend only on the data, so results are deterministic
across input partitionings and task retries, and no source or duplicate group causes task skew.
"""

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from docledger.llm.bpe import BATCH_BYTES, BytePairCodec
from docledger.llm.frames import materialize_step, temp_column_name, text_or_empty
from docledger.llm.texts import (
    Texts,
    offsets_from_sizes,
    range_ids_from_offsets,
    expand_ranges,
)
from docledger.session import fan_out

SEQUENCE_TOKENS = 2048
MAX_OPEN_SEQUENCES = 64
PIECES_PER_STREAM = 4096

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_COLUMNS = ("sequence_id", "offset")
# Low bits of a sequence id that hold its index within the stream. The high bits hold the stream id.
_SEQUENCE_BITS = 32


class OpenBins:
    """A bounded set of open bins. Bit `r` of a bitmask is set if some bin has free space `r`."""

    def __init__(self, capacity: int, max_open: int):
        self._capacity = capacity
        self._vacancies = max_open
        self._started = 0
        self._rooms = 0
        self._bins: dict[int, deque[int]] = defaultdict(deque)

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if fit_mask := self._rooms >> size:
            free_space = size + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            bin_id, free_space = self._started, self._capacity
            self._started += 1
            if free_space > size and not self._vacancies:
                self._take(_lowest_set_bit(self._rooms))
        if free_space > size:
            self._put(bin_id, free_space - size)
        return bin_id, self._capacity - free_space

    def _put(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._rooms |= 1 << free_space
        self._vacancies -= 1

    def _take(self, free_space: int) -> int:
        bin_id = self._bins[free_space].popleft()
        if not self._bins[free_space]:
            del self._bins[free_space]
            self._rooms ^= 1 << free_space
        self._vacancies += 1
        return bin_id


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def tokenize_and_split(
    docs: DataFrame, codec: BytePairCodec, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split into pieces of at most `capacity` tokens.

    Each piece has a `doc_id`, a zero-based `piece` index, a `start` token offset in the document, a
    `length`, and `ids` encoded as little-endian uint32. Only documents exceeding `capacity` are
    split, and every piece after the first is full. No tokens are dropped and there is no shuffle.

    Null or empty text yields only `eos_id`, and null ids are preserved. Duplicate rows each produce
    their own pieces, other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in Texts.of(batch["text"]).chunks(BATCH_BYTES):
                yield _pieces(doc_ids, codec.encode(texts), eos_id, capacity)
                doc_ids = doc_ids[len(texts) :]

    text_df = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    return text_df.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def _pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, eos_id: int, capacity: int
) -> pa.RecordBatch:
    offsets = token_ids.offsets.to_numpy().astype(np.int64)
    tokens = np.insert(token_ids.values.to_numpy().astype("<u4"), offsets[1:], eos_id)
    doc_lengths = np.diff(offsets) + 1
    counts = -(-doc_lengths // capacity)
    doc_idx = range_ids_from_offsets(offsets_from_sizes(counts))
    piece_idx = expand_ranges(np.zeros_like(counts), counts)
    stops = doc_lengths[doc_idx] - (counts[doc_idx] - 1 - piece_idx) * capacity
    lengths = np.minimum(stops, capacity)
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": stops - lengths,
        "length": lengths,
        "ids": Texts(tokens.view(np.uint8), 4 * offsets_from_sizes(lengths))
        .to_arrow()
        .cast(pa.binary()),
    }
    return pa.record_batch(columns)


def assign_pieces_to_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    open_sequences: int = MAX_OPEN_SEQUENCES,
    stream_pieces: int = PIECES_PER_STREAM,
) -> DataFrame:
    """Add each piece's `sequence_id` and `offset`. Sequences are filled contiguously from 0.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`, and is processed in
    hash order of those columns. Other columns pass through one shuffle, so drop `ids` first if only
    the layout is needed. Existing `sequence_id` and `offset` columns are replaced.

    Sequences with equal free space are filled or closed in the order they reached it (FIFO). Ids
    may be null, duplicate rows are assigned separately, and empty input produces empty output.
    """
    if min(capacity, open_sequences, stream_pieces) < 1:
        raise ValueError("capacity, open_sequences and stream_pieces must be positive")
    pieces = materialize_step(pieces.drop(*_PLACEMENT_COLUMNS), "pieces")
    stream_col = temp_column_name(pieces, "stream")
    num_streams = max(round(pieces.count() / stream_pieces), 1)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream = bins = None
        for batch in batches:
            sequence_ids, offsets = [], []
            for stream_id, size in zip(
                batch[stream_col].to_pylist(), batch["length"].to_pylist()
            ):
                if not 0 < (size or 0) <= capacity:
                    raise ValueError(
                        f"a piece of {size} tokens fits no sequence of {capacity}"
                    )
                if stream_id != current_stream:
                    current_stream = stream_id
                    bins = OpenBins(capacity, open_sequences)
                bin_id, offset = bins.place(size)
                sequence_ids.append(stream_id << _SEQUENCE_BITS | bin_id)
                offsets.append(offset)
            for name, values in zip(_PLACEMENT_COLUMNS, (sequence_ids, offsets)):
                batch = batch.append_column(name, pa.array(values, pa.int64()))
            yield batch.drop_columns(stream_col)

    piece_hash = xxhash64("doc_id", "piece", "length")
    partitioned = fan_out(
        pieces.withColumn(stream_col, pmod(piece_hash, lit(num_streams))), stream_col
    )
    schema = (
        StructType(list(pieces.schema))
        .add(_PLACEMENT_COLUMNS[0], "long")
        .add(_PLACEMENT_COLUMNS[1], "long")
    )
    return partitioned.sortWithinPartitions(stream_col, piece_hash).mapInArrow(
        pack_partition, schema
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Aggregate the output of `assign_pieces_to_sequences` into one unpadded row per sequence.

    Each row has the concatenated `ids` of its pieces, with their `doc_ids` and `lengths` in the
    same order. Empty input produces empty output.
    """
    piece = struct("offset", "doc_id", "length", "ids")
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("all")
    )
    return sequences.select(
        "sequence_id",
        aggregate("all.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias("ids"),
        col("all.doc_id").alias("doc_ids"),
        col("all.length").alias("lengths"),
    )
