"""Pack tokenized documents into fixed-length training sequences, and write them as matrices.

Packing is best-fit-decreasing, following Ding et al., "Fewer Truncations Improve Language Modeling"
(2024). A few thousand documents are enough to pack with almost no padding, so documents are
hash-partitioned into shards that are packed independently. The shard count and row order depend
only on the data, so the output is independent of input partitioning, and each shard mixes sources.
"""

import hashlib
import io
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from docledger.llm.bpe import BytePairCodec
from docledger.llm.frames import text_or_empty
from docledger.llm.texts import (
    Texts,
    to_list_array,
    offsets_from_sizes,
    range_ids_from_offsets,
    expand_ranges,
)
from docledger.session import get_shuffle_partitions
from docledger.sources import files

SHARD_BYTES = 6 << 20

_INDEX_SCHEMA = (
    "shard string, row int, n_tokens int, doc_ids array<bigint>, parts array<int>, "
    "cu_seqlens array<int>"
)


class Shard(NamedTuple):
    """Packed sequences, one per row. A segment is a document, or a part of an overlong one."""

    input_ids: np.ndarray
    # Zero-based token position within each segment; 0 for padding.
    position_ids: np.ndarray
    # Cumulative segment lengths for each row, starting with 0.
    cu_seqlens: np.ndarray
    # Start offset of each row in `cu_seqlens`.
    cu_offsets: np.ndarray


class CapacityTree:
    """Max segment tree that indexes open sequences by remaining capacity."""

    def __init__(self, largest: int):
        self._leaves = 1 << largest.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def put(self, sequence: int, free_space: int) -> None:
        self._sequences[free_space].append(sequence)
        self._refresh(free_space)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `size`, returning it with its free space, or None."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < size)
        free_space = node - self._leaves
        sequence = self._sequences[free_space].pop()
        self._refresh(free_space)
        return sequence, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most[node] = free_space if self._sequences[free_space] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Pack segments into sequences of `capacity` tokens and return their flattened offsets."""
    tree = CapacityTree(capacity)
    num_sequences = 0
    packed_offsets = np.zeros(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for segment, size in zip(order.tolist(), sizes[order].tolist()):
        sequence, free_space = tree.take(size) or (num_sequences, capacity)
        num_sequences = max(num_sequences, sequence + 1)
        packed_offsets[segment] = (sequence + 1) * capacity - free_space
        if free_space > size:
            tree.put(sequence, free_space - size)
    return packed_offsets


def pack_documents(
    token_ids: pa.ListArray, seq_len: int, eos_id: int
) -> tuple[Shard, np.ndarray, np.ndarray]:
    """Return the packed shard and each segment's document index and part number, in shard order."""
    dtype = np.min_scalar_type(max(eos_id, 2**16 - 1))
    token_offsets = token_ids.offsets.to_numpy()
    tokens = np.insert(
        token_ids.values.to_numpy().astype(dtype), token_offsets[1:], eos_id
    )
    doc_offsets = token_offsets + np.arange(len(token_offsets))
    part_counts = -(-np.diff(doc_offsets) // seq_len)
    doc_indices = range_ids_from_offsets(offsets_from_sizes(part_counts))
    parts = expand_ranges(np.zeros_like(part_counts), part_counts)
    source_offsets = doc_offsets[doc_indices] + parts * seq_len
    sizes = np.diff(source_offsets, append=len(tokens))
    packed_offsets = best_fit_decreasing(sizes, seq_len)

    num_rows = packed_offsets.max() // seq_len + 1
    input_ids = np.full(num_rows * seq_len, eos_id, dtype)
    position_range = np.arange(seq_len)
    position_ids = np.zeros(num_rows * seq_len, np.min_scalar_type(seq_len))
    for dst, src, size in zip(
        packed_offsets.tolist(), source_offsets.tolist(), sizes.tolist()
    ):
        input_ids[dst : dst + size] = tokens[src : src + size]
        position_ids[dst : dst + size] = position_range[:size]

    order = np.argsort(packed_offsets)
    row_starts = np.searchsorted(
        packed_offsets[order], np.arange(num_rows + 1) * seq_len
    )
    cu_seqlens = np.insert(
        (packed_offsets % seq_len + sizes)[order], row_starts[:-1], 0
    ).astype(np.int32)
    matrices = input_ids.reshape(num_rows, seq_len), position_ids.reshape(
        num_rows, seq_len
    )
    shard = Shard(*matrices, cu_seqlens, row_starts + np.arange(num_rows + 1))
    return shard, doc_indices[order], parts[order]


def write_shard(folder: str, name: str, shard: Shard) -> None:
    """Write `input_ids` as a memory-mappable .npy and the other, compressible arrays as .npz."""
    arrays, buffer = shard._asdict(), io.BytesIO()
    with files.publish_file(folder, f"{name}.ids.npy") as stream:
        np.lib.format.write_array(stream, arrays.pop("input_ids"))
    np.savez_compressed(buffer, **arrays)
    with files.publish_file(folder, f"{name}.layout.npz") as stream:
        stream.write(buffer.getbuffer())


def read_shard(folder: str, name: str) -> Shard:
    """Load a shard from a folder URI that includes its scheme, such as `file:/data/packed`."""
    with files.open_file(f"{folder}/{name}.ids.npy") as ids_file:
        with files.open_file(f"{folder}/{name}.layout.npz") as layout_file:
            return Shard(
                np.load(io.BytesIO(ids_file.read())),
                **np.load(io.BytesIO(layout_file.read())),
            )


def write_packed(
    docs: DataFrame,
    codec: BytePairCodec,
    folder: str,
    sequence_length: int = 2048,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize and pack all documents into a new `folder`, and return the sequence index.

    Each document ends with the EOS token `codec.size`, which is also the padding token. Only
    documents longer than a sequence are split, into full-length parts and a remainder, and no
    tokens are dropped. A shard holds about `shard_bytes` of text, and never more than twice that
    plus one document.

    The index, also written to `folder/index`, has one row per sequence: its `shard` and `row`,
    `n_tokens` excluding padding, an entry per segment in `doc_ids` and `parts`, and `cu_seqlens`.
    It is committed last and is the source of truth, since a failed task may leave orphaned shards.

    A null or empty text produces only the EOS token, and a null id stays null. Duplicate rows are
    each packed, and equal-sized segments are ordered by a hash of id and text. Other columns are
    ignored. Empty input gives an empty index.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    spark = docs.sparkSession
    folder = files.make_folder(spark, folder)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard_id, shard_part), doc_ids, texts in _iter_shards(
            batches, 2 * shard_bytes
        ):
            shard, doc_indices, parts = pack_documents(
                codec.encode(texts), sequence_length, codec.size
            )
            # Include a content hash in the name so task attempts cannot corrupt each other's files.
            content_hash = hashlib.sha256(shard.input_ids)
            content_hash.update(shard.cu_seqlens)
            name = f"{shard_id:08d}-{shard_part:04d}-{content_hash.hexdigest()[:16]}"
            write_shard(folder, name, shard)
            yield _build_index_batch(name, shard, doc_ids.take(doc_indices), parts)

    df = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    num_shards = (
        df.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    ) // shard_bytes + 1
    df = df.selectExpr(
        "*", "xxhash64(doc_id, text) as draw", f"pmod(draw, {num_shards}) as shard"
    )
    partitioned_df = df.repartitionById(
        min(num_shards, get_shuffle_partitions(spark)), col("shard").cast("int")
    )
    index_df = partitioned_df.sortWithinPartitions("shard", "draw").mapInArrow(
        write_shards, _INDEX_SCHEMA
    )
    index_df.write.parquet(f"{folder}/index")
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def _iter_shards(
    batches: Iterator[pa.RecordBatch], part_bytes: int
) -> Iterator[tuple[tuple[int, int], pa.Array, Texts]]:
    """Yield each shard's rows across batch boundaries, starting a new part every `part_bytes`."""

    def iter_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        bytes_by_shard: dict[int, int] = defaultdict(int)
        for batch in batches:
            for shard_id, rows in _split_by_key(batch["shard"].to_numpy(), batch):
                byte_offsets = (
                    bytes_by_shard[shard_id]
                    + Texts.of(rows["text"]).offsets
                    + np.arange(len(rows) + 1)
                )
                bytes_by_shard[shard_id] = byte_offsets[-1]
                for shard_part, part_rows in _split_by_key(
                    byte_offsets[:-1] // part_bytes, rows
                ):
                    yield (shard_id, shard_part), part_rows

    for shard_key, group in groupby(iter_slices(), itemgetter(0)):
        rows = pa.concat_batches(list(map(itemgetter(1), group)))
        yield shard_key, rows["doc_id"], Texts.of(rows["text"])


def _split_by_key(
    keys: np.ndarray, batch: pa.RecordBatch
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(keys, prepend=-1)), len(keys)]
    ):
        yield int(keys[start]), batch[start:stop]


def _build_index_batch(
    name: str, shard: Shard, doc_ids: pa.Array, parts: np.ndarray
) -> pa.RecordBatch:
    row_indices = np.arange(len(shard.cu_offsets), dtype=np.int32)
    segment_offsets = shard.cu_offsets - row_indices
    columns = {
        "shard": pa.repeat(name, len(row_indices) - 1),
        "row": row_indices[:-1],
        "n_tokens": shard.cu_seqlens[shard.cu_offsets[1:] - 1],
        "doc_ids": to_list_array(doc_ids, segment_offsets),
        "parts": to_list_array(parts.astype(np.int32), segment_offsets),
        "cu_seqlens": to_list_array(shard.cu_seqlens, shard.cu_offsets),
    }
    return pa.record_batch(columns)
