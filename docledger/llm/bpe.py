"""Byte-level BPE encoding and decoding, producing the same token ids as tiktoken.

The distinct pre-tokens of a batch form one linked list of symbols. Each mergeable adjacent pair
is pushed to a `RankQueue`, and all pairs of the lowest rank are merged in one step. Pre-tokens are
never rescanned, so a megabyte without whitespace costs no more than a megabyte of words.
"""

import base64
from collections.abc import Mapping
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from docledger.llm.characters import character_classes
from docledger.llm.frames import map_text, with_struct_fields
from docledger.llm.pretokens import find_pretoken_starts
from docledger.llm.rank_queue import RankQueue
from docledger.llm.texts import Texts, to_list_array, to_struct_array

# Pre-tokens are deduplicated per batch, so larger batches trade memory for less merge work.
BATCH_BYTES = 12 << 20
_MERGE_BATCH_BYTES = 3 << 20
_DECODE_BATCH_ROWS = 256


class BytePairCodec:
    """BPE encoder and decoder built from `ranks`, which maps each token's bytes to its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        # The maximum id plus one. Also the sentinel for "no symbol" and "no merge".
        self.size = max(ranks.values()) + 1
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(tokens.get, range(self.size)), pa.large_binary())
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        pairs = (value.to_bytes(2) for value in range(1 << 16))
        self._byte_pair_ids = np.array(
            [ranks.get(pair, self.size) for pair in pairs], np.int32
        )
        self._classes = character_classes()
        self._joins = _MergeTable(ranks, self.size)

    @classmethod
    def from_rank_file(cls, path: str) -> Self:
        """Load a `.tiktoken` file, which has one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: Texts) -> pa.ListArray:
        starts = find_pretoken_starts(texts, self._classes)
        pretokens, inverse = texts.split(starts).distinct()
        pretoken_offsets = starts.searchsorted(texts.offsets)
        # Arrow's memory pool retains freed memory. Release it so that NumPy can reuse it.
        pa.default_memory_pool().release_unused()
        parts = [
            self._encode_words(chunk) for chunk in pretokens.chunks(_MERGE_BATCH_BYTES)
        ]
        encoded = (
            pa.chunked_array(parts, pa.list_(pa.int32())).combine_chunks().take(inverse)
        )
        return to_list_array(
            encoded.values, encoded.offsets.to_numpy()[pretoken_offsets]
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        starts = range(0, len(token_ids), _DECODE_BATCH_ROWS)
        parts = [
            self._decode_rows(token_ids.slice(start, _DECODE_BATCH_ROWS))
            for start in starts
        ]
        return pa.chunked_array(parts, pa.binary()).combine_chunks()

    def _decode_rows(self, token_ids: pa.ListArray) -> pa.Array:
        offsets = token_ids.offsets.to_numpy()
        ids = token_ids.values[offsets[0] : offsets[-1]]
        ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, self.size)), ids, None
        )
        tokens = to_list_array(
            self._tokens.cast(pa.binary()).take(ids), offsets - offsets[0]
        )
        return pc.if_else(token_ids.is_valid(), pc.binary_join(tokens, b""), None)

    def _encode_words(self, pretokens: Texts) -> pa.ListArray:
        merged = self._merge(pretokens)
        # A pre-token in the vocabulary encodes as one token, even if no merge sequence produces it.
        vocab_ids = pc.index_in(pretokens.to_arrow(), self._tokens)
        candidates = pa.concat_arrays(
            [
                merged,
                to_list_array(vocab_ids.fill_null(0), np.arange(len(pretokens) + 1)),
            ]
        )
        in_vocab = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        return candidates.take(np.arange(len(pretokens)) + len(pretokens) * in_vocab)

    def _merge(self, pretokens: Texts) -> pa.ListArray:
        ranks = self._byte_pair_ids[
            pretokens.data.astype(np.uint16) << 8 | np.roll(pretokens.data, -1)
        ]
        ranks[pretokens.offsets[1:] - 1] = self.size
        delimited = (
            np.insert(ids, pretokens.offsets, self.size)
            for ids in (self._byte_ids[pretokens.data], ranks)
        )
        linked_list = _LinkedSymbolList(self._joins, *delimited)
        queue = RankQueue(self.size)
        queue.push(linked_list.ranks, np.arange(len(linked_list.ranks), dtype=np.int32))
        while queue:
            rank, positions = queue.pop()
            positions = positions[linked_list.ranks[positions] == rank]
            if len(positions):
                pending = linked_list.merge(rank, np.sort(positions).astype(np.intp))
                queue.push(linked_list.ranks[pending], pending.astype(np.int32))
        remaining = np.flatnonzero(linked_list.symbols != self.size)
        boundaries = pretokens.offsets + np.arange(len(pretokens) + 1)
        return to_list_array(
            linked_list.symbols[remaining], np.searchsorted(remaining, boundaries)
        )


class _MergeTable:
    """Lookup table from a token and its left or right neighbour to the merged token id."""

    def __init__(self, ranks: Mapping[bytes, int], sentinel: int):
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        merges = np.array(merges, np.int32).reshape(-1, 3)
        self.nothing, self._sides = sentinel, []
        for key_col in (1, 0):
            ordered = merges[merges[:, key_col].argsort()]
            starts = ordered[:, key_col].searchsorted(np.arange(sentinel + 1))
            self._sides.append(
                (starts, ordered[:, 1 - key_col].astype(np.intp), ordered[:, 2].copy())
            )
        self._table = np.full(sentinel + 1, sentinel, np.int32)

    def beside(self, token: int, side: int, neighbours: np.ndarray) -> np.ndarray:
        """Return the id of `token` merged with each left (side 0) or right (side 1) neighbour."""
        starts, neighbour_ids, merged_ids = self._sides[side]
        token_slice = slice(starts[token], starts[token + 1])
        self._table[neighbour_ids[token_slice]] = merged_ids[token_slice]
        result = self._table.take(neighbours)
        self._table[neighbour_ids[token_slice]] = self.nothing
        return result


class _LinkedSymbolList:
    """A doubly linked list of symbols, with a sentinel node on both sides of each pre-token.

    `ranks` holds the merge rank of each symbol and its successor.
    """

    def __init__(
        self, merge_table: _MergeTable, symbols: np.ndarray, ranks: np.ndarray
    ):
        positions = np.arange(len(symbols), dtype=np.int32)
        # Store each node's fields contiguously, so that a merge touches one or two cache lines.
        nodes = np.stack([symbols, ranks, positions - 1, positions + 1], axis=1)
        self._joins, (self.symbols, self.ranks, self._before, self._after) = (
            merge_table,
            nodes.T,
        )

    def merge(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Merge pairs at ascending `positions` as if sequentially. Return positions to enqueue."""
        heads = self._without_overlaps(positions)
        tails = self._after[heads].astype(np.intp)
        right = self._after[tails].astype(np.intp)
        follows_merge = np.concatenate([[False], right[:-1] == heads[1:]])
        left_symbols = np.where(follows_merge, rank, self.symbols[self._before[heads]])
        left_ranks = self._joins.beside(rank, 0, left_symbols)
        right_ranks = self._joins.beside(rank, 1, self.symbols[right])

        # Stop after the first merge that creates a lower-rank pair, since that pair has priority.
        preempting = (np.minimum(left_ranks, right_ranks) < rank).nonzero()[0]
        num_merges = preempting[0] + 1 if len(preempting) else len(heads)
        heads = heads[:num_merges]
        tails = tails[:num_merges]
        right = right[:num_merges]

        self.symbols[heads] = rank
        self.symbols[tails] = self.ranks[tails] = self._joins.nothing
        self._after[heads], self._before[right] = right, heads
        left = self._before[heads].astype(np.intp)
        self.ranks[heads] = right_ranks[:num_merges]
        self.ranks[left] = left_ranks[:num_merges]
        deferred = positions[positions.searchsorted(tails[-1], "right") :]
        return np.concatenate([heads, left[~follows_merge[:num_merges]], deferred])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair, leftmost first, in each overlapping run such as "aaaa"."""
        overlaps = self._after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        index = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, index)
        )
        return positions[(index - run_starts) % 2 == 0]


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize `text` into a `token_ids` column. Special tokens are treated as ordinary text.

    Null or empty text yields no tokens, and text is never truncated. Rank ties merge leftmost
    first. Rows are processed independently, so duplicates are preserved and other columns are
    unconstrained. An existing `token_ids` column is replaced, empty input gives empty output,
    and no shuffle is needed.
    """
    return docs.withColumn(
        "token_ids", map_text(codec.encode, "array<int>", chunk_bytes=BATCH_BYTES)
    )


def decode_tokens(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or replace `decoded`, the bytes of `token_ids` (null for a null list or invalid id)."""

    def decode(token_ids: pa.Array) -> pa.Array:
        return codec.decode(token_ids)

    return df.withColumn("decoded", arrow_udf(decode, "binary")("token_ids"))


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Combine `encode_texts` and `decode_tokens` in one UDF to avoid resending ids to Python."""

    def round_trip(texts: Texts) -> pa.Array:
        token_ids = codec.encode(texts)
        return to_struct_array(token_ids=token_ids, decoded=codec.decode(token_ids))

    result_col = map_text(
        round_trip, "token_ids array<int>, decoded binary", chunk_bytes=BATCH_BYTES
    )
    return with_struct_fields(docs, result_col)
