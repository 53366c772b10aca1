"""Blocked Bloom filters over a vocabulary, one per word length.

A block is one cache line of eight 64-bit lanes, and a word sets one bit in each lane of one block.
The filters are stored contiguously and split into pages built by separate tasks, so any page range
can be broadcast independently.

Each filter uses two bits per character of its words. Longer words have more candidate edits to look
up, so they get a lower false positive rate: about 1 in 500 at seven characters, and 1 in 100,000 at
sixteen.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from docledger.llm.characters import code_points
from docledger.llm.texts import Texts, mix_hash
from docledger.session import fan_out

BITS_PER_LETTER = 2
PAGE_BYTES = 1 << 16
# Polynomial hash base: a word's hash sums each mixed code point times HASH_BASE ** position.
HASH_BASE = 0xD6E8FEB86659FD93

_LANES = 8
_BLOCK_BYTES = 8 * _LANES
_BLOCKS_PER_PAGE = PAGE_BYTES // _BLOCK_BYTES
_LETTERS_PER_BATCH = 1 << 16


def group_by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length words as (indices, code point matrix with one row per word)."""
    chars, offsets, _ = code_points(Texts.of(words))
    lengths = np.diff(offsets)
    for length in np.unique(lengths).tolist():
        indices = np.flatnonzero(lengths == length)
        batch_size = _LETTERS_PER_BATCH // length + 1
        for start in range(0, len(indices), batch_size):
            batch_indices = indices[start : start + batch_size]
            yield batch_indices, chars[offsets[batch_indices, None] + np.arange(length)]


def hash_base_powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, HASH_BASE, np.uint64))


def hash_terms(chars: np.ndarray) -> np.ndarray:
    """Return each character's term in its row's hash. An edit updates the sum in constant time."""
    return mix_hash(chars.astype(np.uint64)) * hash_base_powers(chars.shape[1])


def _lane_mask(bit_hashes: np.ndarray, lane: int) -> np.ndarray:
    return np.uint64(1) << (bit_hashes >> np.uint64(58 - 6 * lane) & np.uint64(63))


@dataclass(frozen=True)
class BloomLayout:
    """Mapping from word length to the block range of its filter."""

    shards: dict[int, range]

    @classmethod
    def for_counts(
        cls, counts_by_length: Mapping[int, int], bits_per_letter: float
    ) -> Self:
        shards, start = {}, 0
        for length, num_words in sorted(counts_by_length.items()):
            num_blocks = (
                int(num_words * length * bits_per_letter) // (8 * _BLOCK_BYTES) + 1
            )
            shards[length], start = range(start, start + num_blocks), start + num_blocks
        return cls(shards)

    @property
    def pages(self) -> range:
        last_block = max((shard[-1] for shard in self.shards.values()), default=0)
        return range(last_block // _BLOCKS_PER_PAGE + 1)

    def lengths_on(self, pages: range) -> list[int]:
        """Return the word lengths whose filters overlap the page range."""
        start = pages.start * _BLOCKS_PER_PAGE
        stop = pages.stop * _BLOCKS_PER_PAGE
        return [
            n
            for n, shard in self.shards.items()
            if shard.start < stop and start < shard.stop
        ]

    def locate(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's block index and the hash that selects its bits within the block."""
        shard = self.shards[length]
        mixed_hashes = mix_hash(hashes)
        block_offsets = (mixed_hashes >> np.uint64(16)) % np.uint64(len(shard))
        return shard.start + block_offsets.view(np.int64), mix_hash(mixed_hashes)


@dataclass(frozen=True)
class BloomFilters:
    """A contiguous slice of filter blocks, starting at `first_block`."""

    layout: BloomLayout
    first_block: int
    blocks: np.ndarray

    def positives(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Return indices of hashes that map to this slice and may be words of the given length."""
        if length not in self.layout.shards:
            return np.zeros(0, np.int64)
        block, bit_hashes = self.layout.locate(hashes, length)
        block -= self.first_block
        hits = np.flatnonzero((block >= 0) & (block < len(self.blocks)))
        for lane in range(_LANES):
            hits = hits[
                self.blocks[block[hits], lane] & _lane_mask(bit_hashes[hits], lane) != 0
            ]
        return hits


def build_filter_pages(words: DataFrame, layout: BloomLayout) -> DataFrame:
    """Build filters over the `word` column, returning the `bits` of each non-empty `page`."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, chars in group_by_length(batch["word"]):
                block, bit_hashes = layout.locate(
                    hash_terms(chars).sum(axis=1), chars.shape[1]
                )
                page, block = np.divmod(block, _BLOCKS_PER_PAGE)
                yield pa.record_batch(
                    {"page": page, "block": block, "mixed": bit_hashes.view(np.int64)}
                )

    def build_page(key: tuple, page: pa.Table) -> pa.Table:
        blocks = np.zeros((_BLOCKS_PER_PAGE, _LANES), np.uint64)
        block = page["block"].to_numpy()
        bit_hashes = page["mixed"].to_numpy().view(np.uint64)
        for lane in range(_LANES):
            np.bitwise_or.at(blocks[:, lane], block, _lane_mask(bit_hashes, lane))
        return pa.table({"page": [key[0]], "bits": [blocks.tobytes()]})

    hashed_words = words.select("word").mapInArrow(
        hash_words, "page bigint, block bigint, mixed bigint"
    )
    return (
        fan_out(hashed_words, "page")
        .groupBy("page")
        .applyInArrow(build_page, "page bigint, bits binary")
    )


def fetch_filter_pages(
    pages_df: DataFrame, layout: BloomLayout, pages: range
) -> BloomFilters:
    """Collect a page range from `build_filter_pages`, using exactly `PAGE_BYTES` per page."""
    blocks = np.zeros((len(pages), _BLOCKS_PER_PAGE * _LANES), np.uint64)
    for page, bits in pages_df.filter(
        col("page").between(pages[0], pages[-1])
    ).collect():
        blocks[page - pages.start] = np.frombuffer(bits, np.uint64)
    return BloomFilters(
        layout, pages.start * _BLOCKS_PER_PAGE, blocks.reshape(-1, _LANES)
    )
