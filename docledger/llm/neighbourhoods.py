"""Find pairs of vocabulary words at edit distance one.

The hashes of each word's edits are probed against broadcast Bloom filters. Only the hits are
converted to strings and shuffled for a join with the vocabulary, which removes false positives.

Each pair only needs to be found in one direction. Insertions are skipped, since the longer word
finds the pair by deletion, and a letter is substituted only with more frequent letters. Words
consist mostly of frequent letters, so each takes only a few lookups, regardless of alphabet size.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, split

from docledger.llm import bloom
from docledger.llm.frames import materialize_step
from docledger.llm.texts import mix_hash
from docledger.session import run_concurrently, fan_out

# Maximum size of each Bloom filter broadcast. Larger filters take one pass per chunk of this size.
BROADCAST_BYTES = 64 << 20

_HASH_BASE_INVERSE = np.uint64(pow(bloom.HASH_BASE, -1, 2**64))

# Row indices of the source words, and the code points of the edited words.
EditCandidates = tuple[np.ndarray, np.ndarray]


def find_one_edit_pairs(
    vocabulary: DataFrame,
    broadcast_bytes: int = BROADCAST_BYTES,
    bits_per_letter: float = bloom.BITS_PER_LETTER,
) -> DataFrame:
    """Return the unique word pairs that differ by one inserted, deleted or substituted code point.

    `vocabulary` has one row per non-empty `word`, with a count `n`, and should be materialized. The
    output columns are `word`, `n`, `near` and `near_n`. A word has at most two pairs per position
    and alphabet letter. `broadcast_bytes` and `bits_per_letter` affect performance, not results.
    """
    spark = vocabulary.sparkSession
    length_counts = vocabulary.groupBy(F.length("word")).count()
    letters = vocabulary.select(explode(split("word", "")).alias("letter"))
    letters = letters.groupBy(F.ascii("letter")).count()
    # Safe to collect: Unicode bounds the number of distinct letters, and k distinct lengths
    # require at least k * k / 2 letters in the vocabulary.
    length_counts, letters = run_concurrently(
        spark, length_counts.collect, letters.collect
    )
    letters_by_frequency = sorted((-count, letter) for letter, count in letters)
    alphabet = np.array([letter for _, letter in letters_by_frequency], np.uint32)

    layout = bloom.BloomLayout.for_counts(dict(length_counts), bits_per_letter)
    pages_df = materialize_step(
        bloom.build_filter_pages(vocabulary, layout), "bloom-pages"
    )
    pages_per_pass = max(broadcast_bytes // bloom.PAGE_BYTES, 1)
    candidate_dfs = []
    for first_page in layout.pages[::pages_per_pass]:
        pages = layout.pages[first_page : first_page + pages_per_pass]
        target_lengths = layout.lengths_on(pages) or [0]
        words = vocabulary.filter(
            F.length("word").between(min(target_lengths), max(target_lengths) + 1)
        )
        candidate_dfs.append(
            _find_bloom_candidates(
                words, bloom.fetch_filter_pages(pages_df, layout, pages), alphabet
            )
        )
    lookup_df = vocabulary.selectExpr("word as near", "n as near_n")
    return (
        reduce(DataFrame.union, candidate_dfs)
        .join(lookup_df, "near")
        .select("word", "n", "near", "near_n")
    )


def _find_bloom_candidates(
    words: DataFrame, filter_chunk: bloom.BloomFilters, alphabet: np.ndarray
) -> DataFrame:
    """Return a (`word`, `n`, `near`) row for each edit that passes the Bloom filters."""
    # Broadcast only the raw array, since executors may not be able to import this package.
    broadcast_blocks = words.sparkSession.sparkContext.broadcast(filter_chunk.blocks)
    layout = filter_chunk.layout
    first_block = filter_chunk.first_block

    def probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = bloom.BloomFilters(layout, first_block, broadcast_blocks.value)
        for batch in batches:
            for indices, letters in bloom.group_by_length(batch["word"]):
                deletions = _deletion_candidates(letters, filters)
                for rows, edited in deletions, _substitution_candidates(
                    letters, filters, alphabet
                ):
                    if len(rows):
                        yield batch.take(indices[rows]).append_column(
                            "near", _code_points_to_strings(edited)
                        )

    partitioned_df = fan_out(words.select("word", "n"), "word").sortWithinPartitions(
        F.length("word")
    )
    candidates_df = partitioned_df.mapInArrow(
        probe_filters, "word string, n bigint, near string"
    )
    try:
        return materialize_step(candidates_df, "positives")
    finally:
        broadcast_blocks.destroy()


def _deletion_candidates(
    letters: np.ndarray, filters: bloom.BloomFilters
) -> EditCandidates:
    length = letters.shape[1]
    terms = bloom.hash_terms(letters)
    prefix_sums = np.cumsum(terms, axis=1)
    hashes = (
        prefix_sums - terms + (prefix_sums[:, -1:] - prefix_sums) * _HASH_BASE_INVERSE
    )
    # Deleting any letter in a run of repeats gives the same word, so try only the first.
    is_run_start = np.insert(letters[:, 1:] != letters[:, :-1], 0, True, axis=1)
    flat_indices = np.flatnonzero(is_run_start)
    rows, positions = np.divmod(
        flat_indices[filters.positives(hashes[is_run_start], length - 1)], length
    )
    columns = np.arange(length - 1)
    return rows, letters[rows[:, None], columns + (columns >= positions[:, None])]


def _substitution_candidates(
    letters: np.ndarray, filters: bloom.BloomFilters, alphabet: np.ndarray
) -> EditCandidates:
    length = letters.shape[1]
    terms = bloom.hash_terms(letters)
    alphabet_order = alphabet.argsort()
    ranks = alphabet_order[
        alphabet.searchsorted(letters.ravel(), sorter=alphabet_order)
    ]
    # Sort by frequency rank, so the positions that a letter can replace form a contiguous suffix.
    flat_indices = ranks.argsort()
    suffix_starts = ranks[flat_indices].searchsorted(np.arange(ranks.max()), "right")
    partial_hashes = (terms.sum(axis=1, keepdims=True) - terms).ravel()[flat_indices]
    powers = bloom.hash_base_powers(length)[flat_indices % length]

    hits_by_letter = [
        flat_indices[
            start
            + filters.positives(
                partial_hashes[start:] + letter_hash * powers[start:], length
            )
        ]
        for letter_hash, start in zip(
            mix_hash(alphabet.astype(np.uint64)), suffix_starts
        )
    ]
    rows, positions = np.divmod(
        np.concatenate([flat_indices[:0], *hits_by_letter]), length
    )
    edited = letters[rows]
    hit_counts = np.array([len(hits) for hits in hits_by_letter], np.int64)
    edited[np.arange(len(rows)), positions] = np.repeat(
        alphabet[: len(hits_by_letter)], hit_counts
    )
    return rows, edited


def _code_points_to_strings(letters: np.ndarray) -> pa.Array:
    text = letters.astype("<u4").tobytes().decode("utf-32-le")
    length = letters.shape[1]
    return pa.array(
        [text[i : i + length] for i in range(0, len(text), length)], pa.string()
    )
