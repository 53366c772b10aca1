"""Score and filter documents by quality, using ordinal regression trained on rated documents."""

from functools import partial
from string import ascii_letters, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from docledger.llm.features import SparseMatrix, fit_on_sample
from docledger.llm.frames import map_text, with_struct_fields
from docledger.llm.ordinal import OrdinalModel, fit_ordinal
from docledger.llm.texts import (
    RangeHasher,
    Texts,
    byte_lookup_table,
    range_ids_from_offsets,
    to_struct_array,
    find_true_runs,
    mix_hash,
)

MAX_SAMPLE_ROWS = 20_000
MAX_SAMPLE_ENTRIES = 8_000_000
MIN_PROBABILITY = 0.5

_HASH_BITS = 20
_STEM_BYTES = (4, 6)
_IS_WORD_BYTE = byte_lookup_table(
    (ascii_letters + digits).encode() + bytes(range(0x80, 0x100))
)
_IS_PUNCTUATION_BYTE = ~_IS_WORD_BYTE & ~byte_lookup_table(whitespace.encode())
_IS_UPPERCASE_BYTE = byte_lookup_table(ascii_uppercase.encode())
_SHOUTED, _SAID_BEFORE = mix_hash(np.array([1, 2], np.uint64))


def text_features(texts: Texts) -> SparseMatrix:
    """Build hashed features from words, word prefixes and punctuation runs.

    Also counts two signals that word hashes miss: words ending in an uppercase letter, and word
    trigrams that occurred earlier in the same text.
    """
    hasher = RangeHasher(texts.lower_ascii().data)
    starts, stops, offsets = find_true_runs(_IS_WORD_BYTE[texts.data], texts.offsets)
    punctuation = find_true_runs(_IS_PUNCTUATION_BYTE[texts.data], texts.offsets)
    text_ids = range_ids_from_offsets(offsets)
    word_hashes = hasher(starts, stops)
    features = [
        (text_ids, word_hashes),
        (
            range_ids_from_offsets(punctuation.offsets),
            hasher(punctuation.starts, punctuation.stops),
        ),
    ]
    for size in _STEM_BYTES:
        is_longer = stops - starts > size
        features.append(
            (
                text_ids[is_longer],
                mix_hash(hasher(starts[is_longer], starts[is_longer] + size)),
            )
        )

    same_text = text_ids[2:] == text_ids[:-2]
    trigrams = mix_hash(
        mix_hash(mix_hash(word_hashes[:-2]) + word_hashes[1:-1]) + word_hashes[2:]
    )
    trigrams = SparseMatrix.counting(
        text_ids[2:][same_text], trigrams[same_text], len(texts), 31
    )
    repeat_rows = np.repeat(
        range_ids_from_offsets(trigrams.offsets), trigrams.values.astype(np.int64) - 1
    )
    uppercase_rows = text_ids[
        (stops - starts > 1) & _IS_UPPERCASE_BYTE[texts.data[stops - 1]]
    ]
    for rows, feature in (repeat_rows, _SAID_BEFORE), (uppercase_rows, _SHOUTED):
        features.append((rows, np.full(len(rows), feature)))
    return SparseMatrix.counting(
        *map(np.concatenate, zip(*features)), len(texts), _HASH_BITS
    ).unit_roots()


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_entries: int = MAX_SAMPLE_ENTRIES,
) -> OrdinalModel:
    """Train on the texts in `docs` that have a `grade` in `ratings` (higher is better).

    Uses a random sample of at most `max_rows` rated documents and `max_entries` feature entries in
    total. Ratings with a null `doc_id` or `grade` are ignored, a document with several ratings gets
    the lowest, and identical texts are deduplicated.
    """
    labels_df = (
        ratings.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("label"))
    )
    randomized_df = labels_df.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).orderBy(xxhash64("doc_id"))
    training_df = docs.select("doc_id", "text").join(
        broadcast(randomized_df.limit(max_rows)), "doc_id"
    )
    fit = partial(fit_ordinal, width=2**_HASH_BITS)
    return fit_on_sample(training_df, text_features, fit, max_rows, max_entries)


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` and `kept` columns.

    `tail_probability` is P(grade >= `min_grade`), and a document is kept if it is at least
    `min_probability`. A model trained on no ratings returns null for both predictions and keeps
    every document. Null or empty text has no features and scores 0, and texts are never truncated.

    Rows are processed independently, so duplicate rows and other columns are preserved. Existing
    columns with the output names are overwritten, and empty input gives empty output.
    """
    return with_struct_fields(docs, _predict_quality(model, min_grade, min_probability))


def select_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return the rows that `grade_documents` marks as kept, unchanged and without a shuffle."""
    return docs.filter(_predict_quality(model, min_grade, min_probability)["kept"])


def _predict_quality(
    model: OrdinalModel, min_grade: float, min_probability: float
) -> Column:
    def predict_batch(texts: Texts) -> pa.Array:
        tail_probs = model.tails(text_features(texts))
        is_untrained = np.full(len(texts), not len(model.grades))
        pass_prob = tail_probs[:, model.grades >= min_grade].max(axis=1, initial=0)
        return to_struct_array(
            expected_grade=pa.array(
                tail_probs @ np.diff(model.grades, prepend=0), mask=is_untrained
            ),
            tail_probability=pa.array(pass_prob, mask=is_untrained),
            kept=is_untrained | (pass_prob >= min_probability),
        )

    return map_text(
        predict_batch, "expected_grade double, tail_probability double, kept boolean"
    )
