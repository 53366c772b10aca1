"""Identify the language of texts with error-correcting output codes.

Each language gets a codeword, and each bit a binary classifier over hashed character n-grams.
Codewords differ in about half of their bits, so decoding tolerates a few bit errors.
Decoding is loss-weighted, following Escalera et al., "On the Decoding Process in Ternary
Error-Correcting Output Codes" (2010): each bit is weighted by its classifier's confidence and by
that classifier's measured accuracy for the candidate language.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from docledger.llm.characters import LETTER, character_classes, code_points
from docledger.llm.features import SparseMatrix, fit_on_sample
from docledger.llm.frames import materialize_step, map_text, with_struct_fields
from docledger.llm.texts import Texts, range_ids_from_offsets, to_struct_array, mix_hash
from docledger.operators.joins import lookup_join

UNDETERMINED = "und"
MAX_SAMPLE_ROWS = 12_000
MAX_SAMPLE_ENTRIES = 12_000_000
# A prediction is ambiguous if the top two probabilities differ by less than this.
MIN_CONFIDENCE_MARGIN = 0.5

_MAX_NGRAM_LENGTH = 3
_HASH_BITS = 17
_EPOCHS = 4
_LEARNING_RATE = 0.5
# Codeword length as a multiple of ceil(log2(number of languages)), following Allwein et al. (2000).
_CODE_FACTOR = 10
# Number of (text, language) pairs decoded per batch.
_DECODE_BATCH_SIZE = 1 << 20


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for up to six, else a Hadamard code.

    Above 64 languages, only a logarithmic number of columns is kept: those that encode the language
    index in binary, which keep the rows unique, plus a pseudo-random selection of the rest.
    """
    if num_languages <= 6:
        row_ids = (1 << np.arange(num_languages)) >> 1
        num_bits = max(num_languages - 1, 0)
    else:
        row_ids = np.arange(num_languages)
        num_bits = (num_languages - 1).bit_length()
    masks = np.arange(1, 1 << num_bits)
    if num_languages > 64:
        hashes = mix_hash(masks.astype(np.uint64))
        masks = masks[
            np.lexsort((hashes, np.bitwise_count(masks) > 1))[: _CODE_FACTOR * num_bits]
        ]
    return np.where(np.bitwise_count(row_ids[:, None] & masks) % 2, -1.0, 1.0)


def _extract_ngram_features(texts: Texts, classes: np.ndarray) -> SparseMatrix:
    """Extract hashed lowercase letter n-grams, with a space before each word and after the last."""
    lowered = Texts.of(pc.utf8_lower(texts.to_arrow().cast(pa.large_string())))
    chars, offsets, _ = code_points(lowered)
    chars = np.insert(chars, np.repeat(offsets, 2)[1:-1], ord(" "))
    text_ids = range_ids_from_offsets(offsets + 2 * np.arange(len(offsets)))
    is_letter = classes[chars] == LETTER
    has_letter = np.bincount(text_ids[is_letter], minlength=len(texts)) > 0
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1] + 2 * np.arange(len(texts))] = has_letter
    char_hashes = mix_hash(
        np.where(is_letter, chars, ord(" "))[keep_mask].astype(np.uint64)
    )
    text_ids = text_ids[keep_mask]

    rows = [text_ids]
    hashes = [char_hashes]
    ngrams = char_hashes
    for shift in range(1, _MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] * np.uint64(0x100000001B3) + char_hashes[shift:]
        in_same_text = text_ids[shift:] == text_ids[:-shift]
        rows.append(text_ids[shift:][in_same_text])
        hashes.append(ngrams[in_same_text])
    counts = SparseMatrix.counting(
        np.concatenate(rows), np.concatenate(hashes), len(texts), _HASH_BITS
    )
    return counts.unit_roots()


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    # Classifier weights, indexed by codeword bit and hashed n-gram.
    weights: np.ndarray
    # Classifier accuracy, indexed by language and bit, scaled to a mean of 1 per language.
    reliability: np.ndarray

    @cached_property
    def _is_one(self) -> np.ndarray:
        return build_codewords(len(self.languages)) > 0

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each language's probability from its codeword's weighted logistic loss."""
        losses = np.logaddexp(0, -margins) @ (self.reliability * self._is_one).T
        losses += np.logaddexp(0, margins) @ (self.reliability * ~self._is_one).T
        likelihoods = np.exp(losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def predict(self, features: SparseMatrix) -> pa.Array:
        has_letter = np.diff(features.offsets) > 0
        margins = np.zeros((len(has_letter), len(self.weights)))
        for bit, weights in enumerate(self.weights):
            margins[:, bit] = features.times(weights)
        num_batches = len(margins) * len(self.languages) // _DECODE_BATCH_SIZE + 1
        batches = np.array_split(margins, num_batches), np.array_split(
            has_letter, num_batches
        )
        return pa.concat_arrays(list(map(self._nearest, *batches)))

    def _nearest(self, margins: np.ndarray, has_letter: np.ndarray) -> pa.Array:
        # Prepend two zero columns for "undetermined", so there is always a best and a runner-up.
        probs = np.pad(self.decode(margins) * has_letter[:, None], [(0, 0), (2, 0)])
        second, best = np.sort(probs, axis=1)[:, -2:].T.copy()
        labels = pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        return to_struct_array(
            lang_pred=labels,
            score=best,
            ambiguous=best - second < MIN_CONFIDENCE_MARGIN,
        )


def fit_language_model(
    docs: DataFrame,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_entries: int = MAX_SAMPLE_ENTRIES,
) -> LanguageModel:
    """Train on `text` and `lang`, using a stratified sample roughly balanced across languages.

    The sample has at most `max_rows` rows and `max_entries` feature entries. `doc_id` is used only
    for sampling. Rows with a null `lang` or no letters are ignored, and duplicates count once. Any
    number of languages is supported, but the model covers only those present in the sample.
    """
    labelled = docs.select("doc_id", "text", col("lang").alias("label")).dropna(
        subset="label"
    )
    label_counts = materialize_step(labelled.groupBy("label").count(), "language-sizes")
    sample_key = pmod(F.hash("doc_id", "text"), lit(2**31)) / 2**31
    is_sampled = sample_key < max_rows / max(label_counts.count(), 1) / col("count")
    labelled = lookup_join(labelled, label_counts, ["label"], "inner").filter(
        is_sampled
    )
    featurize = partial(_extract_ngram_features, classes=character_classes())
    return fit_on_sample(labelled, featurize, _fit, max_rows, max_entries)


def _fit(features: SparseMatrix, labels: np.ndarray) -> LanguageModel:
    """Fit the logistic regressions for all codeword bits at once, using AdaGrad."""
    non_empty_rows = np.flatnonzero(np.diff(features.offsets))
    languages, label_ids = np.unique(labels[non_empty_rows], return_inverse=True)
    codewords = build_codewords(len(languages)).astype(np.float32)
    weights = np.zeros((2**_HASH_BITS, codewords.shape[1]), np.float32)
    squared_grad_sums = np.full_like(weights, 1e-4)
    correct_counts = np.ones(codewords.shape)
    for epoch in range(_EPOCHS):
        for row, label_id in zip(non_empty_rows, label_ids):
            entries = slice(*features.offsets[row : row + 2])
            columns = features.columns[entries]
            values = features.values[entries]
            margins = codewords[label_id] * (values @ weights[columns])
            # Measure accuracy only in the first epoch, while each row is still unseen.
            correct_counts[label_id] += (epoch == 0) & (margins > 0)
            gradient = np.outer(
                values, codewords[label_id] * np.exp(-np.logaddexp(0, margins))
            )
            squared_grad_sums[columns] += gradient**2
            weights[columns] += (
                _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[columns])
            )
    reliability = (
        correct_counts * codewords.shape[1] / correct_counts.sum(axis=1, keepdims=True)
    )
    return LanguageModel(languages.tolist(), weights.T.copy(), reliability)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of `text`, adding `lang_pred`, its probability `score` and `ambiguous`.

    Null texts and texts without letters get `und` with score 0 and are ambiguous, as are all texts
    if the model is empty. Texts are never truncated. Ties go to the language that sorts first.
    Rows are processed independently, so duplicates are kept and other columns have no effect.
    Existing output columns are overwritten, empty input gives empty output, and no shuffle occurs.
    """
    classes = character_classes()

    def predict_batch(texts: Texts) -> pa.Array:
        return model.predict(_extract_ngram_features(texts, classes))

    return with_struct_fields(
        docs,
        map_text(predict_batch, "lang_pred string, score double, ambiguous boolean"),
    )
