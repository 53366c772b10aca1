"""Compute unigram tokenizer token counts without materializing the tokens.

An Aho-Corasick automaton finds every vocabulary match, and a Viterbi pass stores only the best
score and its token count at each position. No lattice or backtracking is needed.
"""

from collections.abc import Callable, Mapping
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from docledger.llm.frames import map_text
from docledger.llm.texts import Texts, reduce_ranges

# Unigram tokenizers score an unknown character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
# Limits for the per-task count cache: number of entries and segment length in characters.
_MEMO_ENTRIES, _MEMO_LENGTH = 600_000, 40
_BATCH_BYTES = 4 << 20


class UnigramCounter:
    """Counts tokens after applying `normalize`, using the piece log probabilities in `scores`.

    Matches the Unigram model in `tokenizers`. Scores are summed in double precision. Ties go to the
    path with the longer last piece, even if it has more pieces. With `byte_fallback`, an
    out-of-vocabulary character counts as one token per byte. Otherwise, a run of such characters
    counts as a single token.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool,
        normalize: Callable[[str], str] = str,
    ):
        self._byte_fallback = byte_fallback
        self._normalize = normalize
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._memo: dict[str, int] = {}
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._separable = _separable_bytes([piece.encode() for piece in scores])

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Load pieces, scores and normalizer from a model file that has no user-defined symbols."""
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        # Replace the whitespace marker with a plain space, which takes only one byte.
        scores = {
            model.id_to_piece(piece_id).replace("▁", " "): model.get_score(piece_id)
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        }
        byte_fallback = any(map(model.is_byte, range(len(model))))
        return cls(
            scores, byte_fallback, lambda text: model.normalize(text).replace("▁", " ")
        )

    def count(self, texts: Texts) -> pa.Array:
        """Count tokens per text, splitting at guaranteed boundaries and deduplicating segments."""
        texts = Texts.of(
            pa.array(map(self._normalize, texts.to_strings()), pa.large_string())
        )
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = self._separable[
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        ]
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1])
        segments, segment_ids = texts.split(starts).distinct()
        get_cached = self._memo.get
        counts = [
            get_cached(segment) or self._count_anew(segment)
            for segment in segments.to_strings()
        ]
        offsets = np.searchsorted(starts, texts.offsets)
        return pa.array(reduce_ranges(np.array(counts, np.int64)[segment_ids], offsets))

    def _count_anew(self, segment: str) -> int:
        count = self._viterbi(segment)
        if len(self._memo) >= _MEMO_ENTRIES:
            self._memo.clear()
        if len(segment) <= _MEMO_LENGTH:
            self._memo[segment] = count
        return count

    def _viterbi(self, text: str) -> int:
        scores = [0.0] + [-np.inf] * len(text)
        counts = [0] * (len(text) + 1)
        finalized_pos = 0
        # Matches are ordered by end position, then longest first.
        for last, (length, score) in self._automaton.iter(text):
            if finalized_pos < last:
                self._cross_unknown(text, range(finalized_pos, last), scores, counts)
            stop = last + 1
            score += scores[stop - length]
            if score > scores[stop]:
                scores[stop], counts[stop] = score, counts[stop - length] + 1
            finalized_pos = stop if length == 1 else last
        if finalized_pos < len(text):
            self._cross_unknown(text, range(finalized_pos, len(text)), scores, counts)
        return counts[-1]

    def _cross_unknown(
        self, text: str, positions: range, scores: list, counts: list
    ) -> None:
        """Apply the Viterbi update for each out-of-vocabulary character in `positions`."""
        for pos in positions:
            if scores[pos] + self._unknown_score > scores[pos + 1]:
                scores[pos + 1] = scores[pos] + self._unknown_score
                if self._byte_fallback:
                    counts[pos + 1] = counts[pos] + len(text[pos].encode())
                else:
                    follows_unknown = isinstance(counts[pos], _CountEndingInUnknown)
                    counts[pos + 1] = (
                        counts[pos]
                        if follows_unknown
                        else _CountEndingInUnknown(counts[pos] + 1)
                    )


class _CountEndingInUnknown(int):
    """Token count of a path that ends in an unknown token, used to fuse consecutive unknowns."""


def _separable_bytes(pieces: list[bytes]) -> np.ndarray:
    """Build a lookup table of byte pairs that cannot occur inside a piece or an unknown run."""
    separable = np.zeros((256, 256), bool)
    single_byte_pieces = [piece[0] for piece in pieces if len(piece) == 1]
    separable[single_byte_pieces, :] = separable[:, single_byte_pieces] = True
    for pair in {pair for piece in pieces for pair in zip(piece, piece[1:])}:
        separable[pair] = False
    return separable.ravel()


def count_tokens(docs: DataFrame, counter: UnigramCounter) -> DataFrame:
    """Add `n_tokens`, the token count of `text`, excluding BOS and EOS tokens.

    Null and empty texts have zero tokens, and long texts are not truncated. See `UnigramCounter`
    for tie-breaking. Rows are processed independently, so duplicates are preserved and other
    columns have no effect. An existing `n_tokens` column is overwritten, empty input produces empty
    output, and no shuffle is needed.
    """
    return docs.withColumn(
        "n_tokens", map_text(counter.count, "bigint", chunk_bytes=_BATCH_BYTES)
    )
