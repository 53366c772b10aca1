"""Split texts into the pre-tokens within which byte-level BPE applies its merges.

The split pattern depends only on the classes of adjacent characters, so it is vectorized over all
positions in a batch. This is many times faster than regex matching.
"""

import numpy as np

from docledger.llm.characters import SPACE, code_points
from docledger.llm.texts import Texts

# The split pattern used with the rank files, and the contraction suffixes it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def find_pretoken_starts(texts: Texts, classes: np.ndarray) -> np.ndarray:
    """Return the byte offset of each `SPLIT_PATTERN` match. The matches cover the entire input."""
    starts, byte_offset = [np.zeros(0, np.int64)], 0
    for chunk in texts.chunks():
        codepoints, offsets, char_starts = code_points(chunk)
        starts.append(
            char_starts[_match_start_mask(codepoints, classes[codepoints], offsets)]
            + byte_offset
        )
        byte_offset += len(chunk.data)
    return np.concatenate(starts)


def _match_start_mask(
    codepoints: np.ndarray, char_classes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    is_text_start = np.zeros(len(codepoints) + 1, bool)
    is_text_start[offsets] = True
    # Split off the last whitespace character before a word. If it is a space, it joins the word.
    before_word = (
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_text_start[1:-1]
    )
    is_match_start = is_text_start.copy()
    is_match_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & ~(
        before_word & (codepoints[:-1] == ord(" "))
    )
    is_match_start[:-2] |= before_word

    apostrophes = np.flatnonzero(is_match_start[:-1] & (codepoints == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + step]]
            matches = matches[codepoints[matches + step] == ord(letter)]
        is_match_start[matches + 1] = False
        is_match_start[matches + 1 + len(suffix)] = True
    return is_match_start[:-1]
