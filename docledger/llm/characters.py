"""Vectorized decoding and classification of Unicode code points."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docledger.llm.texts import Texts

OTHER, LETTER, NUMBER, SPACE = range(4)


def character_classes() -> np.ndarray:
    """Build a lookup table of code point classes: category L, category N, White_Space or other."""
    all_characters = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "replace")
    )
    text = Texts.of(pa.array([all_characters]))
    characters = text.split(code_points(text)[2]).to_arrow().cast(pa.large_string())
    classes = np.full(len(characters), OTHER, np.uint8)
    predicates = {
        LETTER: pc.utf8_is_alpha,
        NUMBER: pc.utf8_is_numeric,
        SPACE: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    # Arrow treats the four information separators as whitespace, but Unicode does not.
    classes[0x1C:0x20] = OTHER
    return classes


def code_points(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode UTF-8 to code points, per-text offsets into them and per-code-point byte offsets."""
    points = np.frombuffer(str(texts.data, "utf-8").encode("utf-32-le"), "<u4")
    byte_offsets = np.flatnonzero(texts.data & 0xC0 != 0x80)
    return points, np.searchsorted(byte_offsets, texts.offsets), byte_offsets
