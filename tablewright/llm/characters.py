"""Vectorized Unicode character classification."""

from __future__ import annotations

import numpy as np

SMALL, CAPITAL, DIGIT, SPACE, PUNCTUATION, SYMBOL = KINDS = range(6)

# Punctuation common in prose. All other punctuation is classified as ``SYMBOL``.
PROSE_PUNCTUATION = ".,;:?'\"()-«»‘’“”–—…、。，"

_LOOKUP_TABLE_SIZE = 0x800


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _classify(codes: np.ndarray) -> np.ndarray:
    chars = codes.view("<U1")
    is_letter = np.strings.isalpha(chars)
    class_masks = {
        CAPITAL: is_letter & np.strings.isupper(chars),
        SMALL: is_letter,
        DIGIT: np.strings.isdigit(chars),
        SPACE: np.strings.isspace(chars),
        PUNCTUATION: np.isin(codes, code_points(PROSE_PUNCTUATION)),
    }
    return np.select(list(class_masks.values()), list(class_masks), SYMBOL).astype(
        np.uint8
    )


_CHAR_CLASS_LOOKUP = _classify(np.arange(_LOOKUP_TABLE_SIZE, dtype="<u4"))


def classify_code_points(codes: np.ndarray) -> np.ndarray:
    """Return the character class of each code point. Caseless letters are ``SMALL``."""
    char_classes = _CHAR_CLASS_LOOKUP.take(codes, mode="clip")
    if (outside_lookup := codes >= _LOOKUP_TABLE_SIZE).any():
        char_classes[outside_lookup] = _classify(codes[outside_lookup])
    return char_classes
