"""Lookup tables for coarse Unicode character classes and case folding."""

from __future__ import annotations

import unicodedata

import numpy as np

_EXPLICIT_CLASS_CHARS = {
    "vowel": "aeiouy",
    "space": " \t\v\f",
    "line_break": "\n\r",
    "stop": ".,",
}
# Keyed by Unicode general category, or by its first letter.
_CLASS_BY_CATEGORY = {
    "Lu": "upper",
    "Ll": "lower",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "P": "mark",
}
CHAR_CLASSES = (
    *_EXPLICIT_CLASS_CHARS,
    "consonant",
    *dict.fromkeys(_CLASS_BY_CATEGORY.values()),
    "symbol",
)

# The lookup tables end here because almost all higher characters are ideographs.
_MAX_TABLE_CODE_POINT = 0x20000


def _classify_char(char: str) -> str:
    for class_name, class_chars in _EXPLICIT_CLASS_CHARS.items():
        if char in class_chars:
            return class_name
    if "a" <= char <= "z":
        return "consonant"
    category = unicodedata.category(char)
    return _CLASS_BY_CATEGORY.get(category) or _CLASS_BY_CATEGORY.get(
        category[0], "symbol"
    )


def get_char_class_table() -> np.ndarray:
    """Return each code point's `CHAR_CLASSES` index. Use with ``take(code_points, mode="clip")``."""
    class_ids = (
        CHAR_CLASSES.index(_classify_char(chr(code_point)))
        for code_point in range(_MAX_TABLE_CODE_POINT + 1)
    )
    return np.fromiter(class_ids, np.uint8)


def get_case_folding_table() -> np.ndarray:
    """Return a table mapping letters, marks and digits to lowercase, and other code points to 0."""
    chars = map(chr, range(_MAX_TABLE_CODE_POINT + 1))
    folded = (ord(c.lower()[0]) * (unicodedata.category(c)[0] in "LMN") for c in chars)
    return np.fromiter(folded, np.uint32)
