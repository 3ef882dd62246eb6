"""Character-class counts that describe how a text looks, in any language."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np

LOWER, UPPER, DIGIT, SPACE, STOP, SYMBOL = range(6)
CLASSES = 6
# Punctuation of ordinary prose; every other non-letter is a symbol.
PROSE_MARKS = ".,;:?'\"()-–—’‘“”«»¿¡…。，、！？"


@lru_cache(maxsize=1)
def class_table() -> np.ndarray:
    """The class of every character below U+10000; others count as letters."""
    table = np.full(0x10000, LOWER, np.int8)
    for code in range(0x10000):
        kind = unicodedata.category(chr(code))
        if chr(code) in PROSE_MARKS:
            table[code] = STOP
        elif code in (32, *range(9, 14)) or kind[0] == "Z":
            table[code] = SPACE
        elif kind == "Lu":
            table[code] = UPPER
        elif kind[0] == "N":
            table[code] = DIGIT
        elif kind[0] in "PSC":
            table[code] = SYMBOL
    return table


def classes(text: str) -> np.ndarray:
    """The class of each character of ``text``."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return class_table()[np.minimum(codes, 0xFFFF)]
