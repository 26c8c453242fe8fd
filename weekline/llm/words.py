"""Words and word shingles of whole texts, shared by the text operators.

A word is a run of characters other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return); A-Z count as a-z, other letters stay as
they are. A null text has no words.
"""

from __future__ import annotations

import numpy as np
from pandas.util import hash_array

LOWER_ASCII = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in order, as lower-cased UTF-8."""
    return text.encode("utf-8", "replace").translate(LOWER_ASCII).split() if text else []


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range; different values stay different."""
    values = (values ^ (values >> _HALF)) * _MIX
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


def shingle_sequence(text: str | None, size: int = 5) -> np.ndarray:
    """64-bit hashes of all windows of ``size`` words, in text order.

    A text with fewer words has one shingle, its whole word sequence; a text without
    words has none.
    """
    words = split_words(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = hash_array(np.array(words, dtype=object), categorize=False)
    width = min(size, len(words))
    n = len(words) - width + 1
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out = out * _STEP + hashes[i : i + n]
    return mix(out)


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    return np.unique(shingle_sequence(text, size))
