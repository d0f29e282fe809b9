"""Words of a text and their hashes, computed with NumPy over the text's bytes.

A word is a run of bytes other than the space and the control characters
0x09 to 0x0D. Hashes are the same in every process, so values made by
different executors can be compared.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits; distinct values stay distinct."""
    values = np.asarray(values, np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache
def _byte_values(lower_case: bool) -> np.ndarray:
    """One 64-bit value per byte: 0 for white space, and for A-Z that of a-z when ``lower_case``."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    table[list(WHITE_SPACE)] = 0
    if lower_case:
        table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    return table


@lru_cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    bases = (_BASE, pow(_BASE, -1, 2**64))
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(length - 1, b, np.uint64)]) for b in bases)


def word_hashes(text: bytes, lower_case: bool = False) -> np.ndarray:
    """The 64-bit hash of every word of a UTF-8 text, in order.

    A word's hash is a polynomial in its bytes. It is taken as a slice of one
    polynomial over the whole text and shifted back by the word's position, so
    no Python object is made per word.
    """
    values = _byte_values(lower_case)[np.frombuffer(text, np.uint8)]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = np.flatnonzero(begins)
    if not starts.size:
        return np.empty(0, np.uint64)
    powers, inverses = _powers(1 << max(12, len(values).bit_length()))
    return mix(np.add.reduceat(values * powers[:len(values)], starts) * inverses[starts])


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` successive words; empty when there are fewer words."""
    count = len(words) - length + 1
    if count < 1:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for offset in range(length):
        total = total * np.uint64(_BASE) + words[offset:offset + count]
    return mix(total)
