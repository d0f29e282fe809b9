"""Counting quotient filters for n-grams of word numbers.

An n-gram is a row of word numbers below ``2**bits``. It is permuted by adding to
its first number, bit by bit, a hash of the others. The result is the quotient,
evenly spread over its range; the other numbers are the remainder and are kept in
full. So nothing is lost: the first number can be taken out again, and counts are
exact. Entries are sorted by quotient and remainder, which makes filters compact
and lets filters from many tasks be merged by sorting.
"""

from __future__ import annotations

import numpy as np

from ledgerspark.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def hashed(columns: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each row of numbers, given column by column."""
    total = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        total = (total + column.astype(np.uint64) + np.uint64(1)) * _STEP
    return mix(total)


def exchange(columns: list[np.ndarray], bits: int) -> list[np.ndarray]:
    """N-grams as quotient and remainder, and also the way back: applied twice, it changes nothing."""
    spread = (hashed(columns[1:]) >> np.uint64(64 - bits)).astype(np.uint32)
    return [columns[0] ^ spread, *columns[1:]]


def combine(columns: list[np.ndarray], counts: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows in order, with the sum of their counts (1 each when not given)."""
    if not len(columns[0]):
        return columns, np.zeros(0, np.int64)
    # Two 32-bit numbers are compared as one.
    keys = [(columns[i].astype(np.uint64) << np.uint64(32)) | (columns[i + 1] if i + 1 < len(columns) else np.uint64(0))
            for i in range(0, len(columns), 2)]
    if len(keys) == 1 and counts is None:
        keys[0].sort()
        order = None
    else:
        order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
        keys = [key[order] for key in keys]
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(new)
    if counts is None:
        totals = np.diff(np.r_[starts, len(new)])
    else:
        totals = np.add.reduceat(counts[order], starts)
    found = []
    for key in keys:
        found += [(key[starts] >> np.uint64(32)).astype(np.uint32), key[starts].astype(np.uint32)]
    return found[:len(columns)], totals


def pack(numbers: np.ndarray) -> bytes:
    """Numbers in the fewest whole bytes (1, 2, 4 or 8) that hold the largest."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def unpack(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // count}") if count else np.zeros(0, np.uint8)


def to_bytes(columns: list[np.ndarray], counts: np.ndarray) -> list[bytes]:
    """A sorted filter as bytes: the steps between quotients, the remainders and the counts."""
    return [pack(np.diff(columns[0], prepend=np.uint32(0))), *map(pack, columns[1:]), pack(counts)]


def from_bytes(parts: list[bytes], count: int) -> tuple[list[np.ndarray], np.ndarray]:
    quotients, *others, counts = (unpack(part, count) for part in parts)
    return [np.cumsum(quotients, dtype=np.uint32), *(other.astype(np.uint32) for other in others)], counts.astype(np.int64)
