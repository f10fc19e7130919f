"""Text columns and shingle hashes that several operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII white space; words are what lies between.
BLANKS = r"[\x20\x09-\x0D]+"
#: Odd multipliers for chained 64-bit hashes (arithmetic wraps around).
MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only.  `lower` does just that on pure ASCII text, and is much faster."""
    pure = F.octet_length(text) == F.char_length(text)
    return F.when(pure, F.lower(text)).otherwise(F.translate(text, ASCII_UPPER, ASCII_UPPER.lower()))


def split_words(text: Column, gap: str) -> Column:
    """The words between runs of `gap`, in order; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gap), "")


def window_at(words: str, start: Column, size: int) -> list[Column]:
    """The words at `start` (from 0) and after.  Unlike `slice`, this doesn't copy the whole array each time."""
    return [F.get(words, start + offset) for offset in range(size)]


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that all bits depend on all others."""
    values = (values ^ (values >> np.uint64(32))) * MIX_A
    values = (values ^ (values >> np.uint64(29))) * MIX_B
    return values ^ (values >> np.uint64(32))


def join_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` neighbouring word hashes."""
    count = len(words) - size + 1
    out = np.zeros(max(count, 0), np.uint64)
    for offset in range(size if count > 0 else 0):
        out = mix(out * MIX_B + words[offset:offset + count] + np.uint64(offset + 1))
    return out


#: A random value for each byte, from a fixed seed.
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_GAPS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words between ASCII white space: (hashes, text number, end in its text)."""
    joined = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    inside = ~_GAPS[joined]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    number = np.searchsorted(begins, starts, "right") - 1
    if not len(starts):
        return np.zeros(0, np.uint64), number, ends
    letters = np.flatnonzero(inside)
    place = letters - np.repeat(starts, ends - starts)
    powers = np.cumprod(np.full(int(place.max()) + 1, MIX_A))
    sums = np.add.reduceat(BYTE_VALUES[joined[letters]] * powers[place], np.cumsum(ends - starts) - (ends - starts))
    return mix(sums + (ends - starts).astype(np.uint64)), number, ends - begins[number]
