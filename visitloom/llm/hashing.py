"""Vectorised 64-bit hashing of byte ranges and words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from visitloom.llm.batches import byte_view

# An odd base is invertible modulo 2**64, which lets a prefix sum be shifted to any position.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_rows(values: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Hash the integers along the last axis into one signed 64-bit value, using ``seed``."""
    hashes = mix64(seed.astype(np.uint64) + np.uint64(_BASE))
    for column in np.moveaxis(values, -1, 0):
        hashes = mix64(hashes + column.astype(np.uint64))
    return hashes.view(np.int64)


class RangeHasher:
    """Computes the polynomial hash of any range of the last loaded buffer in constant time."""

    def __init__(self) -> None:
        self._powers = self._inverses = self._sums = np.empty(0, np.uint64)

    def load(self, data: np.ndarray) -> RangeHasher:
        """Precompute the prefix sums needed to hash ranges of ``data``."""
        if len(data) >= len(self._powers):
            self._powers = np.full(
                len(data) + 1, _BASE, np.uint64
            ).cumprod() * np.uint64(_BASE)
            self._inverses = np.full(len(data) + 1, _INVERSE, np.uint64).cumprod()
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._powers[: len(data)] * (data + np.uint16(1)), out=self._sums[1:])
        return self

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each byte range ``[start, end)``."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


class Words(NamedTuple):
    """Words as byte ranges of ``data``; text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on spaces, line breaks and other ASCII control characters."""
    data, offsets = byte_view(texts)
    prev_is_word, next_is_word = (
        np.concatenate(x) for x in (([False], data > 32), (data > 32, [False]))
    )
    inside_word = prev_is_word & next_is_word
    inside_word[offsets] = False
    starts = np.flatnonzero(next_is_word & ~inside_word)
    ends = np.flatnonzero(prev_is_word & ~inside_word)
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
