"""Document-level feature hashing of word stems and word shapes."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from visitloom.llm.batches import group_start_mask
from visitloom.llm.hashing import RangeHasher, mix64, split_words
from visitloom.llm.ordinal import SparseRows

_COLUMN_BITS = 18
NUM_FEATURES = 1 << _COLUMN_BITS
NUM_SHAPE_FEATURES = 1 << 12
# Words are stemmed by truncation, which groups inflected forms and keeps the vocabulary small.
_STEM_BYTES = 6

# Shapes use one class each for lowercase, uppercase and digits; punctuation maps to itself.
_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
_BYTE_SHAPES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_BYTE_SHAPES[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_SHAPES[list(string.digits.encode())] = ord("0")
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def extract_hashed_features(texts: pa.Array, hasher: RangeHasher) -> SparseRows:
    """Return one sparse vector of ``NUM_FEATURES`` features per text.

    Each word contributes a stem and a shape. The shape encodes the classes of its first and last
    characters and whether it repeats the previous word. Shapes occupy the first
    ``NUM_SHAPE_FEATURES`` indices. Values are square roots of relative term frequencies, so a rare
    slur still carries weight in a long text. A text with no words has only feature 0 set.
    """
    data, starts, ends, offsets = split_words(texts)
    word_counts = np.diff(offsets)
    row_idx = np.repeat(np.arange(len(word_counts)), word_counts)
    hasher.load(_LOWER.take(data))

    stem_ends = np.minimum(starts + _STEM_BYTES, ends - _IS_PUNCTUATION[data[ends - 1]])
    stem_idx = NUM_SHAPE_FEATURES + _hash_to_feature_index(
        hasher.between(starts, stem_ends), NUM_FEATURES - NUM_SHAPE_FEATURES
    )
    is_run_start = group_start_mask(hasher.between(starts, ends), row_idx)
    shape_codes = (
        _BYTE_SHAPES[data[starts]] << 16
        | _BYTE_SHAPES[data[ends - 1]] << 8
        | is_run_start
    )
    shape_idx = 1 + _hash_to_feature_index(shape_codes, NUM_SHAPE_FEATURES - 1)

    empty_rows = np.flatnonzero(word_counts == 0)
    flat_idx = np.sort(
        np.concatenate(
            [
                row_idx * NUM_FEATURES + stem_idx,
                row_idx * NUM_FEATURES + shape_idx,
                empty_rows * NUM_FEATURES,
            ]
        )
    )
    group_starts = np.flatnonzero(group_start_mask(flat_idx))
    row_idx = flat_idx[group_starts] >> _COLUMN_BITS
    col_idx = flat_idx[group_starts] & (NUM_FEATURES - 1)
    term_freq = (
        np.diff(group_starts, append=len(flat_idx))
        / np.maximum(word_counts, 1)[row_idx]
    )
    row_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
    return SparseRows(
        row_offsets, col_idx.astype(np.int32), np.sqrt(term_freq, dtype=np.float32)
    )


def _hash_to_feature_index(hashes: np.ndarray, num_features: int) -> np.ndarray:
    return ((mix64(hashes) >> 32) * num_features >> 32).astype(np.int64)
