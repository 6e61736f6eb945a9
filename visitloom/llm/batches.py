"""Utilities for processing Arrow batches with NumPy in bounded-size chunks.

A task holds a few megabytes in memory at a time, or a single row or group if that is larger.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_CHUNK_BYTES = 1 << 18


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set a byte limit on the session's Arrow batches, unless one is already configured."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return df


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``items`` at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * items.itemsize).astype(np.int32)),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_chunk_slices(
    values: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes`` bytes without splitting a string or binary value."""
    return iter_group_slices(group_start_mask(byte_view(values)[1][:-1] // chunk_bytes))


def deduplicate_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Keep the first row for each ``key`` across a task's batches, skipping empty batches."""
    seen: set[int] = set()
    for batch in batches:
        is_new = []
        for value in batch[key].to_pylist():
            is_new.append(value not in seen)
            seen.add(value)
        if any(is_new):
            yield batch if all(is_new) else batch.filter(pa.array(is_new))


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def iter_group_slices(is_start: np.ndarray) -> Iterator[slice]:
    """Yield one slice per group, given a mask of group starts."""
    return (
        slice(*bounds)
        for bounds in pairwise([*np.flatnonzero(is_start).tolist(), len(is_start)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by non-null keys so that no group spans multiple batches.

    Yields each batch with its group start mask. The caller must limit the group size.
    """
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        if batch.num_rows:
            is_start = group_start_mask(*(batch[key].to_numpy() for key in keys))
            last_start = np.flatnonzero(is_start)[-1]
            if last_start:
                yield batch[:last_start], is_start[:last_start]
            pending = batch[last_start:]
    if pending is not None:
        yield pending, np.arange(pending.num_rows) == 0
