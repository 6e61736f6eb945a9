"""Exact substring deduplication using merged per-shard Burrows-Wheeler transforms.

A corpus-wide suffix array would require shuffling all suffixes on every merge pass. Instead,
suffixes are partitioned by content (see ``anchors``), so those that could share a window are
colocated in one task and each merge runs in memory:

1. Segments with a unique anchor cannot contain a repeat and are filtered out.
2. Identical segments are deduplicated to their earliest occurrence before the shuffle, and anchors
   with too many distinct segments are refined. This bounds the size of every group.
3. The distinct segments of an anchor are packed into shards. The shards' Burrows-Wheeler transforms
   are merged by interleave refinement (see ``bwt``). In each interval of suffixes that share a
   window-length prefix, all but the earliest are repeats.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.llm.anchors import refine_segments, find_shared_segments
from visitloom.llm.batches import (
    binary_array,
    byte_view,
    group_start_mask,
    limit_arrow_batch_size,
    lengths_to_offsets,
    iter_chunk_slices,
    iter_group_slices,
    rebatch_by_group,
)
from visitloom.llm.bwt import has_earlier_occurrence
from visitloom.llm.corpus import ROW_KEY, select_keyed_texts
from visitloom.operators.joins import broadcast_if_small
from visitloom.operators.rows import repartition_for_fanout, union_by_name
from visitloom.storage import Keep, materialize, scratch_tables

_POSITION_KEY = [*ROW_KEY, "start"]
# Fraction of a window's positions at which its anchor may start; the rest is the anchor length.
_SLACK_RATIO = 0.64
# Sized so that shard sorts and merge passes fit in the CPU cache.
_SHARD_BYTES = 1 << 13
_MERGE_BYTES = 1 << 15


def remove_repeated_substrings(
    documents: DataFrame, window: int = 100, group_segments: int = 1024
) -> DataFrame:
    """Remove every byte covered by a ``window`` of UTF-8 bytes that also occurs earlier.

    Earlier means in a preceding document, ordered by ``corpus.ROW_KEY``, or at a lower offset in
    the same document. Windows may overlap, never span documents, and are matched against the
    original input. Anchors with more than ``group_segments`` segments are refined, which does not
    change the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` and the ``kept`` bytes, which may be split mid-character. Nothing is removed from
    null, empty or short texts. Duplicate rows count as one document and get the same result. Empty
    input produces empty output.

    ``documents`` is scanned three times, so it should be materialized.
    """
    if window < 1 or group_segments < 1:
        raise ValueError("window and group_segments must be positive")
    texts = limit_arrow_batch_size(select_keyed_texts(documents))
    texts = texts.withColumn("text", F.col("text").cast("binary"))
    with scratch_tables(documents.sparkSession) as checkpoint:
        repeats = _find_repeats(
            texts.drop("doc_id"), window, group_segments, checkpoint
        )
        by_text = repeats.repartition(*ROW_KEY).groupBy(*ROW_KEY)
        repeats = materialize(
            by_text.agg(F.expr("collect_set(struct(start, end)) as repeats"))
        )
    return (
        texts.join(repeats, ROW_KEY, "left")
        .drop(*ROW_KEY)
        .mapInArrow(
            _remove_repeated_spans,
            "doc_id long, n_bytes long, n_removed long,"
            " spans array<struct<start: long, end: long>>, kept binary",
        )
    )


def _find_repeats(
    texts: DataFrame, window: int, group_segments: int, checkpoint: Keep
) -> DataFrame:
    """Return possibly overlapping byte ranges that together cover the repeated windows."""
    slack = math.ceil(window * _SLACK_RATIO)
    segments = find_shared_segments(texts, window, slack, checkpoint)
    duplicates = []
    candidates = []
    while True:
        segments = checkpoint(segments)
        earliest = F.min(F.struct(*_POSITION_KEY, "end")).alias("place")
        distinct = segments.groupBy("anchor", "lead", "bytes").agg(earliest)
        distinct = checkpoint(distinct.select("place.*", "anchor", "lead", "bytes"))
        duplicates.append(
            segments.select(*_POSITION_KEY, "end").join(
                distinct, _POSITION_KEY, "left_anti"
            )
        )

        shared_anchors = checkpoint(
            distinct.groupBy("anchor").count().filter("count > 1")
        )
        is_hot = (F.col("count") > group_segments) & F.lit(slack > 1)
        normal_anchors = shared_anchors.filter(~is_hot)
        hot_anchors = shared_anchors.filter(is_hot)
        candidates.append(
            distinct.join(broadcast_if_small(normal_anchors), "anchor", "left_semi")
        )
        if hot_anchors.isEmpty():
            return union_by_name(
                [
                    *duplicates,
                    _find_repeats_by_merging(union_by_name(candidates), window),
                ]
            )
        hot_segments = distinct.join(
            broadcast_if_small(hot_anchors), "anchor", "left_semi"
        )
        segments, slack = refine_segments(hot_segments, window, slack)


def _find_repeats_by_merging(segments: DataFrame, window: int) -> DataFrame:
    def find_repeated_ranges(group: pa.RecordBatch) -> pa.RecordBatch:
        group = group.sort_by([(name, "ascending") for name in _POSITION_KEY])
        data, offsets = byte_view(group["bytes"])
        shifted = data.astype(np.min_scalar_type(int(data.max()) + 1)) + 1
        is_repeat = has_earlier_occurrence(
            np.insert(shifted, offsets[1:], 0), window, _SHARD_BYTES
        )

        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
        )
        padded_offsets = offsets + np.arange(len(offsets))
        row_idx = np.searchsorted(padded_offsets, run_starts, side="right") - 1
        start = (
            group["start"].to_numpy()[row_idx] + run_starts - padded_offsets[row_idx]
        )
        return pa.record_batch(
            {name: group[name].take(row_idx) for name in ROW_KEY}
            | {"start": start, "end": start + run_ends - run_starts + window - 1}
        )

    def merge_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, is_group_start in rebatch_by_group(batches, ["anchor"]):
            # Small groups can share a merge because windows with different anchors are never equal.
            group_offsets = np.maximum.accumulate(
                byte_view(batch["bytes"])[1][:-1] * is_group_start
            )
            merge_slices = iter_group_slices(
                group_start_mask(group_offsets // _MERGE_BYTES)
            )
            yield pa.concat_batches(
                [find_repeated_ranges(batch[rows]) for rows in merge_slices]
            )

    partitioned = repartition_for_fanout(
        segments.select("anchor", *_POSITION_KEY, "bytes"), "anchor"
    )
    schema = "ordinal long, tag long, start long, end long"
    return partitioned.sortWithinPartitions("anchor").mapInArrow(merge_groups, schema)


def _remove_repeated_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each text's repeated ranges into maximal spans and remove them from the text."""
    for chunk in (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    ):
        data, offsets = byte_view(chunk["text"])
        row_idx, repeats = (
            pc.list_parent_indices(chunk["repeats"]).to_numpy(),
            chunk["repeats"].flatten(),
        )
        # Pad by one position between texts so that spans from adjacent texts are not merged.
        padded_offsets = offsets + np.arange(len(offsets))
        starts, ends = (
            np.sort(padded_offsets[row_idx] + field.to_numpy())
            for field in repeats.flatten()
        )
        is_span_start = starts > np.append(-1, ends)[:-1]
        starts, ends, row_idx = (
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
            row_idx[is_span_start],
        )

        boundaries = np.concatenate(
            [[0], np.stack([starts - row_idx, ends - row_idx], 1).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
        removed_offsets = lengths_to_offsets(ends - starts)[span_offsets]
        spans = pa.record_batch(
            {
                "start": starts - padded_offsets[row_idx],
                "end": ends - padded_offsets[row_idx],
            }
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": np.diff(removed_offsets),
                "spans": pa.ListArray.from_arrays(
                    span_offsets, spans.to_struct_array()
                ),
                "kept": binary_array(data[keep_mask], offsets - removed_offsets),
            }
        )
