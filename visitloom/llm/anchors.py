"""Minimizer-based text segmentation for grouping identical byte windows.

A window's anchor is its fixed-length substring with the smallest hash: a minimizer, as in Roberts
et al. (2004). Identical windows have identical anchors. A segment is a maximal run of consecutive
windows that share an anchor, and every window belongs to exactly one segment. Hashes only determine
which segments are compared, so collisions affect performance but not correctness.

A segment has an ``anchor``, a location (``ROW_KEY``, ``start`` and ``end``), its ``bytes``, and a
``lead``, the anchor's offset from the segment start. ``leeway`` is the number of possible anchor
positions in a window.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitloom.llm.batches import (
    binary_array,
    byte_view,
    group_start_mask,
    deduplicate_batches,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
)
from visitloom.llm.corpus import ROW_KEY
from visitloom.llm.hashing import RangeHasher
from visitloom.storage import Keep

_LOW_BITS = np.uint64(0xFFFFFFFF)
_REFINEMENT_FAN_OUT = 8


def find_shared_segments(
    texts: DataFrame, window_size: int, leeway: int, persist: Keep
) -> DataFrame:
    """Return the segments whose anchor occurs more than once. Only these can contain duplicates.

    ``texts`` has ``ROW_KEY`` and a binary ``text``. Only hashes are shuffled to find the anchors.
    Rows are deduplicated within each task to avoid downstream skew on the row key.
    """

    def extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, batches = RangeHasher(), deduplicate_batches(batches, "tag")
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"])
        ):
            data, offsets = byte_view(chunk["text"])
            segments = find_segments(data, offsets, window_size, leeway, hasher)
            is_shared = np.isin(segments[0], chunk["anchors"].flatten().to_numpy())
            anchor, row, start, end, anchor_offset = segments[:, is_shared]
            content = data[concat_ranges(offsets[row] + start, end - start)]
            yield pa.record_batch(
                {name: chunk[name].take(row) for name in ROW_KEY}
                | {"start": start, "end": end, "anchor": anchor, "lead": anchor_offset}
                | {"bytes": binary_array(content, lengths_to_offsets(end - start))}
            )

    anchors = persist(_find_shared_anchors(texts, window_size, leeway))
    schema = "ordinal long, tag long, start long, end long, anchor long, lead long, bytes binary"
    return texts.join(anchors, "tag").mapInArrow(extract_segments, schema)


def _find_shared_anchors(texts: DataFrame, window_size: int, leeway: int) -> DataFrame:
    """For each ``tag``, collect the ``anchors`` that occur more than once in the corpus."""

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in deduplicate_batches(batches, "tag"):
            anchors, tags = [], []
            for rows in iter_chunk_slices(batch["text"]):
                segments = find_segments(
                    *byte_view(batch["text"][rows]), window_size, leeway, hasher
                )
                anchors.append(segments[0])
                tags.append(batch["tag"][rows].to_numpy()[segments[1]])
            anchor = np.concatenate(anchors)
            tag = np.concatenate(tags)
            # An anchor that repeats within the batch is already known to be shared. Only one
            # occurrence has to be matched against other batches, so salt the rest to avoid skew.
            codes = pa.array(anchor).dictionary_encode().indices.to_numpy()
            is_repeated = np.bincount(codes)[codes] > 1
            is_first = group_start_mask(np.maximum.accumulate(codes))
            salt = np.where(is_first, 0, tag ^ np.arange(len(tag)))
            yield pa.record_batch(
                {"anchor": anchor, "tag": tag, "known": is_repeated, "salt": salt}
            )

    schema = "anchor long, tag long, known boolean, salt long"
    return (
        texts.select("tag", "text")
        .mapInArrow(extract_anchors, schema)
        .withColumn("met", F.count("*").over(Window.partitionBy("anchor", "salt")))
        .filter("known or met > 1")
        .repartition("tag")
        .groupBy("tag")
        .agg(F.collect_set("anchor").alias("anchors"))
    )


def find_segments(
    data: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    leeway: int,
    hasher: RangeHasher,
) -> np.ndarray:
    """Segment concatenated texts, returning the anchors, rows, starts, ends and anchor offsets."""
    size = len(data)
    anchor_bytes = window_size - leeway + 1
    if size < window_size:
        return np.empty((5, 0), np.int64)
    hashes = hasher.load(data).between(
        slice(size - anchor_bytes + 1), slice(anchor_bytes, None)
    )
    # Pack the position into the low bits so a sliding minimum finds the leftmost smallest hash.
    minimizers = hashes & ~_LOW_BITS | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < leeway:
        step = min(span, leeway - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step

    is_start = group_start_mask(minimizers)
    boundaries = np.concatenate([offsets, offsets - window_size + 1])
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
    starts = np.flatnonzero(is_start)
    ends = np.append(starts[1:], len(is_start)) + window_size - 1
    anchor_pos = (minimizers[starts] & _LOW_BITS).astype(np.int64)
    row = np.searchsorted(offsets, starts, side="right") - 1
    base = offsets[row]
    segments = np.stack(
        [
            hashes[anchor_pos].view(np.int64),
            row,
            starts - base,
            ends - base,
            anchor_pos - starts,
        ]
    )
    return segments[:, ends <= offsets[row + 1]]


def refine_segments(
    segments: DataFrame, window_size: int, leeway: int
) -> tuple[DataFrame, int]:
    """Split segments into shorter ones with longer anchors; return them and the reduced leeway.

    Windows with a similar anchor offset overlap in more bytes around the anchor, and those bytes
    become their new anchor. Identical windows are still grouped together. At a leeway of 1, only
    identical windows are.
    """
    new_leeway = math.ceil(leeway / _REFINEMENT_FAN_OUT)
    refined = (
        segments.withColumn(
            "last_lead", F.expr(f"lead - (end - start - {window_size})")
        )
        .withColumn(
            "way",
            F.expr(
                f"explode(sequence(last_lead div {new_leeway}, lead div {new_leeway}))"
            ),
        )
        .withColumn(
            "skipped", F.expr(f"greatest(lead - (way + 1) * {new_leeway} + 1, 0)")
        )
        .withColumn(
            "reach",
            F.expr(f"lead - greatest(way * {new_leeway}, last_lead) + {window_size}"),
        )
        .withColumn("at", F.expr(f"lead - way * {new_leeway}"))
        .selectExpr(
            *ROW_KEY,
            "start + skipped as start",
            "start + reach as end",
            f"xxhash64(anchor, way, substr(bytes, int(at + 1), {window_size - new_leeway + 1})) as anchor",
            "at - skipped as lead",
            "substr(bytes, int(skipped + 1), int(reach - skipped)) as bytes",
        )
    )
    return refined, new_leeway
