"""Compare items that share a bucket in any of several hash tables, without materializing all pairs.

Each item has a ``node`` id and one bucket key per table in ``keys``. Only these keys are shuffled
to find the buckets with more than one item. Buckets with the same ``leader`` (minimum node id) are
processed together, so an item's payload is shuffled once for all of them. A large bucket is split
into parts, and each pair of parts forms a tile. Tiles are bounded in size and spread across tasks.

Each pair is assigned to the first table in which it collides, so it is compared exactly once. A
tile emits link counts and a spanning forest: one row per item rather than one per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.llm.batches import (
    limit_arrow_batch_size,
    iter_group_slices,
    rebatch_by_group,
)
from visitloom.operators.graphs import connected_components
from visitloom.operators.joins import join_summary
from visitloom.operators.rows import repartition_for_fanout

MAX_TABLES = 64
LINKS_SCHEMA = "node long, root long, links long"
_TILE_KEY = ["leader", "parts", "low_part", "high_part"]
_COMPARISONS_PER_BATCH = 1 << 22

type Comparison = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch]


def deduplicate_by_digest(df: DataFrame, *payload_cols: str) -> DataFrame:
    """Return one ``node`` per non-null ``digest``, with its ``copies`` and minimum ``member``."""
    return (
        df.filter("digest is not null")
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min("member").alias("member"),
            *(F.first(column).alias(column) for column in payload_cols),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def compare_candidate_pairs(
    items: DataFrame, compare: Comparison, schema: str, part_size: int
) -> DataFrame:
    """Call ``compare(tile, left, right)`` with the row indices of each tile's candidate pairs.

    ``items`` must be materialized because it is read three times. Buckets are split into parts
    whose ``bulk`` sums to about ``part_size``. A tile has its items' columns plus a ``tile`` id.
    """
    entries = items.select("node", "bulk", F.posexplode("keys").alias("table", "key"))
    buckets = (
        entries.groupBy("key")
        .agg(
            F.min("node").alias("leader"),
            F.count("*").alias("size"),
            F.sum("bulk").alias("all"),
        )
        .filter("size > 1")
        .selectExpr("key", "leader", f"least(size, ceil(all / {part_size})) as parts")
    )
    memberships = (
        join_summary(entries.drop("bulk"), buckets, ["key"])
        .groupBy("node", "leader", "parts")
        .agg(F.expr("bit_or(shiftleft(1L, table)) as tables"))
    )
    tiles = (
        memberships.join(items.drop("bulk"), "node")
        .withColumn("part", F.expr("pmod(xxhash64(node), parts)"))
        .withColumn("other", F.expr("explode(sequence(0, parts - 1))"))
        .selectExpr(
            "*", "least(part, other) as low_part", "greatest(part, other) as high_part"
        )
        .drop("other")
    )

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, is_tile_start in rebatch_by_group(batches, _TILE_KEY):
            keys = batch["keys"].flatten().to_numpy().reshape(batch.num_rows, -1)
            table_masks, part, low_part, high_part = (
                batch[name].to_numpy()
                for name in ("tables", "part", "low_part", "high_part")
            )
            results = []
            for rows in iter_group_slices(is_tile_start):
                sides = (
                    np.flatnonzero(part[rows] == side[rows])
                    for side in (low_part, high_part)
                )
                left, right = _find_first_collision_pairs(
                    keys[rows], table_masks[rows], *sides
                )
                if len(left):
                    results.append(compare(batch[rows], left, right))
            if results:
                yield pa.concat_batches(results)

    tiles = repartition_for_fanout(tiles, *_TILE_KEY).sortWithinPartitions(*_TILE_KEY)
    tiles = limit_arrow_batch_size(tiles).withColumn("tile", F.xxhash64(*_TILE_KEY))
    return tiles.mapInArrow(compare_tiles, schema)


def _find_first_collision_pairs(
    keys: np.ndarray,
    table_masks: np.ndarray,
    low_rows: np.ndarray,
    high_rows: np.ndarray,
) -> np.ndarray:
    """Return the pairs across a tile's two sides whose first collision is in one of its tables."""
    pairs = [np.empty((2, 0), np.int64)]
    is_diagonal = np.array_equal(low_rows, high_rows)
    for rows in iter_batch_slices(len(low_rows), keys[high_rows].size):
        collides = keys[low_rows[rows], None] == keys[high_rows]
        first_table = collides.argmax(axis=2)
        is_assigned = collides.any(axis=2) & (
            table_masks[low_rows[rows], None] >> first_table & 1
        ).astype(bool)
        if is_diagonal:
            is_assigned &= low_rows[rows, None] < high_rows
        left, right = np.nonzero(is_assigned)
        pairs.append(np.stack([low_rows[rows][left], high_rows[right]]))
    return np.concatenate(pairs, axis=1)


def iter_batch_slices(num_rows: int, row_width: int) -> Iterator[slice]:
    """Split ``num_rows`` rows of ``row_width`` values each into slices that fit in memory."""
    step = max(1, _COMPARISONS_PER_BATCH // max(row_width, 1))
    return (slice(start, start + step) for start in range(0, num_rows, step))


def summarize_links(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Return each linked ``node`` with its tree's ``root`` and its ``links``, counting copies."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    degrees = np.zeros(len(nodes), np.int64)
    np.add.at(degrees, src, copies[dst])

    roots = nodes.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, src, roots[dst])
    is_linked = degrees > 0
    return pa.record_batch(
        {
            "node": nodes[is_linked],
            "root": roots[is_linked],
            "links": degrees[is_linked],
        }
    )


def assign_components(df: DataFrame, items: DataFrame, links: DataFrame) -> DataFrame:
    """Label each ``member`` with ``n_links`` and its connected component's ``smallest`` member.

    ``items`` comes from ``deduplicate_by_digest`` and ``links`` from ``summarize_links``. Exact
    duplicates link to each other. Rows with a null digest have no links.
    """
    components = connected_components(links.selectExpr("node as a", "root as b"))
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_items = (
        items.join(degrees, "node", "left")
        .join(components, "node", "left")
        .selectExpr(
            "digest",
            "member",
            "copies - 1 + nvl(links, 0) as n_links",
            "nvl(component, node) as component",
        )
        .filter("n_links > 0")
    )
    min_members = linked_items.groupBy("component").agg(
        F.min("member").alias("smallest")
    )
    assignments = join_summary(linked_items.drop("member"), min_members, ["component"])
    return (
        df.select("digest", "member")
        .join(assignments, "digest", "left")
        .selectExpr(
            "member", "nvl(n_links, 0) as n_links", "nvl(smallest, member) as smallest"
        )
    )
