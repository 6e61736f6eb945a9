"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them without re-sorting.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). As
Egidi and Manzini (2017) observed, it yields longest common prefix (LCP) lengths as a by-product and
can skip rows whose order is final. A collection is an array of symbols in which 0 terminates each
string. Terminators are treated as distinct and sort by position.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from visitloom.llm.batches import group_start_mask, lengths_to_offsets

_KEY_BITS = 63


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of a shard's suffixes in sorted order.

    Uses prefix doubling, but packs as many ranks as fit into each sort key instead of just two.
    """
    is_terminator = symbols == 0
    ranks = np.where(
        is_terminator, np.cumsum(is_terminator), symbols + is_terminator.sum()
    )
    depth = 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        keys = ranks.copy()
        next_depth = depth * (_KEY_BITS // rank_bits)
        for offset in range(depth, next_depth, depth):
            keys <<= rank_bits
            keys[:-offset] |= ranks[offset:]
        suffix_array = np.argsort(keys)
        is_new_rank = group_start_mask(keys.take(suffix_array))
        if is_new_rank.all():
            return suffix_array
        ranks[suffix_array], depth = np.cumsum(is_new_rank), next_depth


def merge_transforms(
    shards: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs by the first ``depth`` symbols of their suffixes.

    Returns the global row indices in merged order and the LCP array, capped at ``depth``. Only the
    transforms are read. Each pass bucket-sorts the rows by their preceding symbol, which makes the
    interleave correct for one more symbol. Adjacent rows are split into separate blocks in the
    first pass in which their source blocks differ.

    A block that did not split in one pass would map to the same positions in the next, so only
    newly split blocks are processed. Long common prefixes therefore cost no more than short ones.
    """
    bwt = np.concatenate(shards)
    shard_offsets = lengths_to_offsets([len(shard) for shard in shards])
    last_to_first = np.concatenate(
        [
            offset + _invert_permutation(np.argsort(shard, kind="stable"))
            for offset, shard in zip(shard_offsets, shards)
        ]
    )

    # The first pass sorts all rows by one symbol. Terminators sort first and never move again.
    order = np.argsort(bwt, kind="stable")
    rows = last_to_first.take(order)
    symbols = bwt.take(order)
    is_block_start = group_start_mask(symbols) | (symbols == 0)
    lcp = np.where(is_block_start, 0, depth).astype(np.min_scalar_type(depth))
    position_by_row = _invert_permutation(rows)

    for prefix_length in range(1, depth):
        symbols = bwt.take(rows)
        order = np.argsort(symbols, kind="stable")[
            len(rows) - np.count_nonzero(symbols) :
        ]
        source_blocks = np.cumsum(is_block_start, dtype=np.int32).take(order)
        # The LF-mapped rows form complete blocks and are only permuted within those blocks.
        rows = last_to_first.take(rows.take(order))
        position_by_row[rows] = positions = np.sort(position_by_row.take(rows))
        was_block_start = lcp.take(positions) < depth
        splits = np.flatnonzero(group_start_mask(source_blocks) & ~was_block_start)
        if not len(splits):
            break
        lcp[positions.take(splits)] = prefix_length
        active = _expand_to_blocks(splits, was_block_start)
        rows = rows.take(active)
        is_block_start = lcp.take(positions[active]) < depth
    return _invert_permutation(position_by_row), lcp


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _expand_to_blocks(positions: np.ndarray, is_block_start: np.ndarray) -> np.ndarray:
    """Return every position in the blocks that contain any of ``positions``."""
    block_ids = np.cumsum(is_block_start)
    is_selected = np.zeros(block_ids[-1] + 1, bool)
    is_selected[block_ids.take(positions)] = True
    return np.flatnonzero(is_selected.take(block_ids))


def has_earlier_occurrence(
    symbols: np.ndarray, length: int, shard_size: int
) -> np.ndarray:
    """Flag each position whose substring of ``length`` symbols also occurs at an earlier one."""
    string_starts = np.flatnonzero(np.roll(symbols, 1) == 0)
    shard_offsets = string_starts[group_start_mask(string_starts // shard_size)]
    shards = np.split(symbols, shard_offsets[1:])
    suffix_arrays = [build_suffix_array(shard) for shard in shards]
    transforms = [shard[order - 1] for shard, order in zip(shards, suffix_arrays)]

    interleave, lcp = merge_transforms(transforms, length)
    positions = np.concatenate(
        [offset + order for offset, order in zip(shard_offsets, suffix_arrays)]
    )[interleave]
    interval_starts = np.flatnonzero(lcp < length)
    is_repeated = np.ones(len(symbols), bool)
    is_repeated[np.minimum.reduceat(positions, interval_starts)] = False
    return is_repeated
