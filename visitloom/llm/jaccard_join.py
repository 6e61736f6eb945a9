"""A self-join on the Jaccard similarity of word n-grams, with Bayesian candidate pruning.

MinHash LSH banding generates candidate pairs. Following Satuluri and Parthasarathy, "Bayesian
Locality Sensitive Hashing for Fast Similarity Search" (2012), signatures are then compared
incrementally, and a pair is pruned once its posterior probability of meeting the threshold falls
below a tolerance. Texts are fetched only for the remaining pairs, to compute exact similarity.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.llm.batches import (
    binary_array,
    byte_view,
    group_start_mask,
    limit_arrow_batch_size,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    iter_group_slices,
    rebatch_by_group,
)
from visitloom.llm.collisions import (
    LINKS_SCHEMA,
    MAX_TABLES,
    assign_components,
    compare_candidate_pairs,
    deduplicate_by_digest,
    iter_batch_slices,
    summarize_links,
)
from visitloom.llm.corpus import ROW_KEY, keep_one_per_group, select_keyed_texts
from visitloom.llm.hashing import RangeHasher, hash_rows, mix64, split_words
from visitloom.operators.joins import broadcast_if_small
from visitloom.operators.rows import first_per_key, repartition_for_fanout
from visitloom.storage import Keep, materialize, scratch_tables

_NUM_HASHES = 256
_HASHES_PER_STEP = 32
# Number of shingles that adds one to a document's weight when sizing tiles.
_SHINGLES_PER_BATCH = 2000


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity and recall settings for near-duplicate detection.

    Attributes:
        words: Shingle size in words. Text is lowercased and split on ASCII whitespace.
        threshold: Minimum Jaccard similarity between shingle sets for two texts to be linked.
        tolerance: Posterior probability below which a pair is pruned. Also bounds the false
            negative rate of LSH banding for a pair exactly at the threshold.
        part_size: Number of documents on each side of a tile when a large bucket is split.
    """

    words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6
    part_size: int = 256

    def __post_init__(self) -> None:
        if not (self.words > 0 and 0 < self.threshold < 1 and 0 < self.tolerance < 1):
            raise ValueError(
                "words must be positive, and threshold and tolerance between 0 and 1"
            )

    def banding(self) -> tuple[int, int]:
        """Return the most selective band count and width that satisfy the tolerance."""
        for band_width in range(8, 0, -1):
            num_bands = math.ceil(
                math.log(self.tolerance) / math.log1p(-(self.threshold**band_width))
            )
            if num_bands <= min(MAX_TABLES, _NUM_HASHES // band_width):
                return num_bands, band_width
        raise ValueError("the threshold is too low for this tolerance")

    def least_matches(self, num_compared: int) -> int:
        """Return the minimum matches among ``num_compared`` hashes for a pair to avoid pruning.

        Under a uniform prior, the similarity after m matches in n is Beta(m + 1, n - m + 1). Its
        mass above the threshold t is the chance of at most m successes in n + 1 trials at rate t.
        """
        trials, rate = num_compared + 1, self.threshold
        posteriors = accumulate(
            math.comb(trials, m) * rate**m * (1 - rate) ** (trials - m)
            for m in range(trials)
        )
        return sum(posterior < self.tolerance for posterior in posteriors)


def find_near_duplicates(
    documents: DataFrame, settings: JaccardSettings | None = None
) -> DataFrame:
    """Cluster near-duplicate documents and choose which id to keep in each cluster.

    Returns one row per input row: ``doc_id``, ``class_id``, ``n_links`` and ``kept``. Empty input
    returns an empty result.

    ``n_links`` counts the other rows that meet the similarity threshold, including identical texts
    and duplicate rows. Clusters are the connected components of these links. ``class_id`` is the
    cluster's smallest id (nulls last), which is the one kept. A text shorter than the shingle size
    forms one shingle. Null or blank text has no shingles and no links. Texts are never truncated.
    """
    with scratch_tables(documents.sparkSession) as persist:
        return materialize(
            _classify(documents, settings or JaccardSettings(), persist).drop(*ROW_KEY)
        )


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardSettings | None = None
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from ``find_near_duplicates``."""
    with scratch_tables(documents.sparkSession) as persist:
        clusters = _classify(documents, settings or JaccardSettings(), persist)
        return keep_one_per_group(documents, clusters.filter("n_links > 0"))


def _classify(
    documents: DataFrame, settings: JaccardSettings, persist: Keep
) -> DataFrame:
    texts = limit_arrow_batch_size(select_keyed_texts(documents)).withColumn(
        "text", F.make_valid_utf8("text")
    )
    signatures = persist(_compute_minhash_signatures(texts, settings))
    nodes = persist(deduplicate_by_digest(signatures, "bulk", "keys", "signature"))
    candidates = persist(_prune_candidates(nodes.drop("digest"), settings))
    links = persist(_verify_candidates(candidates, texts, settings, persist))
    return assign_components(signatures, nodes, links).selectExpr(
        "member.*",
        "smallest.doc_id as class_id",
        "n_links",
        "member <=> smallest as kept",
    )


def _hash_shingles(
    texts: pa.Array, shingle_size: int, hasher: RangeHasher
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles in text order, and each text's offsets into them."""
    words = split_words(pc.utf8_lower(texts))
    word_hashes = mix64(hasher.load(words.data).between(words.starts, words.ends))
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    text_ends = np.repeat(words.offsets[1:], shingle_counts)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        word_hash = word_hashes.take(starts + offset, mode="clip")
        shingles = mix64(shingles + word_hash * (starts + offset < text_ends))
    return shingles, lengths_to_offsets(shingle_counts)


def _compute_minhash_signatures(
    texts: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Compute each text's LSH band ``keys`` and a ``signature`` of one byte per MinHash value."""
    num_bands, band_width = settings.banding()
    multipliers = (
        np.random.default_rng(0).integers(1 << 32, size=_NUM_HASHES, dtype=np.uint32)
        | 1
    )

    def sketch_batch(batch: pa.RecordBatch, hasher: RangeHasher) -> pa.RecordBatch:
        shingles, offsets = _hash_shingles(batch["text"], settings.words, hasher)
        counts = np.diff(offsets)
        values = shingles.astype(np.uint32)
        starts = offsets[:-1][counts > 0]
        minhashes = np.zeros((len(counts), _NUM_HASHES), np.uint32)
        minima = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ]
        minhashes[counts > 0] = np.transpose(minima)
        keys = hash_rows(
            minhashes[:, -num_bands * band_width :].reshape(-1, num_bands, band_width),
            np.arange(num_bands),
        )
        digests = [
            (
                hashlib.blake2b(doc_shingles, digest_size=16).digest()
                if len(doc_shingles)
                else None
            )
            for doc_shingles in np.split(shingles, offsets[1:-1])
        ]
        row_offsets = np.arange(len(counts) + 1)
        return pa.record_batch(
            {
                "member": batch["member"],
                "digest": pa.array(digests, pa.binary()),
                "bulk": 1 + counts // _SHINGLES_PER_BATCH,
                "keys": pa.ListArray.from_arrays(row_offsets * num_bands, keys.ravel()),
                "signature": binary_array(
                    minhashes.astype(np.uint8).ravel(), row_offsets * _NUM_HASHES
                ),
            }
        )

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            yield from (
                sketch_batch(batch[rows], hasher)
                for rows in iter_chunk_slices(batch["text"])
            )

    members = texts.select(F.struct(*ROW_KEY, "doc_id").alias("member"), "text")
    schema = "digest binary, bulk long, keys array<long>, signature binary"
    return members.mapInArrow(
        sketch_batches, f"{members.drop('text').schema.toDDL()}, {schema}"
    )


def _prune_candidates(nodes: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Prune candidate pairs by comparing their signatures.

    Returns the documents of each ``tile`` that belong to a remaining pair. Each pair is listed in
    the ``partners`` of its left document.
    """
    steps = range(_HASHES_PER_STEP, _NUM_HASHES + 1, _HASHES_PER_STEP)
    min_matches = {
        num_compared: settings.least_matches(num_compared) for num_compared in steps
    }
    passthrough_cols = ["tile", "node", "copies", *ROW_KEY]

    def prune_tile(
        tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> pa.RecordBatch:
        signatures = byte_view(tile["signature"])[0].reshape(tile.num_rows, _NUM_HASHES)
        pair_indices = np.concatenate(
            [
                rows.start
                + filter_candidate_pairs(
                    signatures, left[rows], right[rows], min_matches
                )
                for rows in iter_batch_slices(len(left), _HASHES_PER_STEP)
            ]
        )
        left, right = left[pair_indices], right[pair_indices]
        doc_indices = np.union1d(left, right)
        offsets = np.append(np.searchsorted(left, doc_indices), len(left))
        partners = pa.ListArray.from_arrays(offsets, tile["node"].take(right))
        return (
            tile.select(passthrough_cols)
            .take(doc_indices)
            .append_column("partners", partners)
        )

    nodes = nodes.select("*", "member.*").drop("member", "doc_id")
    schema = ", ".join(
        [*(f"{name} long" for name in passthrough_cols), "partners array<long>"]
    )
    return compare_candidate_pairs(nodes, prune_tile, schema, settings.part_size)


def filter_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_matches: dict[int, int],
) -> np.ndarray:
    """Return the indices of the pairs that have enough matching hashes at every step.

    ``min_matches`` maps the number of hashes compared so far to the number that must match.
    """
    pair_indices = np.arange(len(left))
    matches = np.zeros(len(left), np.int64)
    start = 0
    for end, required in min_matches.items():
        values = signatures[:, start:end]
        matches += np.count_nonzero(
            values[left[pair_indices]] == values[right[pair_indices]], axis=1
        )
        pair_indices = pair_indices[matches >= required]
        matches = matches[matches >= required]
        start = end
    return pair_indices


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, settings: JaccardSettings, persist: Keep
) -> DataFrame:
    """Join candidates to their texts and link pairs whose exact similarity meets the threshold."""

    def verify_tile(
        tile: pa.RecordBatch, shingle_sets: list[np.ndarray]
    ) -> pa.RecordBatch:
        left = pc.list_parent_indices(tile["partners"]).to_numpy()
        right = np.searchsorted(
            tile["node"].to_numpy(), tile["partners"].flatten().to_numpy()
        )
        is_similar = (
            _compute_jaccard_similarities(shingle_sets, left, right)
            >= settings.threshold
        )
        return summarize_links(tile, left[is_similar], right[is_similar])

    def verify_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch, group_starts in rebatch_by_group(batches, ["tile"]):
            shingle_sets = []
            for rows in iter_chunk_slices(batch["text"]):
                shingles, offsets = _hash_shingles(
                    batch["text"][rows], settings.words, hasher
                )
                shingle_sets += map(_sorted_unique, np.split(shingles, offsets[1:-1]))
            tile_slices = iter_group_slices(group_starts)
            yield pa.concat_batches(
                [verify_tile(batch[rows], shingle_sets[rows]) for rows in tile_slices]
            )

    candidate_keys = broadcast_if_small(persist(candidates.select(*ROW_KEY).distinct()))
    texts = first_per_key(
        texts.join(candidate_keys, ROW_KEY, "left_semi"), ROW_KEY, ["doc_id"]
    )
    tiles = candidates.join(texts, ROW_KEY).select(
        "tile", "node", "copies", "partners", "text"
    )
    tiles = repartition_for_fanout(tiles, "tile").sortWithinPartitions("tile", "node")
    return tiles.mapInArrow(verify_tiles, LINKS_SCHEMA)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[group_start_mask(values)]


def _compute_jaccard_similarities(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard similarity of pairs of sets, using bitsets over shared elements."""
    sizes = np.array([len(elements) for elements in sets])
    _, element_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[element_ids] > 1
    bit_indices = np.cumsum(frequencies > 1, dtype=np.uint64)[element_ids[is_shared]]
    set_indices = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    bitsets = np.zeros(
        (len(sets), int(bit_indices.max(initial=0)) // 64 + 1), np.uint64
    )
    np.add.at(
        bitsets, (set_indices, bit_indices >> 6), np.uint64(1) << (bit_indices & 63)
    )

    intersection_sizes = np.zeros(len(left), np.int64)
    for rows in iter_batch_slices(len(left), bitsets.shape[1] * 8):
        intersection_sizes[rows] = np.bitwise_count(
            bitsets[left[rows]] & bitsets[right[rows]]
        ).sum(axis=1)
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
