"""Find near-duplicate embeddings using Euclidean p-stable LSH and exact cosine similarity checks.

Unit vectors with a cosine similarity of at least c are at most sqrt(2 - 2c) apart. As in Datar et
al., "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions" (2004), each hash table
buckets them by several Gaussian projections, quantized to cells a few times that distance wide.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.llm.batches import limit_arrow_batch_size
from visitloom.llm.collisions import (
    LINKS_SCHEMA,
    MAX_TABLES,
    assign_components,
    compare_candidate_pairs,
    deduplicate_by_digest,
    iter_batch_slices,
    summarize_links,
)
from visitloom.llm.hashing import hash_rows
from visitloom.storage import materialize, scratch_tables

_IS_COMPARABLE = """label is not null
    and forall(embedding, x -> nvl(abs(x) < double('inf'), false))
    and exists(embedding, x -> x != 0)"""


@dataclass(frozen=True)
class ProjectionSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        threshold: Minimum cosine similarity for linking two vectors.
        miss_rate: False negative rate for pairs exactly at the threshold; determines the number
            of tables. The rate is much lower for more similar pairs.
        projections: Projections per table. Higher values produce fewer false positive candidates.
        cell_width: Quantization cell width, as a multiple of the distance at the threshold.
        part_size: Number of vectors per tile side when a large bucket is split.
    """

    threshold: float = 0.98
    miss_rate: float = 1e-3
    projections: int = 12
    cell_width: float = 5.0
    part_size: int = 256

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must be between 0 and 1")
        if self.tables() > MAX_TABLES:
            raise ValueError(f"that takes over {MAX_TABLES} tables; use wider cells")

    def tables(self) -> int:
        """Return the number of hash tables needed to achieve ``miss_rate``."""
        width = self.cell_width
        boundary_prob = math.sqrt(2 / math.pi) / width * (1 - math.exp(-(width**2) / 2))
        collision_prob = math.erf(width / math.sqrt(2)) - boundary_prob
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(collision_prob**self.projections))
        )

    def bucket_keys(
        self, unit_vectors: np.ndarray, block_keys: np.ndarray
    ) -> np.ndarray:
        """Compute each unit vector's bucket key per table. Different blocks share no buckets."""
        rng = np.random.default_rng(0)
        shape = (self.tables(), self.projections)
        width = self.cell_width * math.sqrt(2 - 2 * self.threshold)
        shifts = rng.random(shape)
        directions = rng.standard_normal((unit_vectors.shape[1], *shape)) / width
        cells = np.floor(np.tensordot(unit_vectors, directions, 1) + shifts).astype(
            np.int64
        )
        return hash_rows(cells, block_keys[:, None] ^ np.arange(shape[0]))


def find_embedding_duplicates(
    embeddings: DataFrame, settings: ProjectionSettings | None = None
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each input row.

    Two rows can link only if they have the same non-null ``label`` and ``embedding`` dimension.
    Vectors that are null, empty or all zero, or contain null or non-finite values, are never
    linked. Identical vectors and duplicate rows link to each other. A component's id is its
    smallest non-null ``vec_id``, and the rows with that id are kept. Other columns are ignored.
    """
    settings = settings or ProjectionSettings()
    num_tables = settings.tables()

    def compute_bucket_keys(vectors: pa.Array, block_keys: pa.Array) -> pa.Array:
        keys = np.empty((len(vectors), num_tables), np.int64)
        for rows in iter_batch_slices(
            len(vectors), 8 * num_tables * settings.projections
        ):
            keys[rows] = settings.bucket_keys(
                _normalize_vectors(vectors[rows]), block_keys[rows].to_numpy()
            )
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * num_tables, keys.ravel()
        )

    def link_similar_pairs(
        tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> pa.RecordBatch:
        unit_vectors = _normalize_vectors(tile["embedding"])
        block_keys = tile["block"].to_numpy()
        is_match = block_keys[left] == block_keys[right]
        for rows in iter_batch_slices(len(left), 32 * unit_vectors.shape[1]):
            similarities = np.einsum(
                "ij,ij->i", unit_vectors[left[rows]], unit_vectors[right[rows]]
            )
            is_match[rows] &= similarities >= settings.threshold
        return summarize_links(tile, left[is_match], right[is_match])

    digest_cols = [F.col("label"), F.size("embedding"), F.col("embedding")]
    digest = F.struct(F.xxhash64(*digest_cols), F.xxhash64(F.lit(1), *digest_cols))
    hashed_rows = limit_arrow_batch_size(embeddings).select(
        F.col("vec_id").alias("member"),
        F.when(F.expr(_IS_COMPARABLE), digest).alias("digest"),
        F.xxhash64(*digest_cols[:2]).alias("block"),
        "embedding",
    )
    with scratch_tables(embeddings.sparkSession) as persist:
        keys = F.arrow_udf(compute_bucket_keys, "array<long>")("embedding", "block")
        items = persist(
            deduplicate_by_digest(hashed_rows, "block", "embedding").withColumn(
                "keys", keys
            )
        )
        candidates = items.drop("digest", "member").withColumn("bulk", F.lit(1))
        links = persist(
            compare_candidate_pairs(
                candidates, link_similar_pairs, LINKS_SCHEMA, settings.part_size
            )
        )
        return materialize(
            assign_components(hashed_rows, items, links).selectExpr(
                "member as vec_id",
                "n_links",
                "smallest as component_id",
                "member <=> smallest as kept",
            )
        )


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision, zero-padding to the largest dimension."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
