"""Best-fit packing of documents into training sequences, splitting only oversized documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitloom.llm.batches import binary_array, lengths_to_offsets, concat_ranges
from visitloom.llm.bpe import Encoder, sanitize_texts
from visitloom.llm.packing_plan import Layout, plan_layouts
from visitloom.llm.vocabulary import Vocabulary
from visitloom.operators.rows import get_shuffle_partitions
from visitloom.storage import materialize

_SALT_BUCKET_ROWS = 64


def tokenize_and_split(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``. Only a document's
    first piece can be shorter than ``capacity``. Null or empty text yields just ``eos_id``. Each
    row is treated as a separate document, even if its id is null or duplicated.
    """
    encoder = Encoder(vocabulary)

    def split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in encoder.encode(batches):
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            row_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_idx = concat_ranges(0 * piece_counts, piece_counts)
            end = (
                token_counts[row_idx]
                - (piece_counts[row_idx] - 1 - piece_idx) * capacity
            )
            start = np.maximum(end - capacity, 0)
            ids_with_eos = np.insert(ids, offsets[1:], eos_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": binary_array(ids_with_eos, lengths_to_offsets(end - start)),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return sanitize_texts(documents).mapInArrow(split_documents, schema)


def pack_pieces(pieces: DataFrame, capacity: int = 2048, groups: int = 64) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` based on its ``length``.

    Only the length histogram is collected to the driver; see ``packing_plan``. The n-th piece of
    each length is assigned to the n-th planned slot for that length. Other columns are preserved,
    and duplicate rows each get their own slot. Empty input produces empty output.

    Raises:
        ValueError: If a length is null or not between 1 and ``capacity``.
    """
    materialized = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"),
            "length",
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every length must be from 1 to {capacity}")

    # Safe to broadcast: the plan has only a few rows per length, regardless of the piece count.
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_layouts(histogram, capacity, groups))
    )
    return (
        _index_within_length(materialized)
        .join(F.broadcast(slots), "length")
        .filter("number >= first_number and number < end_number")
        .selectExpr(
            "row.*",
            "first_sequence + (number - first_number) div per_sequence as sequence_id",
            "first_offset + (number - first_number) % per_sequence * length as offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids``, plus ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("n_tokens"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "aggregate(parts, x'', (ids, part) -> concat(ids, part.ids)) as ids",
            "parts.doc_id as doc_ids",
            "parts.offset as offsets",
        )
    )


def _index_within_length(pieces: DataFrame) -> DataFrame:
    """Assign a zero-based index within each length, salting the partition key to avoid skew."""
    salt = F.pmod(
        F.xxhash64(F.expr(f"serial div {_SALT_BUCKET_ROWS}")),
        F.lit(get_shuffle_partitions(pieces)),
    )
    salted = pieces.withColumn("lane", salt)
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    buckets = salted.groupBy("length", "lane").count()
    buckets = buckets.select("length", "lane", bucket_offset.alias("earlier"))
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("serial")) - 1
    )
    indexed = salted.withColumn("within", index_in_bucket).join(
        buckets, ["length", "lane"]
    )
    return indexed.selectExpr("row", "length", "earlier + within as number")


def _build_slot_table(layouts: list[Layout]) -> pa.Table:
    """Map piece index ranges to sequences and offsets, with one row per layout and length."""
    rows, next_index, sequence_id = [], Counter(), 0
    for layout in layouts:
        offset = 0
        for length, per_sequence in layout.pieces.items():
            first_index = next_index[length]
            next_index[length] += per_sequence * layout.sequences
            rows.append(
                (
                    length,
                    first_index,
                    next_index[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += layout.sequences
    column_names = "length first_number end_number per_sequence first_sequence first_offset".split()
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )
