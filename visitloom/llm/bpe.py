"""Byte-level BPE encoding and decoding. Neither needs a shuffle.

Token ids and offsets are binary columns of little-endian unsigned 32-bit integers. This matches the
layout of training shards and can be read with ``numpy.frombuffer(value, "<u4")``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitloom.llm.batches import (
    binary_array,
    byte_view,
    limit_arrow_batch_size,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
)
from visitloom.llm.corpus import select_texts
from visitloom.llm.pretokenizer import Pretokenizer
from visitloom.llm.vocabulary import Vocabulary

_MAX_CACHED_PIECES = 200_000
_MAX_CACHED_PIECE_BYTES = 128
_CHUNK_BYTES = 1 << 20


class Encoder:
    """Per-task BPE encoder with a bounded cache of merge results for pretokenized pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self._pretokenizer = Pretokenizer()
        self._vocabulary = vocabulary
        self._cache: dict[bytes, bytes] = {}

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Encode ``text``, yielding each chunk with its flattened token ids and row offsets."""
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                data, text_offsets = byte_view(batch["text"][rows])
                piece_offsets = self._pretokenizer.piece_offsets(data, text_offsets)
                pieces = binary_array(data, piece_offsets).dictionary_encode()
                packed_ids, packed_offsets = byte_view(
                    self._ids_of(pieces.dictionary).take(pieces.indices)
                )
                first_pieces = np.searchsorted(piece_offsets, text_offsets)
                yield batch[rows], packed_ids.view("<u4"), packed_offsets[
                    first_pieces
                ] // 4

    def _ids_of(self, unique_pieces: pa.Array) -> pa.Array:
        if len(self._cache) > _MAX_CACHED_PIECES:
            self._cache.clear()
        pieces = unique_pieces.to_numpy(zero_copy_only=False)
        packed_ids = np.array(list(map(self._cache.get, pieces)), object)
        is_cache_miss = ~packed_ids.astype(bool)
        merged = self._vocabulary.merge(pieces[is_cache_miss])
        packed_ids[is_cache_miss] = np.array(
            list(map(merged.get, pieces[is_cache_miss])), object
        )
        self._cache.update(
            item for item in merged.items() if len(item[0]) <= _MAX_CACHED_PIECE_BYTES
        )
        return pa.array(packed_ids, pa.binary())


def sanitize_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``; null text becomes empty and invalid UTF-8 becomes U+FFFD."""
    return limit_arrow_batch_size(select_texts(documents)).withColumn(
        "text", F.make_valid_utf8("text")
    )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``n_tokens``, ``ids`` and per-token byte ``offsets``.

    Returns one row per input row, even for null or duplicate ids. Null or empty text has no tokens.
    Special token strings are encoded as ordinary text. Task memory scales with the longest text.
    """
    encoder = Encoder(vocabulary)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, ids, row_offsets in encoder.encode(batches):
            counts = np.diff(row_offsets)
            starts = lengths_to_offsets(vocabulary.token_lengths[ids])
            byte_offsets = (
                starts[:-1] - np.repeat(starts[row_offsets[:-1]], counts)
            ).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": counts,
                    "ids": binary_array(ids, row_offsets),
                    "offsets": binary_array(byte_offsets, row_offsets),
                }
            )

    schema = "doc_id long, n_tokens long, ids binary, offsets binary"
    return sanitize_texts(documents).mapInArrow(encode_batches, schema)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Null decodes to empty bytes, and an unknown id fails the job.

    The result is binary because a token range may start or end mid-character. Tokens ``i`` up to
    ``j`` of a document decode to its bytes from ``offsets[i]`` up to ``offsets[j]``.
    """

    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        decoded = [pa.array([], pa.binary())]
        for rows in iter_chunk_slices(packed_ids):
            data, row_offsets = byte_view(packed_ids[rows])
            tokens = data.view("<u4")
            lengths = vocabulary.token_lengths[tokens]
            text = vocabulary.token_bytes[
                concat_ranges(vocabulary.token_starts[tokens], lengths)
            ]
            decoded.append(
                binary_array(text, lengths_to_offsets(lengths)[row_offsets // 4])
            )
        return pa.concat_arrays(decoded)

    return F.arrow_udf(decode_batch, "binary")(F.coalesce(ids, F.lit(b"")))
