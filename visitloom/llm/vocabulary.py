"""Byte-level BPE vocabulary with rank-based pair merging."""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd

from visitloom.llm.batches import lengths_to_offsets

_NO_MERGE = np.iinfo(np.int32).max
# Pieces up to this length use the vectorized merge; longer ones are merged one by one with a heap.
_SHORT_PIECE_BYTES = 48


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to a file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / filename


class Vocabulary:
    """Maps token ids to bytes, and token pairs to their merged token.

    Token ids also serve as merge ranks: the merge that produces the smallest id is applied first.
    """

    def __init__(self, tokens: Sequence[bytes], merges: Sequence[tuple[int, int, int]]):
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_lengths = np.array([len(token) for token in tokens])
        self.token_starts = lengths_to_offsets(self.token_lengths)[:-1]
        byte_to_id = {
            token[0]: index for index, token in enumerate(tokens) if len(token) == 1
        }
        self._byte_ids = np.array([byte_to_id[byte] for byte in range(256)])
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left * len(tokens) + right)
        self._merged = np.append(merged, _NO_MERGE)

    @classmethod
    def from_ranks(cls, path: str | Path) -> Vocabulary:
        """Load a ``.tiktoken`` file. Two tokens can merge if their concatenation has a rank."""
        fields = Path(path).read_bytes().split()
        ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        return cls(_order_tokens_by_id(ranks), merges)

    @classmethod
    def from_tokenizer_json(cls, path: str | Path) -> Vocabulary:
        """Load a plain byte-level BPE model saved by the ``tokenizers`` library.

        Raises:
            ValueError: If this encoder would not reproduce the model's token ids.
        """
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or any(
                [
                    spec["normalizer"],
                    pre_tokenizer["add_prefix_space"],
                    model.get("ignore_merges"),
                ]
            )
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE model")
        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        if (np.diff([merged for _, _, merged in merges]) <= 0).any():
            raise ValueError(
                f"the ids of {path} do not rise in the order of its merges"
            )

        # The file stores printable bytes as is, and the n-th other byte as code point 256 + n.
        unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        byte_decoder = dict(enumerate(unprintable, start=256))
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in vocab.items()
        }
        return cls(_order_tokens_by_id(ranks), merges)

    def merge(self, pieces: Sequence[bytes]) -> dict[bytes, bytes]:
        """Map each non-empty piece to its token ids, packed as little-endian uint32."""
        by_length: dict[int, list[bytes]] = {}
        encoded = {}
        for piece in pieces:
            if len(piece) > _SHORT_PIECE_BYTES:
                encoded[piece] = self._merge_long(piece)
            else:
                by_length.setdefault(len(piece), []).append(piece)

        # Batch pieces by token count. Each merge moves a piece to the batch with one token fewer.
        max_length = max(by_length, default=0)
        active_pieces, ids = np.empty(0, object), np.empty((0, max_length), np.int64)
        ranks = np.empty_like(ids)
        for width in range(max_length, 0, -1):
            new_pieces = by_length.get(width, [])
            new_ids = self._byte_ids[
                np.frombuffer(b"".join(new_pieces), np.uint8)
            ].reshape(-1, width)
            new_ranks = self._rank(new_ids, np.roll(new_ids, -1, axis=1))
            active_pieces = np.concatenate(
                [active_pieces, np.array(new_pieces, object)]
            )
            ids, ranks = np.concatenate([ids, new_ids]), np.concatenate(
                [ranks, new_ranks]
            )
            ranks[:, -1] = _NO_MERGE

            merge_idx = ranks.argmin(axis=1) + width * np.arange(len(ids))
            done = ranks.take(merge_idx) == _NO_MERGE
            packed = ids[done].astype("<u4").view(f"V{4 * width}").ravel().tolist()
            encoded.update(zip(active_pieces[done], packed, strict=True))

            merge_idx = merge_idx[~done]
            keep_mask = np.repeat(~done, width)
            keep_mask[merge_idx + 1] = False
            ids, ranks = ids.ravel(), ranks.ravel()
            ids[merge_idx] = ranks[merge_idx]
            ranks[merge_idx] = self._rank(
                ids[merge_idx], ids.take(merge_idx + 2, mode="wrap")
            )
            ranks[merge_idx - 1] = self._rank(ids[merge_idx - 1], ids[merge_idx])
            active_pieces = active_pieces[~done]
            ids, ranks = (
                array[keep_mask].reshape(len(merge_idx), width - 1)
                for array in (ids, ranks)
            )
        return encoded

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * len(self.token_lengths) + right
        return self._merged[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)

    def _merge_long(self, piece: bytes) -> bytes:
        ids = self._byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        end = len(piece)
        next_pos = list(range(1, end + 2))
        prev_pos = list(range(-1, end))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(pos: int) -> None:
            if pos >= 0 and next_pos[pos] < end:
                left, right = ids[pos], ids[next_pos[pos]]
                if (pair := left * len(self.token_lengths) + right) in self._pairs:
                    merged = int(self._merged[self._pairs.get_loc(pair)])
                    heapq.heappush(heap, (merged, pos, left, right))

        for i in range(end):
            push_candidate(i)
        while heap:
            merged, pos, left, right = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if ids[pos] == left and right_pos < end and ids[right_pos] == right:
                ids[pos], ids[right_pos] = merged, None
                next_pos[pos] = next_pos[right_pos]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return np.array([token for token in ids if token is not None], "<u4").tobytes()


def _order_tokens_by_id(ranks: dict[bytes, int]) -> list[bytes]:
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens
