"""Test BPE encoding against reference tokenizer libraries, and encode/decode round trips."""

import base64
import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import to_multiset, documents, make_edge_case_rows, generate_text
from visitloom.llm import bpe, queries
from visitloom.llm.batches import byte_view
from visitloom.llm.pretokenizer import Pretokenizer
from visitloom.llm.vocabulary import Vocabulary, resolve_tokenizer_path

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRETOKENIZER = Pretokenizer()
EDGE_CASE_TEXTS = [
    "I'll say they've ''sold 's 'S it'd'll!'t   <|endoftext|> 12,345.6 \n\n x y\x1c z  ",
    "日本語のテキスト ½ Ⅷ é é 👩‍👩‍👧",
    "a" * 5000 + " " * 300 + "=" * 1000 + generate_text(1, 300).replace(" ", ""),
    generate_text(2, 250_000),
    "".join(
        chr(code_point) + "a1"[code_point % 2]
        for code_point in range(0xE000, 0x20000, 7)
    ),
]


def load_reference_encoding(name):
    lines = map(bytes.split, resolve_tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=500, deadline=None, database=None)
@given(
    strategies.lists(strategies.text("'' \n\t stremvldA1é!😀", max_size=12), min_size=1)
)
def test_pretokenizer_matches_reference_regex(texts):
    data, offsets = byte_view(pa.array(texts))
    bounds = pairwise(PRETOKENIZER.piece_offsets(data, offsets))
    pieces = [str(data[start:end], "utf-8") for start, end in bounds]
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]


@pytest.mark.parametrize("name", [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    rows = [*enumerate(EDGE_CASE_TEXTS), *make_edge_case_rows("It's here")]
    vocabulary = Vocabulary.from_ranks(resolve_tokenizer_path(name))
    reference = load_reference_encoding(name)
    encoded_df = bpe.encode(documents(spark, rows), vocabulary)
    assert to_multiset(
        encoded_df.select("doc_id", "ids", bpe.decode("ids", vocabulary))
    ) == to_multiset(
        (
            doc_id,
            pack_token_ids(reference.encode_ordinary(text or "")),
            (text or "").encode(),
        )
        for doc_id, text in rows
    )


def test_offsets_map_token_range_to_source_bytes(spark):
    text = EDGE_CASE_TEXTS[1]
    vocabulary = Vocabulary.from_ranks(resolve_tokenizer_path(queries.RANKS_FILE))
    encoded_df = bpe.encode(
        documents(spark, [(1, "first"), (2, text)]).coalesce(1), vocabulary
    )
    decoded_slice_col = bpe.decode(F.substring("ids", 4 * 3 + 1, 4 * 5), vocabulary)
    offsets, decoded = (
        encoded_df.filter("doc_id = 2").select("offsets", decoded_slice_col).first()
    )
    offsets = np.frombuffer(offsets, "<u4")
    assert offsets[0] == 0 and decoded == text.encode()[offsets[3] : offsets[8]]


def test_empty_input_and_invalid_utf8(spark):
    vocabulary = Vocabulary.from_ranks(resolve_tokenizer_path(queries.RANKS_FILE))
    assert bpe.encode(documents(spark, []), vocabulary).isEmpty()
    # Synthetic text with a deliberately invalid UTF-8 byte.
    encoded_df = bpe.encode(
        spark.sql("select 1 as doc_id, string(x'61ff62') as text"), vocabulary
    )
    assert encoded_df.select(bpe.decode("ids", vocabulary)).first()[0] == "a�b".encode()


def test_tokenizer_json_encoding_matches_huggingface():
    path = resolve_tokenizer_path(queries.TOKENIZER_FILE)
    reference = Tokenizer.from_file(str(path))
    reference.encode_special_tokens = True
    encoder = bpe.Encoder(Vocabulary.from_tokenizer_json(path))
    for batch, ids, bounds in encoder.encode(
        [pa.record_batch({"text": EDGE_CASE_TEXTS})]
    ):
        for text, token_ids in zip(
            batch["text"].to_pylist(), np.split(ids, bounds[1:-1]), strict=True
        ):
            assert (
                token_ids.tolist()
                == reference.encode(text, add_special_tokens=False).ids
            )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.from_tokenizer_json(resolve_tokenizer_path("word_bpe_49k.json"))


def test_query_hashes_every_document(spark, sample):
    reference = load_reference_encoding(queries.RANKS_FILE)
    expected = []
    for row in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        ids = reference.encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert to_multiset(queries.token_round_trips(spark, sample)) == to_multiset(
        expected
    )
