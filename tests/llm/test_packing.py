"""Test that packing preserves all tokens, leaves no gaps, and uses a near-optimal sequence count."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)
from visitloom.llm import queries
from visitloom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from visitloom.llm.packing_plan import (
    plan_layouts,
    round_up_in_groups,
    solve_configurations,
)
from visitloom.llm.vocabulary import Vocabulary, resolve_tokenizer_path


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_tokenizer_json(
        resolve_tokenizer_path(queries.TOKENIZER_FILE)
    )


def compute_expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(queries.TOKENIZER_FILE)))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def count_gapless_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_groups_have_equal_cardinality_and_round_up():
    rounded = round_up_in_groups({90: 1, 80: 3, 70: 1, 60: 1, 50: 2}, groups=4)
    assert rounded == {90: 2, 80: 2, 70: 2, 50: 2}


def test_configuration_solver_beats_best_fit_worst_case():
    # Best-fit decreasing needs 11/9 of the optimal number of sequences on this input.
    histogram = {510: 6000, 270: 6000, 260: 6000, 230: 12000}
    assert sum(
        count for _, count in solve_configurations(histogram, 1000)
    ) == pytest.approx(9000)
    assert (
        sum(layout.sequences for layout in plan_layouts(histogram, 1000, groups=50))
        <= 9002
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    strategies.dictionaries(strategies.integers(1, 40), strategies.integers(1, 10**11)),
    strategies.integers(1, 12),
)
def test_plan_assigns_every_piece_exactly_once(histogram, num_groups):
    assigned_counts = Counter()
    for piece_counts, num_sequences, free_capacity in plan_layouts(
        histogram, 40, num_groups
    ):
        assert (
            num_sequences > 0
            and 0 <= free_capacity == 40 - sum(piece_counts.elements()) < 40
        )
        assigned_counts.update(
            {length: count * num_sequences for length, count in piece_counts.items()}
        )
    assert assigned_counts == histogram


def test_edge_case_rows_are_split_packed_and_assembled(spark, vocabulary):
    rows = (
        [(n, generate_text(n, n % 40)) for n in range(200)]
        + [(500, generate_text(0, 20_000))]
        + make_edge_case_rows("Hi")
    )
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, rows), vocabulary, capacity=64), capacity=64
    )
    pieces = packed_df.collect()
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(
        compute_expected_pieces(rows, 64)
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_gapless_sequences(pieces, 64)
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )


def test_handles_skewed_lengths_and_conflicting_columns(spark):
    df = table(
        spark,
        [(3, 1, 1)] * 3000,
        length=pa.int64(),
        serial=pa.int64(),
        offset=pa.int64(),
    )
    packed_df = pack_pieces(df, capacity=10)
    assert packed_df.columns == ["length", "serial", "sequence_id", "offset"]
    assert count_gapless_sequences(packed_df.collect(), 10) == 1000


def test_empty_input_and_invalid_lengths(spark, vocabulary):
    assert pack_pieces(tokenize_and_split(documents(spark, []), vocabulary)).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(table(spark, [(11,), (None,)], length=pa.int64()), capacity=10)


def test_query_is_within_one_percent_of_lower_bound(spark, sample):
    rows = pq.read_table(
        f"{sample}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    expected = compute_expected_pieces((row.values() for row in rows), 2048)
    pieces = queries.packed_pieces(spark, sample).collect()
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    lower_bound = math.ceil(sum(piece.length for piece in pieces) / 2048)
    assert count_gapless_sequences(pieces, 2048) <= 1.01 * lower_bound
