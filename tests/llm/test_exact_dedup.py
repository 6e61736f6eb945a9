"""Test that the tree merge finds the same duplicate groups as grouping by text."""

import pyarrow as pa
import pytest

from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    run_sql,
    table,
)
from visitloom.llm import queries, sql
from visitloom.llm.corpus import read_table
from visitloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)

ROWS = [
    *((n, generate_text(n % 150 if n % 3 else 0, 5)) for n in range(600)),
    *enumerate(["ÉCOLE", "École", "école", "K", "K", "k", "İ", "i"], start=700),
    *enumerate([generate_text(1, 100_000) + suffix for suffix in "aAb"], start=800),
    *make_edge_case_rows("Twice"),
]


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 8), (13, 2), (13, 5)])
def test_groups_are_independent_of_partitioning_and_fan_in(spark, partitions, fan_in):
    docs = documents(spark, ROWS).repartition(partitions)
    result_df = find_exact_duplicates(
        docs, "largest", True, fan_in=fan_in, block_entries=8
    )
    assert to_multiset(result_df) == to_multiset(
        run_sql(sql.EXACT_DUPLICATE_GROUPS, documents=docs)
    )


def test_default_is_case_sensitive_and_keeps_smallest_id(spark):
    docs = documents(spark, [(3, "a"), (None, "a"), (2, "a"), (1, "A"), (None, "b")])
    assert to_multiset(find_exact_duplicates(docs).drop("text_sha256")) == to_multiset(
        [(3, 2, 3, False), (None, 2, 3, False), (2, 2, 3, True), (1, 1, 1, True)]
        + [(None, None, 1, True)]
    )


def test_hash_collisions_are_resolved_at_every_merge_level(spark):
    leaf_runs_df = table(
        spark,
        [
            (run, 7, sha, 10 - run, 1)
            for run in range(4)
            for sha in (b"x", b"y", bytes([run]))
        ],
        run=pa.int32(),
        digest=pa.int64(),
        sha=pa.binary(),
        rank=pa.int64(),
        copies=pa.int64(),
    )
    assert to_multiset(
        merge_runs(leaf_runs_df, runs=4, longest=3, fan_in=2, block_entries=2)
    ) == to_multiset(
        [(b"x", 7, 4), (b"y", 7, 4), *((bytes([run]), 10 - run, 1) for run in range(4))]
    )


def test_dedup_keeps_one_full_row_per_text(spark, as_if_large):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    texts = [row.text or "" for row in deduped_df.collect()]
    assert sorted(texts) == sorted({text or "" for _, text in ROWS})


def test_dedup_keeps_one_row_when_case_variants_share_an_id(spark):
    rows = [(1, "ab"), (2, "Ab"), (2, "aB"), (2, "aB"), (None, "C"), (None, "c")]
    deduped_df = drop_exact_duplicates(
        documents(spark, rows), "largest", ignore_ascii_case=True
    )
    assert to_multiset(deduped_df.selectExpr("doc_id", "lower(text)")) == to_multiset(
        [(2, "ab"), (None, "c")]
    )


def test_dedup_scans_input_once_when_retained_rows_are_unique(spark, tmp_path):
    documents(spark, [(1, "a"), (2, "a"), (2, "a"), (3, "b")]).write.parquet(
        f"{tmp_path}/in"
    )
    deduped_df = drop_exact_duplicates(spark.read.parquet(f"{tmp_path}/in"))
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset([(1,), (3,)])
    assert "Union" not in deduped_df._jdf.queryExecution().optimizedPlan().toString()


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample):
    expected = run_sql(
        sql.EXACT_DUPLICATE_GROUPS, documents=read_table(spark, sample, "documents")
    )
    assert to_multiset(queries.exact_duplicate_groups(spark, sample)) == to_multiset(
        expected
    )
