"""Tests for versioned table storage and the shared checkpoint directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import assert_same_rows, collect_rows
from visitloom.storage import KeyedTable, StoredTable, materialize, scratch_tables
from visitloom.storage.files import SharedPath
from visitloom.storage.workspace import get_shared_folder


def make_key_value_df(spark, values):
    return spark.sql(f"select string(k) k, int(v) v from values {values} t(k, v)")


def test_failed_write_preserves_previous_rows_and_metadata(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "odd [name]*")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3), step=1)
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('stop'), id) id"), step=2
        )
    assert_same_rows(collect_rows(table.read()), [(0,), (1,), (2,)])
    assert table.version().notes == {"step": 1}


def test_reader_keeps_snapshot_after_table_overwrite(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id > 1"))
    assert (snapshot_df.count(), table.read().count()) == (3, 1)
    assert [
        spark.read.parquet(folder).count() for folder in table.unused_folders()
    ] == [3]


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, tmp_path
):
    def make_daily_df(values):
        return spark.sql(
            f"select make_date(2024, 1, d) day, v from values {values} t(d, v)"
        )

    table = StoredTable(spark, tmp_path / "odd [name]*", partition_by="day")
    table.replace(make_daily_df("(1, 'a'), (2, 'b'), (3, 'c'), (null, 'n')"))
    table.replace_partitions(
        make_daily_df("(2, 'B')"), [date(2024, 1, 2), date(2024, 1, 3)]
    )
    expected = [(date(2024, 1, 1), "a"), (date(2024, 1, 2), "B"), (None, "n")]
    assert_same_rows(collect_rows(table.read()), expected)
    with pytest.raises(ValueError, match="columns"):
        table.append(make_daily_df("(4, 4)"))


def test_compaction_rewrites_only_fragmented_partitions(spark, tmp_path):
    table = StoredTable(spark, tmp_path, partition_by="v")
    for values in ("('a', 1), ('b', 2)", "('c', 1)", "('c', 1)"):
        table.append(make_key_value_df(spark, values), progress=values)
    before = table.version()
    table.compact(max_folders=2)
    after = table.version()
    assert_same_rows(collect_rows(table.read(after)), collect_rows(table.read(before)))
    assert (
        len(after.folders) == 2 and len(set(after.folders) & set(before.folders)) == 1
    )
    assert after.notes == before.notes


def test_version_file_cannot_be_overwritten(spark, tmp_path):
    version_file = SharedPath(spark, str(tmp_path)) / "1.json"
    version_file.create_text("first é")
    with pytest.raises(FileExistsError):
        version_file.create_text("second")
    assert version_file.read_text() == "first é"


@pytest.mark.parametrize("max_layers", [2, 16])
def test_upsert_replaces_inserts_and_deletes_rows_by_key(spark, tmp_path, max_layers):
    table = KeyedTable(spark, tmp_path, ["k"], max_layers)
    initial_df = make_key_value_df(
        spark, "('a', 1), ('a', 1), ('b', 2), ('c', 3), ('z', 0), ('z', 0), (null, 4)"
    )
    table.upsert(initial_df)
    for _ in range(2):
        updates_df = make_key_value_df(spark, "('a', 5), ('d', 6), ('d', 7), (null, 8)")
        table.upsert(
            updates_df, clear=make_key_value_df(spark, "('a', 0), ('b', 0), ('c', 0)")
        )
    table.upsert(
        make_key_value_df(spark, "('c', 9)"),
        clear=make_key_value_df(spark, "(null, 0)"),
    )
    expected = [("a", 5), ("c", 9), ("d", 6), ("d", 7), ("z", 0), ("z", 0)]
    assert_same_rows(collect_rows(table.read()), expected)
    assert len(table.version().folders) <= max_layers


def test_materialize_writes_to_configured_checkpoint_directory(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_context_deletes_only_its_own_tables_on_exit(spark):
    materialized_df = materialize(spark.range(3))
    with scratch_tables(spark) as materialize_scratch:
        files = [
            Path(urlparse(uri).path)
            for uri in materialize_scratch(materialized_df).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and materialized_df.count() == 3


def test_small_upserts_are_compacted_without_rewriting_base_layer(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], max_layers=3)
    table.replace(spark.range(100).selectExpr("id", "0 as value"))
    base_folders = table.version().folders
    for step in range(1, 5):
        table.upsert(
            spark.sql(f"select 0L as id, {step} as value"), spark.range(step, step + 1)
        )
    assert (
        table.version().folders[:1] == base_folders
        and len(table.version().folders) <= 3
    )
    assert_same_rows(
        collect_rows(table.read()), [(0, 4), *((key, 0) for key in range(5, 100))]
    )


def test_scratch_table_detects_corruption_without_checksum_files(spark):
    materialized_df = materialize(
        spark.range(0, 1000, 1, 1).selectExpr("xxhash64(id) as value")
    )
    file = Path(urlparse(materialized_df.inputFiles()[0]).path)
    assert len(materialized_df.collect()) == 1000 and not list(
        file.parent.glob(".*.crc")
    )

    # Flip one bit in the column data to simulate corruption.
    content = bytearray(file.read_bytes())
    content[len(content) // 2] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        materialized_df.select("value").collect()
