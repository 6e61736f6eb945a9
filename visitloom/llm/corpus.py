"""Utilities for reading a corpus and assigning row keys.

Operators read only ``doc_id`` and ``text``, so other columns may have any name. Because ids may be
null or duplicated, rows are identified by ``ROW_KEY``. It also defines their sort order: by id with
nulls last, breaking ties by a hash of the text. Rows with the same id and text are treated as
duplicates of one document and get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.operators.joins import broadcast_if_small
from visitloom.operators.rows import first_per_key
from visitloom.storage import materialize

ROW_KEY = ["ordinal", "tag"]
_MAX_ORDINAL = 2**63 - 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` from any file system that Spark can access."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and add the ``ROW_KEY`` columns."""
    return select_texts(documents).select("*", *_row_key_columns())


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Add ``ROW_KEY``, nesting the input columns in a ``row`` struct to avoid name collisions."""
    return documents.select(F.struct("*").alias("row"), *_row_key_columns())


def keep_one_per_group(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Return the full rows of ungrouped documents, plus one row for each member marked ``kept``.

    ``members`` has one row per grouped input row, including duplicates. ``documents`` is scanned a
    second time only if a kept row has exact duplicates.
    """
    counts = members.groupBy(*ROW_KEY, "kept").count()
    duplicate_keys = materialize(counts.filter("not kept or count > 1").drop("count"))
    keyed_rows = select_keyed_rows(documents)
    kept_duplicate_keys = duplicate_keys.filter("kept")
    deduplicated = keyed_rows.join(
        broadcast_if_small(duplicate_keys), ROW_KEY, "left_anti"
    )
    if not kept_duplicate_keys.isEmpty():
        duplicates = keyed_rows.join(
            broadcast_if_small(kept_duplicate_keys), ROW_KEY, "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            first_per_key(duplicates, ROW_KEY, [F.to_json("row")])
        )
    return deduplicated.select("row.*")


def _row_key_columns() -> list[Column]:
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(_MAX_ORDINAL)).alias("ordinal"),
        F.xxhash64(doc_id, text_or_empty()).alias("tag"),
    ]
