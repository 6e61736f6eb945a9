"""Merge-on-read tables that support upserts by key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.operators.joins import null_safe_join
from visitloom.storage.tables import StoredTable, TableVersion
from visitloom.storage.views import publish_view, quoted


class KeyedTable:
    """A merge-on-read table whose upsert cost scales with batch size rather than table size.

    Each upsert is appended as a numbered delta layer, and reads resolve each key to the latest
    layer containing it. Beyond ``max_layers``, the deltas are compacted into one layer, and merged
    into the base only once they reach half its size. A key may have multiple rows, and key
    matching is null-safe. Upserts are idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_layers: int = 16
    ):
        self._spark = spark
        self._table = StoredTable(spark, path)
        self._keys = list(keys)
        self._max_layers = max_layers

    def version(self) -> TableVersion:
        """Return the current version, including its commit metadata."""
        return self._table.version()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._table.exists()

    def read(self, number: int | None = None) -> DataFrame:
        """Read the table at the given version number, defaulting to the current version."""
        version = self._table.version(number)
        layers = self._table.read(version)
        if version.notes["top_layer"] == 0:
            return layers.drop("_layer", "_is_row")
        return self._flatten(layers)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with ``rows``."""
        self._table.replace(_as_layer(rows, 0, is_row=True), top_layer=0, **notes)

    def upsert(
        self, rows: DataFrame, clear: DataFrame | None = None, **notes: Any
    ) -> None:
        """Replace all rows for the keys in ``rows`` and delete keys found only in ``clear``."""
        version = self.version()
        if version.number == 0:
            self.replace(rows, **notes)
            return
        layer_number = version.notes["top_layer"] + 1
        layer = _as_layer(rows, layer_number, is_row=True)
        if clear is not None:
            tombstones = _as_layer(
                clear.select(*self._keys), layer_number, is_row=False
            )
            layer = layer.unionByName(tombstones, allowMissingColumns=True)
        if layer_number < self._max_layers:
            self._table.append(layer, top_layer=layer_number, **notes)
            return
        existing_layers = self._table.read(version)
        layers = layer.unionByName(existing_layers)
        if 3 * existing_layers.filter("_layer > 0").count() >= existing_layers.count():
            self.replace(self._flatten(layers), **notes)
        else:
            deltas = layers.filter("_layer > 0")
            latest_layers = deltas.groupBy(*self._keys).agg(
                F.max("_layer").alias("_layer")
            )
            compacted = null_safe_join(
                deltas, latest_layers, latest_layers.columns, "left_semi"
            )
            compacted = compacted.withColumn("_layer", F.lit(1))
            self._table.replace_appended(compacted, top_layer=1, **notes)

    def register(self, name: str) -> None:
        """Register the current version as a persistent catalog view for SQL users."""
        layers_cte = f"with layers as ({self._table.statement()})"
        publish_view(self._spark, name, f"{layers_cte} {self._flattening('layers')}")

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and uncommitted writes, for retention cleanup."""
        return self._table.unused_folders()

    def _flatten(self, layers: DataFrame) -> DataFrame:
        return layers.sparkSession.sql(self._flattening("{layers}"), layers=layers)

    def _flattening(self, relation: str) -> str:
        keys = list(map(quoted, self._keys))
        return f"""
            select stored.* except (_layer, _is_row) from {relation} as stored
            left join (
                select {", ".join(keys)}, max(_layer) as _newest
                from {relation} where _layer > 0 group by all
            ) as newest on {" and ".join(f"stored.{key} <=> newest.{key}" for key in keys)}
            where _is_row and _layer = nvl(_newest, 0)"""


def _as_layer(rows: DataFrame, layer_number: int, is_row: bool) -> DataFrame:
    return rows.withColumns({"_layer": F.lit(layer_number), "_is_row": F.lit(is_row)})
