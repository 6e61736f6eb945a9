"""Streaming state tables, hash-partitioned by key so a batch reads only the buckets it needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitloom.operators.changes import is_upsert
from visitloom.operators.joins import join_summary
from visitloom.operators.rows import first_per_key, union_by_name
from visitloom.storage import StoredTable, cached

NUM_BUCKETS = 16


class BucketedTable:
    """A stored table hash-partitioned on ``key`` into ``buckets`` partition folders."""

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int):
        self.table = StoredTable(spark, path, partition_by="bucket")
        self._bucket = F.pmod(F.hash(key), F.lit(buckets))

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct buckets that the keys in ``rows`` hash to."""
        return [bucket for (bucket,) in rows.select(self._bucket).distinct().collect()]

    def read(self, buckets: Sequence[int]) -> DataFrame:
        """Read the given buckets without listing the files of any others."""
        return self.table.read_partitions(buckets).drop("bucket")

    def append(self, rows: DataFrame) -> None:
        """Append rows to their buckets and compact the table."""
        self.table.append(self._laid_out(rows))
        self.table.compact()

    def replace(self, rows: DataFrame, buckets: Sequence[int], **notes: object) -> None:
        """Overwrite the given buckets with ``rows``, which must all hash to those buckets."""
        self.table.replace_partitions(self._laid_out(rows), buckets, **notes)

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", self._bucket).hint("rebalance", "bucket")


class EncounterHistory:
    """Change feed history of the appointments matching ``row_filter``, bucketed by patient.

    ``period`` maps each change to a zero-based time period, and an encounter's latest change in a
    period takes precedence. A row is valid from ``since`` (inclusive) to ``until`` (exclusive, or
    open-ended if null). Changes are also bucketed by encounter, to look up which patients' rows a
    late change replaces. That table is append-only, so applying a batch is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int,
        columns: Sequence[str],
        row_filter: Column,
        period: Column,
    ):
        self.by_patient = BucketedTable(spark, f"{folder}_by_patient", "mrn", buckets)
        self._by_encounter = BucketedTable(
            spark, f"{folder}_by_encounter", "csn", buckets
        )
        self._columns = ["csn", "mrn", *columns]
        self._buckets = range(buckets)
        self._matters = row_filter
        self._period = period

    def start(self, appointments: DataFrame) -> None:
        """Load the initial snapshot, whose rows are valid from before the first period."""
        null_change_columns = (
            "bigint(null) as change_id",
            "cast(null as timestamp_ntz) as changed_at",
        )
        snapshot = appointments.filter(self._matters).selectExpr(
            *self._columns, "-1 as since"
        )
        keyed_rows = snapshot.filter("csn is not null").selectExpr(
            "*", *null_change_columns, "true as matters"
        )
        self._by_encounter.replace(keyed_rows, self._buckets)
        self.by_patient.replace(
            snapshot.withColumn("until", F.expr("int(null)")), self._buckets
        )

    def apply(self, changes: DataFrame) -> list[int]:
        """Apply changes, which must have a ``csn``, and return the affected patient buckets."""
        is_relevant = F.coalesce(is_upsert() & self._matters, F.lit(False)).alias(
            "matters"
        )
        valid_from = self._period.cast("int").alias("since")
        changes = changes.select(
            *self._columns, valid_from, "change_id", "changed_at", is_relevant
        )
        self._by_encounter.append(changes)

        bucket_rows = self._by_encounter.read(self._by_encounter.buckets_of(changes))
        changed_encounters = changes.select("csn").distinct()
        with cached(
            bucket_rows.join(changed_encounters, "csn", "left_semi")
        ) as versions:
            affected_buckets = self.by_patient.buckets_of(versions.filter("matters"))
            unchanged = self.by_patient.read(affected_buckets).join(
                changed_encounters, "csn", "left_anti"
            )
            self.by_patient.replace(
                unchanged.unionByName(self._with_validity(versions)), affected_buckets
            )
        return affected_buckets

    def _with_validity(self, versions: DataFrame) -> DataFrame:
        latest_first = [F.desc("changed_at"), F.desc("change_id")]
        latest_per_period = first_per_key(
            versions.filter("since >= 0"), ["csn", "since"], latest_first
        )
        valid_until = F.lead("since").over(Window.partitionBy("csn").orderBy("since"))
        first_changes = latest_per_period.groupBy("csn").agg(
            F.min("since").alias("until")
        )
        snapshot = join_summary(versions.filter("since < 0"), first_changes, ["csn"])
        history = union_by_name(
            [snapshot, latest_per_period.withColumn("until", valid_until)]
        )
        return history.filter("matters").select(*self._columns, "since", "until")
