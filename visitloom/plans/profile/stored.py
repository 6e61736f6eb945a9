"""A materialized per-patient model that supports full builds and incremental refreshes.

A patient's rows become stale in three ways: a change feed modifies their source rows, a lookup is
reloaded with different rows for them, or a cutoff moves past one of their appointments. Each table
version has a snapshot of its input state: the latest change for every key in a feed, and a checksum
for every key in a lookup. A refresh compares that snapshot with the sources, recomputes only the
affected patients and upserts the result. The table then matches a full build.

Appointments are assumed to change only through their change feed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import Clock
from visitloom.functions.dates import within
from visitloom.functions.patients import has_status
from visitloom.operators.changes import apply_changes, get_latest_changes
from visitloom.operators.joins import null_safe_join
from visitloom.operators.rows import union_by_name, filter_not_null
from visitloom.parallel import run_concurrently
from visitloom.rules import COMPLETED, SCHEDULED
from visitloom.sources import Warehouse
from visitloom.sources.schemas import INTENDED_KEYS, PATIENT_KEYS
from visitloom.storage import KeyedTable, SettingsChanged, StoredTable, scratch_tables

CHANGE_FEED_KEYS = {"appointment_change": "csn", "dim_patient_change": "patient_mrn"}
_LOOKUP_KEYS = INTENDED_KEYS | {"provider_panel": "visit_prov_id"}


@dataclass(frozen=True)
class Model:
    """A model that derives each patient's rows from their own appointments and lookup rows.

    Attributes:
        build: Computes the output rows, which must include ``mrn``.
        statuses: The appointment statuses that the model reads.
        lookups: Maps each lookup table that the model reads to the non-key columns it uses.
        churn_horizons: The horizons of the model's churn flags, in months.
        last_visit: The column with the latest visit time, for models with churn flags. Used to
            find the patients affected when a churn cutoff moves.
        rules: Any other settings that the rows depend on. A refresh fails if these change.
    """

    build: Callable[[Warehouse, Clock], DataFrame]
    statuses: Sequence[str] = (COMPLETED, SCHEDULED)
    lookups: Mapping[str, Sequence[str]] = field(default_factory=dict)
    churn_horizons: Sequence[int] = ()
    last_visit: str = "last_visit"
    rules: object = None

    @property
    def feeds(self) -> list[str]:
        """The change feeds of the model's source tables."""
        return [
            feed
            for feed in CHANGE_FEED_KEYS
            if _get_feed_target_table(feed) in ("appointment", *self.lookups)
        ]


class StoredModel:
    """A model's materialized ``rows``, with the clock and ``inputs`` snapshot they reflect."""

    def __init__(self, spark: SparkSession, path: str, model: Model):
        self.rows = KeyedTable(spark, path, ["mrn"])
        self.inputs = StoredTable(spark, f"{path}/inputs")
        self._spark, self._model = spark, model

    @contextmanager
    def series(self, tables: Warehouse, clocks: Sequence[Clock]) -> Iterator[Warehouse]:
        """Share setup across a series of writes that differ only in clock and change feeds.

        Snapshots the lookup state and materializes the appointments needed for any of the clocks.
        Pass the yielded sources and ``in_series=True`` to each write in the block.
        """
        tables.open_all(["appointment", *self._model.lookups])
        self.inputs.replace(self._inputs_of(tables, feeds=[]))
        metadata = self.rows.version().notes
        if "clock" in metadata:
            # A refresh also needs appointments that left the lookback window since the last write.
            clocks = [*clocks, _parse_clock_metadata(metadata)]
        earliest = min(
            clocks, key=lambda clock: clock.first_of_month(-clock.lookback_months)
        )
        with scratch_tables(self._spark) as materialize:
            appointments = materialize(
                tables["appointment"].filter(
                    self._is_read_from(earliest.lookback_start)
                )
            )
            yield Warehouse(self._spark, tables, appointment=appointments)

    def rebuild(
        self,
        tables: Warehouse,
        clock: Clock,
        with_feeds: bool,
        rows: DataFrame | None = None,
        in_series: bool = False,
    ) -> None:
        """Overwrite the table with a full build, using the precomputed ``rows`` if given."""
        feeds = self._model.feeds if with_feeds else []
        tables.open_all(["appointment", *self._model.lookups, *feeds])
        current_tables = _apply_change_feeds(tables, feeds)
        result, _ = run_concurrently(
            self._spark,
            lambda: self._model.build(current_tables, clock) if rows is None else rows,
            lambda: self._record(tables, feeds, in_series),
        )
        self.rows.replace(result, **self._notes(clock))

    def refresh(
        self,
        tables: Warehouse,
        clock: Clock,
        with_feeds: bool = True,
        in_series: bool = False,
    ) -> None:
        """Recompute and upsert patients affected by source or clock changes since the last write.

        Raises:
            SettingsChanged: If the table was built with different rules.
        """
        metadata = self.rows.version().notes
        feeds = self._model.feeds if with_feeds else []
        if metadata["rules"] != repr(self._model.rules):
            raise SettingsChanged(
                "the table was built under other rules; build it in full again"
            )
        tables.open_all(["appointment", *self._model.lookups, *feeds])
        stored_clock = _parse_clock_metadata(metadata)
        stored_inputs = self.inputs.read(self.inputs.version(metadata["inputs"]))
        if (
            stored_clock == clock
            and _diff_states(stored_inputs, self._inputs_of(tables, feeds)).isEmpty()
        ):
            return
        self._record(tables, feeds, in_series)
        with scratch_tables(self._spark) as materialize:
            changes = materialize(self._changed_since(metadata["inputs"]))
            affected_mrns = materialize(
                self._affected(tables, feeds, changes, stored_clock, clock)
            )
            current_tables = _apply_change_feeds(tables, feeds)
            appointments = current_tables["appointment"].filter(
                self._is_read_from(clock.lookback_start)
            )
            appointments = materialize(
                null_safe_join(appointments, affected_mrns, ["mrn"], "left_semi")
            )
            updates = self._model.build(
                Warehouse(self._spark, current_tables, appointment=appointments), clock
            )
            self.rows.upsert(updates, clear=affected_mrns, **self._notes(clock))

    def read(self, catalog_name: str | None = None) -> DataFrame:
        """Read the current rows, registering and reading them as ``catalog_name`` if given."""
        if catalog_name is None:
            return self.rows.read()
        self.rows.register(catalog_name)
        return self._spark.table(catalog_name)

    def _notes(self, clock: Clock) -> dict[str, object]:
        """Return the rows' commit metadata. A newer input snapshot is ignored until that commit."""
        return {
            "as_of": clock.as_of.isoformat(),
            "clock": {
                name: value for name, value in asdict(clock).items() if name != "as_of"
            },
            "inputs": self.inputs.version().number,
            "rules": repr(self._model.rules),
        }

    def _record(self, tables: Warehouse, feeds: Sequence[str], in_series: bool) -> None:
        """Write the input snapshot. Within a series, the lookup state is left unchanged."""
        write = self.inputs.replace_appended if in_series else self.inputs.replace
        write(self._inputs_of(tables, feeds, with_lookups=not in_series))

    def _changed_since(self, version_number: int) -> DataFrame:
        """Diff the input snapshot against an earlier version, skipping folders shared by both."""
        old = self.inputs.version(version_number)
        new = self.inputs.version()
        before = replace(
            old, folders=[name for name in old.folders if name not in new.folders]
        )
        after = replace(
            new, folders=[name for name in new.folders if name not in old.folders]
        )
        return _diff_states(self.inputs.read(before), self.inputs.read(after))

    def _inputs_of(
        self, tables: Warehouse, feeds: Sequence[str], with_lookups: bool = True
    ) -> DataFrame:
        """Compute the ``state`` per ``source`` and ``key``: a change ID or a row checksum."""

        def select_key_states(
            rows: DataFrame, source: str, key: str, state: Column
        ) -> DataFrame:
            return filter_not_null(rows, key).select(
                F.lit(source), F.col(key).cast("string"), state
            )

        state_dfs = [self._spark.sql("select '', '', 0L limit 0")]
        lookups = self._model.lookups if with_lookups else {}
        for name, columns in lookups.items():
            checksum = F.xxhash64(F.to_json(F.struct(_LOOKUP_KEYS[name], *columns)))
            state_dfs.append(
                select_key_states(tables[name], name, _LOOKUP_KEYS[name], checksum)
            )
        for feed in feeds:
            latest_changes = get_latest_changes(tables[feed], CHANGE_FEED_KEYS[feed])
            state_dfs.append(
                select_key_states(
                    latest_changes, feed, CHANGE_FEED_KEYS[feed], F.col("change_id")
                )
            )
        rows = union_by_name(df.toDF("source", "key", "state") for df in state_dfs)
        return rows.groupBy("source", "key").agg(
            F.expr("sum(cast(state as decimal(20))) as state")
        )

    def _is_read_from(self, start: Column) -> Column:
        return has_status(*self._model.statuses) & (F.col("appt_date") >= start)

    def _affected(
        self,
        tables: Warehouse,
        feeds: Sequence[str],
        changes: DataFrame,
        old_clock: Clock,
        new_clock: Clock,
    ) -> DataFrame:
        """Return the ``mrn`` of each patient to recompute, scanning the appointments once."""

        def get_changed_keys(source: str, alias: str, *columns: str) -> DataFrame:
            return changes.filter(F.col("source") == source).selectExpr(
                f"key as {alias}", *columns
            )

        def get_row_versions(table: str) -> DataFrame:
            feed_dfs = [
                tables[feed] for feed in feeds if _get_feed_target_table(feed) == table
            ]
            return union_by_name(
                [
                    tables[table].withColumn("change_id", F.expr("bigint(null)")),
                    *feed_dfs,
                ]
            )

        patient_changes = changes.filter(
            F.col("source").isin(*PATIENT_KEYS, "dim_patient_change")
        )
        affected_dfs = [patient_changes.selectExpr("key as mrn")]
        if "population_zipcode_irs" in self._model.lookups:
            zips = get_changed_keys("population_zipcode_irs", "patient_zip_code")
            patients_in_zips = get_row_versions("dim_patient").join(
                zips, "patient_zip_code", "left_semi"
            )
            affected_dfs.append(patients_in_zips.selectExpr("patient_mrn as mrn"))
        for months in self._model.churn_horizons:
            cutoffs = old_clock.months_ago(months), new_clock.months_ago(months)
            affected_dfs.append(
                self.rows.read().filter(_between(self._model.last_visit, *cutoffs))
            )

        is_visit_affected = _between(
            "appt_date", old_clock.lookback_start, new_clock.lookback_start
        )
        is_visit_affected |= F.col("panel_changed")
        is_booking_affected = _between(
            "appt_date", old_clock.bookings_start, new_clock.bookings_start
        )

        # A null change ID identifies the encounter's rows in the base table.
        was_or_is_current = F.expr(
            "replaced and (change_id <=> before or change_id <=> after)"
        )
        encounters = get_changed_keys(
            "appointment_change", "csn", "before", "after", "true as replaced"
        )
        providers = get_changed_keys(
            "provider_panel", "visit_prov_id", "true as panel_changed"
        )
        is_affected = F.when(has_status(COMPLETED), is_visit_affected).otherwise(
            is_booking_affected
        )
        affected_dfs.append(
            get_row_versions("appointment")
            .filter(
                self._is_read_from(
                    F.least(old_clock.lookback_start, new_clock.lookback_start)
                )
            )
            .join(encounters.withColumn("csn", F.expr("bigint(csn)")), "csn", "left")
            .join(providers, "visit_prov_id", "left")
            .filter(was_or_is_current | is_affected)
        )
        return union_by_name(df.select("mrn") for df in affected_dfs).distinct()


def _parse_clock_metadata(metadata: Mapping[str, Any]) -> Clock:
    return Clock(
        **metadata["clock"] | {"as_of": datetime.fromisoformat(metadata["as_of"])}
    )


def _get_feed_target_table(feed: str) -> str:
    return feed.removesuffix("_change")


def _apply_change_feeds(tables: Warehouse, feeds: Sequence[str]) -> Warehouse:
    merged = {
        _get_feed_target_table(feed): apply_changes(
            tables[_get_feed_target_table(feed)], tables[feed], CHANGE_FEED_KEYS[feed]
        )
        for feed in feeds
    }
    return Warehouse(tables.spark, tables, **merged)


def _diff_states(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return keys that differ between two snapshots, with their ``before`` and ``after`` states."""
    combined = union_by_name(
        [before.toDF("source", "key", "before"), after.toDF("source", "key", "after")]
    )
    states = (F.max(name).alias(name) for name in ("before", "after"))
    return combined.groupBy("source", "key").agg(*states).filter("not before <=> after")


def _between(time_column: str, bound_a: Column, bound_b: Column) -> Column:
    return within(time_column, F.least(bound_a, bound_b), F.greatest(bound_a, bound_b))
