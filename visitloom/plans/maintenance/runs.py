"""Full and incremental mart runs, with a log of the rows added and removed by each run."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import Clock
from visitloom.operators.rows import union_by_name
from visitloom.plans.profile.mart import (
    MART_TABLE,
    get_environment_folder,
    get_stored_mart,
)
from visitloom.plans.profile.stored import CHANGE_FEED_KEYS
from visitloom.rules import STANDARD_RULES, Rules
from visitloom.sources import Source, Warehouse
from visitloom.storage import StoredTable

# Runs for the reporting period, formatted as <mode>=<as-of time>.
SCHEDULE = (
    "full=2024-02-29T12:00",
    "incremental=2024-03-01T12:00",
    "full=2024-03-15T12:00",
    "incremental=2024-03-31T12:00",
)


def mart_run_history(
    spark: SparkSession,
    source: Source,
    runs: tuple[str, ...] = SCHEDULE,
    rules: Rules = STANDARD_RULES,
    target: str | None = None,
    environment: str = "dev",
    catalog_name: str | None = None,
) -> DataFrame:
    """Execute mart runs, given as ``<mode>=<as-of time>``, and return the changes from each.

    The catalog name, by default ``<environment>_patient_mart``, points to the latest run. Multiple
    runs in one call share a single appointment scan and one set of lookup checksums.
    """
    tables = Warehouse(spark, source)
    folder = get_environment_folder(spark, target, environment)
    mart = get_stored_mart(spark, folder, rules)
    run_log = _get_run_log(spark, folder)
    catalog_name = catalog_name or f"{environment}_{MART_TABLE}"
    schedule = [_parse_run(run) for run in runs]
    logged_runs = run_log.version().notes.get("runs", [])
    pending_clocks = [
        clock
        for mode, clock in schedule
        if _format_run_name(mode, clock) not in logged_runs
    ]
    in_series = len(pending_clocks) > 1
    with (
        mart.series(tables, pending_clocks) if in_series else nullcontext(tables)
    ) as sources:
        for mode, clock in schedule:
            run_mart(sources, folder, mode, clock, catalog_name, rules, in_series)
    return run_log.read()


def run_mart(
    tables: Warehouse,
    folder: str,
    mode: str,
    clock: Clock,
    catalog_name: str,
    rules: Rules = STANDARD_RULES,
    in_series: bool = False,
) -> None:
    """Execute and log one ``full`` or ``incremental`` run, applying changes up to ``clock``.

    Runs already in the log are skipped. A run interrupted before it was logged produces the same
    rows on retry and is diffed against the last logged mart version. Set ``in_series`` when
    ``tables`` comes from the mart's ``series`` context manager.
    """
    if mode not in ("full", "incremental"):
        raise ValueError(f"a run is 'full' or 'incremental', not {mode!r}")
    mart = get_stored_mart(tables.spark, folder, rules)
    run_log = _get_run_log(tables.spark, folder)
    metadata = run_log.version().notes
    run_name = _format_run_name(mode, clock)
    logged_runs = metadata.get("runs", [])
    if run_name in logged_runs:
        return

    feeds_as_of = {
        feed: tables[feed].filter(F.col("changed_at") <= clock.now)
        for feed in CHANGE_FEED_KEYS
    }
    write = (
        mart.refresh if mode == "incremental" and mart.rows.exists() else mart.rebuild
    )
    write(
        Warehouse(tables.spark, tables, **feeds_as_of),
        clock,
        with_feeds=True,
        in_series=in_series,
    )

    after = mart.read(catalog_name)
    before = mart.rows.read(metadata["mart_version"]) if logged_runs else after.limit(0)
    changes = (
        union_by_name(
            [after.withColumn("sign", F.lit(1)), before.withColumn("sign", F.lit(-1))]
        )
        .groupBy(*after.columns)
        .agg(F.sum("sign").alias("row_delta"))
        .filter("row_delta != 0")
    )
    run_columns = F.lit(len(logged_runs) + 1).alias("run_no"), F.lit(mode).alias(
        "run_mode"
    )
    entries = changes.select(*run_columns, clock.now.alias("as_of"), "*")
    run_log.append(
        entries, runs=[*logged_runs, run_name], mart_version=mart.rows.version().number
    )


def _parse_run(run: str) -> tuple[str, Clock]:
    mode, _, as_of = run.partition("=")
    return mode, Clock(datetime.fromisoformat(as_of))


def _format_run_name(mode: str, clock: Clock) -> str:
    return f"{mode}={clock.as_of.isoformat()}"


def _get_run_log(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/{MART_TABLE}_runs")
