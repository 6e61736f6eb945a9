"""Incrementally refresh the stored mart, profile and visit totals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from visitloom.clock import FEED_END, SNAPSHOT, Clock
from visitloom.plans.profile.activity import build_visit_totals
from visitloom.plans.profile.mart import get_environment_folder, get_stored_mart
from visitloom.plans.profile.stored import Model, StoredModel
from visitloom.plans.profile.view import build_profile
from visitloom.rules import CHURN_HORIZONS, STANDARD_RULES, Rules
from visitloom.sources import Source, Warehouse
from visitloom.sources.schemas import PATIENT_KEYS, SCHEMAS
from visitloom.sources.warehouse import Location
from visitloom.storage import output_folder


def mart_incremental_refresh(
    spark: SparkSession,
    source: Source,
    clock: Clock = FEED_END,
    since: Clock | None = None,
    rules: Rules = STANDARD_RULES,
    target: str | None = None,
    environment: str = "dev",
    catalog_name: str | None = None,
) -> DataFrame:
    """Refresh the mart built by ``profile_mart_build``, recomputing only the affected patients.

    A missing mart is first built as of ``since``, by default the end of the previous month.
    """
    mart = get_stored_mart(
        spark, get_environment_folder(spark, target, environment), rules
    )
    return _refresh_stored_model(mart, Warehouse(spark, source), clock, since).read(
        catalog_name
    )


def profile_incremental_refresh(
    spark: SparkSession,
    source: Source,
    clock: Clock = FEED_END,
    since: Clock | None = None,
    rules: Rules = STANDARD_RULES,
    target: str | None = None,
    catalog_name: str | None = None,
) -> DataFrame:
    """Refresh the stored profile to reflect change feeds, lookup changes and rolling date cutoffs.

    A missing profile is first built as of ``since``, by default the end of the previous month.
    """
    profile = _get_stored_profile(
        spark, output_folder(spark, target, "patient_profile_current"), rules
    )
    return _refresh_stored_model(profile, Warehouse(spark, source), clock, since).read(
        catalog_name
    )


def reload_profile_lookups(
    spark: SparkSession,
    source: Source,
    lookup_locations: dict[str, Location],
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
    target: str | None = None,
    catalog_name: str = "stored_patient_profile",
) -> DataFrame:
    """Apply full reloads of lookup tables to a stored profile that does not use change feeds.

    ``lookup_locations`` maps table names to the locations of the new loads. Only patients whose
    lookup rows, ZIP code or panel providers changed since the last load are recomputed. A missing
    profile is first built from the unmodified ``source``.
    """
    tables = Warehouse(spark, source)
    profile = _get_stored_profile(
        spark, output_folder(spark, target, "patient_profile_stored"), rules
    )
    if not profile.rows.exists():
        profile.rebuild(tables, clock, with_feeds=False)
    profile.refresh(
        Warehouse(spark, tables, **lookup_locations), clock, with_feeds=False
    )
    return profile.read(catalog_name)


def visit_totals_incremental_refresh(
    spark: SparkSession,
    source: Source,
    clock: Clock = FEED_END,
    since: Clock | None = None,
    target: str | None = None,
    catalog_name: str | None = None,
) -> DataFrame:
    """Refresh the stored visit totals and churn flags as of ``clock``, applying the change feed.

    A missing table is first built as of ``since``, by default the end of the previous month.
    """
    model = Model(
        partial(build_visit_totals, also=["last_visit"]), churn_horizons=CHURN_HORIZONS
    )
    totals = StoredModel(
        spark, output_folder(spark, target, "visit_totals_current"), model
    )
    _refresh_stored_model(totals, Warehouse(spark, source), clock, since)
    return totals.read(catalog_name).drop("last_visit")


def _get_stored_profile(spark: SparkSession, path: str, rules: Rules) -> StoredModel:
    lookups = {
        name: list(SCHEMAS[name])[1:]
        for name in (*PATIENT_KEYS, "population_zipcode_irs")
    }
    model = Model(
        partial(build_profile, rules=rules),
        lookups=lookups | {"provider_panel": []},
        churn_horizons=CHURN_HORIZONS,
        last_visit="most_recent_visit",
        rules=rules,
    )
    return StoredModel(spark, path, model)


def _refresh_stored_model(
    stored_model: StoredModel, tables: Warehouse, clock: Clock, since: Clock | None
) -> StoredModel:
    if not stored_model.rows.exists():
        stored_model.rebuild(tables, since or clock.at_month_end(-1), with_feeds=False)
    stored_model.refresh(tables, clock)
    return stored_model
