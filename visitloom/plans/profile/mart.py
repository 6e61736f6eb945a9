"""The patient mart: a materialized six-column summary of the profile."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from visitloom.clock import SNAPSHOT, Clock
from visitloom.operators.joins import enrich
from visitloom.operators.rows import filter_not_null
from visitloom.parallel import run_concurrently
from visitloom.plans.profile.activity import first_visit_date, summarize_activity
from visitloom.plans.profile.demographics import with_age_band, with_all_lookups
from visitloom.plans.profile.staging import (
    get_latest_visits,
    publish_staging,
    stage_visits,
)
from visitloom.plans.profile.stored import Model, StoredModel
from visitloom.rules import COMPLETED, STANDARD_RULES, Rules
from visitloom.sources import Source, Warehouse
from visitloom.sources.schemas import TIE_BREAKERS
from visitloom.storage import output_folder

MART_TABLE = "patient_mart"
# The mart needs only the age from the latest visit, so tie-breakers after age can be pruned.
_LATEST_AGE_COLUMNS = [
    "mrn",
    "appt_date",
    "csn",
    *TIE_BREAKERS[: TIE_BREAKERS.index("age") + 1],
]


def build_mart(
    tables: Warehouse, clock: Clock, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Build the mart: one row per profile row, plus a count-only row for visits with a null MRN.

    Lookups that contribute no columns are still joined, so that join fan-out matches the profile.
    """
    visits = stage_visits(tables["appointment"], clock)
    totals = summarize_activity(visits, clock).selectExpr(
        "mrn", "total_visits", "nvl2(mrn, first_visit, null) as first_visit"
    )
    ages = with_age_band(
        get_latest_visits(filter_not_null(visits, "mrn").select(*_LATEST_AGE_COLUMNS)),
        rules,
    )
    return with_all_lookups(enrich(totals, ages, "mrn"), tables).select(
        "mrn",
        "pat_id",
        "age_bucket",
        "age_bucket_order",
        "total_visits",
        first_visit_date(),
    )


def get_environment_folder(
    spark: SparkSession, target: str | None, environment: str
) -> str:
    """Return the output folder for an environment, such as ``dev`` or ``prod``."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", environment):
        raise ValueError(
            f"an environment is named by a single word, not {environment!r}"
        )
    return output_folder(spark, target, environment)


def get_stored_mart(spark: SparkSession, folder: str, rules: Rules) -> StoredModel:
    """Return an environment's mart, shared by full builds and incremental refreshes."""
    lookups = dict.fromkeys(
        ["patient", "patient_language", "population_zipcode_irs"], ()
    )
    lookups["dim_patient"] = ("pat_id", "patient_zip_code")
    model = Model(partial(build_mart, rules=rules), [COMPLETED], lookups, rules=rules)
    return StoredModel(spark, f"{folder}/{MART_TABLE}", model)


def patient_profile_mart(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Compute the mart without materializing it."""
    return build_mart(Warehouse(spark, source), clock, rules)


def profile_mart_build(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
    target: str | None = None,
    environment: str = "dev",
    catalog_name: str | None = None,
) -> DataFrame:
    """Build the mart layer by layer and write it to ``<target>/<environment>/patient_mart``.

    The ranked visits and bookings are published as the views ``<environment>_completed_visits``
    and ``<environment>_scheduled_visits``. Intermediate models are not materialized. The previous
    mart stays readable until the new one is complete.
    """
    mart = get_stored_mart(
        spark, get_environment_folder(spark, target, environment), rules
    )
    tables = Warehouse(spark, source)
    run_concurrently(
        spark,
        partial(publish_staging, Warehouse(spark, tables), clock, environment),
        partial(mart.rebuild, tables, clock, with_feeds=False),
    )
    return mart.read(catalog_name)
