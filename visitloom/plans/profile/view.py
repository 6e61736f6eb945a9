"""The full patient profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock, LiveClock
from visitloom.functions.labels import text_flag
from visitloom.plans.profile import statements
from visitloom.plans.profile.activity import (
    summarize_care_activity,
    churn_flags,
    cohort_flags,
    first_visit_date,
    specialty_counts,
    with_latest_visit,
)
from visitloom.plans.profile.demographics import (
    latest_visit_columns,
    resolved_columns,
    with_age_band,
    with_all_lookups,
)
from visitloom.plans.profile.staging import publish_staging
from visitloom.rules import STANDARD_RULES, Rules
from visitloom.sources import Source, Warehouse
from visitloom.storage import publish_view

PROFILE_VIEW = "patient_profile"


def build_profile(
    tables: Warehouse, clock: Clock, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Build the 44-column profile of every patient with a non-null MRN and a visit.

    The appointments are scanned twice, once for all counts and once for the latest visit. Both
    scans are reduced before the shuffle, and all joins but the last reuse its partitioning.
    """
    patients = with_latest_visit(
        summarize_care_activity(tables, clock, rules), tables["appointment"], clock
    )
    return with_all_lookups(with_age_band(patients, rules), tables).select(
        "mrn",
        "pat_id",
        "patient_name",
        "age_bucket",
        "age_bucket_order",
        text_flag(F.col("is_new")).alias("new_patient"),
        *latest_visit_columns(rules),
        F.expr("first_booking as next_scheduled_appt"),
        first_visit_date(),
        *churn_flags(clock),
        *resolved_columns(rules),
        "total_visits",
        *specialty_counts(rules),
        "patient_zip_code",
        F.expr("patient_city as city"),
        F.expr("patient_state as state"),
        "county",
        "latitude",
        "longitude",
        "irs_estimated_population",
        *cohort_flags(),
    )


def patient_profile(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Profile every recently seen patient: visits, churn, care mix, demographics and geography."""
    return build_profile(Warehouse(spark, source), clock, rules)


def publish_profile(
    spark: SparkSession,
    source: Source,
    clock: Clock | None = None,
    rules: Rules = STANDARD_RULES,
    view: str = PROFILE_VIEW,
    partial_reads: bool = False,
) -> DataFrame:
    """Publish the profile as a catalog view over the source files, and return it.

    Without a clock, the view is evaluated as of query time. ``partial_reads`` saves a scan for
    queries that use no latest-visit columns, but adds a pass over the patients for other queries.
    """
    tables = Warehouse(spark, source)
    statement = statements.patient_profile(
        tables, clock or LiveClock(), rules, partial_reads
    )
    publish_view(spark, view, statement)
    return spark.table(view)


def deploy_views(
    spark: SparkSession,
    source: Source,
    clock: Clock | None = None,
    rules: Rules = STANDARD_RULES,
    environment: str = "dev",
) -> DataFrame:
    """Publish the profile and both ranked staging models as catalog views, and return the profile.

    The views are named ``patient_profile``, ``completed_visits`` and ``scheduled_visits``, each
    prefixed with ``<environment>_``. Without a clock, they are evaluated as of query time.
    """
    tables = Warehouse(spark, source)
    publish_staging(tables, clock or LiveClock(), environment)
    view = f"{environment}_{PROFILE_VIEW}"
    return publish_profile(spark, tables, clock, rules, view, partial_reads=True)


def profile_view(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Publish and return the ``patient_profile`` view as of a fixed reporting time."""
    return publish_profile(spark, source, clock, rules)
