"""Build the visit fact table with point-in-time patient address and demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.functions.dates import hours_since_epoch
from visitloom.functions.patients import has_status
from visitloom.operators.changes import apply_changes, build_version_history
from visitloom.operators.joins import enrich
from visitloom.operators.rows import first_per_key, union_by_name, filter_not_null
from visitloom.operators.sequences import SkewAwareWindow, per_sequence
from visitloom.rules import COMPLETED
from visitloom.sources import Source, Warehouse
from visitloom.storage import StoredTable, output_folder, scratch_tables

_VISIT_COLUMNS = [
    "mrn",
    "csn",
    "appt_date",
    "center_name",
    "dept_specialty_name",
    "visit_prov_id",
]
_PATIENT_COLUMNS = [
    "version_no",
    "pat_id",
    "patient_sex",
    "race",
    "language",
    "patient_zip_code",
]


def visit_fact_build(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write every completed visit joined to the patient version valid at the time of the visit.

    The as-of join keeps later address changes from altering past reports. ``patient_match`` is
    ``valid``, ``outside`` if none of the patient's versions covers the visit, or ``unknown`` if the
    patient has no versions. Lookup joins never drop or duplicate a visit.
    """
    tables = Warehouse(spark, source)
    merged = apply_changes(tables["appointment"], tables["appointment_change"], "csn")
    visits = filter_not_null(merged.filter(has_status(COMPLETED)), "appt_date").select(
        *_VISIT_COLUMNS
    )
    history = build_version_history(
        tables["dim_patient"], tables["dim_patient_change"], "patient_mrn"
    )
    # Sort the first version before all visits, so those that predate it are 'outside', not 'unknown'.
    versions = history.select(
        F.expr("patient_mrn as mrn"),
        F.expr("if(version_no > 1, valid_from, null) as appt_date"),
        F.struct(*_PATIENT_COLUMNS, "valid_from", "valid_to").alias("version"),
    )

    def forward_fill_version(df: DataFrame, window: SkewAwareWindow) -> DataFrame:
        return window.previous(
            df, ["appt_date", "is_visit"], F.col("version"), "version"
        )

    match_expr = """case when version is null then 'unknown'
        when version.valid_from > appt_date or version.valid_to <= appt_date then 'outside'
        else 'valid' end as patient_match"""
    population_order = [
        F.desc_nulls_last("irs_estimated_population"),
        F.asc_nulls_last("county"),
    ]
    counties = first_per_key(
        tables["population_zipcode_irs"], ["zip"], population_order
    )
    fact_table = StoredTable(spark, output_folder(spark, target, "visit_fact"))
    with scratch_tables(spark) as checkpoint:
        # Union and forward fill process visits + versions rows per patient, not visits * versions.
        events = checkpoint(
            union_by_name([visits, versions]).withColumn(
                "is_visit", F.isnull("version")
            )
        )
        matched = (
            per_sequence(
                events, ["mrn"], [hours_since_epoch("appt_date")], forward_fill_version
            )
            .filter("is_visit")
            .selectExpr(*_VISIT_COLUMNS, match_expr, "version")
            .withColumn("valid", F.expr("if(patient_match = 'valid', version, null)"))
            .select(
                *_VISIT_COLUMNS,
                "patient_match",
                *(f"valid.{column}" for column in _PATIENT_COLUMNS),
            )
        )
        fact_table.replace(
            enrich(matched, counties, "patient_zip_code", "zip").select(
                *matched.columns, "county"
            )
        )
    return fact_table.read()
