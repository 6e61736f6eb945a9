"""Tests for reading source tables and enforcing their declared schemas."""

import pytest

from tests.support import at, collect_rows
from visitloom import SchemaError, Warehouse
from visitloom.plans import profile, quality
from visitloom.sources.schemas import APPOINTMENT_SCHEMA


def test_columns_resolve_by_name_ignoring_order_and_case(spark):
    source_df = spark.sql("select 'Welsh' PT_LANGUAGE, 1 extra, '007' Pat_Mrn_Id")
    result_df = Warehouse(spark, patient_language=source_df)["patient_language"]
    assert result_df.columns == ["pat_mrn_id", "pt_language"]
    assert collect_rows(result_df) == [("007", "Welsh")]


def test_narrower_types_are_widened(spark):
    literals = {"csn": "7", "appt_date": "date '2024-01-05'", "age": "41.5"}
    source_df = spark.sql(
        "select "
        + ", ".join(f"{literals.get(c, 'null')} {c}" for c in APPOINTMENT_SCHEMA)
    )
    result_df = Warehouse(spark, {"appointment": source_df})["appointment"]
    assert result_df.dtypes == list(APPOINTMENT_SCHEMA.items())
    assert collect_rows(result_df.select(*literals)) == [(7, at("2024-01-05"), "41.5")]


@pytest.mark.parametrize("job", [profile.profile_view, quality.source_load_audit])
def test_schema_error_lists_missing_and_mistyped_columns(spark, messy, job):
    invalid_df = spark.sql("select 7 mrn, 'Female' sex_name, 'Asian' race_1")
    with pytest.raises(SchemaError) as exc_info:
        job(spark, Warehouse(spark, messy, patient=invalid_df))
    assert (
        str(exc_info.value)
        == "patient.mrn is int, expected string; patient.race_2 is missing"
    )


def test_source_location_can_be_path_or_catalog_table(spark, messy, empty):
    path = f"{messy}/provider_panel.parquet"
    spark.read.parquet(path).createOrReplaceTempView("panel_in_catalog")
    for location in (path, "table:panel_in_catalog"):
        assert (
            Warehouse(spark, empty, provider_panel=location)["provider_panel"].count()
            == 4
        )


def test_missing_location_error_includes_source_name(spark):
    with pytest.raises(SchemaError, match="dim_patient"):
        Warehouse(spark, {})["dim_patient"]


def test_stream_accepts_empty_directory_but_rejects_schema_mismatch(
    spark, messy, tmp_path
):
    stream_df = Warehouse(spark, appointment=tmp_path).stream(
        "appointment", files_per_batch=1
    )
    assert stream_df.isStreaming and stream_df.dtypes == list(
        APPOINTMENT_SCHEMA.items()
    )
    with pytest.raises(SchemaError, match="appointment.csn is missing"):
        Warehouse(spark, appointment=f"{messy}/patient.parquet").stream(
            "appointment", 1
        )
