"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from visitloom.plans import (
    identity,
    maintenance,
    population,
    profile,
    quality,
    retention,
    steps,
    utilization,
)
from visitloom.sources import Warehouse, read_table
from visitloom.sources.schemas import PATIENT_KEYS


@pytest.fixture
def plan_of(spark, sample, capsys, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "2kb")
    configure("spark.sql.maxMetadataStringLength", "2000")

    def explain(job):
        job(spark, sample).explain()
        return capsys.readouterr().out

    return explain


def find_appointment_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "/appointment." in line
    ]


def test_visit_totals_use_one_pruned_filtered_scan_and_one_shuffle(plan_of):
    plan = plan_of(profile.visit_totals)
    (scan,) = find_appointment_scans(plan)
    assert "In(appt_status, [Completed,Scheduled])" in scan
    assert "GreaterThanOrEqual(appt_date,2021-02-01T00:00)" in scan
    scanned_columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert scanned_columns == ["mrn", "csn", "appt_group", "appt_status", "appt_date"]
    assert plan.count("Exchange") == 1 and "Join" not in plan and "Sort" not in plan


@pytest.mark.parametrize("job", [profile.patient_profile, profile.profile_view])
def test_profile_preaggregates_appointments_and_shuffles_each_input_once(plan_of, job):
    plan = plan_of(job)
    scans = find_appointment_scans(plan)
    assert len(scans) == 2 and all(
        "GreaterThanOrEqual(appt_date" in scan for scan in scans
    )
    assert (
        re.search(r"WindowGroupLimit .* 1, Partial", plan) and "partial_count" in plan
    )
    assert len(re.findall(r"Exchange hashpartitioning\(\w*mrn", plan)) == 5
    assert "SortAggregate" not in plan


def test_sources_bucketed_by_mrn_avoid_shuffle(spark, messy, capsys, configure):
    keys = {"appointment": "mrn", **PATIENT_KEYS}
    for name, key in keys.items():
        read_table(spark, messy, name).write.bucketBy(4, key).saveAsTable(
            f"bucketed_{name}"
        )
    bucketed_tables = Warehouse(
        spark, messy, **{name: f"table:bucketed_{name}" for name in keys}
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "2kb")
    profile.patient_profile(spark, bucketed_tables).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize(
    "job",
    [
        profile.patient_profile,
        quality.lookup_coverage,
        retention.active_base_monthly,
        utilization.specialty_monthly_trend,
        utilization.missed_visit_recovery,
        population.catchment_by_radius,
    ],
)
def test_plan_has_no_cartesian_joins_or_python_execution(plan_of, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas|ExistingRDD", plan_of(job)
    )


@pytest.fixture
def explained_writes(monkeypatch):
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (quality.check_unique, 2),
        (quality.stale_booking_audit, 3),
        (maintenance.encounter_dedup, 1),
        (identity.patient_profile_deduplicated, 1),
        (utilization.high_utilizers, 2),
        # Two scans for the initial build and two for the refresh.
        (maintenance.profile_incremental_refresh, 4),
    ],
)
def test_appointment_scan_count_across_all_job_steps(
    plan_of, explained_writes, job, scans
):
    assert len(find_appointment_scans(plan_of(job))) == scans


def test_run_history_scans_appointments_and_checksums_lookups_once(
    plan_of, explained_writes
):
    plans = plan_of(maintenance.mart_run_history)
    assert len(find_appointment_scans(plans)) == 1
    assert plans.count("xxhash64(") == len([*PATIENT_KEYS, "population_zipcode_irs"])


def test_encounter_dedup_preaggregates_and_shuffles_each_column_once(
    plan_of, explained_writes
):
    plan = plan_of(maintenance.encounter_dedup)
    (partial_agg,) = re.findall(r"functions=\[partial_.*", plan)
    assert len(re.findall(r" mrn#", partial_agg)) == 1 and plan.count("Exchange") == 1


def test_case_insensitive_label_matching_avoids_regex(plan_of):
    assert "RLIKE" not in plan_of(profile.visit_totals_any_case)


def test_trainee_filter_is_pushed_down_to_scan(plan_of):
    (scan,) = find_appointment_scans(plan_of(steps.trainee_visits))
    assert "StringContains(visit_provider_type,Fellow)" in scan
