"""Tests that stored tables stay correct across interrupted jobs, reruns and new data."""

from datetime import date
from pathlib import Path

import pytest

from tests.messy import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_scheduled_visit,
    change,
    append_source_file,
    collect_rows,
    get_reference_sql,
    stopping_at_commit,
    visit,
    write_warehouse,
)
from visitloom import FEED_END, SNAPSHOT, Rules, Warehouse
from visitloom.operators.changes import apply_changes
from visitloom.plans import maintenance, profile, quality, retention
from visitloom.plans.maintenance.refresh import reload_profile_lookups
from visitloom.sources.schemas import TIE_BREAKERS
from visitloom.storage import KeyedTable, SettingsChanged, StoredTable


def assert_job_matches_sql(spark, job, source, target, **options):
    assert_matches_sql(
        job(spark, source, target=target, **options), source, get_reference_sql(job)
    )


def test_interrupted_mart_build_keeps_previous_version_until_rerun(
    spark, messy, tmp_path
):
    small_source = write_warehouse(
        tmp_path / "small", appointment=[visit("A", 1, "2024-01-01")]
    )
    profile.profile_mart_build(
        spark, small_source, target=tmp_path / "out", environment="prod"
    )
    with stopping_at_commit(1):
        profile.profile_mart_build(
            spark, messy, target=tmp_path / "out", environment="prod"
        )
    assert StoredTable(spark, tmp_path / "out/prod/patient_mart").read().count() == 1
    assert_job_matches_sql(
        spark, profile.profile_mart_build, messy, tmp_path / "out", environment="prod"
    )
    assert [path.name for path in (tmp_path / "out/prod").iterdir()] == ["patient_mart"]
    for model in (profile.completed_visits, profile.scheduled_visits):
        assert_matches_sql(
            spark.table(f"prod_{model.__name__}"), messy, get_reference_sql(model)
        )


def test_mart_and_profile_use_same_tie_breakers(spark, tmp_path):
    rows = [
        visit(column, None, "2024-01-01", **{"age": age, column: value})
        for column in TIE_BREAKERS
        for age, value in [("1", None), ("30", "9"), ("80", "8")]
    ]
    source = write_warehouse(tmp_path, appointment=rows)
    mart_df = profile.patient_profile_mart(spark, source)
    profile_df = profile.patient_profile(spark, source)
    assert_same_rows(
        collect_rows(mart_df), collect_rows(profile_df.select(*mart_df.columns))
    )


def test_mart_catalog_entry_points_to_latest_build(spark, messy, empty, tmp_path):
    for source in (messy, empty):
        mart_df = profile.profile_mart_build(
            spark, source, target=tmp_path, catalog_name="default.mart"
        )
        assert_same_rows(
            collect_rows(spark.newSession().sql("select * from mart")),
            collect_rows(mart_df),
        )


def test_quality_gate_promotes_mart_only_when_checks_pass(spark, messy, tmp_path):
    rows = [visit("A", 1, "2024-01-01", fin_class_name="Medicare")]
    clean_source = write_warehouse(tmp_path / "clean", appointment=rows)
    published_table = StoredTable(spark, tmp_path / "dev/patient_mart")
    results = quality.model_test_gate(spark, clean_source, target=tmp_path).collect()
    assert all(row.promoted for row in results)
    promoted_version = published_table.version()

    results = quality.model_test_gate(spark, messy, target=tmp_path).collect()
    assert len(results) == 5 and not any(row.passed or row.promoted for row in results)
    assert (
        published_table.version() == promoted_version
        and published_table.read().count() == 1
    )
    for row in results:
        failures_table = StoredTable(
            spark, tmp_path / "dev/trial/failures" / row.test_name
        )
        assert failures_table.read().count() == row.failures


def get_recomputed_patients(spark, path):
    return {
        row.mrn
        for row in StoredTable(spark, path).read().filter("_layer > 0").collect()
    }


@pytest.mark.parametrize(
    ("job", "path", "also_affected"),
    [
        (maintenance.mart_incremental_refresh, "dev/patient_mart", {"moves house"}),
        (
            maintenance.profile_incremental_refresh,
            "patient_profile_current",
            {"churns", "loses booking", "books", "moves house"},
        ),
        (
            maintenance.visit_totals_incremental_refresh,
            "visit_totals_current",
            {"churns", "loses booking", "books"},
        ),
    ],
    ids=["mart", "profile", "totals"],
)
def test_refresh_recomputes_only_affected_patients(
    spark, tmp_path, job, path, also_affected
):
    source = write_warehouse(
        tmp_path / "in",
        appointment=[
            visit("untouched", 1, "2024-01-01"),
            visit("untouched", 2, "2023-03-15"),
            visit("ages out", 3, "2021-02-10"),
            visit("churns", 4, "2023-03-15"),
            visit("loses booking", 5, "2022-06-01"),
            make_scheduled_visit("loses booking", 6, "2021-02-20"),
            visit("gives", 7, "2024-01-01"),
            visit("moves house", 8, "2024-01-01"),
            visit("books", 9, "2024-01-01"),
        ],
        appointment_change=[
            change(1, "update", "2024-03-01", visit("untouched", 7, "2024-01-01")),
            change(2, "update", "2024-03-02", visit("takes", 7, "2024-01-01")),
            change(
                3,
                "insert",
                "2024-03-02",
                make_scheduled_visit("books", 10, "2024-06-01"),
            ),
        ],
        dim_patient_change=[
            change(1, "insert", "2024-03-02", {"patient_mrn": "moves house"})
        ],
    )
    assert_job_matches_sql(spark, job, source, tmp_path)
    assert (
        get_recomputed_patients(spark, tmp_path / path)
        == {"ages out", "gives", "takes"} | also_affected
    )
    table = StoredTable(spark, tmp_path / path)
    assert table.version().notes["as_of"] == "2024-03-31T12:00:00"
    inputs_df = StoredTable(spark, tmp_path / path / "inputs").read()
    applied_df = inputs_df.filter("source = 'appointment_change'").select(
        "key", "state"
    )
    assert dict(applied_df.collect()) == {"7": 2, "10": 3}

    previous_version = table.version()
    job(spark, source, target=tmp_path)
    assert table.version() == previous_version


def test_refresh_updates_existing_mart_and_catalog_entry(spark, messy, tmp_path):
    job = maintenance.mart_incremental_refresh
    options = {"catalog_name": "one_mart"}
    profile.profile_mart_build(spark, messy, target=tmp_path, **options)
    base_version = StoredTable(spark, tmp_path / "dev/patient_mart").version()
    job(spark, messy, target=tmp_path, **options)
    assert (
        StoredTable(spark, tmp_path / "dev/patient_mart").version().folders[:-1]
        == base_version.folders
    )
    assert [path.name for path in tmp_path.glob("*/*")] == ["patient_mart"]
    assert_matches_sql(
        spark.newSession().table("one_mart"), messy, get_reference_sql(job)
    )
    with pytest.raises(SettingsChanged):
        job(spark, messy, rules=Rules(age_bands={"any": 0}), target=tmp_path)


def test_refresh_matches_full_build_after_interruptions_and_late_changes(
    spark, tmp_path
):
    tables = generate_messy_tables(seed=1)
    feeds = {
        name: tables.pop(name) for name in ("appointment_change", "dim_patient_change")
    }
    on_time_changes = {name: rows[::2] for name, rows in feeds.items()}
    source = write_warehouse(tmp_path / "in", **tables, **on_time_changes)
    job = maintenance.mart_incremental_refresh
    with stopping_at_commit(4):
        job(spark, source, target=tmp_path)
    mart_table = KeyedTable(spark, tmp_path / "dev/patient_mart", ["mrn"])
    assert_matches_sql(
        mart_table.read(), source, get_reference_sql(profile.profile_mart_build)
    )
    assert_job_matches_sql(spark, job, source, tmp_path)
    for name, rows in feeds.items():
        append_source_file(source, name, rows[1::2])
    with stopping_at_commit(2):
        job(spark, source, target=tmp_path)
    assert_job_matches_sql(spark, job, source, tmp_path)


def test_refresh_handles_as_of_time_moving_forward_or_backward(spark, messy, tmp_path):
    tables = Warehouse(spark, messy)
    merged_df = apply_changes(
        tables["appointment"], tables["appointment_change"], "csn"
    )
    current_tables = Warehouse(spark, appointment=merged_df)
    for clock in (FEED_END.at_month_end(7), SNAPSHOT):
        totals_df = maintenance.visit_totals_incremental_refresh(
            spark, messy, clock, target=tmp_path
        )
        assert_same_rows(
            collect_rows(totals_df),
            collect_rows(profile.visit_totals(spark, current_tables, clock)),
        )


@pytest.mark.parametrize("path", ["patient_profile_current", "patient_profile_stored"])
def test_refresh_detects_lookup_updates_without_change_feed(spark, tmp_path, path):
    source = write_warehouse(
        tmp_path / "in",
        appointment=[
            visit(mrn, 1, "2024-01-01", visit_prov_id=mrn) for mrn in "ABCDEF"
        ],
        dim_patient=[{"patient_mrn": "C", "patient_zip_code": "00001"}],
        patient=[{"mrn": "E"}, {"mrn": "F"}],
    )

    def run_refresh():
        if path == "patient_profile_stored":
            return reload_profile_lookups(spark, source, {}, target=tmp_path)
        return maintenance.profile_incremental_refresh(spark, source, target=tmp_path)

    run_refresh()
    append_source_file(
        source, "patient", [{"mrn": "A", "race_1": "Asian"}, {"mrn": "E"}]
    )
    append_source_file(
        source, "patient_language", [{"pat_mrn_id": "B", "pt_language": "Spanish"}]
    )
    append_source_file(
        source, "population_zipcode_irs", [{"zip": "00001", "county": "Lake"}]
    )
    append_source_file(source, "provider_panel", [{"visit_prov_id": "D"}])
    assert_same_rows(
        collect_rows(run_refresh()),
        collect_rows(profile.patient_profile(spark, source)),
    )
    assert get_recomputed_patients(spark, tmp_path / path) == set("ABCDE")


def test_merge_is_idempotent_and_quarantines_null_keys(spark, messy, tmp_path):
    first_merge_df = maintenance.appointment_merge(spark, messy, tmp_path)
    merged_tables = Warehouse(spark, messy, appointment=first_merge_df)
    second_merge_df = maintenance.appointment_merge(spark, merged_tables, tmp_path)
    assert_same_rows(collect_rows(second_merge_df), collect_rows(first_merge_df))
    quarantine_df = StoredTable(
        spark, tmp_path / "appointment_merged_quarantine"
    ).read()
    null_key_sql = "select distinct * from appointment_change where csn is null"
    assert_matches_sql(quarantine_df, messy, null_key_sql)


def test_encounter_dedup_preserves_whole_rows_and_exact_load_times(spark, tmp_path):
    # Two of these timestamps fall in a DST gap or overlap in the session time zone.
    times = [
        None,
        "0001-01-02",
        "2024-03-10 02:30",
        "2023-11-05 01:30",
        "9999-12-30 23:59:59.9999",
    ]
    rows = [
        *(visit("alone", csn, None, loaded_at=time) for csn, time in enumerate(times)),
        *(visit("reloaded", 10, time, loaded_at=time) for time in times),
        *(visit("unnumbered", None, None, loaded_at=time) for time in times * 2),
        *(
            visit(mrn, 11, None, age=age)
            for mrn, age in [(None, "1"), ("", None), ("A", "2")]
        ),
        *[{}] * 2,
    ]
    source = write_warehouse(tmp_path / "in", appointment=rows[::2])
    append_source_file(source, "appointment", rows[1::2])
    assert_job_matches_sql(spark, maintenance.encounter_dedup, source, tmp_path)


def test_daily_append_resumes_without_rewriting_other_partitions(spark, tmp_path):
    source = write_warehouse(
        tmp_path / "in",
        appointment=[
            visit("A", 1, "2022-05-05", loaded_at="2022-05-06"),
            visit("A", 2, "2024-02-01", loaded_at=None),
            *[visit("B", 3, "2024-02-20", loaded_at="2024-02-23")] * 2,
            visit("C", 4, None, loaded_at="2024-02-25 08:00"),
            visit("D", 5, "2023-07-01", loaded_at="2024-02-29 09:00"),
        ],
    )
    table = StoredTable(
        spark, tmp_path / "appointment_by_month", partition_by="appt_month"
    )
    with stopping_at_commit(3):
        maintenance.appointment_daily_append(spark, source, target=tmp_path)
    assert (table.version().notes["last_load_day"], table.read().count()) == (
        "2024-02-23",
        4,
    )
    old_partition = tmp_path / "appointment_by_month/appt_month=2022-05-01"
    mtimes = {
        path: path.stat().st_mtime_ns for path in old_partition.rglob("*.parquet")
    }

    assert_job_matches_sql(
        spark, maintenance.appointment_daily_append, source, tmp_path
    )
    append_source_file(
        source,
        "appointment",
        [visit("E", 6, "2023-07-02", loaded_at="2024-02-29 17:00")],
    )
    assert_job_matches_sql(
        spark, maintenance.appointment_daily_append, source, tmp_path
    )
    assert_matches_sql(
        table.read().drop("appt_month", "increment_day"), source, "from appointment"
    )
    assert len(mtimes) == 1
    assert mtimes == {
        path: path.stat().st_mtime_ns for path in old_partition.rglob("*.parquet")
    }


def test_late_arriving_rows_are_appended_once_regardless_of_load_time(spark, tmp_path):
    def make_visits(*load_times):
        return [visit("A", 1, "2024-02-01", loaded_at=time) for time in load_times]

    job = maintenance.appointment_daily_append
    source = write_warehouse(
        tmp_path / "in", appointment=make_visits("2024-02-25", None, "2099-01-01")
    )
    job(spark, source, target=tmp_path)
    append_source_file(
        source,
        "appointment",
        make_visits("2024-02-25", "2024-02-25", None, "2020-01-01"),
    )
    with stopping_at_commit(2):
        job(spark, source, target=tmp_path)
    append_source_file(source, "appointment", make_visits("2024-02-24", "2099-01-01"))
    assert_job_matches_sql(spark, job, source, tmp_path)
    table = StoredTable(
        spark, tmp_path / "appointment_by_month", partition_by="appt_month"
    )
    assert_matches_sql(
        table.read().drop("appt_month", "increment_day"), source, "from appointment"
    )


@pytest.mark.parametrize("commit", [6, 7], ids=["before its rows", "before its entry"])
def test_repeated_or_interrupted_run_is_logged_once(spark, messy, tmp_path, commit):
    with stopping_at_commit(commit):
        maintenance.mart_run_history(
            spark, messy, target=tmp_path, environment="logged"
        )
    assert_job_matches_sql(
        spark, maintenance.mart_run_history, messy, tmp_path, environment="logged"
    )
    latest_mart_sql = get_reference_sql(maintenance.mart_incremental_refresh)
    assert_matches_sql(spark.table("logged_patient_mart"), messy, latest_mart_sql)


def test_run_history_handles_lookup_reloads_messy_rows_and_cutoff_changes(
    spark, tmp_path
):
    rows = [
        *[visit("A", 1, "2024-01-01")] * 2,
        visit(None, 2, "2021-01-15"),
        visit("B", 3, None),
    ]
    source = write_warehouse(tmp_path / "in", appointment=rows)

    def run_and_collect_history(*run_dates):
        runs = tuple(f"incremental={day}" for day in run_dates)
        history_df = maintenance.mart_run_history(spark, source, runs, target=tmp_path)
        return collect_rows(
            history_df.select("run_no", "mrn", "pat_id", "total_visits", "row_delta")
        )

    run_and_collect_history("2024-02-01")
    append_source_file(
        source, "dim_patient", [{"patient_mrn": "A", "pat_id": "P"}, {"pat_id": "Q"}]
    )
    run_and_collect_history("2024-02-02", "2024-01-31")
    run_and_collect_history("2024-02-03", "2024-02-04")
    append_source_file(source, "patient", [{"mrn": "A"}] * 2)
    assert_same_rows(
        run_and_collect_history("2024-02-05"),
        [
            (1, "A", None, 2, 1),
            (2, "A", None, 2, -1),
            (2, "A", "P", 2, 1),
            (3, None, None, 1, 1),
            (4, None, None, 1, -1),
            (6, "A", "P", 2, 1),
        ],
    )


def test_backfill_fills_missing_months_and_rebuilds_only_requested_ones(
    spark, messy, tmp_path
):
    job = maintenance.monthly_snapshot_backfill
    table = StoredTable(
        spark, tmp_path / "patient_snapshot", partition_by="snapshot_date"
    )
    with stopping_at_commit(2):
        job(spark, messy, target=tmp_path)
    initial_dirs = set(table.version().folders)
    assert_job_matches_sql(spark, job, messy, tmp_path)
    full_year_dirs = set(table.version().folders)
    assert (len(initial_dirs), len(full_year_dirs)) == (
        6,
        12,
    ) and initial_dirs < full_year_dirs

    may = date(2023, 5, 1)
    job(spark, messy, first_month=may, last_month=may, target=tmp_path, rebuild=True)
    changed_dirs = full_year_dirs ^ set(table.version().folders)
    assert {Path(folder).parent.name for folder in changed_dirs} == {
        "snapshot_date=2023-05-01"
    }
    assert_job_matches_sql(spark, job, messy, tmp_path)


def test_extract_lines_are_ingested_once_across_interruptions_and_batches(
    spark, tmp_path
):
    lines = generate_messy_tables(seed=2)["appointment_extract"]
    source = write_warehouse(tmp_path / "in", appointment_extract=lines[:90])
    with stopping_at_commit(2):
        maintenance.extract_ingest(spark, source, tmp_path)
    append_source_file(source, "appointment_extract", lines[90:])
    for _ in range(2):
        assert_job_matches_sql(spark, maintenance.extract_ingest, source, tmp_path)
    quarantined = (
        StoredTable(spark, tmp_path / "extract_appointment_quarantine").read().collect()
    )
    reject_reasons = {row.verdict for row in quarantined}
    assert reject_reasons == {"bad_shape", "header", "bad_csn", "bad_date", "repeat"}
    assert all(row.raw_line == lines[row.line_id]["raw_line"] for row in quarantined)


def test_call_list_is_partitioned_by_center(spark, messy, tmp_path):
    calls_df = retention.churn_outreach_list(spark, messy, target=tmp_path)
    partition_dirs = list((tmp_path / "call_list").glob("center=*"))
    assert len(partition_dirs) == calls_df.select("center_name").distinct().count() > 3


def test_call_list_is_unchanged_when_skewed_centers_are_split(
    spark, sample, as_if_large
):
    assert_job_matches_sql(spark, retention.churn_outreach_list, sample, target=None)
