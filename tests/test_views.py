"""Tests that views reflect the current source files and time when queried from any SQL session."""

from datetime import datetime, timedelta
from math import inf

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_scheduled_visit,
    append_source_file,
    collect_rows,
    get_reference_sql,
    visit,
    write_warehouse,
)
from visitloom import SNAPSHOT, Clock, LiveClock, Rules, Warehouse
from visitloom.plans import profile, steps
from visitloom.plans.profile.view import deploy_views, publish_profile
from visitloom.sources.spelling import with_normalized_labels


def test_other_session_sees_appends_and_overwrites_without_refresh(spark, tmp_path):
    now = datetime.now()
    reader_session = spark.newSession()
    lapsed_visit_time = now - timedelta(days=400)
    source = write_warehouse(
        tmp_path / "in", appointment=[visit("A", 1, lapsed_visit_time)]
    )
    deploy_views(spark, source, environment="live")
    steps.visit_totals_view(spark, source, LiveClock(), view="live_totals")

    def query_views():
        queries = [
            "select mrn, total_visits, `12_month_churn` from live_patient_profile",
            "select mrn, total_visits, `12_month_churn` from live_totals",
            "select pat_enc_csn_id from live_completed_visits where rn = 1",
            "select count(*) from live_scheduled_visits",
        ]
        return [
            row for query in queries for row in collect_rows(reader_session.sql(query))
        ]

    assert query_views() == [("A", 1, "TRUE"), ("A", 1, "TRUE"), (1,), (0,)]
    append_source_file(
        source,
        "appointment",
        [visit("A", 2, now - timedelta(days=3)), make_scheduled_visit("B", 3, now)],
    )
    assert query_views() == [("A", 2, "FALSE"), ("A", 2, "FALSE"), (2,), (1,)]
    other_warehouse = Warehouse(
        spark, write_warehouse(tmp_path / "other", appointment=[visit("C", 9, now)])
    )
    other_warehouse["appointment"].write.parquet(
        f"{source}/appointment.parquet", "overwrite"
    )
    assert query_views() == [("C", 1, "FALSE"), ("C", 1, "FALSE"), (9,), (0,)]


@pytest.fixture
def steps_of(capsys, configure):
    """Return a function that counts appointment scans, shuffles and sorts in a physical plan."""
    # Disable AQE because an adaptive plan only shows reused shuffles after execution.
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "2000")

    def count_operators(df):
        df.explain()
        plan = capsys.readouterr().out
        patterns = {
            "scans": "/appointment.parquet",
            "shuffles": " Exchange hash",
            "sorts": "Sort [",
        }
        return {operator: plan.count(pattern) for operator, pattern in patterns.items()}

    return count_operators


def test_deployed_profile_prunes_unused_latest_visit_lookup(spark, messy, steps_of):
    deployed_df = deploy_views(spark, messy, environment="pruned")
    assert steps_of(deployed_df.groupBy("mrn", "12_month_churn").count())["scans"] == 1
    standalone_df = publish_profile(spark, messy)
    for predicate in ("true", "age_bucket = 'unknown'"):
        assert steps_of(deployed_df.filter(predicate)) == steps_of(
            standalone_df.filter(predicate)
        )


def test_staging_views_share_skewed_key_detection_scan(spark, messy, steps_of):
    deploy_views(spark, messy, environment="paired")
    views = spark.table("paired_completed_visits"), spark.table(
        "paired_scheduled_visits"
    )
    separate_scan_count = sum(steps_of(view_df)["scans"] for view_df in views)
    assert steps_of(views[0].join(views[1], "mrn"))["scans"] == separate_scan_count - 1


@pytest.mark.parametrize("warehouse", ["messy", "empty"])
def test_deployed_views_preserve_nulls_duplicates_and_skewed_keys(
    spark, request, warehouse, as_if_large
):
    source = request.getfixturevalue(warehouse)
    deploy_views(spark, source, SNAPSHOT, environment=warehouse)
    for model in (
        profile.patient_profile,
        profile.completed_visits,
        profile.scheduled_visits,
    ):
        view_df = spark.table(f"{warehouse}_{model.__name__}")
        assert_matches_sql(view_df, source, get_reference_sql(model))


def test_view_matches_model_with_custom_rules_and_dataframe_sources(spark, messy):
    tables = with_normalized_labels(Warehouse(spark, messy))
    clock = Clock(at("2023-11-30 08:00"), lookback_months=20, future_bookings_only=True)
    rules = Rules(
        specialties={"c": "CARDIOLOGY", "odd": "CHILDREN'S \\ {CARE}"},
        primary_care=[],
        age_bands={"minor": -inf, "adult": 18},
        trainee_terms=["Physician"],
    )
    view_df = publish_profile(spark, tables, clock, rules, view="adjusted_profile")
    model_df = profile.patient_profile(spark, tables, clock, rules)
    assert view_df.dtypes == model_df.dtypes
    assert_same_rows(collect_rows(view_df), collect_rows(model_df))


def test_view_rejects_non_numeric_age_in_strict_mode(spark, tmp_path):
    source = write_warehouse(
        tmp_path, appointment=[visit("A", 1, "2024-01-01", age="3d")]
    )
    with pytest.raises(Exception, match="not a number: 3d"):
        profile.profile_view(spark, source, rules=Rules(strict_ages=True)).collect()
