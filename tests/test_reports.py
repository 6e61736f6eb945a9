"""Report boundary tests with hand-calculated expected results. All patient data is synthetic."""

import math
from datetime import timedelta

import pytest

from tests.support import at, make_scheduled_visit, visit, write_warehouse
from visitloom.plans import identity, population, quality, retention, utilization

START = at("2023-01-10 23:00")


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job, columns, **tables):
        result_df = job(spark, write_warehouse(tmp_path, **tables))
        return sorted(map(tuple, result_df.select(*columns.split()).collect()), key=str)

    return run_report


def make_visit_on_day(mrn, day, **columns):
    return visit(
        mrn, 1, START + timedelta(days=day), dept_specialty_name="ALLERGY", **columns
    )


def patients(counts, column):
    """Build visit and dimension rows for the given number of patients per column value."""
    patient_values = [
        (f"{value}{n}", value) for value, count in counts.items() for n in range(count)
    ]
    return {
        "appointment": [
            visit(mrn, csn, START, center_name="North")
            for csn, (mrn, _) in enumerate(patient_values)
        ],
        "dim_patient": [
            {"patient_mrn": mrn, column: value} for mrn, value in patient_values
        ],
    }


def test_new_episode_starts_when_gap_exceeds_60_days(report):
    visits = [
        make_visit_on_day("A", 0),
        make_visit_on_day("A", 60),
        make_visit_on_day("A", 121),
    ]
    actual = report(utilization.care_episodes, "episode_no visits", appointment=visits)
    assert actual == [(1, 2), (2, 1)]


def test_new_patient_converts_on_day_90_but_not_on_day_0_or_91(report):
    visits = [make_visit_on_day(mrn, 0, appt_group="New") for mrn in "ABC"]
    visits += [
        make_visit_on_day(mrn, day, appt_group="Follow-Up")
        for mrn, day in zip("ABC", (0, 90, 91))
    ]
    columns = "new_patients converted mean_days"
    assert report(retention.new_patient_conversion, columns, appointment=visits) == [
        (3, 1, 90)
    ]


def test_missed_visit_is_recovered_on_day_30_but_not_on_day_31(report):
    rows = [make_visit_on_day(mrn, 0, appt_status="No Show") for mrn in "ABC"]
    rows += [
        make_visit_on_day("A", 30),
        make_visit_on_day("B", 31),
        make_visit_on_day("C", 0),
    ]
    columns = "mrn days_to_visit recovered"
    actual = report(utilization.missed_visit_recovery, columns, appointment=rows)
    assert actual == [("A", 30, True), ("B", 31, False), ("C", None, False)]


def test_churn_due_soon_includes_last_visits_between_cutoffs(report):
    timestamps = [
        "2023-02-28 11:59",
        "2023-02-28 12:00",
        "2023-05-31 11:59",
        "2023-05-31 12:00",
    ]
    rows = [visit(mrn, 1, timestamp) for mrn, timestamp in zip("ABCD", timestamps)]
    rows += [visit(mrn, 1, "2022-01-01") for mrn in "EF"]
    rows += [
        make_scheduled_visit("E", 2, "2021-04-30 23:59"),
        make_scheduled_visit("F", 2, "2021-05-01"),
    ]
    actual = report(retention.churn_due_soon, "mrn reason", appointment=rows)
    assert actual == [
        ("B", "visit_ages"),
        ("C", "visit_ages"),
        ("E", "booking_expires"),
    ]


@pytest.mark.parametrize(("others", "expected"), [(98, ["A"]), (99, ["A", "B"])])
def test_top_one_percent_rounds_up_at_101_patients(report, others, expected):
    visits = [
        visit(mrn, 1, "2024-01-01") for mrn in [*"AAABB", *map(str, range(others))]
    ]
    assert report(utilization.high_utilizers, "mrn", appointment=visits) == [
        *zip(expected)
    ]


def test_suppresses_counts_for_groups_smaller_than_11(report):
    tables = patients({"Female": 11, "Male": 10}, "patient_sex")
    actual = report(population.churn_equity_report, "gender patients churned", **tables)
    assert actual == [("Female", 11, 11), ("Male", None, None)]


def test_masking_pools_small_groups_only(report):
    tables = patients({"Asian": 11, "Black": 10, "White": 1}, "race")
    actual = report(identity.profile_masked_extract, "masked_traits race", **tables)
    assert actual == [(0, "Asian")] * 11 + [(2, None)] * 11


def test_service_area_ends_at_75_percent_cumulative_share(report):
    tables = patients({"00001": 2, "00002": 1, "00003": 1}, "patient_zip_code")
    actual = report(population.center_service_area, "zip cumulative_share", **tables)
    assert actual == [("00001", 0.5), ("00002", 0.75)]


def test_catchment_includes_only_zip_codes_within_25_km(report):
    zip_rows = [
        {"zip": zip_code, "latitude": math.degrees(km / 6371), "longitude": 0.0}
        for zip_code, km in {"here": 0, "near": 24.999, "far": -25.001}.items()
    ]
    actual = report(
        population.catchment_by_radius,
        "zip zips_in_reach",
        population_zipcode_irs=zip_rows,
    )
    assert actual == [("far", 1), ("here", 2), ("near", 2)]


def test_stale_booking_audit_flags_bookings_before_as_of_and_hidden_churn(report):
    rows = [
        make_scheduled_visit(mrn, csn, "2024-02-29 11:59")
        for csn, mrn in enumerate("ABC")
    ]
    rows += [visit("A", 0, "2023-02-28 11:59"), visit("B", 7, "2023-02-28 12:00")]
    rows += [
        visit("C", 8, "2022-01-01"),
        make_scheduled_visit("C", 9, "2024-02-29 12:00"),
    ]
    columns = "mrn upcoming_bookings superseded hides_churn"
    actual = report(quality.stale_booking_audit, columns, appointment=rows)
    assert actual == [("A", 0, 1, True), ("B", 0, 0, False), ("C", 1, 0, False)]


def test_age_audit_allows_one_year_difference_and_ages_up_to_120(report):
    ages_by_mrn = {"A": ["40", "41"], "B": ["40", "42"], "C": ["120"], "D": ["120.1"]}
    rows = [
        visit(mrn, 1, START, age=age)
        for mrn, ages in ages_by_mrn.items()
        for age in ages
    ]
    assert report(quality.age_audit, "mrn bad_ages", appointment=rows) == [
        ("B", 0),
        ("D", 1),
    ]
