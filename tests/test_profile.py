"""Patient profile tests with hand-calculated expected results. All patient data is synthetic."""

from dataclasses import replace

import pytest

from tests.support import at, make_scheduled_visit, collect_rows, visit, write_warehouse
from visitloom import SNAPSHOT, Rules, Warehouse
from visitloom.plans import profile
from visitloom.rules import HISPANIC_GROUPS, STANDARD_RULES, UNKNOWN_RACE
from visitloom.sources.schemas import SCHEMAS
from visitloom.sources.spelling import with_normalized_labels

VISIT_COLUMNS = """mrn csn appt_date appt_group dept_specialty_name visit_prov_id
    visit_provider_type fin_class_name age""".split()
VISITS = [
    ("A", 1, "2023-06-01", "New", "CARDIOLOGY", "p2", "Physician", "Self-Pay", "35"),
    (
        "A",
        2,
        "2024-03-05",
        "Follow-Up",
        "FAMILY MEDICINE",
        "p1",
        "Resident",
        "Managed Care",
        "36",
    ),
    (
        "B",
        5,
        "2023-02-28 12:00",
        "New",
        "NEUROLOGY",
        "p2",
        "Clinical Fellow",
        "Medicare",
        "65",
    ),
    ("C", 6, "2023-02-28 11:59:59", "Procedure", "DERMATOLOGY", "p2", None, None, "2"),
    (
        "C",
        6,
        "2022-09-01",
        "Procedure",
        "DERMATOLOGY",
        "p2",
        "Resident",
        "Commercial",
        "1.5",
    ),
    (
        "D",
        7,
        "2021-02-01",
        "New",
        "PRIMARY CARE",
        "p2",
        None,
        "Medicaid - California",
        "1.9",
    ),
    (
        "D",
        8,
        "2021-01-31 23:59:59",
        "Follow-Up",
        "PRIMARY CARE",
        "p1",
        None,
        "Self-Pay",
        "1.9",
    ),
    (
        "E",
        9,
        "2021-06-01",
        "Follow-Up",
        "INFUSION",
        "p2",
        None,
        "Workers Compensation",
        None,
    ),
    (
        "F",
        None,
        "2024-01-05",
        "New",
        "PRIMARY CARE",
        "p1",
        "Physician",
        "Self-Pay",
        "18",
    ),
    (
        "G",
        11,
        "2024-01-05",
        "Follow-Up",
        "RHEUMATOLOGY",
        "p2",
        None,
        "Commercial",
        "50.9",
    ),
    (
        "G",
        12,
        "2024-01-05",
        "Follow-Up",
        "RHEUMATOLOGY",
        "p2",
        None,
        "Medicare Managed Care",
        "51",
    ),
    (None, 15, "2022-06-01"),
]
DIM_COLUMNS = (
    "patient_mrn pat_id patient_sex ethnic_group race language patient_zip_code".split()
)
DIM_ROWS = [
    ("A", "P1", "Male", HISPANIC_GROUPS[0], "White", "Spanish", "00001"),
    ("B", "P2", "Unknown", None, "Unspecified Race", "Unknown.", "99999"),
    ("C", "P3"),
    ("D", "P4", None, None, None, "Unknown", "00001"),
    ("G", "P7", "Female", None, "Asian", "Unspecified Language", "00001"),
]
ALPHA_ZIP_ROW = dict(
    zip(SCHEMAS["population_zipcode_irs"], ("00001", "Alpha", 34.0, -117.25, 1000))
)


def rows_to_dicts(columns, rows):
    return [dict(zip(columns, row)) for row in rows]


TABLES = {
    "appointment": [
        *(
            {"appt_status": "Completed"} | row
            for row in rows_to_dicts(VISIT_COLUMNS, VISITS)
        ),
        make_scheduled_visit("A", 3, "2024-04-01"),
        make_scheduled_visit("A", 4, "2024-03-15"),
        make_scheduled_visit("E", 10, "2021-07-01"),
        make_scheduled_visit("H", 13, "2024-05-01"),
        make_scheduled_visit(None, 16, "2024-05-01"),
        visit("H", 14, "2024-01-01", appt_status="Canceled"),
    ],
    "patient": rows_to_dicts(
        SCHEMAS["patient"],
        [
            ("A", "Female", "White"),
            ("B", "Male", "Asian", "White"),
            ("C",),
            ("D", "Unknown", "Unspecified Race"),
            ("G", "Female", "Asian"),
        ],
    ),
    "patient_language": rows_to_dicts(
        SCHEMAS["patient_language"],
        [
            ("A", "English"),
            ("B", "Spanish"),
            ("D", "Tagalog"),
            ("G", "English"),
            ("G", "Korean"),
        ],
    ),
    "dim_patient": rows_to_dicts(DIM_COLUMNS, DIM_ROWS),
    "population_zipcode_irs": [ALPHA_ZIP_ROW],
    "provider_panel": [{"visit_prov_id": "p1"}],
}


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("by_hand"), **TABLES)


@pytest.fixture(scope="module")
def rows(spark, warehouse):
    return (
        profile.patient_profile(spark, warehouse)
        .orderBy("mrn", "pt_language")
        .collect()
    )


def values(rows, *columns):
    return {row.mrn: tuple(row[column] for column in columns) for row in rows}


def test_profile_has_one_row_per_language_for_patients_with_mrn_and_visit(rows):
    assert [row.mrn for row in rows] == list("ABCDEFGG")
    assert len(rows[0]) == 44


def test_visit_totals_and_flags(rows):
    assert values(
        rows, "total_visits", "new_patient", "12_month_churn", "24_month_churn"
    ) == {
        "A": (2, "FALSE", "FALSE", "FALSE"),
        "B": (1, "TRUE", "FALSE", "FALSE"),
        "C": (2, "FALSE", "TRUE", "FALSE"),
        "D": (1, "TRUE", "TRUE", "TRUE"),
        "E": (1, "FALSE", "FALSE", "FALSE"),
        "F": (0, "TRUE", "FALSE", "FALSE"),
        "G": (2, "FALSE", "FALSE", "FALSE"),
    }


def test_first_visit_and_next_booking_dates_include_past_bookings(rows):
    assert values(rows, "min_appt_date", "next_scheduled_appt") == {
        "A": (at("2023-06-01"), at("2024-03-15")),
        "B": (at("2023-02-28 12:00"), None),
        "C": (at("2022-09-01"), None),
        "D": (at("2021-02-01"), None),
        "E": (at("2021-06-01"), at("2021-07-01")),
        "F": (None, None),
        "G": (at("2024-01-05"), None),
    }


def test_specialty_counts_and_cohorts_are_null_without_counted_visits(rows):
    def get_nonzero_counts(row):
        counts = {
            prefix: row[f"{prefix}_visit_count"]
            for prefix in STANDARD_RULES.specialties
        }
        return {prefix: count for prefix, count in counts.items() if count != 0}

    actual = {
        r.mrn: (get_nonzero_counts(r), r.ucop_pcp_population, r.pcp_population)
        for r in rows
    }
    assert actual == {
        "A": ({"c": 1, "fm": 1}, "TRUE", "TRUE"),
        "B": ({"n": 1}, "FALSE", "FALSE"),
        "C": ({}, "FALSE", "FALSE"),
        "D": ({"pc": 1}, "FALSE", "TRUE"),
        "E": ({"i": 1}, "FALSE", "FALSE"),
        "F": (dict.fromkeys(STANDARD_RULES.specialties), None, None),
        "G": ({"r": 2}, "FALSE", "FALSE"),
    }


def test_latest_visit_attributes_come_from_same_row(rows):
    columns = (
        "age_bucket",
        "age_bucket_order",
        "most_recent_financial_class",
        "is_resident",
    )
    assert values(rows, *columns) == {
        "A": ("36-50", "3", "Commercial", "TRUE"),
        "B": ("65+", "5", "Medicare", "TRUE"),
        "C": ("2-17", "1", "Unknown", "FALSE"),
        "D": ("0-2", "0", "Medicaid", "FALSE"),
        "E": ("unknown", "6", "Other", "FALSE"),
        "F": ("18-35", "2", "Self-Pay", "FALSE"),
        "G": ("51-64", "4", "Medicare", "FALSE"),
    }


def test_demographics_fall_back_only_for_listed_placeholders(rows):
    assert [(row.gender, row.race, row.pt_language, row.county) for row in rows] == [
        ("Male", "Hispanic or Latino", "Spanish", "Alpha"),
        ("Male", "Other Race or Mixed Race", "Spanish", None),
        ("Unknown", UNKNOWN_RACE, "Unknown", None),
        ("Unknown", "Unspecified Race", "Unknown", "Alpha"),
        ("Unknown", UNKNOWN_RACE, "Unknown", None),
        ("Unknown", UNKNOWN_RACE, "Unknown", None),
        ("Female", "Asian", "English", "Alpha"),
        ("Female", "Asian", "Korean", "Alpha"),
    ]


def test_null_mrn_visits_form_one_group_without_bookings(spark, warehouse):
    totals_df = profile.visit_totals(spark, warehouse).filter("mrn is null")
    assert collect_rows(totals_df) == [(None, 1, 0, "TRUE", "FALSE")]
    mart_df = profile.patient_profile_mart(spark, warehouse).filter("mrn is null")
    assert collect_rows(mart_df) == [(None, None, None, None, 1, None)]


def test_duplicate_zip_code_fans_out_profile_and_mart_rows(spark, tmp_path):
    source = write_warehouse(
        tmp_path, **TABLES | {"population_zipcode_irs": [ALPHA_ZIP_ROW, ALPHA_ZIP_ROW]}
    )
    assert profile.patient_profile(spark, source).count() == 12
    assert profile.patient_profile_mart(spark, source).count() == 13


def test_future_bookings_only_excludes_past_bookings(spark, warehouse):
    totals_df = profile.visit_totals(
        spark, warehouse, replace(SNAPSHOT, future_bookings_only=True)
    )
    assert collect_rows(totals_df.filter("mrn = 'E'")) == [("E", 1, 0, "TRUE", "TRUE")]


def test_rules_and_lookback_are_configurable(spark, warehouse):
    rules = Rules(
        specialties={"skin": "DERMATOLOGY"}, age_bands={"child": 0, "adult": 18}
    )
    one_year_clock = replace(SNAPSHOT, lookback_months=12)
    profile_df = profile.patient_profile(spark, warehouse, one_year_clock, rules)
    actual = values(
        profile_df.collect(), "skin_visit_count", "age_bucket", "age_bucket_order"
    )
    assert actual.keys() == set("ABCFG")
    assert (actual["B"], actual["C"]) == ((0, "adult", "1"), (1, "child", "0"))


def test_normalized_labels_match_case_insensitively(spark, tmp_path):
    raw_labels = {
        "appt_status": "COMPLETED  ",
        "fin_class_name": "medicaid - california",
    }
    source = write_warehouse(
        tmp_path,
        appointment=[
            visit(
                "A", 1, "2024-01-01", visit_provider_type="chief RESIDENT", **raw_labels
            ),
            visit("B", 2, "2024-01-01", appt_status=" Completed"),
        ],
        dim_patient=[{"patient_mrn": "A", "language": "UNKNOWN. "}],
    )
    actual = profile.patient_profile(
        spark, with_normalized_labels(Warehouse(spark, source))
    ).collect()
    columns = "most_recent_financial_class", "is_resident", "pt_language"
    assert values(actual, *columns) == {"A": ("Medicaid", "TRUE", "Unknown")}
