"""Test column expressions and the as-of clock."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import at, create_df
from visitloom import FEED_END, SNAPSHOT, Clock, Rules
from visitloom.functions import dates, labels, patients


def evaluate(spark, expression, column, values):
    df = create_df(spark, f"{column} string", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def test_lookback_is_month_aligned_but_churn_cutoffs_are_not(spark):
    cutoffs = SNAPSHOT.lookback_start, SNAPSHOT.months_ago(24), SNAPSHOT.months_ago(12)
    expected = at("2021-02-01"), at("2022-02-28 12:00"), at("2023-02-28 12:00")
    assert tuple(spark.range(1).select(*cutoffs).first()) == expected


def test_clock_applies_month_offsets_and_defaults_to_now():
    assert FEED_END.as_of == at("2024-03-31 12:00")
    assert FEED_END.at_month_end(-1) == SNAPSHOT
    assert SNAPSHOT.at_month_end(10).as_of == at("2024-12-31 12:00")
    assert SNAPSHOT.first_of_month(-14) == date(2022, 12, 1)
    assert abs((Clock().as_of - datetime.now()).total_seconds()) < 60


def test_clock_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        Clock(datetime.now(UTC))


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        ("2024-01-31", "2024-02-01", 1),
        ("1900-01-01", "2024-02-29", 1489),
        ("2024-03-01", "2024-02-29", -1),
    ],
)
def test_counts_month_boundaries(spark, start, end, expected):
    month_diff = dates.count_month_boundaries(
        dates.to_timestamp_ntz_literal(at(start)),
        dates.to_timestamp_ntz_literal(at(end)),
    )
    assert spark.range(1).select(month_diff).first()[0] == expected


def test_age_buckets_are_half_open(spark):
    ages = "-1 1.99 2 17.9999999 18 35.99 36 50.99 51 64.99 65 +.5".split() + [
        " 42 ",
        "9" * 400,
    ]
    bucket_order = patients.age_bucket_order(patients.age_years())
    assert "".join(evaluate(spark, bucket_order, "age", ages)) == "00112233445035"


def test_invalid_ages_map_to_unknown_or_raise_in_strict_mode(spark):
    invalid_ages = [
        None,
        "",
        "x",
        "NaN",
        "inf",
        "3d",
        "5.",
        "1e1",
        "42\n",
        "\t42",
        "4 2",
        "٤٢",
    ]
    bucket = patients.age_bucket(patients.age_years())
    assert set(evaluate(spark, bucket, "age", invalid_ages)) == {"unknown"}
    strict_age = patients.age_years(Rules(strict_ages=True))
    assert evaluate(spark, strict_age, "age", ["7", None]) == [7.0, None]
    with pytest.raises(SparkRuntimeException, match="not a number: 3d"):
        evaluate(spark, strict_age, "age", ["7", "3d"])


def test_zip_codes_are_standardized(spark):
    zip_codes = [
        "01881",
        " 01881 ",
        "1881",
        "01881-6356",
        "18",
        "ABCDE",
        "018816",
        "",
        None,
    ]
    assert evaluate(spark, patients.standard_zip(), "patient_zip_code", zip_codes) == [
        *["01881"] * 4,
        *[None] * 5,
    ]


def test_normalize_alphanumeric_ignores_case_accents_and_unicode_form(spark):
    names = ["Dôe, Jo", "Dôe,JO", "d'oe-jo", "李, 明"]
    normalized = evaluate(
        spark, labels.normalize_alphanumeric(F.col("name")), "name", names
    )
    assert normalized == ["DOEJO", "DOEJO", "DOEJO", "李明"]


def test_folder_names_are_safe_and_distinct(spark):
    centers = ["A/B", "A B", "a b", "", None, "none", "é" * 500, "x" * 500, "x" * 501]
    names = evaluate(spark, labels.safe_folder_name(F.col("center")), "center", centers)
    assert len({name.lower() for name in names}) == len(centers)
    assert all(
        name.isascii() and "/" not in name and 0 < len(name) < 100 for name in names
    )
