"""Not-null, uniqueness and accepted-value checks on source tables. An empty result is a pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.operators.checks import (
    find_null_violations,
    find_duplicate_keys,
    find_unexpected_values,
)
from visitloom.operators.rows import union_by_name, filter_not_null
from visitloom.rules import STANDARD_RULES, Rules
from visitloom.sources import Source, Warehouse, read_table
from visitloom.sources.schemas import INTENDED_KEYS
from visitloom.storage import materialize

_REQUIRED_COLUMNS = ("mrn", "csn", "appt_status", "appt_date")


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Return appointments with nulls in columns the profile requires, one row per violation."""
    violations = find_null_violations(
        read_table(spark, source, "appointment"), _REQUIRED_COLUMNS
    )
    return violations.select("column_name", *_REQUIRED_COLUMNS, "loaded_at")


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate keys in the profile's source tables.

    A ``version_count`` of 1 means the rows are exact duplicates.
    """
    tables = Warehouse(spark, source)
    # Materialize the duplicate CSNs so Spark knows their size and can use them to filter the scan.
    duplicate_csns = materialize(
        find_duplicate_keys(tables["appointment"], ["csn"]).select("csn")
    )
    filtered_tables = tables.adjusted(
        appointment=lambda df: df.join(duplicate_csns, "csn", "left_semi")
    )
    return union_by_name(
        _find_duplicate_keys(filtered_tables[name], key).select(
            F.lit(name).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
            "row_count",
            "version_count",
        )
        for name, key in INTENDED_KEYS.items()
    )


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    versions = filter_not_null(df, key).groupBy(*df.columns).count()
    return (
        versions.groupBy(key)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
        .filter("row_count > 1")
    )


def check_accepted_values(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return payer classes and specialties missing from the rules, with row and patient counts."""
    appointment = read_table(spark, source, "appointment")
    accepted_values = {
        "fin_class_name": rules.payer_classes,
        "dept_specialty_name": list(rules.specialties.values()),
    }
    patient_count = F.count_distinct("mrn").alias("patients")
    return union_by_name(
        find_unexpected_values(appointment, column, values, patient_count).select(
            F.lit(column).alias("column_name"), "*"
        )
        for column, values in accepted_values.items()
    )
