"""Data quality gate that publishes the mart only if all model tests pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.operators.checks import (
    find_null_violations,
    find_duplicate_keys,
    find_unexpected_values,
)
from visitloom.operators.rows import union_by_name
from visitloom.plans.profile.activity import build_visit_totals
from visitloom.plans.profile.mart import (
    MART_TABLE,
    build_mart,
    get_environment_folder,
    get_stored_mart,
)
from visitloom.plans.profile.staging import stage_visits
from visitloom.rules import STANDARD_RULES, Rules
from visitloom.sources import Source, Warehouse
from visitloom.storage import StoredTable


def model_test_gate(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
    target: str | None = None,
    environment: str = "dev",
    catalog_name: str | None = None,
) -> DataFrame:
    """Build a candidate mart, run every data test, and publish it only if all of them pass.

    Under ``<target>/<environment>``, the candidate is written to ``trial/patient_mart`` and each
    test's failing rows to ``trial/failures/<test>``. Returns one row per test.
    """
    folder = get_environment_folder(spark, target, environment)
    tables = Warehouse(spark, source)
    candidate = StoredTable(spark, f"{folder}/trial/{MART_TABLE}")
    candidate.replace(build_mart(tables, clock, rules))
    mart = candidate.read()

    test_results = union_by_name(
        _store_failures(
            name, violations, StoredTable(spark, f"{folder}/trial/failures/{name}")
        )
        for name, violations in _build_model_tests(tables, mart, clock, rules).items()
    )
    all_passed = test_results.agg(F.bool_and("passed")).first()[0]
    if all_passed:
        published_mart = get_stored_mart(spark, folder, rules)
        published_mart.rebuild(tables, clock, with_feeds=False, rows=mart)
        if catalog_name:
            published_mart.rows.register(catalog_name)
    return test_results.withColumn("promoted", F.lit(all_passed))


def _build_model_tests(
    tables: Warehouse, mart: DataFrame, clock: Clock, rules: Rules
) -> dict[str, DataFrame]:
    visits = stage_visits(tables["appointment"], clock)
    return {
        "totals_mrn_not_null": find_null_violations(
            build_visit_totals(tables, clock), ["mrn"]
        ),
        "visits_csn_not_null": find_null_violations(visits, ["csn"]),
        "visits_csn_unique": find_duplicate_keys(visits, ["csn"]),
        "visits_payer_accepted": find_unexpected_values(
            visits, "fin_class_name", rules.payer_classes
        ),
        "mart_mrn_unique": find_duplicate_keys(mart, ["mrn"]),
    }


def _store_failures(
    test_name: str, violations: DataFrame, table: StoredTable
) -> DataFrame:
    table.replace(violations)
    return table.read().agg(
        F.lit(test_name).alias("test_name"),
        F.expr("count(*) as failures"),
        F.expr("count(*) = 0 as passed"),
    )
