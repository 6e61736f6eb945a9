"""Patient master records: one row per MRN, even when the lookup tables contain duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.functions.patients import resolved_gender
from visitloom.operators.joins import enrich
from visitloom.operators.rows import (
    most_complete_per_key,
    union_by_name,
    filter_not_null,
)
from visitloom.plans.maintenance.merges import deduplicate_encounters
from visitloom.plans.profile.staging import is_visit_or_booking
from visitloom.plans.profile.view import build_profile
from visitloom.rules import STANDARD_RULES, UNKNOWN, Rules
from visitloom.sources import Source, Warehouse
from visitloom.sources.schemas import INTENDED_KEYS, PATIENT_KEYS
from visitloom.storage import StoredTable, materialize, output_folder


def build_master_records(tables: Warehouse, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Join each MRN's most complete patient rows, adding ``languages`` and ``source_rows``."""
    source_rows = union_by_name(
        [
            tables["dim_patient"].selectExpr("patient_mrn as mrn", "language"),
            tables["patient_language"].selectExpr(
                "pat_mrn_id as mrn", "pt_language as language"
            ),
            tables["patient"].select("mrn"),
        ]
    )
    language = F.col("language")
    valid_language = F.when(
        ~language.isin("", UNKNOWN, *rules.language_placeholders), language
    )
    # The set is bounded by the number of distinct languages, however many rows an MRN has.
    languages = F.array_join(F.sort_array(F.collect_set(valid_language)), "; ")
    records = (
        filter_not_null(source_rows, "mrn")
        .groupBy("mrn")
        .agg(
            F.nullif(languages, F.lit("")).alias("languages"),
            F.count("*").alias("source_rows"),
        )
    )
    for table_name in ("dim_patient", "patient"):
        key = PATIENT_KEYS[table_name]
        records = enrich(
            records, most_complete_per_key(tables[table_name], key), "mrn", key
        )
    return records


def patient_master_record(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD_RULES,
    target: str | None = None,
) -> DataFrame:
    """Write the patient master table with exactly one row per MRN, so joins to it never fan out."""
    master_table = StoredTable(spark, output_folder(spark, target, "patient_master"))
    master_table.replace(
        build_master_records(Warehouse(spark, source), rules).select(
            "mrn",
            "pat_id",
            "patient_name",
            "patient_zip_code",
            resolved_gender(rules).alias("gender"),
            "languages",
            "source_rows",
        )
    )
    return master_table.read()


def patient_profile_deduplicated(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return the profile with exactly one row per patient and each encounter counted once.

    Unlike the published profile, it can be summed without double counting. The most recently loaded
    version of each encounter is used, so an outdated booking status no longer hides churn.
    """
    tables = Warehouse(spark, source)
    lookup_keys = {
        name: key for name, key in INTENDED_KEYS.items() if name != "appointment"
    }
    deduplicated = {
        name: most_complete_per_key(tables[name], key)
        for name, key in lookup_keys.items()
    }
    encounters = deduplicate_encounters(tables["appointment"]).filter(
        is_visit_or_booking(clock)
    )
    deduplicated["appointment"] = materialize(encounters)
    return build_profile(Warehouse(spark, tables, **deduplicated), clock, rules)
