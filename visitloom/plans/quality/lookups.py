"""Audits of the profile's lookup tables: unmatched keys, join fan-out and conflicting values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.operators.checks import find_duplicate_keys
from visitloom.operators.joins import enrich
from visitloom.operators.rows import union_by_name, filter_not_null
from visitloom.plans.profile.demographics import seen_patients
from visitloom.sources import Source, Warehouse
from visitloom.sources.schemas import PATIENT_KEYS

# For each attribute: its column in the patient dimension, and its fallback table and column.
_ATTRIBUTES = {
    "sex": ("patient_sex", "patient", "sex_name"),
    "race": ("race", "patient", "race_1"),
    "language": ("language", "patient_language", "pt_language"),
}


def lookup_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report unmatched join keys per lookup table, and how many are caused by formatting.

    An unmatched key is ``repairable`` if it matches after trimming spaces and leading zeros.
    """
    tables = Warehouse(spark, source)
    mrns = tables["appointment"].select("mrn")
    key_pairs = {
        name: (mrns, tables[name].select(key)) for name, key in PATIENT_KEYS.items()
    }
    key_pairs["population_zipcode_irs"] = (
        tables["dim_patient"].select("patient_zip_code"),
        tables["population_zipcode_irs"].select("zip"),
    )
    return union_by_name(
        _compute_lookup_coverage(source_keys, lookup_keys).select(
            F.lit(name).alias("lookup_name"), "*"
        )
        for name, (source_keys, lookup_keys) in key_pairs.items()
    )


def _compute_lookup_coverage(
    source_keys: DataFrame, lookup_keys: DataFrame
) -> DataFrame:
    """Return one row of coverage metrics for two single-column DataFrames of join keys."""
    key_counts = source_keys.toDF("key").groupBy("key").agg(F.count("*").alias("uses"))
    per_key = (
        union_by_name(
            [key_counts, lookup_keys.toDF("key").withColumn("listed", F.lit(True))]
        )
        .groupBy("key")
        .agg(F.expr("nvl(sum(uses), 0) as uses"), F.expr("count(listed) > 0 as listed"))
        .withColumn("is_orphan", F.expr("key is not null and not listed"))
    )
    per_normalized_key = per_key.groupBy(
        F.expr("trim(leading '0' from trim(key)) as stem")
    ).agg(
        F.expr("sum(uses) as uses"),
        F.expr("bool_or(listed) as listed"),
        F.expr("sum(if(is_orphan, uses, 0)) as orphan_rows"),
        F.expr("count_if(is_orphan) as orphan_keys"),
        F.expr("count_if(key is not null and uses = 0) as unused_keys"),
    )
    return per_normalized_key.selectExpr(
        "sum(uses) as source_rows",
        "sum(if(stem is null, uses, 0)) as null_key_rows",
        "sum(orphan_rows) as orphan_rows",
        "sum(orphan_keys) as orphan_keys",
        "sum(if(listed and stem != '', orphan_keys, 0)) as repairable_keys",
        "sum(unused_keys) as unused_keys",
    ).fillna(0)


def join_fanout_audit(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Find patients with multiple profile rows and show which lookup causes the fan-out.

    Multiplies the per-lookup row counts to avoid materializing the fan-out itself.
    """
    tables = Warehouse(spark, source)
    duplicate_zips = find_duplicate_keys(tables["population_zipcode_irs"], ["zip"])
    addresses = enrich(tables["dim_patient"], duplicate_zips, "patient_zip_code", "zip")
    lookup_rows = union_by_name(
        [
            tables["patient"].selectExpr("mrn", "1 as patient_rows"),
            tables["patient_language"].selectExpr(
                "pat_mrn_id as mrn", "1 as language_rows"
            ),
            addresses.selectExpr(
                "patient_mrn as mrn",
                "1 as dim_rows",
                "nvl(row_count, 1) as address_rows",
            ),
        ]
    )
    counts = lookup_rows.groupBy("mrn").agg(
        *(
            F.expr(f"nvl(sum({name}), 0) as {name}")
            for name in lookup_rows.drop("mrn").columns
        )
    )
    fanout_sql = "greatest(patient_rows, 1) * greatest(language_rows, 1) * greatest(address_rows, 1)"
    fanout_counts = counts.withColumn("profile_rows", F.expr(fanout_sql)).filter(
        "profile_rows > 1"
    )
    return fanout_counts.join(seen_patients(tables, clock), "mrn")


def demographic_source_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate sex, race and language between the patient dimension and the source system."""
    tables = Warehouse(spark, source)

    def get_distinct_values(table: str, column: str, alias: str) -> DataFrame:
        patient_values = (
            tables[table].select(PATIENT_KEYS[table], column).toDF("mrn", alias)
        )
        return filter_not_null(patient_values, "mrn").distinct()

    value_pairs = union_by_name(
        get_distinct_values("dim_patient", preferred, "preferred_value")
        .join(get_distinct_values(table, fallback, "fallback_value"), "mrn", "full")
        .withColumn("attribute", F.lit(attribute))
        for attribute, (preferred, table, fallback) in _ATTRIBUTES.items()
    )
    return (
        value_pairs.groupBy("attribute", "preferred_value", "fallback_value")
        .agg(F.count("*").alias("patients"))
        .withColumn("agrees", F.expr("preferred_value = fallback_value"))
    )
