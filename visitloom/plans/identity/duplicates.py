"""Duplicate patient detection by fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.functions.labels import ascii_upper
from visitloom.operators.checks import find_duplicate_keys
from visitloom.operators.fuzzy import find_similar_texts
from visitloom.operators.joins import flag_matches, tiled_join
from visitloom.operators.rows import union_by_name, filter_not_null
from visitloom.plans.identity.merges import PAIR_COLUMNS, get_merged_pairs
from visitloom.sources import Source, Warehouse
from visitloom.storage import materialize


def find_similar_name_pairs(names: DataFrame, max_edits: int) -> DataFrame:
    """Return MRN pairs with similar names in the same block, and their minimum ``name_distance``.

    ``names`` must have ``mrn``, ``block`` and ``text`` columns. Each distinct name is compared
    once, regardless of how many MRNs share it.
    """
    records = materialize(
        filter_not_null(names, "mrn", "block").filter("text != ''").distinct()
    )
    name_keys = ["block", "text"]
    exact_matches = find_duplicate_keys(records, name_keys).selectExpr(
        "block", "text as text_a", "text as text_b", "0 as distance"
    )
    fuzzy_matches = find_similar_texts(records.select(*name_keys).distinct(), max_edits)

    def alias_records(side: str) -> DataFrame:
        return records.selectExpr("block", f"text as text_{side}", f"mrn as {side}")

    left_matches = union_by_name([exact_matches, fuzzy_matches]).join(
        alias_records("a"), ["block", "text_a"]
    )
    return (
        tiled_join(left_matches, alias_records("b"), ["block", "text_b"])
        .filter("if(distance = 0, a < b, a != b)")
        .groupBy(F.expr("least(a, b) as mrn_a"), F.expr("greatest(a, b) as mrn_b"))
        .agg(F.min("distance").alias("name_distance"))
    )


def duplicate_patient_candidates(
    spark: SparkSession, source: Source, max_edits: int = 2
) -> DataFrame:
    """Find all MRN pairs with the same ZIP code and names within ``max_edits`` edits.

    Spaces and ASCII case are ignored. Such pairs are likely the same person, and splitting their
    visits across MRNs distorts the new-patient and churn flags.
    """
    tables = Warehouse(spark, source)
    names = tables["dim_patient"].select(
        F.expr("patient_mrn as mrn"),
        F.expr("patient_zip_code as block"),
        ascii_upper(F.expr("replace(patient_name, ' ')")).alias("text"),
    )
    pairs = find_similar_name_pairs(names, max_edits)
    return flag_matches(
        pairs, get_merged_pairs(tables["mrn_merge"]), PAIR_COLUMNS, "already_merged"
    )
