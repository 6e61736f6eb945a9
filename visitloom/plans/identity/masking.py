"""A k-anonymized extract of the patient profile for external analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.operators.joins import null_safe_join
from visitloom.plans.identity.master import patient_profile_deduplicated
from visitloom.rules import STANDARD_RULES, Rules
from visitloom.sources import Source
from visitloom.storage import StoredTable, output_folder, scratch_tables
from visitloom.storage.views import quoted

# Columns that could re-identify a patient, in masking order.
_QUASI_IDENTIFIERS = ["county", "race", "gender", "age_bucket"]
_MEASURES = [
    "most_recent_financial_class",
    "new_patient",
    "12_month_churn",
    "24_month_churn",
    "total_visits",
    "pcp_population",
]


def profile_masked_extract(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
    target: str | None = None,
    min_group: int = 11,
) -> DataFrame:
    """Publish the profile without direct identifiers, masking quasi-identifiers in small groups.

    Patients in groups smaller than ``min_group`` have one more quasi-identifier masked and are
    regrouped among themselves. Any whose group is still too small after full masking are
    suppressed. Also writes ``masked_extract_counts``, the patient count per masking level, where a
    null level means suppressed.
    """
    output_path = output_folder(spark, target, "masked_extract")
    with scratch_tables(spark) as materialize_temp:
        profile = patient_profile_deduplicated(spark, source, clock, rules)
        patients = materialize_temp(profile.select(*_QUASI_IDENTIFIERS, *_MEASURES))
        groups = materialize_temp(
            _assign_masking_levels(
                patients.groupBy(*_QUASI_IDENTIFIERS).count(), min_group
            )
        )
        mask_exprs = (
            f"if(masked_traits <= {i}, {name}, null) {name}"
            for i, name in enumerate(_QUASI_IDENTIFIERS)
        )
        extract = null_safe_join(
            patients, groups.filter("masked_traits is not null"), _QUASI_IDENTIFIERS
        )
        extract = extract.selectExpr(
            "masked_traits", *mask_exprs, *map(quoted, _MEASURES)
        )

        group_sizes = extract.groupBy("masked_traits", *_QUASI_IDENTIFIERS).count()
        if not group_sizes.filter(F.col("count") < min_group).isEmpty():
            raise RuntimeError(
                "the extract has a group that is too small, and was not published"
            )
        level_counts = groups.groupBy("masked_traits").agg(
            F.sum("count").alias("patients")
        )
        StoredTable(spark, f"{output_path}_counts").replace(level_counts)
        extract_table = StoredTable(spark, output_path)
        extract_table.replace(extract)
    return extract_table.read()


def _assign_masking_levels(groups: DataFrame, min_group: int) -> DataFrame:
    """Add ``masked_traits``, the number of quasi-identifiers to mask; null means suppressed."""
    groups = groups.withColumn("masked_traits", F.expr("int(null)"))
    unassigned_count = F.sum(F.when(F.isnull("masked_traits"), F.col("count")))
    for level in range(len(_QUASI_IDENTIFIERS) + 1):
        meets_min_size = (
            unassigned_count.over(
                Window.partitionBy("masked_traits", *_QUASI_IDENTIFIERS[level:])
            )
            >= min_group
        )
        masking_level = F.coalesce("masked_traits", F.when(meets_min_size, level))
        groups = groups.withColumn("masked_traits", masking_level)
    return groups
