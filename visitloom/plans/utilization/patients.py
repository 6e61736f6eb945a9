"""Patient-level utilization, primary care attribution and continuity of care."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.functions.dates import descending_time_key
from visitloom.functions.patients import is_primary_care
from visitloom.operators.joins import flag_matches
from visitloom.plans.profile.staging import read_visits
from visitloom.rules import STANDARD_RULES, Rules
from visitloom.sources import Source, read_table
from visitloom.storage import materialize


def high_utilizers(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    months: int = 12,
    top_percent: int = 1,
) -> DataFrame:
    """Return the top percent of patients by recent visits, including ties, for care management."""
    visits = read_visits(spark, source, clock, "mrn", "csn")
    visits = visits.filter(F.col("appt_date") >= clock.months_ago(months))
    per_patient = materialize(visits.groupBy("mrn").agg(F.count("*").alias("visits")))
    # Rank over the histogram of visit counts, which has fewer than sqrt(2n) rows for n visits.
    ranks = (
        per_patient.groupBy("visits")
        .count()
        .selectExpr(
            "visits",
            "sum(count) over (order by visits desc) - count + 1 as visit_rank",
            "visits / sum(visits * count) over () as visit_share",
            "sum(count) over () as patients",
        )
        .filter(f"(visit_rank - 1) * 100 < patients * {top_percent}")
    )
    top_patients = materialize(per_patient.join(F.broadcast(ranks), "visits"))
    utilization = _summarize_utilization(visits.join(top_patients, "mrn", "left_semi"))
    return top_patients.join(utilization, "mrn").select(
        "mrn",
        "visits",
        "visit_rank",
        "specialties",
        "providers",
        "main_specialty",
        "visit_share",
    )


def _summarize_utilization(visits: DataFrame) -> DataFrame:
    """Return each patient's distinct specialty and provider counts and most visited specialty."""
    visit_keys = visits.selectExpr(
        "mrn", "dept_specialty_name as specialty", "visit_prov_id as provider"
    )
    visit_counts = visit_keys.groupingSets(
        [["mrn", "specialty"], ["mrn", "provider"]], *visit_keys.columns
    ).count()
    sort_key = F.expr("nvl2(specialty, struct(-count, specialty), null)")
    return visit_counts.groupBy("mrn").agg(
        F.count("specialty").alias("specialties"),
        F.count("provider").alias("providers"),
        F.min_by("specialty", sort_key).alias("main_specialty"),
    )


def primary_care_attribution(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
    months: int = 24,
) -> DataFrame:
    """Attribute patients to their most visited primary care provider, breaking ties by recency."""
    visits = read_visits(spark, source, clock, "mrn", "csn", "visit_prov_id")
    per_provider = (
        visits.filter(
            is_primary_care(rules) & (F.col("appt_date") >= clock.months_ago(months))
        )
        .groupBy("mrn", "visit_prov_id")
        .agg(
            F.count("*").alias("provider_visits"), F.max("appt_date").alias("last_seen")
        )
    )
    provider = F.struct("visit_prov_id", "provider_visits", "last_seen")
    sort_key = F.struct(
        -F.col("provider_visits"), descending_time_key("last_seen"), "visit_prov_id"
    )
    attributions = (
        per_provider.groupBy("mrn")
        .agg(
            F.min_by(provider, sort_key).alias("provider"),
            F.sum("provider_visits").alias("primary_care_visits"),
        )
        .select("mrn", "provider.*", "primary_care_visits")
    )
    panel = read_table(spark, source, "provider_panel")
    return flag_matches(attributions, panel, ["visit_prov_id"], "on_panel")


def continuity_of_care(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Compute continuity of care metrics for patients with at least two visits.

    ``continuity_index`` is the Bice-Boxerman index: the probability that two of a patient's visits
    are with the same provider.
    """
    return (
        read_visits(spark, source, clock, "mrn", "csn", "visit_prov_id")
        .groupBy("mrn", "visit_prov_id")
        .count()
        .groupBy("mrn")
        .agg(
            F.sum("count").alias("visits"),
            F.count("*").alias("providers"),
            F.expr("max(count) / sum(count) as usual_provider_share"),
            F.expr("sum(double(count) * (count - 1)) as same_provider_pairs"),
        )
        .filter("visits > 1")
        .withColumn(
            "continuity_index", F.expr("same_provider_pairs / (visits * (visits - 1d))")
        )
        .drop("same_provider_pairs")
    )
