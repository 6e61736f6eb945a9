"""Patient care pathways: episodes, coverage spells, and specialty transitions and overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.functions.dates import hours_since_epoch
from visitloom.functions.patients import payer_group
from visitloom.operators.rows import union_by_name, filter_not_null
from visitloom.operators.sequences import (
    SkewAwareWindow,
    with_daily_window_columns,
    per_sequence,
)
from visitloom.operators.sets import explode_pairs
from visitloom.plans.profile.staging import read_visits
from visitloom.rules import STANDARD_RULES, Rules
from visitloom.sources import Source
from visitloom.storage import materialize


def care_episodes(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT, gap_days: int = 60
) -> DataFrame:
    """Sessionize visits by patient and specialty. A gap over ``gap_days`` starts a new episode."""
    partition_keys = ["mrn", "dept_specialty_name"]
    window = Window.partitionBy(*partition_keys).orderBy("day")

    def assign_episode_numbers(visit_days: DataFrame) -> DataFrame:
        gaps = visit_days.withColumn("gap", F.col("day") - F.lag("day").over(window))
        long_gap_count = F.count_if(F.col("gap") > gap_days).over(window)
        return gaps.withColumn("episode_no", (1 + long_gap_count).cast("int"))

    visits = read_visits(spark, source, clock, "mrn", "csn")
    return union_by_name(
        episode_visits.groupBy(*partition_keys, "episode_no").agg(
            F.min("appt_date").alias("first_visit"),
            F.max("appt_date").alias("last_visit"),
            F.count("*").alias("visits"),
            F.count_distinct("visit_prov_id").alias("providers"),
        )
        for episode_visits in with_daily_window_columns(
            visits, partition_keys, "appt_date", assign_episode_numbers
        )
    )


def payer_spells(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Group each patient's consecutive visits with the same payer group into coverage spells.

    Visits with an unmapped payer class are ignored, so they neither extend nor end a spell.
    """
    order_by = ["appt_date", "payer_group"]

    def build_spells(df: DataFrame, window: SkewAwareWindow) -> DataFrame:
        events = df.groupBy("mrn", *order_by).count()
        events = window.previous(events, order_by, F.col("payer_group"), "group_before")
        events = events.withColumn("starts", F.expr("not payer_group <=> group_before"))
        return (
            window.running_total(events, order_by, F.expr("int(starts)"), "spell_no")
            .groupBy("mrn", F.expr("int(spell_no) as spell_no"), "payer_group")
            .agg(
                F.min("appt_date").alias("first_visit"),
                F.max("appt_date").alias("last_visit"),
                F.sum("count").alias("visits"),
                F.expr("max(if(starts, group_before, null)) as previous_group"),
            )
        )

    visits = read_visits(spark, source, clock, "mrn", "csn")
    mapped_visits = visits.filter(F.col("fin_class_name").isin(rules.payer_classes))
    mapped_visits = mapped_visits.withColumn("payer_group", payer_group(rules))
    return per_sequence(
        mapped_visits, ["mrn"], [hours_since_epoch("appt_date")], build_spells
    )


def get_visit_transitions(visits: DataFrame, label_column: str) -> DataFrame:
    """Deduplicate visits by patient, time and label, and add the previous visit as ``origin``."""
    order_by = ["appt_date", label_column]

    def add_previous_visit(df: DataFrame, window: SkewAwareWindow) -> DataFrame:
        return window.previous(df.distinct(), order_by, F.struct(*order_by), "origin")

    return per_sequence(
        visits.select("mrn", *order_by),
        ["mrn"],
        [hours_since_epoch("appt_date")],
        add_previous_visit,
    )


def specialty_transitions(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Count specialty transitions between consecutive visits, with the median gap in days."""
    visits = read_visits(spark, source, clock, "mrn", "dept_specialty_name")
    transitions = filter_not_null(
        get_visit_transitions(visits, "dept_specialty_name"), "origin"
    ).selectExpr(
        "origin.dept_specialty_name as from_specialty",
        "dept_specialty_name as to_specialty",
        "datediff(appt_date, origin.appt_date) as days",
        "mrn",
    )
    # Compute each specialty pair's distinct patients and histogram of days in one pass. After the
    # second aggregation, a pair has one row per days value and a null-days row for its patient count.
    pair_keys = ["from_specialty", "to_specialty"]
    histograms = (
        transitions.groupingSets(
            [[*pair_keys, "days"], [*pair_keys, "mrn"]], *pair_keys, "days", "mrn"
        )
        .count()
        .groupBy(*pair_keys, "days")
        .agg(
            F.expr("sum(nvl2(days, count, 0)) as moves"),
            F.count("mrn").alias("patients"),
        )
    )
    pair_stats = histograms.groupBy(*pair_keys).agg(
        F.sum("moves").alias("transitions"),
        F.sum("patients").alias("patients"),
        F.percentile("days", 0.5, F.col("moves")).alias("median_days"),
    )
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_specialty")
    )
    return pair_stats.select(
        *pair_keys, "transitions", "patients", share.alias("share"), "median_days"
    )


def specialty_overlap(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Count shared patients per specialty pair. A ``lift`` above 1 means above-chance overlap.

    Patients are pre-aggregated by their set of specialties. Set size is bounded by the number of
    specialties, and each pair in a set corresponds to a row of the result.
    """
    visits = read_visits(spark, source, clock, "mrn", "csn", "dept_specialty_name")
    specialty_sets = materialize(
        visits.groupBy("mrn")
        .agg(F.sort_array(F.collect_set("dept_specialty_name")).alias("specialties"))
        .groupBy("specialties")
        .agg(F.count("*").alias("patients"))
    )
    patient_counts = (
        specialty_sets.selectExpr("explode(specialties) as name", "patients")
        .groupBy("name")
        .sum()
    )
    pair_counts = (
        explode_pairs(specialty_sets, "specialties", "specialty_a", "specialty_b")
        .groupBy("specialty_a", "specialty_b")
        .agg(F.sum("patients").alias("shared_patients"))
    )
    for side in "ab":
        join_key = f"specialty_{side}"
        pair_counts = pair_counts.join(
            patient_counts.toDF(join_key, f"patients_{side}"), join_key
        )
    total_patients = specialty_sets.select(F.sum("patients").cast("double")).scalar()
    lift = (
        F.col("shared_patients")
        * total_patients
        / F.expr("double(patients_a) * patients_b")
    )
    return pair_counts.select(
        "specialty_a",
        "specialty_b",
        "patients_a",
        "patients_b",
        "shared_patients",
        lift.alias("lift"),
    )
