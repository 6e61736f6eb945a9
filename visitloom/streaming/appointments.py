"""Streaming aggregations over incoming appointments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.functions.dates import descending_time_key
from visitloom.functions.labels import text_flag
from visitloom.functions.patients import has_status, is_trainee
from visitloom.operators.joins import null_safe_join
from visitloom.operators.rows import filter_not_null
from visitloom.plans.profile.activity import churn_flags, summarize_patient_activity
from visitloom.plans.profile.demographics import with_lookups
from visitloom.plans.profile.staging import stage_visits
from visitloom.rules import OUTCOMES, STANDARD_RULES, Rules
from visitloom.sources import Source, Warehouse
from visitloom.sources.schemas import TIE_BREAKERS
from visitloom.storage import KeyedTable, cached, output_folder, pin_settings
from visitloom.streaming.buckets import NUM_BUCKETS, BucketedTable
from visitloom.streaming.runner import (
    CATCH_UP,
    StreamOptions,
    run_foreach_batch,
    upsert_stream,
)


def _read_appointment_stream(
    spark: SparkSession, source: Source, pace: StreamOptions
) -> DataFrame:
    return Warehouse(spark, source).stream("appointment", pace.files_per_batch)


def stream_visit_totals(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    target: str | None = None,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain each patient's visit total, new-patient flag and churn flags."""
    totals = summarize_patient_activity(
        _read_appointment_stream(spark, source, pace), clock
    ).select(
        "mrn",
        "total_visits",
        "last_visit",
        F.expr("first_booking as next_scheduled_appt"),
        F.expr("int(is_new) as new_patient"),
        *churn_flags(clock),
    )
    folder = output_folder(spark, target, "live_visit_totals")
    pin_settings(spark, folder, clock=clock)
    return upsert_stream(totals, folder, ["mrn"], pace)


def stream_latest_visit(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
    target: str | None = None,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain each patient's latest visit, enriched with their patient ID and ZIP code."""
    tables = Warehouse(spark, source)
    folder = output_folder(spark, target, "live_latest_visit")
    pin_settings(spark, folder, clock=clock, trainee_terms=rules.trainee_terms)
    table = KeyedTable(spark, folder, ["mrn"])

    def process_batch(batch: DataFrame) -> None:
        table.upsert(
            with_lookups(batch.select("mrn", "visit.*"), tables, "dim_patient").select(
                "mrn",
                "pat_id",
                "patient_zip_code",
                F.expr("appt_date as most_recent_visit"),
                "csn",
                "center_name",
                "visit_prov_id",
                "fin_class_name",
                text_flag(is_trainee(rules)).alias("is_resident"),
            )
        )

    visits = stage_visits(_read_appointment_stream(spark, tables, pace), clock, "mrn")
    latest_visits = visits.groupBy("mrn").agg(
        F.min(_newest_first_sort_key()).alias("visit")
    )
    run_foreach_batch(latest_visits, folder, process_batch, pace)
    return table.read()


def _newest_first_sort_key() -> Column:
    """Build a visit struct that sorts like ``newest_first``, as streams lack ranking functions."""
    tie_breakers_nulls_last = (
        field
        for name in TIE_BREAKERS
        for field in (F.expr(f"{name} is null as no_{name}"), name)
    )
    return F.struct(
        descending_time_key("appt_date").alias("age_of_visit"),
        F.expr("csn is null as no_csn"),
        F.expr("~csn as reversed_csn"),
        *tie_breakers_nulls_last,
        "appt_date",
        "csn",
    )


def stream_daily_center_volume(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pace: StreamOptions = CATCH_UP,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Maintain daily counts of completed, no-show and canceled encounters per center.

    An encounter counts once per outcome, however far apart its duplicates arrive. Streaming state
    is keyed by center, day and block of 4,096 encounter numbers, so rows are deduplicated before
    the shuffle and the block size bounds each state entry.
    """
    folder = output_folder(spark, target, "live_center_volume")
    day_keys = ["center_name", "appt_day"]
    pin_settings(spark, folder, buckets=buckets)
    volumes = KeyedTable(spark, folder, day_keys)
    blocks = BucketedTable(spark, f"{folder}_blocks", "appt_day", buckets)

    def process_batch(batch: DataFrame) -> None:
        with cached(batch) as updates:
            blocks.append(updates)
            affected_days = updates.select(*day_keys).distinct()
            stored = null_safe_join(
                blocks.read(blocks.buckets_of(updates)),
                affected_days,
                day_keys,
                "left_semi",
            )
            # A block's counts never decrease, so the maximum is the latest value.
            latest = stored.groupBy(*day_keys, "block").agg(
                *(F.max(n).alias(n) for n in OUTCOMES)
            )
            volumes.upsert(
                latest.groupBy(*day_keys).agg(*(F.sum(n).alias(n) for n in OUTCOMES))
            )

    def count_distinct_encounters(status: str) -> Column:
        return F.size(F.collect_set(F.when(has_status(status), F.col("csn"))))

    counts = (
        filter_not_null(
            _read_appointment_stream(spark, source, pace), "csn", "appt_date"
        )
        .filter(has_status(*OUTCOMES.values()))
        .withColumns(
            {"appt_day": F.to_date("appt_date"), "block": F.shiftright("csn", 12)}
        )
        .groupBy(*day_keys, "block")
        .agg(
            *(
                count_distinct_encounters(status).alias(name)
                for name, status in OUTCOMES.items()
            )
        )
    )
    run_foreach_batch(counts, folder, process_batch, pace)
    return volumes.read()


def stream_load_quality(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pace: StreamOptions = CATCH_UP,
    late_after_days: int = 7,
) -> DataFrame:
    """Maintain data quality metrics for null keys and late-arriving rows per load date."""
    metrics = (
        _read_appointment_stream(spark, source, pace)
        .withColumn("delay", F.datediff("loaded_at", "appt_date"))
        .groupBy(F.to_date("loaded_at").alias("load_day"))
        .agg(
            F.expr("count(*) as row_count"),
            F.expr("count_if(mrn is null) as null_mrn"),
            F.expr("count_if(csn is null) as null_csn"),
            F.expr("count_if(appt_date is null) as null_date"),
            F.expr(f"count_if(delay > {late_after_days}) as late_rows"),
            F.expr("max(delay) as max_delay_days"),
        )
    )
    folder = output_folder(spark, target, "live_load_quality")
    pin_settings(spark, folder, late_after_days=late_after_days)
    return upsert_stream(metrics, folder, ["load_day"], pace)
