"""Data quality audits of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.functions.patients import age_years, has_status, plausible_age_or_null
from visitloom.operators.joins import flag_matches
from visitloom.operators.rows import union_by_name, filter_not_null
from visitloom.plans.profile.activity import summarize_patient_activity
from visitloom.plans.profile.staging import stage_bookings, stage_visits
from visitloom.rules import CHURN_MONTHS, OUTCOMES
from visitloom.sources import Source, Warehouse, read_table
from visitloom.sources.schemas import INTENDED_KEYS, SCHEMAS


def source_load_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows, nulls, blanks and exact distinct values of every source column.

    Each source's schema is validated on read, so a missing or mistyped column fails the audit.
    """
    tables = Warehouse(spark, source)
    column_stats = union_by_name(
        _profile_columns(tables[table], data_type).withColumn(
            "table_name", F.lit(table)
        )
        for table in INTENDED_KEYS
        for data_type in dict.fromkeys(SCHEMAS[table].values())
    )
    values_sql = ", ".join(
        f"('{table}', '{c}')" for table in INTENDED_KEYS for c in SCHEMAS[table]
    )
    declared = spark.sql(f"values {values_sql} declared(table_name, column_name)")
    return declared.join(column_stats, declared.columns, "left").fillna(0)


def _profile_columns(df: DataFrame, data_type: str) -> DataFrame:
    """Compute statistics for all columns of one data type from value frequencies, in one scan."""
    columns = [name for name, column_type in df.dtypes if column_type == data_type]
    is_blank = "trim(value) = ''" if data_type == "string" else "false"
    return (
        df.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.expr("sum(count) as row_count"),
            F.expr("sum(if(value is null, count, 0)) as null_count"),
            F.expr(f"sum(if({is_blank}, count, 0)) as blank_count"),
            F.expr("count(value) as distinct_count"),
        )
    )


def age_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find patients whose ages are invalid or imply birth years more than one year apart.

    Either suggests data entry errors or an MRN shared by several people.
    """
    appointments = filter_not_null(
        read_table(spark, source, "appointment"), "mrn", "age"
    )
    parsed_ages = appointments.withColumn("years", age_years()).withColumn(
        "years", plausible_age_or_null(F.col("years"))
    )
    return (
        parsed_ages.withColumn(
            "birth_year", F.expr("year(appt_date) - int(floor(years))")
        )
        .groupBy("mrn")
        .agg(
            F.expr("count_if(years is null) as bad_ages"),
            F.min("birth_year").alias("min_birth_year"),
            F.max("birth_year").alias("max_birth_year"),
        )
        .filter("bad_ages > 0 or max_birth_year - min_birth_year > 1")
    )


def stale_booking_audit(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Find patients with past appointments still marked as scheduled, and flag any masked churn.

    A stale booking is ``superseded`` if its encounter has an outcome on another row.
    """
    appointment = read_table(spark, source, "appointment")
    bookings = stage_bookings(appointment, clock, "mrn").select(
        "mrn", "csn", "appt_date", (F.col("appt_date") < clock.now).alias("is_stale")
    )
    outcomes = appointment.filter(has_status(*OUTCOMES.values()))
    per_patient = (
        flag_matches(bookings, outcomes, ["csn"], "settled")
        .groupBy("mrn")
        .agg(
            F.expr("count_if(is_stale) as stale_bookings"),
            F.expr("count_if(not is_stale) as upcoming_bookings"),
            F.expr("min(appt_date) as oldest_stale"),
            F.expr("count_if(is_stale and settled) as superseded"),
        )
        .filter("stale_bookings > 0")
    )
    visits = stage_visits(appointment, clock)
    is_inactive = F.coalesce(
        F.col("last_visit") < clock.months_ago(CHURN_MONTHS), F.lit(False)
    )
    return per_patient.join(
        summarize_patient_activity(visits, clock), "mrn", "left"
    ).select(
        *per_patient.columns,
        (is_inactive & F.expr("upcoming_bookings = 0")).alias("hides_churn"),
    )
