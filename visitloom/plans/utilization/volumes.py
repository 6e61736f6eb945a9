"""Visit volume reports by location, month, payer and provider type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.functions.dates import month_starts
from visitloom.functions.patients import is_trainee, payer_group
from visitloom.operators.joins import null_safe_join
from visitloom.operators.rows import fill_calendar
from visitloom.plans.profile.staging import read_visits
from visitloom.rules import NEW, STANDARD_RULES, Rules
from visitloom.sources import Source

_HIERARCHY = ["center_name", "dept_specialty_name", "department_name"]


def visit_volume_rollup(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Count visits, patients and providers overall and by center, specialty and department.

    ``level_name`` distinguishes subtotal rows from groups with a null grouping key.
    """
    visits = read_visits(spark, source, clock, "csn")
    level = F.expr(
        "array('department', 'specialty', 'center', 'total')[bit_count(grouping_id())]"
    )

    # A single rollup with two distinct counts would expand every visit into twelve rows. Instead,
    # run one rollup per distinct count, pre-aggregated by department and patient or provider ID.
    def rollup(id_column: str, *measures: Column) -> DataFrame:
        pre_aggregated = visits.groupBy(*_HIERARCHY, id_column).count()
        return pre_aggregated.rollup(*_HIERARCHY).agg(
            level.alias("level_name"), *measures
        )

    patients = rollup(
        "mrn", F.expr("sum(count) as visits"), F.expr("count(distinct mrn) as patients")
    )
    providers = rollup(
        "visit_prov_id", F.expr("count(distinct visit_prov_id) as providers")
    )
    keys = ["level_name", *_HIERARCHY]
    return null_safe_join(patients, providers, keys).select(
        *keys, "visits", "patients", "providers"
    )


def specialty_monthly_trend(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Count visits per specialty and full month, with moving average and year-over-year growth."""
    visits = read_visits(spark, source, clock, "csn", "dept_specialty_name")
    monthly_counts = (
        visits.filter(F.col("appt_date") < clock.month_start())
        .groupBy(
            "dept_specialty_name", F.trunc("appt_date", "month").alias("month_start")
        )
        .agg(
            F.expr("count(*) as visits"),
            F.count_if(F.col("appt_group") == NEW).alias("new_visits"),
        )
    )
    months = month_starts(clock.lookback_start, clock.month_start(1))
    series = fill_calendar(
        monthly_counts, ["dept_specialty_name"], "month_start", months
    )

    def lag_visits(months_back: int) -> Column:
        window = Window.partitionBy("dept_specialty_name").orderBy("month_start")
        return F.lag("visits", months_back).over(window)

    return series.withColumns(
        {
            "mean_3_months": (F.col("visits") + lag_visits(1) + lag_visits(2)) / 3,
            "growth_12_months": F.try_divide(
                F.col("visits") - lag_visits(12), lag_visits(12)
            ),
        }
    )


def payer_mix_monthly(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Compute each center's monthly payer mix alongside the system-wide mix."""
    visit_counts = (
        read_visits(spark, source, clock, "csn")
        .groupBy(
            "center_name",
            F.trunc("appt_date", "month").alias("month_start"),
            payer_group(rules).alias("payer_group"),
        )
        .agg(F.count("*").alias("visits"))
    )

    def sum_monthly_visits(*partition_columns: str) -> Column:
        return F.sum("visits").over(
            Window.partitionBy("month_start", *partition_columns)
        )

    return visit_counts.repartition("month_start").withColumns(
        {
            "center_share": F.col("visits") / sum_monthly_visits("center_name"),
            "system_share": sum_monthly_visits("payer_group") / sum_monthly_visits(),
        }
    )


def trainee_visit_share(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Compute the share of visits handled by residents and fellows per specialty and quarter."""
    visits = read_visits(spark, source, clock, "csn").withColumns(
        {
            "quarter_start": F.trunc("appt_date", "quarter"),
            "by_trainee": is_trainee(rules),
        }
    )
    keys = ["dept_specialty_name", "quarter_start"]
    visit_counts = (
        visits.groupBy(*keys, "mrn")
        .agg(
            F.expr("count(*) as seen"),
            F.expr("count_if(by_trainee) as seen_by_trainee"),
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(seen) as visits"),
            F.expr("sum(seen_by_trainee) as trainee_visits"),
            F.expr(
                "count_if(mrn is not null and seen = seen_by_trainee) as trainee_only_patients"
            ),
        )
    )
    trainee_counts = (
        visits.filter("by_trainee")
        .groupBy(*keys)
        .agg(F.count_distinct("visit_prov_id").alias("trainees"))
    )
    return null_safe_join(visit_counts, trainee_counts, keys, "left").selectExpr(
        *keys,
        "visits",
        "trainee_visits",
        "trainee_visits / visits as trainee_share",
        "nvl(trainees, 0) as trainees",
        "trainee_only_patients",
    )
