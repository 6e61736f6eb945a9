"""A forecast of daily visits per specialty."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.operators.rows import fill_calendar
from visitloom.plans.profile.staging import read_visits
from visitloom.sources import Source

# Prior weight, in visits, for smoothing a specialty's weekday shares toward the system-wide shares.
_PRIOR_VISITS = 50


def visit_volume_forecast(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    weeks: int = 4,
    half_life_weeks: float = 6.0,
) -> DataFrame:
    """Backtest a daily visit forecast per specialty, holding out the last ``weeks`` full weeks.

    A day's expected visits are the specialty's exponentially weighted weekly level times the
    weekday's share. The forecast is the median of a Poisson distribution with that mean, since
    the median minimizes absolute error. ``actual`` is the observed visit count.
    """
    current_week_start = clock.as_of.date() - timedelta(days=clock.as_of.weekday())
    cutoff = F.lit(current_week_start - timedelta(weeks=weeks))
    visits = read_visits(spark, source, clock, "csn", "dept_specialty_name")
    is_train = F.col("appt_date") < cutoff.cast("timestamp_ntz")

    def count_daily_visits(df: DataFrame) -> DataFrame:
        return df.groupBy(
            "dept_specialty_name", F.expr("date(appt_date) as visit_day")
        ).count()

    # Deduplicate the training data: duplicate rows are ingestion artifacts with no predictive value.
    encounters = visits.filter(is_train).select(
        "dept_specialty_name", "appt_date", "csn"
    )
    rates = _estimate_weekday_rates(
        count_daily_visits(encounters.distinct()), clock, cutoff, half_life_weeks
    )
    daily_rates = rates.withColumn(
        "week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))
    ).withColumn("visit_day", F.date_add(cutoff, F.expr("week * 7 + weekday")))
    join_keys = ["dept_specialty_name", "visit_day"]
    return daily_rates.join(
        count_daily_visits(visits.filter(~is_train)), join_keys, "left"
    ).selectExpr(
        *join_keys,
        "nvl(count, 0) as actual",
        "double(if(rate < ln(2), 0, floor(rate + 1 / 3 - 0.02 / rate))) as forecast",
    )


def _estimate_weekday_rates(
    history: DataFrame, clock: Clock, cutoff: Column, half_life_weeks: float
) -> DataFrame:
    """Estimate the expected visits (``rate``) per specialty and ``weekday`` from ``cutoff`` on."""
    decay = 0.5 ** (1 / half_life_weeks)
    weeks_ago = F.floor((F.datediff(cutoff, "visit_day") - 1) / 7)
    # Normalize the weights to sum to 1 over all weeks, including those with no visits (no rows).
    total_weight = (1 - F.pow(decay, F.datediff(cutoff, clock.lookback_start) / 7)) / (
        1 - decay
    )
    weekday = F.weekday("visit_day").alias("weekday")
    weekday_counts = history.groupBy("dept_specialty_name", weekday).agg(
        F.sum("count").alias("visits"),
        F.sum(F.col("count") * F.pow(decay, weeks_ago) / total_weight).alias(
            "recent_visits"
        ),
    )
    filled_counts = fill_calendar(
        weekday_counts, ["dept_specialty_name"], "weekday", F.expr("sequence(0, 6)")
    )
    # The input to these windows is small: seven rows per specialty.
    return filled_counts.selectExpr(
        "*",
        "sum(recent_visits) over (partition by dept_specialty_name) as level",
        "sum(visits) over (partition by dept_specialty_name) as total",
        "sum(visits) over (partition by weekday) / sum(visits) over () as usual_share",
    ).selectExpr(
        "dept_specialty_name",
        "weekday",
        f"level * (visits + {_PRIOR_VISITS} * usual_share) / (total + {_PRIOR_VISITS}) as rate",
    )
