"""Patient reports by home location. ZIP codes are matched as is, without normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.operators.joins import enrich
from visitloom.operators.rows import ascending, first_per_key, filter_not_null
from visitloom.operators.spatial import join_within_radius
from visitloom.plans.profile.activity import has_churned, summarize_patient_activity
from visitloom.plans.profile.demographics import seen_patients
from visitloom.plans.profile.staging import stage_visits
from visitloom.sources import Source, Warehouse
from visitloom.storage import materialize


def get_home_zips(tables: Warehouse) -> DataFrame:
    """Return the lowest non-null ``zip`` for each ``mrn`` that has one."""
    addresses = tables["dim_patient"].selectExpr(
        "patient_mrn as mrn", "patient_zip_code as zip"
    )
    return (
        filter_not_null(addresses, "mrn", "zip")
        .groupBy("mrn")
        .agg(F.min("zip").alias("zip"))
    )


def _deduplicate_zips(zips: DataFrame, *tie_breakers: str) -> DataFrame:
    non_null_zips = filter_not_null(zips, "zip").withColumnRenamed(
        "irs_estimated_population", "population"
    )
    return first_per_key(
        non_null_zips, ["zip"], [F.desc("population"), *ascending(tie_breakers)]
    )


def zip_market_penetration(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Compute patients per 1,000 residents for each reference ZIP code, even with no patients."""
    tables = Warehouse(spark, source)
    zip_counts = (
        summarize_patient_activity(tables["appointment"], clock)
        .join(get_home_zips(tables), "mrn")
        .groupBy("zip")
        .agg(
            F.count("*").alias("patients"),
            F.count_if(has_churned(clock)).alias("churned"),
        )
    )
    zips = _deduplicate_zips(tables["population_zipcode_irs"], "county")
    return (
        enrich(zips.select("zip", "county", "population"), zip_counts, "zip")
        .fillna(0, ["patients", "churned"])
        .selectExpr(
            "*",
            "if(population > 0, 1000 * patients / population, null) as patients_per_1000",
        )
    )


def county_patient_summary(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Summarize patients, visits and churn by state and county, once per patient and location."""
    tables = Warehouse(spark, source)
    counties = tables["population_zipcode_irs"].select("zip", "county").distinct()
    addresses = enrich(tables["dim_patient"], counties, "patient_zip_code", "zip")
    locations = addresses.selectExpr(
        "patient_mrn as mrn", "patient_state as state", "county"
    )
    return (
        enrich(
            summarize_patient_activity(tables["appointment"], clock),
            locations.distinct(),
            "mrn",
        )
        .groupBy("state", "county")
        .agg(
            F.count("*").alias("patients"),
            F.sum("total_visits").alias("visits"),
            F.count_if("is_new").alias("new_patients"),
            F.count_if(has_churned(clock)).alias("churned"),
        )
    )


def center_service_area(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT, percent: int = 75
) -> DataFrame:
    """Find the fewest ZIP codes that cover the given percentage of each center's patients."""
    tables = Warehouse(spark, source)
    visits = stage_visits(tables["appointment"], clock, "mrn", "center_name")
    zip_counts = (
        visits.select("mrn", "center_name")
        .distinct()
        .join(get_home_zips(tables), "mrn")
        .groupBy("center_name", "zip")
        .agg(F.count("*").alias("patients"))
    )
    # Window partitions stay small: each has one row per ZIP code.
    center_window = Window.partitionBy("center_name")
    rank_window = center_window.orderBy(F.desc("patients"), "zip")
    ranked = zip_counts.withColumns(
        {
            "zip_rank": F.row_number().over(rank_window),
            "so_far": F.sum("patients").over(rank_window),
            "everyone": F.sum("patients").over(center_window),
        }
    )
    return ranked.filter(
        f"(so_far - patients) * 100 < everyone * {percent}"
    ).selectExpr(
        "center_name",
        "zip",
        "zip_rank",
        "patients",
        "so_far / everyone as cumulative_share",
    )


def catchment_by_radius(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    radius_km: float = 25.0,
) -> DataFrame:
    """Count patients and residents within ``radius_km`` of each ZIP code as a candidate site."""
    tables = Warehouse(spark, source)
    coord_columns = ["latitude", "longitude"]
    has_valid_coords = "latitude between -90 and 90 and longitude between -180 and 180"
    sites = _deduplicate_zips(
        tables["population_zipcode_irs"].filter(has_valid_coords), *coord_columns
    )
    zip_counts = (
        seen_patients(tables, clock)
        .join(get_home_zips(tables), "mrn")
        .groupBy("zip")
        .count()
    )
    # Aggregate ZIP codes with identical coordinates, such as the (0, 0) placeholder, into one point.
    points = materialize(
        enrich(sites, zip_counts, "zip")
        .groupBy(*coord_columns)
        .agg(
            F.expr("count(*) as zips"),
            F.expr("nvl(sum(population), 0) as population"),
            F.expr("nvl(sum(count), 0) as patients"),
        )
    )
    catchments = (
        join_within_radius(points.select(*coord_columns), points, radius_km)
        .groupBy(*coord_columns)
        .agg(
            F.sum("zips").alias("zips_in_reach"),
            F.sum("population").alias("population_in_reach"),
            F.sum("patients").alias("patients_in_reach"),
            F.expr("try_divide(sum(patients * distance_km), sum(patients)) as mean_km"),
        )
    )
    return (
        sites.select("zip", *coord_columns)
        .join(catchments, coord_columns)
        .drop(*coord_columns)
    )
