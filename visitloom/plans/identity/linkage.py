"""Probabilistic record linkage, trained on the MRN merges that staff have already made.

Two MRNs form a candidate pair if any of their rows have similar names in the same ZIP code, or the
same name and equal or adjacent estimated birth years. Every candidate pair is scored, and a tiled
join distributes very common names across tasks.

A logistic regression uses per-field agreement to separate merged pairs from unlabeled pairs, which
include undetected duplicates. A first fit estimates the probability that each unlabeled pair is a
duplicate, and a second fit uses those estimates as soft labels (Elkan and Noto,
"Learning Classifiers from Only Positive and Unlabeled Data", 2008).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.functions.labels import normalize_alphanumeric
from visitloom.functions.patients import (
    age_years,
    plausible_age_or_null,
    resolved_gender,
    resolved_race,
    standard_zip,
)
from visitloom.operators.joins import enrich, flag_matches, join_summary, tiled_join
from visitloom.operators.learning import (
    Features,
    ProbabilityModel,
    fit_probability_model,
)
from visitloom.operators.rows import union_by_name, filter_not_null
from visitloom.plans.identity.duplicates import find_similar_name_pairs
from visitloom.plans.identity.master import build_master_records
from visitloom.plans.identity.merges import (
    PAIR_COLUMNS,
    resolve_surviving_mrns,
    get_merged_pairs,
)
from visitloom.rules import UNKNOWN, UNKNOWN_RACE
from visitloom.sources import Source, Warehouse
from visitloom.storage import materialize

# Best per-field match across the rows of two MRNs; null if either side is missing the value.
_COMPARISON_EXPRS = {
    "name_distance": "min(if(a.name = b.name, 0, levenshtein(a.name, b.name)))",
    "same_zip": "bool_or(a.zip = b.zip)",
    "same_city": "bool_or(a.city = b.city)",
    "birth_gap_years": "min(round(abs(a.born - b.born), 1))",
    "same_sex": "bool_or(a.sex = b.sex)",
    "same_race": "bool_or(a.race = b.race)",
    "same_language": "bool_or(a.languages = b.languages)",
}

_FEATURES = Features(
    numbers={"commonness": "round(ln(namesakes), 1)"},
    categories={
        "name": "name_distance",
        "address": "case when same_zip then 'zip' when same_city then 'city' else 'apart' end",
        "birth": "nvl2(birth_gap_years, least(floor(birth_gap_years), 2), null)",
        "sex": "same_sex",
        "race": "same_race",
        "language": "same_language",
    },
)

# A higher standard deviation (in years) indicates a shared MRN, so no birth year is estimated.
_MAX_BIRTH_YEAR_SPREAD = 2


def patient_record_linkage(
    spark: SparkSession,
    source: Source,
    min_probability: float = 0.5,
    max_edits: int = 2,
) -> DataFrame:
    """Propose MRN merges, with the match probability and field comparisons for each pair.

    Pairs that are already merged, directly or into the same surviving MRN, are excluded.
    """
    tables = Warehouse(spark, source)
    records = materialize(_standardize_records(tables))
    name_counts = records.groupBy("name").agg(
        F.count_distinct("mrn").alias("namesakes")
    )
    enriched = enrich(
        records, resolve_surviving_mrns(tables["mrn_merge"]), "mrn", "old_mrn"
    )
    enriched = join_summary(enriched, name_counts, ["name"])

    pairs = _generate_candidate_pairs(records, max_edits)
    for side in "ab":
        side_records = enriched.select(
            F.col("mrn").alias(f"mrn_{side}"), F.struct("*").alias(side)
        )
        pairs = pairs.join(side_records, f"mrn_{side}")
    pairs = pairs.groupBy(*PAIR_COLUMNS).agg(
        F.expr("max(greatest(a.namesakes, b.namesakes)) as namesakes"),
        F.expr(
            "bool_or(nvl(a.surviving_mrn, mrn_a) = nvl(b.surviving_mrn, mrn_b)) as united"
        ),
        *(
            F.expr(comparison).alias(name)
            for name, comparison in _COMPARISON_EXPRS.items()
        ),
    )
    pairs = flag_matches(
        pairs, get_merged_pairs(tables["mrn_merge"]), PAIR_COLUMNS, "has_entry"
    )
    pairs = materialize(pairs.withColumn("merged", F.expr("has_entry or united")))

    return (
        _fit_linkage_model(pairs)
        .score(pairs.filter("not merged"), "match_probability")
        .select(*PAIR_COLUMNS, "match_probability", *_COMPARISON_EXPRS)
        .filter(F.col("match_probability") >= min_probability)
    )


def _fit_linkage_model(pairs: DataFrame) -> ProbabilityModel:
    """Fit a match model by positive-unlabeled learning, using merged pairs as the positives."""
    scored = fit_probability_model(pairs, "merged", _FEATURES).score(pairs, "score")
    label_frequency = scored.filter("merged").agg(F.avg("score")).first()[0] or 1.0
    soft_label = f"least(1, try_divide(score, 1 - score) * {(1 - label_frequency) / label_frequency}d)"
    labeled = scored.withColumn("same_person", F.expr(f"if(merged, 1, {soft_label})"))
    return fit_probability_model(labeled, "same_person", _FEATURES)


def _standardize_records(tables: Warehouse) -> DataFrame:
    """Return standardized patient attributes, with one row per distinct MRN, name and address."""

    def null_if(value: Column, placeholder: str) -> Column:
        return F.nullif(value, F.lit(placeholder))

    addresses = tables["dim_patient"].select(
        F.expr("patient_mrn as mrn"),
        normalize_alphanumeric(F.col("patient_name")).alias("name"),
        F.coalesce(standard_zip(), "patient_zip_code").alias("zip"),
        normalize_alphanumeric(F.col("patient_city")).alias("city"),
    )
    demographics = enrich(
        build_master_records(tables),
        _estimate_birth_years(tables["appointment"]),
        "mrn",
    ).select(
        "mrn",
        "born",
        null_if(resolved_gender(), UNKNOWN).alias("sex"),
        null_if(resolved_race(), UNKNOWN_RACE).alias("race"),
        "languages",
    )
    return addresses.filter("name != ''").distinct().join(demographics, "mrn")


def _estimate_birth_years(appointments: DataFrame) -> DataFrame:
    """Estimate each patient's birth year (``born``) to one decimal from their appointment ages."""
    ages = filter_not_null(appointments, "mrn", "appt_date", "age").withColumn(
        "years", age_years()
    )
    ages = ages.withColumn("years", plausible_age_or_null(F.col("years")))
    # Whole-year ages are truncated: a patient recorded as 41 is 41.5 on average.
    birth_year_expr = "1970 + unix_date(date(appt_date)) / 365.25d - years - if(years % 1 = 0, 0.5d, 0d)"
    return (
        ages.withColumn("implied", F.expr(birth_year_expr))
        .groupBy("mrn")
        .agg(
            F.expr("round(avg(implied), 1) as born"),
            F.stddev_pop("implied").alias("scatter"),
        )
        .filter(f"scatter <= {_MAX_BIRTH_YEAR_SPREAD}")
    )


def _generate_candidate_pairs(records: DataFrame, max_edits: int) -> DataFrame:
    """Pair MRNs by ZIP code and similar name, or by exact name and equal or adjacent birth year."""
    names = records.selectExpr("mrn", "zip as block", "name as text")
    birth_years = filter_not_null(records, "born").selectExpr(
        "mrn", "name", "floor(born) as year"
    )
    expanded_years = birth_years.selectExpr(
        "mrn as other", "name", "explode(array(year, year + 1)) as year"
    )
    birth_year_pairs = tiled_join(expanded_years, birth_years, ["name", "year"]).filter(
        "mrn != other"
    )
    birth_year_pairs = birth_year_pairs.selectExpr(
        "least(mrn, other) as mrn_a", "greatest(mrn, other) as mrn_b"
    )
    return union_by_name(
        [
            find_similar_name_pairs(names, max_edits).select(*PAIR_COLUMNS),
            birth_year_pairs,
        ]
    ).distinct()
