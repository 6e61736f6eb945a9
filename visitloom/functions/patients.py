"""Business rules for classifying visits and patients.

Expressions reference source columns by their declared names, which are unique across sources.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitloom.functions.labels import (
    band,
    contains_any,
    coalesce_placeholders,
    recode,
    to_number,
)
from visitloom.rules import (
    HISPANIC,
    MIXED_RACE,
    STANDARD_RULES,
    UNKNOWN,
    UNKNOWN_AGE,
    UNKNOWN_RACE,
    Rules,
)

MAX_PLAUSIBLE_AGE = 120


def has_status(*statuses: str) -> Column:
    """Check whether the appointment status is an exact match. Supports Parquet pushdown."""
    return F.col("appt_status").isin(*statuses)


def payer_group(rules: Rules = STANDARD_RULES) -> Column:
    """Map a visit's financial class to its payer group."""
    return recode(F.col("fin_class_name"), rules.payer_groups, UNKNOWN)


def is_trainee(rules: Rules = STANDARD_RULES) -> Column:
    """Check whether the provider was a resident or fellow at the time of the visit."""
    return contains_any(F.col("visit_provider_type"), rules.trainee_terms)


def is_primary_care(rules: Rules = STANDARD_RULES) -> Column:
    """Check whether a visit took place in a primary care specialty."""
    return F.col("dept_specialty_name").isin(*rules.primary_care)


def age_years(rules: Rules = STANDARD_RULES) -> Column:
    """Parse the age recorded on a visit as a number."""
    return to_number(F.col("age"), rules.strict_ages)


def plausible_age_or_null(age: Column) -> Column:
    """Return the age if it is between 0 and ``MAX_PLAUSIBLE_AGE``, otherwise null."""
    return F.when(age.between(0, MAX_PLAUSIBLE_AGE), age)


def age_bucket(age: Column, rules: Rules = STANDARD_RULES) -> Column:
    """Return the age band label."""
    return band(age, rules.age_bands, UNKNOWN_AGE)


def age_bucket_order(age: Column, rules: Rules = STANDARD_RULES) -> Column:
    """Return the age band's zero-based sort index as a string, with unknown ages last."""
    lower_bounds = {
        str(index): bound for index, bound in enumerate(rules.age_bands.values())
    }
    return band(age, lower_bounds, str(len(lower_bounds)))


def source_race() -> Column:
    """Return the source system's race, or ``MIXED_RACE`` if a second race is recorded."""
    return F.nvl2("race_2", F.lit(MIXED_RACE), "race_1")


def resolved_gender(rules: Rules = STANDARD_RULES) -> Column:
    """Return the sex from the patient dimension, falling back to the source system."""
    return coalesce_placeholders(
        F.col("patient_sex"), rules.sex_placeholders, F.col("sex_name"), UNKNOWN
    )


def resolved_race(rules: Rules = STANDARD_RULES) -> Column:
    """Resolve race from Hispanic ethnicity, then the patient dimension, then the source system."""
    return F.coalesce(
        recode(F.col("ethnic_group"), {HISPANIC: rules.hispanic_groups}, None),
        coalesce_placeholders(
            F.col("race"), rules.race_placeholders, source_race(), UNKNOWN_RACE
        ),
    )


def resolved_language(rules: Rules = STANDARD_RULES) -> Column:
    """Return the language from the patient dimension, falling back to the source system."""
    return coalesce_placeholders(
        F.col("language"), rules.language_placeholders, F.col("pt_language"), UNKNOWN
    )


def standard_zip() -> Column:
    """Normalize a patient's ZIP code to five digits with no spaces or suffix; null if invalid."""
    digits = F.regexp_extract(
        "patient_zip_code", r"\A *([0-9]{3,5})(?:-[0-9]*)? *\z", 1
    )
    return F.lpad(F.nullif(digits, F.lit("")), 5, "0")
