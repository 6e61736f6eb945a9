"""Source system labels and the business rules that reference them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import inf

# Values of appt_status.
COMPLETED = "Completed"
SCHEDULED = "Scheduled"
CANCELED = "Canceled"
NO_SHOW = "No Show"

# Terminal appointment statuses, keyed by count column name.
OUTCOMES = {"completed": COMPLETED, "no_shows": NO_SHOW, "canceled": CANCELED}

# Values of appt_group.
NEW = "New"
FOLLOW_UP = "Follow-Up"

# Months without a visit after which a patient with no scheduled appointment counts as churned.
CHURN_MONTHS = 12
LONG_CHURN_MONTHS = 24
CHURN_HORIZONS = (CHURN_MONTHS, LONG_CHURN_MONTHS)

# Specialties included in the profile, keyed by visit-count column prefix.
SPECIALTIES = {
    "ps": "PEDIATRICS SPECIALTIES",
    "n": "NEUROLOGY",
    "whs": "WOMENS HEALTH SERVICES",
    "im": "INTERNAL MEDICINE",
    "sn": "SURGERY NEUROLOGICAL",
    "fm": "FAMILY MEDICINE",
    "c": "CARDIOLOGY",
    "gp": "GENERAL PSYCHIATRY",
    "e": "ENDO/MET/DIABETES",
    "pm": "PAIN MANAGEMENT",
    "p": "PSYCH/NEUROPSYCHOLOGY",
    "pc": "PRIMARY CARE",
    "i": "INFUSION",
    "r": "RHEUMATOLOGY",
}

# Specialties classified as primary care.
PRIMARY_CARE = (
    "FAMILY MEDICINE",
    "PEDIATRICS SPECIALTIES",
    "INTERNAL MEDICINE",
    "PRIMARY CARE",
)

# Payer classes in each reported payer group.
PAYER_GROUPS = {
    "Commercial": ("Commercial", "Managed Care"),
    "Medicaid": ("Medicaid - California", "Medicaid Managed Care"),
    "Medicare": ("Medicare", "Medicare Managed Care"),
    "Other": ("Other Government", "Workers Compensation"),
    "Self-Pay": ("Self-Pay",),
}

# Inclusive lower bound of each age band, in ascending order.
AGE_BANDS = {"0-2": -inf, "2-17": 2, "18-35": 18, "36-50": 36, "51-64": 51, "65+": 65}

# Provider type keywords that identify a physician in training.
TRAINEE_TERMS = ("Fellow", "Resident")

# Labels used in report output.
UNKNOWN = "Unknown"
UNKNOWN_AGE = "unknown"
UNKNOWN_RACE = "Unknown (Patient cannot or refuses to declare race)"
MIXED_RACE = "Other Race or Mixed Race"
HISPANIC = "Hispanic or Latino"

# Ethnic groups that override race in reports.
HISPANIC_GROUPS = (
    "Mexican, Mexican American, Chicano(a)",
    "Other Hispanic, Latino(a) or Spanish origin",
)

# Missing-value placeholders in the patient dimension. The period in "Unknown." is intentional.
SEX_PLACEHOLDERS = (UNKNOWN,)
RACE_PLACEHOLDERS = ("Unspecified Race", UNKNOWN_RACE)
LANGUAGE_PLACEHOLDERS = ("Unknown.", "Unspecified Language")


@dataclass(frozen=True)
class Rules:
    """Business rules configurable per health system, defaulting to the constants above.

    If ``strict_ages`` is set, a non-numeric age fails the job. Otherwise it is treated as unknown.
    """

    specialties: Mapping[str, str] = field(default_factory=SPECIALTIES.copy)
    primary_care: Sequence[str] = PRIMARY_CARE
    payer_groups: Mapping[str, Sequence[str]] = field(default_factory=PAYER_GROUPS.copy)
    age_bands: Mapping[str, float] = field(default_factory=AGE_BANDS.copy)
    trainee_terms: Sequence[str] = TRAINEE_TERMS
    hispanic_groups: Sequence[str] = HISPANIC_GROUPS
    sex_placeholders: Sequence[str] = SEX_PLACEHOLDERS
    race_placeholders: Sequence[str] = RACE_PLACEHOLDERS
    language_placeholders: Sequence[str] = LANGUAGE_PLACEHOLDERS
    strict_ages: bool = False

    @property
    def payer_classes(self) -> list[str]:
        """All payer classes assigned to a payer group."""
        return [name for classes in self.payer_groups.values() for name in classes]

    @property
    def specialty_columns(self) -> dict[str, str]:
        """Mapping from visit-count column name to specialty."""
        return {
            f"{prefix}_visit_count": name for prefix, name in self.specialties.items()
        }


STANDARD_RULES = Rules()
