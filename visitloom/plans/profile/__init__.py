"""The patient profile and its upstream models, each of which can be used independently."""

from visitloom.plans.profile.activity import (
    department_counts,
    first_visit,
    provider_specialty_summary,
    visit_totals,
    visit_totals_any_case,
)
from visitloom.plans.profile.demographics import (
    demographics_compact,
    latest_visit_demographics,
    resolved_demographics,
)
from visitloom.plans.profile.mart import patient_profile_mart, profile_mart_build
from visitloom.plans.profile.staging import completed_visits, scheduled_visits
from visitloom.plans.profile.view import patient_profile, profile_view

__all__ = [
    "completed_visits",
    "demographics_compact",
    "department_counts",
    "first_visit",
    "latest_visit_demographics",
    "patient_profile",
    "patient_profile_mart",
    "profile_mart_build",
    "profile_view",
    "provider_specialty_summary",
    "resolved_demographics",
    "scheduled_visits",
    "visit_totals",
    "visit_totals_any_case",
]
